"""Ingesting change feeds into the stored keyed state, newest version wins.

The transaction state is partitioned by UTC event day.  A delivery rewrites
only the days that hold a changed key, before or after the change, and drops
days left empty; every other day keeps its files.  Where the state has a key
index, a narrow table of the days each key was ever stored on, only those days
of the state are searched for stored versions; else all of it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import true_or_false

from ledgerlake.operators.changes import (
    NEWEST_ORDER,
    apply_newest,
    check_cardinality,
    latest_changes,
    rank_versions,
    winning_changes,
)
from ledgerlake.operators.validate import (
    merchant_reason,
    quarantine_merchants,
    quarantine_transactions,
    transaction_reason,
    valid_merchant_changes,
    valid_transaction_changes,
)
from ledgerlake.plans.warehouse import Warehouse, days_of
from ledgerlake.schemas import (
    MERCHANT_STATE_COLUMNS,
    MERCHANT_WIRE_FIELDS,
    STORED_MERCHANT_COLUMNS,
    STORED_TXN_COLUMNS,
    TXN_STATE_COLUMNS,
    TXN_WIRE_FIELDS,
)
from ledgerlake.session import instant
from ledgerlake.sources import jsonl
from ledgerlake.sources.tables import bucket_count

DAY = "event_date"

# Ending of the name of the table that holds replaced versions.
REPLACED = "__replaced"

# Endings of the names of the key index and of the rows that the last ingestion put in.
KEY_DAYS = "__key_days"
WINNERS = "__winners"

# Up to so many days, each task writes its stored rows by day as it read them.
FEW_DAYS = 64

# What names a delivered line.
POSITION = ["batch_no", "src_file", "line_no"]

# How a file name tells the order of deliveries that come as folders of files.
FILE_ORDER = ["event_time", "_op_rank", "src_file IS NULL", "batch_no", "src_file", "line_no", "_stored"]


def with_event_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date("event_time"))


def _with_delivery(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Stored rows with their delivery position; nulls where they carry none."""
    return rows.select(*[c if c in rows.columns else F.lit(None).cast("string" if c == "src_file" else "int").alias(c)
                         for c in columns])


def create_transactions(wh: Warehouse, rows: DataFrame, table: str = "transactions", index_buckets: int = 0) -> DataFrame:
    """Create the transaction state table, partitioned by UTC event day.  With
    `index_buckets`, it gets a key index with that many buckets, which pays off
    when the state holds many more days than a delivery touches.

    Rows of few days are written without a shuffle, as the files stay large enough."""
    rows = with_event_day(_with_delivery(rows, STORED_TXN_COLUMNS))
    few_days = rows.select(DAY).distinct().count() <= FEW_DAYS
    state = wh.save(rows, table, partition_by=[DAY], laid_out=few_days)
    if index_buckets:
        wh.save(state.select("tx_id", DAY), f"{table}{KEY_DAYS}", bucket_by=["tx_id"], buckets=index_buckets)
    return state


def index_keys(wh: Warehouse, rows: DataFrame, table: str) -> None:
    """Add rows about to be stored to the key index, if there is one.  Days that a
    key has left stay in it: they cost a search, never a result."""
    if wh.exists(f"{table}{KEY_DAYS}"):
        wh.append(rows.select("tx_id", DAY), f"{table}{KEY_DAYS}")


def _search(wh: Warehouse, keys: DataFrame, table: str) -> DataFrame:
    """The part of the state that can hold rows of `keys`."""
    if not wh.exists(f"{table}{KEY_DAYS}"):
        return wh.table(table)
    days = wh.table(f"{table}{KEY_DAYS}").join(keys.select("tx_id"), "tx_id", "left_semi")
    return wh.table(table).where(F.col(DAY).isin(days_of(days, DAY)))


def create_merchants(wh: Warehouse, rows: DataFrame, table: str = "merchants") -> DataFrame:
    """Create the merchant dimension table (small, unpartitioned)."""
    return wh.save(_with_delivery(rows, STORED_MERCHANT_COLUMNS), table)


def set_aside(wh: Warehouse, rejected: DataFrame, table: str) -> None:
    """Add rejected change lines to a quarantine table.  A line is known by its
    file and number, so parts of a batch add up and replays change nothing.

    The lines of all batches lie together: they are few, and a folder for each
    batch would cost more time than its lines."""
    rejected = rejected.dropDuplicates(POSITION)
    if not wh.exists(table):
        wh.save(rejected, table)
        return
    stored = wh.table(table)
    # Stored first, as a table can't be read and added to in one step.
    new = wh.save(rejected.join(stored.select(*POSITION), POSITION, "left_anti"), f"{table}__new")
    wh.append(new.select(*stored.columns), table)


def rewrite_days(wh: Warehouse, table: str, days: list, new: DataFrame | None, gone: DataFrame, **layout: str) -> None:
    """Rewrite the listed days of the state: without the rows that `gone` names by
    `tx_id` and day, and with the rows of `new`, if any.  `layout` goes to
    `Warehouse.replace_partitions`.

    Stored rows, new ones and names meet in the shuffle that lays rows out by day,
    so none is shuffled by key before.  Large days are dealt to several tasks."""
    stored = wh.table(table).where(F.col(DAY).isin(days))
    shares = -(-bucket_count(stored, bucket_bytes=8 << 20, least=1) // len(days))
    rows = stored.withColumn("_kind", F.lit("stored"))
    if new is not None:
        rows = rows.unionByName(new.select(*stored.columns, F.lit("new").alias("_kind")))
    rows = (rows.unionByName(gone.where(F.col(DAY).isin(days)).select("tx_id", DAY, F.lit("gone").alias("_kind")), allowMissingColumns=True)
            .withColumn("_share", F.pmod(F.hash("tx_id"), F.lit(shares))))
    is_gone = F.max(F.col("_kind") == "gone").over(Window.partitionBy(DAY, "_share", "tx_id"))
    rows = (rows.repartition(DAY, "_share").withColumn("_gone", is_gone)
            .where("_kind = 'new' OR (_kind = 'stored' AND NOT _gone)"))
    wh.replace_partitions(table, rows, DAY, days, laid_out=True, **layout)


def apply_transaction_rows(wh: Warehouse, valid: DataFrame, run_ts, table: str = "transactions",
                           order=NEWEST_ORDER, keep_replaced: bool = False, touched: DataFrame | None = None,
                           tell_days: Callable[[set], None] | None = None) -> list:
    """Apply valid typed transaction changes to the stored state; returns
    the rewritten days: those where a changed row lay or lies now.  `touched` may
    name rows with at least the keys of `valid` that take less to compute.

    The rows put in are written once, by day, where the state will find them; the
    stored rows that stay on these days are then put beside them.  Until the next
    call, a table of its own shows the rows put in (`new_rows`), each with the
    figures of the row it replaced.

    With `keep_replaced`, versions that lose are stored, too, one for each key
    and batch, so that a batch can be withdrawn later.

    `tell_days` is called before the state changes, with the days of all valid changes and
    those on which their keys are stored, whether a change wins or not.  They are noted
    while the rows are read and compared anyway.  It can't go with `keep_replaced`."""
    if tell_days and keep_replaced:
        raise ValueError("tell_days can't go with keep_replaced")
    wh.recover(table)
    touched = valid if touched is None else touched.where("tx_id IS NOT NULL")
    search, former = _search(wh, touched, table), F.struct(DAY, "merchant_id", "amount", "status", "op")
    if keep_replaced:
        ranked = (rank_versions(search, valid, "tx_id", order, former, touched, DAY, ["batch_no"])
                  .withColumn("ingest_ts", F.when(F.col("_stored") == 1, F.col("ingest_ts")).otherwise(instant(run_ts))))
        ranked = wh.save(ranked, f"{table}__ranked")
        _store_replaced(wh, ranked.where("_place > 1").select(*STORED_TXN_COLUMNS), table)
        won = ranked.where("_place = 1 AND _stored = 0")
    else:
        # Nothing is observed in a plan without rows.
        changed, stored = (Observation(), Observation()) if tell_days and not valid.isEmpty() else (None, None)
        if changed:
            valid = valid.observe(changed, F.collect_set(F.to_date("event_time")).alias("days"))
        latest = latest_changes(valid, "tx_id", order)
        won = winning_changes(search, latest, touched, "tx_id", order, former, DAY, stored).withColumn("ingest_ts", instant(run_ts))
    won = with_event_day(won.select(*STORED_TXN_COLUMNS, "_former", "_held", F.lit(True).alias("_new")))
    folder, run = wh.parts_folder(table), uuid.uuid4().hex
    wh.save(won, f"{table}{WINNERS}", partition_by=[DAY], folder=folder, laid_out=True)
    wh.set_notes(f"{table}{WINNERS}", change_set=run)
    if tell_days:
        tell_days(set(changed.get["days"]).union(*stored.get["held"]) if changed else set())
    won = new_rows(wh, table)
    gone = won.select("tx_id", F.explode("_held").alias(DAY))
    days = days_of(won.select(DAY).union(gone.select(DAY)), DAY)
    if days:
        index_keys(wh, won.where(~F.col(DAY).eqNullSafe(F.col(f"_former.{DAY}"))), table)
        rewrite_days(wh, table, days, None, gone, folder=folder, change_set=run)
    return days


def new_rows(wh: Warehouse, table: str = "transactions") -> DataFrame:
    """The rows that the last ingestion put in, each with the figures of the row it
    replaced as `_former`.  Rows that stayed lie in the same files' folders."""
    return wh.table(f"{table}{WINNERS}").where("_new")


def _store_replaced(wh: Warehouse, rows: DataFrame, table: str) -> None:
    """Add to the store of replaced versions.  A replay may add a version twice,
    which changes nothing."""
    store = f"{table}{REPLACED}"
    if wh.exists(store):
        wh.append(rows.select(*wh.table(store).columns), store)
    else:
        wh.save(rows, store, partition_by=["batch_no"])


def ingest_transactions(wh: Warehouse, changes: DataFrame, run_ts,
                        table: str = "transactions",
                        quarantine: str = "transaction_rejects", keep_replaced: bool = False,
                        tell_days: Callable[[set], None] | None = None) -> DataFrame:
    """Set aside invalid lines, then apply the valid ones newest-wins; for
    `keep_replaced` and `tell_days` see `apply_transaction_rows`."""
    set_aside(wh, quarantine_transactions(changes), quarantine)
    apply_transaction_rows(wh, valid_transaction_changes(changes, once=False), run_ts, table, keep_replaced=keep_replaced,
                           touched=changes, tell_days=tell_days)
    return wh.table(table).select(*TXN_STATE_COLUMNS)


def apply_merchant_rows(wh: Warehouse, valid: DataFrame, run_ts, table: str = "merchants",
                        order=NEWEST_ORDER) -> DataFrame:
    """Apply valid typed merchant changes to the dimension (type 1: attributes
    overwritten, deletes kept as tombstones)."""
    wh.recover(table)
    new_state = apply_newest(wh.table(table), valid, "merchant_id", run_ts, STORED_MERCHANT_COLUMNS, order)
    wh.replace_table(table, new_state)
    return wh.table(table).select(*MERCHANT_STATE_COLUMNS)


def ingest_merchants(wh: Warehouse, changes: DataFrame, run_ts,
                     table: str = "merchants", quarantine: str = "merchant_rejects") -> DataFrame:
    """Set aside invalid merchant lines, then apply the valid ones newest-wins."""
    set_aside(wh, quarantine_merchants(changes), quarantine)
    return apply_merchant_rows(wh, valid_merchant_changes(changes, once=False), run_ts, table)


def _read_changes(wh: Warehouse, lines: DataFrame, fields: list[str], reason: Callable[[DataFrame], Column],
                  table: str) -> DataFrame:
    """Parse lines of delivered files into changes in text form and set aside
    those that cannot be used.  The batch is the number in `batch<number>` of the
    file name; files without one come before all others, as batch 0."""
    parsed = jsonl.parse_lines(lines, fields, keep=["line"])
    batch = F.regexp_extract("src_file", r"batch([0-9]+)[^/]*$", 1).try_cast("int")
    parsed = parsed.withColumns({"batch_no": F.coalesce(batch, F.lit(0)), "reason": jsonl.line_reason(reason(parsed))})
    # Stored once, as parsing costs most and both parts need it; only rejected lines need their text.
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).drop(jsonl.CORRUPT)
    parsed = wh.save(parsed, f"{table}__lines")
    set_aside(wh, parsed.where("reason IS NOT NULL").select(*POSITION, "line", "reason"), f"{table}__line_rejects")
    return parsed.where("reason IS NULL")


def ingest_transaction_lines(wh: Warehouse, lines: DataFrame, run_ts, table: str = "transactions") -> DataFrame:
    """Apply transaction changes that come as JSON Lines (`src_file`, `line_no`,
    `line`).  However files are spread over runs, the state is the same."""
    changes = _read_changes(wh, lines, TXN_WIRE_FIELDS, transaction_reason, table)
    apply_transaction_rows(wh, valid_transaction_changes(changes, once=False), run_ts, table, FILE_ORDER, touched=changes)
    return wh.table(table).select(*TXN_STATE_COLUMNS)


def ingest_merchant_lines(wh: Warehouse, lines: DataFrame, run_ts, table: str = "merchants") -> DataFrame:
    """Apply merchant changes that come as JSON Lines.  All fields are read as
    text; `is_active` then holds for the word true in any case, doesn't for false,
    and is null otherwise."""
    changes = _read_changes(wh, lines, MERCHANT_WIRE_FIELDS, merchant_reason, table)
    changes = changes.withColumn("is_active", true_or_false("is_active"))
    return apply_merchant_rows(wh, valid_merchant_changes(changes, once=False), run_ts, table, FILE_ORDER)


def with_late_lines(valid: DataFrame, late: DataFrame) -> DataFrame:
    """Regular valid changes plus valid late lines, which belong to no batch."""
    return valid.unionByName(late.withColumn("batch_no", F.lit(None).cast("int")))


def merge_into_days(wh: Warehouse, source: DataFrame, table: str = "transactions") -> list:
    """Three-clause merge of one row per key into the day-partitioned state,
    rewriting only the days of touched keys (their stored days and the days
    of inserted or replacing rows).  What matches is found from keys and days alone;
    whole rows are shuffled once, by day."""
    wh.recover(table)
    state = wh.table(table)
    src = wh.save(with_event_day(_with_delivery(source, STORED_TXN_COLUMNS)), f"{table}__source")
    matched = wh.save(state.where(F.col(DAY).isNotNull()).select("tx_id", DAY).join(src.select("tx_id", "op"), "tx_id"),
                      f"{table}__matched")
    new = src.where(F.col("op").isin("I", "U"))
    days = days_of(matched.select(DAY).union(new.select(DAY)), DAY)
    if not days:
        return []
    check_cardinality(matched, src, ["tx_id"])
    gone = matched.where(F.col("op").isin("I", "U", "D"))
    # Every stored copy of a row is replaced.
    copies = gone.groupBy("tx_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    if not copies.isEmpty():
        more = new.join(copies, "tx_id").withColumn("_n", F.explode(F.sequence(F.lit(2), "_n")))
        new = new.unionByName(more.drop("_n"))
    index_keys(wh, src, table)
    rewrite_days(wh, table, days, new, gone)
    return days
