"""Keeping the daily revenue mart current.

The mart is partitioned by dt.  A refresh rebuilds whole days from the live
state and replaces exactly those partitions, dropping days that end up with
no rows, so groups that vanished (deleted or moved transactions) do not stay
behind.  Two ways of choosing the days are offered: every day from the
trailing cutoff on, or exactly the days a delivery affects.

`update_by_difference` rebuilds nothing: it subtracts replaced transactions from
the stored figures and adds the new ones, so its work follows the size of the
delivery and not that of the days.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.revenue import AMOUNT_TYPE, approved_amount, cutoff_day, live, revenue_by_day
from ledgerlake.operators.validate import valid_merchant_changes, valid_transaction_changes
from ledgerlake.plans import ingest
from ledgerlake.plans.ingest import DAY, WINNERS
from ledgerlake.plans.warehouse import Warehouse, days_of
from ledgerlake.schemas import MART_COLUMNS
from ledgerlake.session import instant


def create_mart(wh: Warehouse, rows: DataFrame, table: str = "revenue_mart") -> DataFrame:
    return wh.save(rows.select(*MART_COLUMNS), table, partition_by=["dt"])


def _rebuild(tx: DataFrame, merchants: DataFrame, run_ts) -> DataFrame:
    return revenue_by_day(live(tx), live(merchants), run_ts).select(*MART_COLUMNS)


def refresh_from_cutoff(wh: Warehouse, as_of: _dt.datetime, run_ts, days: int = 2,
                        mart: str = "revenue_mart", transactions: str = "transactions",
                        merchants: str = "merchants") -> DataFrame:
    """Rebuild every mart day from the cutoff day (date of as_of minus
    `days`) on, future days included; older days keep their rows."""
    c = cutoff_day(as_of, days)
    tx = wh.table(transactions).where(F.col(DAY) >= F.lit(c))  # partition pruning
    rows = _rebuild(tx, wh.table(merchants), run_ts)
    old = [d for d in wh.partition_values(mart, "dt") if d >= str(c)]
    # rebuilt days are added to the old ones from the staged partitions
    wh.replace_partitions(mart, rows, "dt", old)
    return wh.table(mart).select(*MART_COLUMNS)


def affected_days(tx_state: DataFrame, valid_tx: DataFrame, valid_merchants: DataFrame) -> DataFrame:
    """UTC days a delivery can alter: the stored days of changed keys, the
    days of the changes, and the days holding live transactions of merchants
    that changed."""
    d = F.to_date("event_time").alias("dt")
    changed_keys = valid_tx.select("tx_id").distinct()
    stored_days = tx_state.join(changed_keys, "tx_id", "left_semi").select(d)
    change_days = valid_tx.select(d)
    return (stored_days.union(change_days).union(merchant_days(tx_state, valid_merchants))
            .distinct().where(F.col("dt").isNotNull()))


def merchant_days(tx_state: DataFrame, valid_merchants: DataFrame) -> DataFrame:
    """UTC days that hold live transactions of merchants that changed."""
    mkeys = valid_merchants.select("merchant_id").distinct()
    # (merchant, day) pairs first: partial aggregation absorbs a hot merchant
    live_pairs = live(tx_state).select("merchant_id", F.to_date("event_time").alias("dt")).distinct()
    return live_pairs.join(mkeys, "merchant_id", "left_semi").select("dt")


def refresh_days(wh: Warehouse, day_list: list, run_ts, mart: str = "revenue_mart",
                 transactions: str = "transactions", merchants: str = "merchants") -> DataFrame:
    """Rebuild exactly the listed days from the stored state."""
    if day_list:
        tx = wh.table(transactions).where(F.col(DAY).isin(day_list))
        rows = _rebuild(tx, wh.table(merchants), run_ts)
        wh.replace_partitions(mart, rows, "dt", day_list)
    return wh.table(mart).select(*MART_COLUMNS)


def affected_day_list(wh: Warehouse, tx_changes: DataFrame, merchant_changes: DataFrame,
                      transactions: str = "transactions") -> list:
    """Affected days of a delivery against the current stored state
    (collected: one value per calendar day)."""
    days = affected_days(wh.table(transactions), valid_transaction_changes(tx_changes, once=False),
                         valid_merchant_changes(merchant_changes, once=False))
    return days_of(days, "dt")


def ingest_noting_days(wh: Warehouse, tx_changes: DataFrame, merchant_changes: DataFrame, run_ts,
                       tell_days: Callable[[set], None] | None = None, transactions: str = "transactions",
                       merchants: str = "merchants") -> list:
    """Ingest both feeds; returns the days that they affect, as `affected_days` defines
    them.  `tell_days` is called with them before the stored tables change.

    Ingestion compares changed keys with the state in any case, so it notes their days
    on the way; only those of changed merchants take a query of their own."""
    wh.recover(transactions)
    days = set(days_of(merchant_days(wh.table(transactions), valid_merchant_changes(merchant_changes, once=False)), "dt"))

    def found(more: set) -> None:
        days.update(more)
        if tell_days:
            tell_days(days)

    ingest.ingest_transactions(wh, tx_changes, run_ts, transactions, tell_days=found)
    ingest.ingest_merchants(wh, merchant_changes, run_ts, merchants)
    return sorted(days)


def revenue_steps(replacements: DataFrame) -> DataFrame:
    """What replacing transactions adds to the revenue (`gross_amount`) and count
    (`tx_cnt`) of each day and merchant.  Each row of `replacements` is a stored
    transaction with the one it replaced in `_former`, null for a new key."""
    figures = [F.col(DAY).alias("dt"), "merchant_id", approved_amount().alias("gross")]
    added = live(replacements).select(*figures, F.lit(1).alias("sign"))
    taken = live(replacements.where("_former IS NOT NULL").select("_former.*")).select(*figures, F.lit(-1).alias("sign"))
    return (added.unionByName(taken).groupBy("dt", "merchant_id")
            .agg(F.sum(F.col("gross") * F.col("sign")).alias("gross_amount"), F.sum("sign").alias("tx_cnt"))
            .where("gross_amount <> 0 OR tx_cnt <> 0"))


def _add_steps(wh: Warehouse, run_ts, changed_merchants: DataFrame | None, mart: str, transactions: str, merchants: str) -> None:
    """Add the last ingestion's changes to the mart unless it has them already,
    and give rows of changed merchants (None: of all) their present attributes."""
    for table in (mart, transactions, merchants):
        wh.recover(table)
    run = wh.note(transactions, "change_set")
    # The state names the rows put in last; without them, nothing was put in since.
    missing = run is not None and run == wh.note(f"{transactions}{WINNERS}", "change_set") != wh.note(mart, "change_set")
    stored, names = wh.table(mart), live(wh.table(merchants)).select("merchant_id", F.struct("country", "mcc").alias("now"))
    no_steps = stored.select("dt", "merchant_id", "gross_amount", "tx_cnt").limit(0)
    steps = wh.save(revenue_steps(ingest.new_rows(wh, transactions)) if missing else no_steps, f"{mart}__steps")
    # Attributes of an unknown merchant are null, as in a row without one.
    nobody = F.struct(F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("mcc"))
    renamed = stored if changed_merchants is None else stored.join(changed_merchants.select("merchant_id"), "merchant_id", "left_semi")
    renamed = (renamed.join(names, "merchant_id", "left")
               .where(~F.struct("country", "mcc").eqNullSafe(F.coalesce("now", nobody))))
    days = days_of(steps.select("dt").union(renamed.select("dt")), "dt")
    if not days:
        return
    rows = (stored.where(F.col("dt").isin(days)).withColumn("was", F.struct("country", "mcc"))
            .unionByName(steps.withColumn("stepped", F.lit(True)), allowMissingColumns=True)
            .groupBy("dt", "merchant_id")
            .agg(F.sum("gross_amount").cast(AMOUNT_TYPE).alias("gross_amount"), F.sum("tx_cnt").alias("tx_cnt"),
                 F.max("last_update_ts").alias("last_update_ts"), F.max("was").alias("was"), F.max("stepped").alias("stepped"))
            .where("tx_cnt > 0").join(names, "merchant_id", "left").withColumn("now", F.coalesce("now", nobody)))
    same = F.col("stepped").isNull() & F.col("was").eqNullSafe(F.col("now"))
    rows = rows.withColumn("last_update_ts", F.when(same, F.col("last_update_ts")).otherwise(instant(run_ts)))
    wh.replace_partitions(mart, rows.select("*", "now.*").select(*MART_COLUMNS), "dt", days, **({"change_set": run} if missing else {}))


def update_by_difference(wh: Warehouse, tx_changes: DataFrame, merchant_changes: DataFrame, run_ts, mart: str = "revenue_mart",
                         transactions: str = "transactions", merchants: str = "merchants") -> DataFrame:
    """Ingest both feeds and add to the mart what they changed.

    The mart has to agree with the stored state before, with one row for each day
    and merchant, as a rebuild leaves it; it then agrees afterwards.  Only changed
    rows get a new `last_update_ts`.  A run that was cut short is finished by the
    next one, whatever its feeds: the state and the mart each note the change set
    that they hold, so none is added twice or left out."""
    if wh.note(mart, "updating") == "yes":
        _add_steps(wh, run_ts, None, mart, transactions, merchants)
    wh.set_notes(mart, updating="yes")
    ingest.ingest_transactions(wh, tx_changes, run_ts, transactions)
    ingest.ingest_merchants(wh, merchant_changes, run_ts, merchants)
    _add_steps(wh, run_ts, merchant_changes, mart, transactions, merchants)
    wh.set_notes(mart, updating="no")
    return wh.table(mart).select(*MART_COLUMNS)


def merge_rows_into_days(wh: Warehouse, rows: DataFrame, mart: str = "revenue_mart") -> list:
    """Three-clause merge (replace matches, insert the rest) of revenue rows
    into the mart by (dt, merchant_id), rewriting only the days of the rows."""
    from ledgerlake.operators.changes import merge_rows
    wh.recover(mart)
    rows = wh.save(rows.select(*MART_COLUMNS), f"{mart}__source")
    day_list = days_of(rows, "dt")
    if not day_list:
        return []
    target = wh.table(mart).where(F.col("dt").isin(day_list))
    merged = merge_rows(target, rows, ["dt", "merchant_id"], MART_COLUMNS)
    wh.replace_partitions(mart, merged, "dt", day_list)
    return day_list
