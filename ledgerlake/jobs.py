"""Ready-to-run jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(txn_changes, txn_raw_lines, merchant_changes, txn_state, merchant_state,
revenue_mart) and returns a DataFrame.  Jobs that store results write them
into a fresh warehouse under the session's shared folder
(spark.checkpoint.dir) and return what they stored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changes as ch
from ledgerlake.operators import changelog, checks, feeds, history, payers, reports, revenue, validate
from ledgerlake.plans import erase, ingest, refresh, tracks
from ledgerlake.plans.replay import replay_batches as _replay
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.plans.withdraw import withdraw_batch as _withdraw
from ledgerlake.schemas import (
    MART_COLUMNS,
    MART_SCHEMA,
    MERCHANT_STATE_COLUMNS,
    STORED_MERCHANT_COLUMNS,
    TXN_STATE_COLUMNS,
)
from ledgerlake.session import run_folder, run_time, use_small_tasks, use_utc, utc
from ledgerlake.sources import export, jsonl
from ledgerlake.sources.tables import bucket_count, read_table

# Defaults of the reports over the stored state (which ends on 2025-03-01)
# and of the runs over the March deliveries.
STATE_AS_OF = utc("2025-03-01 12:00:00")
RUN_AS_OF = utc("2025-03-30 12:00:00")
FEED_AT = utc("2025-03-01 00:00:00")


def _start(spark: SparkSession):
    use_utc(spark)
    use_small_tasks(spark)
    return run_time()


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def _warehouse(spark, name: str) -> Warehouse:
    return Warehouse(spark, run_folder(spark, name))


def _loaded(spark, folder, name, *, transactions=True, merchants=True, mart=True) -> Warehouse:
    """A fresh warehouse holding copies of the stored tables."""
    wh = _warehouse(spark, name)
    if transactions:
        ingest.create_transactions(wh, read_table(spark, folder, "txn_state"))
    if merchants:
        ingest.create_merchants(wh, read_table(spark, folder, "merchant_state"))
    if mart:
        refresh.create_mart(wh, read_table(spark, folder, "revenue_mart"))
    return wh


# ------------------------------------------------------------------ checks


def transactions_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored transaction state, tombstones included; also
    written as a one-line CSV check."""
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    out = checks.row_count(tx, "transactions_cnt")
    export.export_csv(out, run_folder(spark, "check_transactions_count"), single_file=True)
    return out


def merchants_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the stored merchant dimension; also written as a CSV check."""
    _start(spark)
    (m,) = _tables(spark, folder, "merchant_state")
    out = checks.row_count(m, "merchants_cnt")
    export.export_csv(out, run_folder(spark, "check_merchants_count"), single_file=True)
    return out


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mart totals per day, newest first; also written as a CSV check."""
    _start(spark)
    (mart,) = _tables(spark, folder, "revenue_mart")
    out = checks.daily_summary(mart)
    export.export_csv(out, run_folder(spark, "check_daily_summary"), single_file=True)
    return out


def mart_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 newest mart rows (dt descending, merchant_id ascending)."""
    _start(spark)
    (mart,) = _tables(spark, folder, "revenue_mart")
    return checks.latest_rows(mart, 20)


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 200 mart rows, also saved as a fixed-width text table."""
    _start(spark)
    (mart,) = _tables(spark, folder, "revenue_mart")
    wh = _warehouse(spark, "mart_preview")
    rows = wh.save(checks.head_rows(mart, 200), "preview")
    export.save_preview(rows, 200, f"{wh.location}/preview_text")
    return rows


def csv_export_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Export the whole mart as CSV with a header, then read it back."""
    _start(spark)
    (mart,) = _tables(spark, folder, "revenue_mart")
    target = f"{run_folder(spark, 'mart_export')}/revenue_mart_csv"
    export.export_csv(mart.select(*MART_COLUMNS), target)
    return export.read_csv_export(spark, target, MART_SCHEMA)


def export_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three run checks as CSV folders; return them as rows."""
    _start(spark)
    tx, m, mart = _tables(spark, folder, "txn_state", "merchant_state", "revenue_mart")
    root = run_folder(spark, "checks")
    n_tx = checks.row_count(tx, "transactions_cnt")
    n_m = checks.row_count(m, "merchants_cnt")
    summary = checks.daily_summary(mart)
    export.export_csv(n_tx, f"{root}/check_01_transactions_count", single_file=True)
    export.export_csv(n_m, f"{root}/check_02_merchants_count", single_file=True)
    export.export_csv(summary, f"{root}/check_03_dm_dt_summary", single_file=True)
    null_dt = F.lit(None).cast("date").alias("dt")
    null_g = F.lit(None).cast("decimal(28,2)").alias("gross_amount_sum")
    return (n_tx.select(F.lit("transactions_cnt").alias("check"), null_dt, null_g,
                        F.col("transactions_cnt").alias("cnt"))
            .unionByName(n_m.select(F.lit("merchants_cnt").alias("check"), null_dt, null_g,
                                    F.col("merchants_cnt").alias("cnt")))
            .unionByName(summary.select(F.lit("dm_dt_summary").alias("check"), "dt",
                                        "gross_amount_sum", F.col("tx_cnt_sum").alias("cnt"))))


# ------------------------------------------------------------ validation


def quarantine_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction change lines that cannot be applied, stored with reason."""
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    wh = _warehouse(spark, "quarantine")
    return wh.save(validate.quarantine_transactions(c), "transaction_rejects")


def quarantine_merchant_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant change lines that cannot be applied, stored with reason."""
    _start(spark)
    (c,) = _tables(spark, folder, "merchant_changes")
    wh = _warehouse(spark, "quarantine")
    return wh.save(validate.quarantine_merchants(c), "merchant_rejects")


def type_transactions(spark: SparkSession, folder: str) -> DataFrame:
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    return validate.type_transactions(c, run_ts)


def type_merchants(spark: SparkSession, folder: str) -> DataFrame:
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "merchant_changes")
    return validate.type_merchants(c, run_ts)


def type_transactions_pattern(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    return validate.type_transactions_pattern(c)


def type_merchants_pattern(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (c,) = _tables(spark, folder, "merchant_changes")
    return validate.type_merchants_pattern(c)


def distinct_change_lines(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    return validate.distinct_lines(c)


def feed_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    return reports.feed_batch_stats(c)


def feed_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, how far its lines lie from the batch clock and what a
    two-day trailing refresh at that clock would miss."""
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    return reports.feed_delivery_lag(c, 2)


# ----------------------------------------------------------- JSON Lines


def read_jsonl_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Raw JSON lines read with a declared all-text schema; unreadable lines
    kept visible in corrupt_line."""
    _start(spark)
    (lines,) = _tables(spark, folder, "txn_raw_lines")
    return jsonl.parse_lines(lines)


def parse_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid late lines, typed; the rest stored with text and reason."""
    _start(spark)
    (lines,) = _tables(spark, folder, "txn_raw_lines")
    good, bad = jsonl.parse_late_lines(lines)
    wh = _warehouse(spark, "late_lines")
    wh.save(bad, "late_line_rejects")
    return wh.save(good, "late_lines")


def quarantine_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Late raw lines that cannot be applied (one per delivered position),
    stored with their text as delivered and the first reason they fail:
    empty, not_json, null_key, bad_op, bad_time or bad_amount."""
    _start(spark)
    (lines,) = _tables(spark, folder, "txn_raw_lines")
    _, bad = jsonl.parse_late_lines(lines)
    wh = _warehouse(spark, "late_line_quarantine")
    return wh.save(bad, "late_line_rejects")


def write_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct change lines as JSON Lines, one folder per batch and
    kind, and read the written files back."""
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    target = f"{run_folder(spark, 'change_feed')}/transactions"
    jsonl.write_change_feed(c, target)
    return jsonl.read_change_feed(spark, target)


# ------------------------------------------------------------- state


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    latest = ch.latest_changes(validate.valid_transaction_changes(c, once=False), "tx_id")
    return latest.select("tx_id", "event_time", "merchant_id", "user_id", "amount", "currency",
                         "status", "op", "batch_no", "line_no")


def live_rows(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return revenue.live(tx)


def trailing_window(spark: SparkSession, folder: str, as_of: _dt.datetime = STATE_AS_OF, days: int = 2) -> DataFrame:
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return revenue.trailing(tx, as_of, days)


def enrich_merchants(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    return revenue.enrich(tx, m)


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the transaction feed to the stored state, newest wins."""
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    wh = _loaded(spark, folder, "ingest_transactions", merchants=False, mart=False)
    return ingest.ingest_transactions(wh, c, run_ts)


def ingest_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the merchant feed to the stored dimension, newest wins."""
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "merchant_changes")
    wh = _loaded(spark, folder, "ingest_merchants", transactions=False, mart=False)
    return ingest.ingest_merchants(wh, c, run_ts)


def ingest_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the regular feed and the valid late lines together; late lines
    rank after every regular line in delivery order."""
    run_ts = _start(spark)
    c, lines = _tables(spark, folder, "txn_changes", "txn_raw_lines")
    wh = _loaded(spark, folder, "ingest_late_lines", merchants=False, mart=False)
    ingest.set_aside(wh, validate.quarantine_transactions(c), "transaction_rejects")
    good, bad = jsonl.parse_late_lines(lines)
    wh.save(bad, "late_line_rejects")
    valid = ingest.with_late_lines(validate.valid_transaction_changes(c, once=False), good)
    ingest.apply_transaction_rows(wh, valid, run_ts, touched=c.select("tx_id").union(good.select("tx_id")))
    return wh.table("transactions").select(*TXN_STATE_COLUMNS)


def outdated_changes(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    return ch.outdated_changes(tx, validate.valid_transaction_changes(c), "tx_id")


def moved_day_transactions(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    return ch.moved_day(tx, validate.valid_transaction_changes(c, once=False), "tx_id")


# ------------------------------------------------------------- merge


def merge_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Three-clause merge of the whole raw feed into an empty table."""
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    wh = _warehouse(spark, "merge_first_load")
    tracks.create_strict_tables(wh)
    src = validate.type_transactions(c, run_ts)
    merged = ch.merge_rows(wh.table("transactions"), src, ["tx_id"], TXN_STATE_COLUMNS,
                           op_col="op")
    return wh.save(ingest.with_event_day(merged), "transactions_loaded",
                   partition_by=[ingest.DAY]).select(*TXN_STATE_COLUMNS)


def merge_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest change per key into the stored state, rewriting only
    the event days of touched keys."""
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    wh = _loaded(spark, folder, "merge_transactions", merchants=False, mart=False)
    latest = ch.latest_changes(validate.valid_transaction_changes(c, once=False), "tx_id")
    src = latest.withColumn("ingest_ts", F.lit(run_ts).cast("timestamp"))
    ingest.merge_into_days(wh, src, "transactions")
    return wh.table("transactions").select(*TXN_STATE_COLUMNS)


def merge_merchants(spark: SparkSession, folder: str) -> DataFrame:
    run_ts = _start(spark)
    (c,) = _tables(spark, folder, "merchant_changes")
    wh = _loaded(spark, folder, "merge_merchants", transactions=False, mart=False)
    latest = ch.latest_changes(validate.valid_merchant_changes(c, once=False), "merchant_id")
    src = latest.withColumn("ingest_ts", F.lit(run_ts).cast("timestamp"))
    merged = ch.merge_rows(wh.table("merchants"), src, ["merchant_id"], STORED_MERCHANT_COLUMNS,
                           op_col="op")
    wh.replace_table("merchants", merged)
    return wh.table("merchants").select(*MERCHANT_STATE_COLUMNS)


def merge_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trailing-window revenue rows into the stored mart by
    (dt, merchant_id), rewriting only the touched days."""
    run_ts = _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    wh = _loaded(spark, folder, "merge_mart", transactions=False, merchants=False)
    rows = revenue.daily_revenue(tx, m, STATE_AS_OF, run_ts, mode="latest")
    refresh.merge_rows_into_days(wh, rows, "revenue_mart")
    return wh.table("revenue_mart").select(*MART_COLUMNS)


def match_changes(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    return ch.match_changes(tx, c, "tx_id")


def merge_cardinality_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    return reports.merge_cardinality_conflicts(tx, c)


# ------------------------------------------------------------ upsert


def upsert_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed upsert of the transaction feed, stored bucketed by tx_id."""
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    wh = _warehouse(spark, "upsert_transactions")
    typed = validate.type_transactions_pattern(c, keep=["src_file", "batch_no", "line_no"])
    out = ch.upsert_latest(tx.select(*tracks.SOFT_TXN_COLUMNS), typed, "tx_id",
                           tracks.SOFT_TXN_COLUMNS)
    return wh.save(out, "transactions_keyed", bucket_by=["tx_id"], buckets=bucket_count(tx, c))


def upsert_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed upsert of the merchant feed, stored bucketed by merchant_id."""
    _start(spark)
    m, c = _tables(spark, folder, "merchant_state", "merchant_changes")
    wh = _warehouse(spark, "upsert_merchants")
    typed = validate.type_merchants_pattern(c, keep=["src_file", "batch_no", "line_no"])
    out = ch.upsert_latest(m.select(*tracks.SOFT_MERCHANT_COLUMNS), typed, "merchant_id",
                           tracks.SOFT_MERCHANT_COLUMNS)
    return wh.save(out, "merchants_keyed", bucket_by=["merchant_id"], buckets=bucket_count(m, c))


def upsert_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Replace mart rows by (dt, merchant_id) with soft-mode revenue rows."""
    run_ts = _start(spark)
    tx, m, mart = _tables(spark, folder, "txn_state", "merchant_state", "revenue_mart")
    rows = revenue.daily_revenue(tx, m, STATE_AS_OF, run_ts, mode="soft")
    return ch.replace_keys(mart.select(*MART_COLUMNS), rows, ["dt", "merchant_id"])


# ------------------------------------------------------------ revenue


def daily_revenue(spark: SparkSession, folder: str, as_of: _dt.datetime = STATE_AS_OF, days: int = 2) -> DataFrame:
    """Flagship: approved revenue and count per day and merchant over the
    trailing two days, from live stored rows."""
    run_ts = _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    return revenue.daily_revenue(tx, m, as_of, run_ts, days=days, mode="latest")


def daily_revenue_strict(spark: SparkSession, folder: str, as_of: _dt.datetime = STATE_AS_OF, days: int = 2) -> DataFrame:
    run_ts = _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    return revenue.daily_revenue(tx, m, as_of, run_ts, days=days, mode="strict")


def daily_revenue_soft(spark: SparkSession, folder: str, as_of: _dt.datetime = STATE_AS_OF, days: int = 2) -> DataFrame:
    run_ts = _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    return revenue.daily_revenue(tx, m, as_of, run_ts, days=days, mode="soft")


def revenue_by_currency(spark: SparkSession, folder: str, as_of: _dt.datetime = STATE_AS_OF, days: int = 2) -> DataFrame:
    _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    rows = revenue.revenue_by_day(revenue.live(revenue.trailing(tx, as_of, days)),
                                  revenue.live(m), extra_keys=["currency"])
    return rows.select("dt", "merchant_id", "country", "mcc", "currency", "gross_amount",
                       "tx_cnt")


def refresh_whole_days(spark: SparkSession, folder: str, as_of: _dt.datetime = STATE_AS_OF, days: int = 2) -> DataFrame:
    """Rebuild whole mart days from the trailing cutoff day on."""
    run_ts = _start(spark)
    wh = _loaded(spark, folder, "refresh_whole_days")
    return refresh.refresh_from_cutoff(wh, as_of, run_ts, days)


def refresh_revenue_mart(spark: SparkSession, folder: str, as_of: _dt.datetime = RUN_AS_OF, days: int = 2) -> DataFrame:
    """Scheduled run: ingest both feeds, rebuild days from the cutoff on."""
    run_ts = _start(spark)
    c, mc = _tables(spark, folder, "txn_changes", "merchant_changes")
    wh = _loaded(spark, folder, "refresh_revenue_mart")
    ingest.ingest_transactions(wh, c, run_ts)
    ingest.ingest_merchants(wh, mc, run_ts)
    return refresh.refresh_from_cutoff(wh, as_of, run_ts, days)


def affected_days(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, c, mc = _tables(spark, folder, "txn_state", "txn_changes", "merchant_changes")
    return refresh.affected_days(tx, validate.valid_transaction_changes(c, once=False),
                                 validate.valid_merchant_changes(mc, once=False))


def _refresh_affected(spark: SparkSession, folder: str, name: str):
    run_ts = _start(spark)
    c, mc = _tables(spark, folder, "txn_changes", "merchant_changes")
    wh = _loaded(spark, folder, name)
    days = refresh.ingest_noting_days(wh, c, mc, run_ts)
    return wh, days, refresh.refresh_days(wh, days, run_ts)


def refresh_affected_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both feeds, then rebuild exactly the days they affect."""
    return _refresh_affected(spark, folder, "refresh_affected_days")[2]


def update_mart_by_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart from the stored state, then ingest both feeds and add to it
    just what they changed."""
    run_ts = _start(spark)
    tx, m, c, mc = _tables(spark, folder, "txn_state", "merchant_state", "txn_changes", "merchant_changes")
    wh = _loaded(spark, folder, "update_mart_by_difference", transactions=False, mart=False)
    ingest.create_transactions(wh, tx, index_buckets=bucket_count(tx))
    refresh.create_mart(wh, revenue.revenue_by_day(revenue.live(tx), revenue.live(m), run_ts))
    return refresh.update_by_difference(wh, c, mc, run_ts)


def mart_rebuild_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Check the affected-days refresh against a full rebuild: after the
    refresh, every group whose mart figures differ from a rebuild over the
    whole new state, flagged `day_refreshed` when the refresh rebuilt its
    day.  An exact refresh leaves differences only on days it did not touch
    (groups that were already stale in the given mart)."""
    wh, days, mart = _refresh_affected(spark, folder, "mart_rebuild_equivalence")
    diff = reports.mart_state_diff(wh.table("transactions"), wh.table("merchants"), mart)
    refreshed = F.col("dt").isin(days) if days else F.lit(False)
    return diff.withColumn("day_refreshed", refreshed)


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feeds one delivery batch at a time, refreshing the trailing
    mart after each."""
    _start(spark)
    c, mc = _tables(spark, folder, "txn_changes", "merchant_changes")
    wh = _loaded(spark, folder, "replay_batches")
    return _replay(wh, c, mc)


def strict_first_load(spark: SparkSession, folder: str, as_of: _dt.datetime = RUN_AS_OF) -> DataFrame:
    """The merge-based run into empty tables."""
    run_ts = _start(spark)
    c, mc = _tables(spark, folder, "txn_changes", "merchant_changes")
    wh = _warehouse(spark, "strict_first_load")
    return tracks.run_strict(wh, c, mc, as_of, run_ts)


def soft_upsert_run(spark: SparkSession, folder: str, as_of: _dt.datetime = RUN_AS_OF) -> DataFrame:
    """The keyed-upsert run over the stored state."""
    run_ts = _start(spark)
    tx, m, mart, c, mc = _tables(spark, folder, "txn_state", "merchant_state", "revenue_mart",
                                 "txn_changes", "merchant_changes")
    wh = _warehouse(spark, "soft_upsert_run")
    return tracks.run_soft(wh, tx, m, mart, c, mc, as_of, run_ts, buckets=bucket_count(tx, c))


def compare_tracks(spark: SparkSession, folder: str, as_of: _dt.datetime = RUN_AS_OF) -> DataFrame:
    """Both original runs over empty tables, beside the correct figures."""
    run_ts = _start(spark)
    c, mc = _tables(spark, folder, "txn_changes", "merchant_changes")
    return tracks.compare_tracks(_warehouse(spark, "merge_track"), _warehouse(spark, "upsert_track"), c, mc, as_of,
                                 run_ts, bucket_count(c))


def withdraw_batch(spark: SparkSession, folder: str, batch_no: int | None = None) -> DataFrame:
    """Apply both feeds, then take back a transaction batch, the last one by
    default, and correct the mart."""
    run_ts = _start(spark)
    c, mc = _tables(spark, folder, "txn_changes", "merchant_changes")
    if batch_no is None:
        batch_no = c.agg(F.max("batch_no")).first()[0] or 0
    wh = _loaded(spark, folder, "withdraw_batch")
    ingest.ingest_transactions(wh, c, run_ts, keep_replaced=True)
    ingest.ingest_merchants(wh, mc, run_ts)
    return _withdraw(wh, batch_no, run_ts)


def erase_users(spark: SparkSession, folder: str, users: Collection[str] = ("u_0007919",)) -> DataFrame:
    """Erase users from the stored transactions and all delivered lines; revenue
    stays.  Returns the changed rows by table and by day or delivered file."""
    _start(spark)
    tx, c, lines = _tables(spark, folder, "txn_state", "txn_changes", "txn_raw_lines")
    wh = _warehouse(spark, "erase_users")
    ingest.create_transactions(wh, tx, "txn_state")
    erase.keep_delivery(wh, c, "txn_changes", bucket_count(c))
    erase.keep_delivery(wh, lines, "txn_raw_lines", bucket_count(lines))
    return erase.erase_users(wh, users, "txn_state")


# ------------------------------------------------------------ history


def _newest_merchants(spark: SparkSession, folder: str) -> DataFrame:
    m, c = _tables(spark, folder, "merchant_state", "merchant_changes")
    return ch.newest_rows(m, validate.valid_merchant_changes(c, once=False), "merchant_id")


def merchant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every merchant's attributes as dated periods."""
    _start(spark)
    m, c = _tables(spark, folder, "merchant_state", "merchant_changes")
    return history.merchant_history(m, validate.valid_merchant_changes(c, once=False))


def segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue by country and merchant category, as they were when each
    payment happened."""
    _start(spark)
    return history.segment_revenue(revenue.live(_newest_transactions(spark, folder)), merchant_history(spark, folder))


def _newest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    return ch.newest_rows(tx, validate.valid_transaction_changes(c, once=False), "tx_id")


def transaction_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery changed in the live transactions, stored by batch so
    that readers take up new batches only."""
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    records = changelog.transaction_changelog(tx, validate.valid_transaction_changes(c, once=False))
    wh = _warehouse(spark, "transaction_changelog")
    return wh.save(records, "changelog", partition_by=["batch_no"]).select(*records.columns)


def revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each delivery revised the revenue and count of every day."""
    _start(spark)
    tx, c = _tables(spark, folder, "txn_state", "txn_changes")
    records = changelog.transaction_changelog(tx, validate.valid_transaction_changes(c, once=False))
    return changelog.revenue_revisions(revenue.live(tx), records)


def new_and_returning_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each merchant and day, and how many are new there."""
    _start(spark)
    return payers.new_and_returning_payers(_newest_transactions(spark, folder))


def repeated_charges(spark: SparkSession, folder: str, window: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Payments that probably charged a customer twice."""
    _start(spark)
    return payers.repeated_charges(_newest_transactions(spark, folder), window)


def incomplete_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files that are missing or lack lines."""
    _start(spark)
    return reports.incomplete_deliveries(*_tables(spark, folder, "txn_changes", "merchant_changes"))


def merchant_sync_feed(spark: SparkSession, folder: str, copy: DataFrame | None = None) -> DataFrame:
    """Write the change records that bring a copy of the merchants (by default
    the stored ones) up to date with the feed, as JSON Lines."""
    _start(spark)
    copy = read_table(spark, folder, "merchant_state") if copy is None else copy
    wh = _warehouse(spark, "merchant_sync")
    records = wh.save(feeds.merchant_sync(_newest_merchants(spark, folder), copy), "records")
    jsonl.write_jsonl(records, f"{wh.location}/merchant_changes_jsonl", partition_by=())
    return records


# ------------------------------------------------------------ reports


def duplicate_mart_keys(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    (mart,) = _tables(spark, folder, "revenue_mart")
    return reports.duplicate_mart_keys(mart)


def unknown_merchants(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, m = _tables(spark, folder, "txn_state", "merchant_state")
    return reports.unknown_merchants(tx, m)


def mart_state_diff(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, m, mart = _tables(spark, folder, "txn_state", "merchant_state", "revenue_mart")
    return reports.mart_state_diff(tx, m, mart)


def stale_mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    tx, mart = _tables(spark, folder, "txn_state", "revenue_mart")
    return reports.stale_mart_rows(tx, mart)


def merchant_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    _start(spark)
    m, mart = _tables(spark, folder, "merchant_state", "revenue_mart")
    return reports.merchant_attribute_drift(m, mart)


def merchant_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and merchant, live transactions and the merchant's share of
    the day's count and approved revenue (watches the weight of a hot
    merchant)."""
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return reports.merchant_daily_activity(tx)


def missed_late_changes(spark: SparkSession, folder: str, as_of: _dt.datetime = RUN_AS_OF, days: int = 2) -> DataFrame:
    _start(spark)
    (c,) = _tables(spark, folder, "txn_changes")
    return reports.missed_late_changes(validate.valid_transaction_changes(c), as_of, days)


# -------------------------------------------------------------- feeds


def feed_inserts(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return feeds.as_inserts(tx, at)


def feed_updates(spark: SparkSession, folder: str, at: _dt.datetime = FEED_AT, factor: str = "1.1",
                 keys: DataFrame | None = None) -> DataFrame:
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return feeds.as_updates(tx, at, Decimal(factor), keys)


def feed_deletes(spark: SparkSession, folder: str, at: _dt.datetime = FEED_AT, keys: DataFrame | None = None) -> DataFrame:
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return feeds.as_deletes(tx, at, keys)


def pick_keys(spark: SparkSession, folder: str, n_update: int = 5, n_delete: int = 3, seed: int = 42) -> DataFrame:
    _start(spark)
    (tx,) = _tables(spark, folder, "txn_state")
    return feeds.pick_keys(tx, n_update, n_delete, seed=seed)
