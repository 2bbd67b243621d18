"""The two original runs of the payments job, kept as named modes.

* strict: the merge-based run as written.  Every change is typed without
  validation and merged with a three-clause merge that does not reduce the
  feed per key, so a first load stores every insert and update line (repeats
  included) and a second run over the same files fails on multiple matches.
* soft: the keyed-upsert run.  Keyed state holds one row per key, later
  deliveries win, deletes are stored as tombstones and counted by the mart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.changes import latest_changes, merge_rows, replace_keys, upsert_latest
from ledgerlake.operators.revenue import approved_amount, daily_revenue, live, trailing
from ledgerlake.operators.validate import (
    type_merchants,
    type_merchants_pattern,
    type_transactions,
    type_transactions_pattern,
    valid_transaction_changes,
)
from ledgerlake.plans.ingest import DAY, with_event_day
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import (
    MART_COLUMNS,
    MERCHANT_STATE_COLUMNS,
    MERCHANT_STATE_SCHEMA,
    MART_SCHEMA,
    TXN_STATE_COLUMNS,
    TXN_STATE_SCHEMA,
)

SOFT_TXN_COLUMNS = [c for c in TXN_STATE_COLUMNS if c != "ingest_ts"]
SOFT_MERCHANT_COLUMNS = [c for c in MERCHANT_STATE_COLUMNS if c != "ingest_ts"]


def _empty(wh: Warehouse, schema) -> DataFrame:
    return wh.spark.createDataFrame([], schema)


def create_strict_tables(wh: Warehouse) -> None:
    """Empty targets of the merge-based run."""
    if not wh.exists("transactions"):
        wh.save(with_event_day(_empty(wh, TXN_STATE_SCHEMA)), "transactions", partition_by=[DAY])
    if not wh.exists("merchants"):
        wh.save(_empty(wh, MERCHANT_STATE_SCHEMA), "merchants")
    if not wh.exists("revenue_mart"):
        wh.save(_empty(wh, MART_SCHEMA), "revenue_mart", partition_by=["dt"])


def run_strict(wh: Warehouse, tx_changes: DataFrame, merchant_changes: DataFrame,
               as_of: _dt.datetime, run_ts) -> DataFrame:
    """One merge-based run: merge both feeds, then merge the trailing-window
    mart rows.  Raises MergeCardinalityError when a stored row would match
    several source rows."""
    create_strict_tables(wh)
    src_tx = type_transactions(tx_changes, run_ts)
    tx = merge_rows(wh.table("transactions"), src_tx, ["tx_id"], TXN_STATE_COLUMNS, op_col="op")
    tx = wh.save(with_event_day(tx), "transactions__next", partition_by=[DAY])
    src_m = type_merchants(merchant_changes, run_ts)
    m = merge_rows(wh.table("merchants"), src_m, ["merchant_id"], MERCHANT_STATE_COLUMNS,
                   op_col="op")
    m = wh.save(m, "merchants__next")
    wh.save(wh.table("transactions__next").select(*TXN_STATE_COLUMNS, DAY), "transactions",
            partition_by=[DAY])
    wh.save(wh.table("merchants__next"), "merchants")
    rows = daily_revenue(wh.table("transactions"), wh.table("merchants"), as_of, run_ts,
                         mode="strict")
    mart = merge_rows(wh.table("revenue_mart"), rows, ["dt", "merchant_id"], MART_COLUMNS)
    wh.save(mart, "revenue_mart__next", partition_by=["dt"])
    wh.save(wh.table("revenue_mart__next"), "revenue_mart", partition_by=["dt"])
    return wh.table("revenue_mart").select(*MART_COLUMNS)


def run_soft(wh: Warehouse, tx_state: DataFrame, merchant_state: DataFrame,
             revenue_mart: DataFrame, tx_changes: DataFrame, merchant_changes: DataFrame,
             as_of: _dt.datetime, run_ts, buckets: int = 8) -> DataFrame:
    """One keyed-upsert run over stored state; tables bucketed by key."""
    delivery = ["src_file", "batch_no", "line_no"]
    typed_tx = type_transactions_pattern(tx_changes, keep=delivery)
    tx = upsert_latest(tx_state.select(*SOFT_TXN_COLUMNS), typed_tx, "tx_id", SOFT_TXN_COLUMNS)
    wh.save(tx, "transactions_keyed", bucket_by=["tx_id"], buckets=buckets)
    typed_m = type_merchants_pattern(merchant_changes, keep=delivery)
    m = upsert_latest(merchant_state.select(*SOFT_MERCHANT_COLUMNS), typed_m, "merchant_id",
                      SOFT_MERCHANT_COLUMNS)
    wh.save(m, "merchants_keyed", bucket_by=["merchant_id"], buckets=buckets)
    rows = daily_revenue(wh.table("transactions_keyed"), wh.table("merchants_keyed"), as_of,
                         run_ts, mode="soft")
    mart = replace_keys(revenue_mart.select(*MART_COLUMNS), rows, ["dt", "merchant_id"])
    wh.save(mart, "revenue_mart_keyed", bucket_by=["dt", "merchant_id"], buckets=buckets)
    return wh.table("revenue_mart_keyed").select(*MART_COLUMNS)


def compare_tracks(merge_wh: Warehouse, upsert_wh: Warehouse, tx_changes: DataFrame, merchant_changes: DataFrame,
                   as_of: _dt.datetime, run_ts, buckets: int = 8) -> DataFrame:
    """Run both tracks over the same feeds, each into its own empty warehouse,
    and set their revenue and transactions per day and merchant beside the
    correct ones: the newest version of each live transaction, counted once.

    The merge-based run multiplies transactions by the stored copies of their
    merchant, and the keyed upsert counts deleted ones."""
    empty = [_empty(upsert_wh, schema) for schema in (TXN_STATE_SCHEMA, MERCHANT_STATE_SCHEMA, MART_SCHEMA)]
    merged = run_strict(merge_wh, tx_changes, merchant_changes, as_of, run_ts)
    upserted = run_soft(upsert_wh, *empty, tx_changes, merchant_changes, as_of, run_ts, buckets)
    newest = latest_changes(valid_transaction_changes(tx_changes, once=False), "tx_id")
    correct = trailing(live(newest), as_of).groupBy(F.to_date("event_time").alias("dt"), "merchant_id").agg(
        F.sum(approved_amount()).alias("gross_amount"), F.count(F.lit(1)).alias("tx_cnt"))
    sides = {"merge": merged, "upsert": upserted, "correct": correct}
    # One column for each side's sums, then one aggregation instead of two full joins.
    rows = None
    for side in sides:
        part = sides[side].select("dt", "merchant_id", *[
            (F.col(value) if side == other else F.lit(None)).cast(kind).alias(f"{other}_{name}")
            for other in sides for value, name, kind in (("gross_amount", "gross", "decimal(28,2)"), ("tx_cnt", "cnt", "bigint"))])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("dt", "merchant_id").agg(*[
        F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[2:]])
