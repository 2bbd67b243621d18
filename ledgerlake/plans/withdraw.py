"""Taking a faulty delivery back after it was applied.

Ingestion with `keep_replaced=True` also stores every version that another one
beat, one for each key and batch.  From these, the rows that a batch brought are
replaced by what they would be without it; only the days of such rows are
rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.changes import NEWEST_ORDER, newest_per_key
from ledgerlake.functions.parsing import op_rank
from ledgerlake.plans.ingest import DAY, REPLACED, index_keys, with_event_day
from ledgerlake.plans.refresh import refresh_days
from ledgerlake.plans.warehouse import Warehouse, days_of
from ledgerlake.schemas import STORED_TXN_COLUMNS, TXN_STATE_COLUMNS

VALUES = [c for c in TXN_STATE_COLUMNS if c not in ("tx_id", "ingest_ts")]


def withdraw_batch(wh: Warehouse, batch_no: int, run_ts, table: str = "transactions",
                   mart: str = "revenue_mart", merchants: str = "merchants") -> DataFrame:
    """Withdraw a delivery batch from the transaction state and rebuild the mart
    days of its rows and of those that come back.

    Returns one row for each key whose values changed: `restored` with the row
    that holds again (a tombstone, too), or `removed` with the row that only the
    batch brought.  A batch that brought nothing gives no rows."""
    wh.recover(table)
    state, store = wh.table(table), f"{table}{REPLACED}"
    gone = state.where(F.col("batch_no") == batch_no)
    others = (wh.table(store).where(~F.col("batch_no").eqNullSafe(F.lit(batch_no)))
              .join(gone.select("tx_id"), "tx_id", "left_semi")
              .withColumns({"_op_rank": op_rank("op"), "_stored": F.lit(0)}))
    back = newest_per_key(others, ["tx_id"], NEWEST_ORDER).select("tx_id", F.struct(*STORED_TXN_COLUMNS).alias("after"))
    pairs = wh.save(gone.select("tx_id", F.struct(*STORED_TXN_COLUMNS).alias("before")).join(back, "tx_id", "left"),
                    f"{table}__withdrawn")
    days = days_of(pairs.select(F.explode(F.array(F.to_date("before.event_time"), F.to_date("after.event_time"))).alias(DAY)), DAY)
    if days:
        # Beside the state, a batch is small: stored rows stay in the tasks that read them, day by day.
        kept = state.where(F.col(DAY).isin(days)).join(pairs.select("tx_id"), "tx_id", "left_anti")
        restored = with_event_day(pairs.where("after IS NOT NULL").select("after.*"))
        index_keys(wh, restored, table)
        wh.replace_partitions(table, kept.unionByName(restored), DAY, days, laid_out=True)
        refresh_days(wh, days, run_ts, mart, table, merchants)
    # What the batch brought must not come back when another one is withdrawn.
    wh.replace_partitions(store, wh.table(store).limit(0), "batch_no", [batch_no])
    holds = F.when(F.col("after").isNotNull(), F.col("after")).otherwise(F.col("before"))
    same = F.struct(*[f"before.{c}" for c in VALUES]).eqNullSafe(F.struct(*[f"after.{c}" for c in VALUES]))
    return (pairs.where(F.col("after").isNull() | ~same)
            .withColumn("action", F.when(F.col("after").isNull(), "removed").otherwise("restored")).withColumn("row", holds)
            .select("tx_id", "action", *[F.col(f"row.{c}") for c in VALUES]))
