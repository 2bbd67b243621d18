"""What each delivery changed: live transactions before and after it, and the
daily figures that follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.changes import latest_changes, merge_versions
from ledgerlake.operators.revenue import approved_amount

VALUES = ["event_time", "merchant_id", "user_id", "amount", "currency", "status"]


def transaction_changelog(tx_state: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Records of every batch that turn the live transactions before it into
    those after it: `insert`, `delete` (with the old values), or `update_before`
    and `update_after`.  Versions replaced within their own batch never show.

    A key's row after a batch is the newest version so far, which is a running
    maximum over at most one version for each batch."""
    versions = merge_versions(tx_state, latest_changes(valid_changes, "tx_id", within=["batch_no"]))
    # Compared field by field, in the order of NEWEST_ORDER.
    version = F.struct("event_time", "_op_rank", F.col("src_file").isNull().alias("given"), "batch_no", "line_no", "src_file",
                       "op", F.struct(*VALUES).alias("row"))
    by_batch = Window.partitionBy("tx_id").orderBy(F.col("batch_no").asc_nulls_first())
    now = F.max("version").over(by_batch.rowsBetween(Window.unboundedPreceding, 0))
    live = F.when(~F.col("now.op").eqNullSafe("D"), F.col("now.row"))
    pairs = (versions.select("tx_id", "batch_no", version.alias("version")).withColumn("now", now)
             .select("tx_id", "batch_no", live.alias("after")).withColumn("before", F.lag("after").over(by_batch))
             .where(F.col("batch_no").isNotNull() & ~F.col("after").eqNullSafe(F.col("before"))))
    def record(change: Column, row: str) -> Column:
        return F.when(F.col(row).isNotNull(), F.struct(change.alias("change"), F.col(row).alias("row")))
    records = F.array(record(F.when(F.col("after").isNull(), "delete").otherwise("update_before"), "before"),
                      record(F.when(F.col("before").isNull(), "insert").otherwise("update_after"), "after"))
    return (pairs.select("batch_no", "tx_id", F.explode(F.array_compact(records)).alias("record"))
            .select("batch_no", "tx_id", "record.change", "record.row.*"))


def revenue_revisions(tx_state_live: DataFrame, changelog: DataFrame) -> DataFrame:
    """How each batch revised the approved revenue and the number of
    transactions of each UTC day, with the figures before and after it."""
    day = F.to_date("event_time").alias("dt")
    sign = F.when(F.col("change").isin("insert", "update_after"), 1).otherwise(-1)
    start = tx_state_live.groupBy(day).agg(F.sum(approved_amount()).alias("gross"), F.count(F.lit(1)).alias("cnt"))
    steps = (changelog.groupBy("batch_no", day).agg(F.sum(approved_amount() * sign).alias("gross"), F.sum(sign).alias("cnt"))
             .where("gross <> 0 OR cnt <> 0"))
    so_far = Window.partitionBy("dt").orderBy(F.col("batch_no").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    rows = (steps.unionByName(start, allowMissingColumns=True)
            .withColumns({"new_gross": F.sum("gross").over(so_far), "new_cnt": F.sum("cnt").over(so_far)}).where("batch_no IS NOT NULL"))
    money = lambda c: c.cast("decimal(28,2)")
    return rows.select("batch_no", "dt", money(F.col("new_gross") - F.col("gross")).alias("old_gross"), money(F.col("new_gross")).alias("new_gross"),
                       (F.col("new_cnt") - F.col("cnt")).alias("old_cnt"), "new_cnt")
