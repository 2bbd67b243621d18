"""Merchant attributes over time, and revenue by the attributes that held when
a payment happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.changes import NEWEST_ORDER, merge_versions, newest_per_key
from ledgerlake.operators.revenue import approved_amount

ATTRIBUTES = ["mcc", "country", "is_active"]


def merchant_history(merchant_state: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Dated periods of each merchant's attributes (type 2).

    A version holds from its event time until that of the next one; of several
    at one instant only the newest counts.  A delete ends the merchant until a
    later insert or update.  Neighbours with equal attributes are one period.
    `valid_to` is exclusive, and null while the period is open."""
    versions = newest_per_key(merge_versions(merchant_state, valid_changes), ["merchant_id", "event_time"], NEWEST_ORDER)
    in_order = Window.partitionBy("merchant_id").orderBy("event_time")
    held = F.when(~F.col("op").eqNullSafe("D"), F.struct(*ATTRIBUTES))
    # Only the versions that change something bound a period.
    bounds = (versions.select("merchant_id", "event_time", held.alias("held"))
              .withColumn("before", F.lag("held").over(in_order))
              .where(~F.col("held").eqNullSafe(F.col("before"))))
    periods = bounds.withColumn("valid_to", F.lead("event_time").over(in_order)).where(F.col("held").isNotNull())
    return periods.select("merchant_id", F.col("event_time").alias("valid_from"), "valid_to", "held.*")


def _day_bounds(history: DataFrame) -> DataFrame:
    """The instants of each merchant and day at which a period starts or ends:
    an array as long as a merchant's attributes change on one day."""
    return (history.select("merchant_id", F.explode(F.array("valid_from", "valid_to")).alias("at"))
            .where("at IS NOT NULL").groupBy("merchant_id", F.to_date("at").alias("dt"))
            .agg(F.array_sort(F.collect_set("at")).alias("bounds")))


def segment_revenue(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Approved revenue and number of transactions per UTC day, country and
    merchant category, with the attributes of the period that holds at each
    payment's time; without one, both are null.

    Within a day, all payments of a merchant between two changes of its
    attributes share a period.  So payments are first added up by merchant, day
    and stretch, which partial aggregation does before any shuffle of a hot
    merchant, and only these few sums are placed in the history."""
    found = transactions.withColumn("dt", F.to_date("event_time")).join(_day_bounds(history), ["merchant_id", "dt"], "left")
    since = F.array_max(F.filter("bounds", lambda at: at <= F.col("event_time")))
    sums = (found.groupBy("merchant_id", "dt", F.coalesce(since, F.col("dt").cast("timestamp")).alias("at"))
            .agg(F.sum(approved_amount()).alias("gross"), F.count(F.lit(1)).alias("cnt")))
    periods = history.select("merchant_id", F.col("valid_from").alias("at"),
                             F.struct("valid_to", "country", "mcc").alias("period"))
    so_far = Window.partitionBy("merchant_id").orderBy("at", F.col("period").isNull())
    placed = (sums.unionByName(periods, allowMissingColumns=True)
              .withColumn("period", F.last("period", ignorenulls=True).over(so_far)).where("cnt IS NOT NULL"))
    holds = F.col("period.valid_to").isNull() | (F.col("period.valid_to") > F.col("at"))
    return (placed.groupBy("dt", F.when(holds, F.col("period.country")).alias("country"),
                           F.when(holds, F.col("period.mcc")).alias("mcc"))
            .agg(F.sum("gross").cast("decimal(28,2)").alias("gross_amount"), F.sum("cnt").alias("tx_cnt")))
