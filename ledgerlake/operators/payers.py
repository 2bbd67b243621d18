"""Reports on the customers behind the payments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.revenue import live


def payments(transactions: DataFrame) -> DataFrame:
    """Live approved transactions."""
    return live(transactions).where("status = 'APPROVED'")


def new_and_returning_payers(transactions: DataFrame) -> DataFrame:
    """Per UTC day and merchant, how many customers paid, how many of them had
    not paid there on an earlier day, and the revenue of all and of the new ones.

    Payments are first added up per customer, merchant and day, so a merchant
    with very many customers is spread by customer."""
    per_payer = (payments(transactions).groupBy("merchant_id", "user_id", F.to_date("event_time").alias("dt"))
                 .agg(F.sum(F.coalesce("amount", F.lit(0))).alias("gross")))
    is_new = F.col("dt") == F.min("dt").over(Window.partitionBy("merchant_id", "user_id"))
    return (per_payer.withColumn("is_new", is_new & F.col("user_id").isNotNull()).groupBy("dt", "merchant_id")
            .agg(F.count("user_id").alias("payers"), F.count_if("is_new").alias("new_payers"),
                 F.sum("gross").cast("decimal(28,2)").alias("gross_amount"),
                 F.sum(F.when(F.col("is_new"), F.col("gross")).otherwise(0)).cast("decimal(28,2)").alias("new_gross")))


def repeated_charges(transactions: DataFrame, window: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Payments that follow another one of the same customer, merchant, amount
    and currency within `window`, each with its direct predecessor."""
    same = ["user_id", "merchant_id", "amount", "currency"]
    in_order = Window.partitionBy(*same).orderBy("event_time", "tx_id")
    before = payments(transactions).dropna(subset=same).select(
        "tx_id", "event_time", F.lag("tx_id").over(in_order).alias("prior_tx_id"),
        F.lag("event_time").over(in_order).alias("prior_time"), *same)
    return before.where(F.col("event_time") <= F.col("prior_time") + F.lit(window))
