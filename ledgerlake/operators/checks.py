"""Run checks over stored tables: counts, the daily mart summary, the newest
mart rows and a bounded preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row with the number of rows, tombstones and duplicates included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def daily_summary(mart: DataFrame) -> DataFrame:
    """Mart totals per day, newest day first; exact decimal and integer sums."""
    return (mart.groupBy("dt")
            .agg(F.sum("gross_amount").cast("decimal(28,2)").alias("gross_amount_sum"),
                 F.sum("tx_cnt").cast("bigint").alias("tx_cnt_sum"))
            .orderBy(F.col("dt").desc()))


def latest_rows(mart: DataFrame, n: int = 20) -> DataFrame:
    """Top n mart rows by dt descending, then merchant_id in character order.
    Plans as a TakeOrderedAndProject: a bounded heap per partition."""
    return mart.orderBy(F.col("dt").desc(), F.col("merchant_id").asc()).limit(n)


def head_rows(mart: DataFrame, n: int = 200) -> DataFrame:
    """Any n rows (a preview)."""
    return mart.limit(n)
