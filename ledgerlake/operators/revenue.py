"""Daily revenue by merchant: the trailing window, the merchant join and the
aggregation, in the three counting modes of the payments job.

Transactions are first aggregated per (day, merchant) and only then joined to
the merchant dimension.  The aggregate is partial on the map side, so the hot
merchant collapses to one row per day and partition before any shuffle, and
the join that follows is tiny whatever its strategy.  Pre-aggregating is exact
in every mode: a merchant stored twice simply multiplies its per-day figures.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import MART_COLUMNS
from ledgerlake.session import in_utc, instant

AMOUNT_TYPE = "decimal(18,2)"


def trailing(df: DataFrame, as_of: _dt.datetime, days: int = 2, col: str = "event_time") -> DataFrame:
    """Rows whose time is at or after as_of minus exactly `days` x 24 hours.
    The bound is an instant and inclusive; later rows, future ones too, stay."""
    cutoff = as_of - _dt.timedelta(days=days)
    return df.where(F.col(col) >= instant(cutoff))


def live(df: DataFrame) -> DataFrame:
    """Hide tombstones: rows whose op is not exactly D (nulls stay)."""
    return df.where(~F.coalesce(F.col("op") == "D", F.lit(False)))


def enrich(tx: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join adding country and mcc by exact merchant_id; unknown
    merchants give nulls, a merchant stored twice doubles its rows."""
    return tx.join(merchants.select("merchant_id", "country", "mcc"), "merchant_id", "left") \
        .select(*tx.columns, "country", "mcc")


def approved_amount(exclude_deleted: bool = False) -> Column:
    cond = F.coalesce(F.col("status") == "APPROVED", F.lit(False))
    if exclude_deleted:
        cond = cond & ~F.coalesce(F.col("op") == "D", F.lit(False))
    return F.when(cond, F.coalesce(F.col("amount"), F.lit(0))).otherwise(F.lit(0))


def revenue_by_day(tx: DataFrame, merchants: DataFrame, run_ts=None,
                   exclude_deleted_revenue: bool = False,
                   extra_keys: Sequence[str] = (), merchant_keys: Sequence[str] = ("merchant_id",)) -> DataFrame:
    """One row per (dt, merchant_id, country, mcc, *extra_keys) over the given
    transactions and merchant rows, which meet where `merchant_keys` are equal.

    gross_amount sums amount over rows with status exactly APPROVED (and op not
    D when `exclude_deleted_revenue`), nulls as 0, 0.00 for none; tx_cnt counts
    every joined row.  `last_update_ts` is added when run_ts is given."""
    keys = ["dt", "merchant_id", *extra_keys]
    per_day = (tx.withColumn("dt", F.to_date("event_time"))
               .groupBy(*keys)
               .agg(F.sum(approved_amount(exclude_deleted_revenue)).alias("_gross"),
                    F.count(F.lit(1)).alias("_cnt")))
    m = merchants.select(*merchant_keys, "country", "mcc")
    joined = per_day.join(m, list(merchant_keys), "left")
    out = (joined.groupBy("dt", "merchant_id", "country", "mcc", *extra_keys)
           .agg(F.sum("_gross").cast(AMOUNT_TYPE).alias("gross_amount"),
                F.sum("_cnt").cast("bigint").alias("tx_cnt")))
    if run_ts is not None:
        out = out.withColumn("last_update_ts", instant(run_ts))
    return out


def daily_revenue(tx_state: DataFrame, merchant_state: DataFrame, as_of: _dt.datetime,
                  run_ts, mode: str = "latest", days: int = 2) -> DataFrame:
    """The trailing-window mart rows.

    mode 'latest': live transactions, live merchants.
    mode 'strict': every stored row of both, whatever its op (merge track).
    mode 'soft': every row, tombstones add no revenue but are counted.
    """
    tx = trailing(tx_state, as_of, days)
    if mode == "latest":
        rows = revenue_by_day(live(tx), live(merchant_state), run_ts)
    elif mode == "strict":
        rows = revenue_by_day(tx, merchant_state, run_ts)
    elif mode == "soft":
        rows = revenue_by_day(tx, merchant_state, run_ts, exclude_deleted_revenue=True)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return rows.select(*MART_COLUMNS)


def cutoff_day(as_of: _dt.datetime, days: int = 2) -> _dt.date:
    """Calendar day of as_of minus `days` days: the first day a trailing
    refresh rebuilds whole."""
    return (in_utc(as_of) - _dt.timedelta(days=days)).date()
