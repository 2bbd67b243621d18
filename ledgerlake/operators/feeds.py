"""Deriving change feeds from a stored table, for backfills and corrections:
insert records for a snapshot, rescaled update records and tombstones for
chosen keys, and a repeatable random choice of keys."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.formatting import amount_text, wire_time
from ledgerlake.operators.revenue import live
from ledgerlake.session import instant


def _time_text(at: _dt.datetime | None):
    return F.col("event_time") if at is None else instant(at)


def as_inserts(tx_state: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """One I record per live stored transaction; event_time is `at` or the
    row's own time, as wire text."""
    return live(tx_state).select(
        "tx_id", wire_time(_time_text(at)).alias("event_time"), "merchant_id", "user_id",
        amount_text("amount").alias("amount"), "currency", "status", F.lit("I").alias("op"))


def _chosen(tx_state: DataFrame, keys: DataFrame | None) -> DataFrame:
    if keys is None:
        return live(tx_state)
    return tx_state.join(keys.select("tx_id").distinct(), "tx_id", "left_semi")


def as_updates(tx_state: DataFrame, at: _dt.datetime, factor: Decimal | str = "1.1",
               keys: DataFrame | None = None) -> DataFrame:
    """Full-row U records: amount times factor rounded half up to cents,
    status APPROVED, event_time `at`."""
    f = F.lit(Decimal(str(factor)))
    return _chosen(tx_state, keys).select(
        "tx_id", wire_time(instant(at)).alias("event_time"), "merchant_id",
        "user_id", amount_text(F.round(F.col("amount") * f, 2)).alias("amount"), "currency",
        F.lit("APPROVED").alias("status"), F.lit("U").alias("op"))


def as_deletes(tx_state: DataFrame, at: _dt.datetime, keys: DataFrame | None = None) -> DataFrame:
    """D records carrying the last stored values, event_time `at`."""
    return _chosen(tx_state, keys).select(
        "tx_id", wire_time(instant(at)).alias("event_time"), "merchant_id",
        "user_id", amount_text("amount").alias("amount"), "currency", "status",
        F.lit("D").alias("op"))


def pick_keys(tx_state: DataFrame, n_update: int = 5, n_delete: int = 3, seed: int = 0) -> DataFrame:
    """Disjoint samples of live keys of exact sizes, repeatable for a seed.

    Keys are ranked by a seeded 64-bit hash, which orders them uniformly at
    random; the top n_update + n_delete come from a bounded top-k (no global
    sort), and only that small set is numbered to assign roles."""
    total = n_update + n_delete
    keys = live(tx_state).select("tx_id").distinct().where(F.col("tx_id").isNotNull())
    ranked = keys.withColumn("_h", F.xxhash64(F.lit(seed), F.col("tx_id")))
    top = ranked.orderBy("_h", "tx_id").limit(total)
    w = Window.orderBy("_h", "tx_id")
    return (top.withColumn("_n", F.row_number().over(w))
            .select("tx_id", F.when(F.col("_n") <= n_update, "update").otherwise("delete")
                    .alias("role")))


def merchant_inserts(merchant_state: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """One I record per live stored merchant; event_time is `at` or the row's
    own time, as wire text."""
    return live(merchant_state).select(
        "merchant_id", wire_time(_time_text(at)).alias("event_time"), "mcc", "country", "is_active",
        F.lit("I").alias("op"))


def merchant_sync(current: DataFrame, copy: DataFrame) -> DataFrame:
    """Change records that bring another system's copy of the merchants up to
    date: I for live merchants that it lacks (an empty copy gets a snapshot), U
    for other attributes, D for merchants that are live there only.

    Both tables hold at most one row for each merchant.  Records carry the
    current row, or the copy's where there is none, with their time as wire
    text."""
    values = ["event_time", "mcc", "country", "is_active"]
    sides = [df.select("merchant_id", F.struct("op", *values).alias(name)) for df, name in ((current, "new"), (copy, "old"))]
    both = sides[0].join(sides[1], "merchant_id", "full")
    is_live = lambda side: F.col(side).isNotNull() & ~F.coalesce(F.col(f"{side}.op") == "D", F.lit(False))
    attributes = lambda side: F.struct(*[f"{side}.{c}" for c in values[1:]])
    op = (F.when(is_live("new") & ~is_live("old"), "I").when(~is_live("new") & is_live("old"), "D")
          .when(is_live("new") & ~attributes("new").eqNullSafe(attributes("old")), "U"))
    row = both.withColumn("record", op).where("record IS NOT NULL").withColumn("row", F.coalesce("new", "old"))
    return row.select("merchant_id", wire_time(F.col("row.event_time")).alias("event_time"),
                      *[f"row.{c}" for c in values[1:]], F.col("record").alias("op"))


def merchant_updates(changed: DataFrame, at: _dt.datetime) -> DataFrame:
    """One U record per merchant row whose attributes were changed, event_time `at`."""
    return changed.select(
        "merchant_id", wire_time(instant(at)).alias("event_time"), "mcc", "country", "is_active",
        F.lit("U").alias("op"))
