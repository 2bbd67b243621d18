"""Validation and typing of change lines.

A change line is usable when its key is present, its op is exactly I, U or D,
its event time is an ISO-8601 date-time and (for transactions) its amount is a
decimal number that fits DECIMAL(18,2).  Lines that fail are set aside with the
first rule they break, so nothing is lost silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    amount_decimal,
    iso_timestamp,
    pattern_timestamp,
)

VALID_OPS = ("I", "U", "D")


def distinct_lines(changes: DataFrame) -> DataFrame:
    """One row per delivered line (src_file, line_no): redelivered files and
    repeated lines count once.

    Rows that share (src_file, line_no) are identical copies, so a plain
    distinct gives the same rows as dropping duplicates on the position; it
    plans as a hash aggregate on the row itself, while dropDuplicates on a
    subset needs first() over every string column and falls back to a sort
    aggregate.

    Rows are dealt out before they are compared.  Few repeats lie in one piece of a
    file, so comparing them there, too, would only hold all its rows in memory once more."""
    return changes.repartition(*changes.columns).distinct()


def transaction_reason(df: DataFrame) -> Column:
    """First failed rule of a transaction change line, or None when usable."""
    return (F.when(F.col("tx_id").isNull(), F.lit("null_key"))
            .when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), F.lit("bad_op"))
            .when(iso_timestamp("event_time").isNull(), F.lit("bad_time"))
            .when(amount_decimal("amount").isNull(), F.lit("bad_amount")))


def merchant_reason(df: DataFrame) -> Column:
    """First failed rule of a merchant change line, or None when usable."""
    return (F.when(F.col("merchant_id").isNull(), F.lit("null_key"))
            .when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), F.lit("bad_op"))
            .when(iso_timestamp("event_time").isNull(), F.lit("bad_time")))


def quarantine_transactions(changes: DataFrame) -> DataFrame:
    """Distinct transaction change lines that cannot be applied, with reason.

    The reason is a function of the line alone and copies of a line are
    identical, so lines are filtered before repeats are removed: only the
    rejected lines reach the shuffle of the distinct, not the whole feed."""
    rejected = (changes.withColumn("reason", transaction_reason(changes))
                .where(F.col("reason").isNotNull())
                .select("src_file", "line_no", "batch_no", "reason", "tx_id", "event_time",
                        "merchant_id", "user_id", "amount", "currency", "status", "op"))
    return distinct_lines(rejected)


def quarantine_merchants(changes: DataFrame) -> DataFrame:
    """Distinct merchant change lines that cannot be applied, with reason
    (filtered before repeats are removed, as for transactions)."""
    rejected = (changes.withColumn("reason", merchant_reason(changes))
                .where(F.col("reason").isNotNull())
                .select("src_file", "line_no", "batch_no", "reason", "merchant_id",
                        "event_time", "mcc", "country", "is_active", "op"))
    return distinct_lines(rejected)


def valid_transaction_changes(changes: DataFrame, once: bool = True) -> DataFrame:
    """Usable transaction change lines, typed, one row per delivered line.

    Keeps the delivery position (src_file, batch_no, line_no) that orders
    changes at one instant.  With once=False repeated copies of a line stay;
    that saves a shuffle where only the newest version per key matters, since
    identical copies cannot change which version wins."""
    typed = (distinct_lines(changes) if once else changes).select(
        "tx_id",
        iso_timestamp("event_time").alias("event_time"),
        "merchant_id", "user_id",
        amount_decimal("amount").alias("amount"),
        "currency", "status", "op", "src_file", "batch_no", "line_no")
    return typed.where(F.col("tx_id").isNotNull() & F.col("op").isin(*VALID_OPS)
                       & F.col("event_time").isNotNull() & F.col("amount").isNotNull())


def valid_merchant_changes(changes: DataFrame, once: bool = True) -> DataFrame:
    """Usable merchant change lines, typed, one row per delivered line (or
    every copy with once=False)."""
    typed = (distinct_lines(changes) if once else changes).select(
        "merchant_id",
        iso_timestamp("event_time").alias("event_time"),
        "mcc", "country", "is_active", "op", "src_file", "batch_no", "line_no")
    return typed.where(F.col("merchant_id").isNotNull() & F.col("op").isin(*VALID_OPS)
                       & F.col("event_time").isNotNull())


def type_transactions(changes: DataFrame, ingest_ts) -> DataFrame:
    """Merge-track typing: every row kept, unparsable values become None,
    one ingestion stamp for the run."""
    return changes.select(
        "tx_id", iso_timestamp("event_time").alias("event_time"), "merchant_id",
        "user_id", amount_decimal("amount").alias("amount"), "currency", "status",
        "op", F.lit(ingest_ts).cast("timestamp").alias("ingest_ts"))


def type_merchants(changes: DataFrame, ingest_ts) -> DataFrame:
    """Merge-track typing of merchant rows; every row kept."""
    return changes.select(
        "merchant_id", iso_timestamp("event_time").alias("event_time"), "mcc",
        "country", "is_active", "op", F.lit(ingest_ts).cast("timestamp").alias("ingest_ts"))


def type_transactions_pattern(changes: DataFrame, keep=()) -> DataFrame:
    """Upsert-track typing: the time must be exactly yyyy-MM-ddTHH:mm:ssZ.
    `keep` names extra columns to carry along (e.g. the delivery position)."""
    return changes.select(
        "tx_id", pattern_timestamp("event_time").alias("event_time"), "merchant_id",
        "user_id", amount_decimal("amount").alias("amount"), "currency", "status", "op", *keep)


def type_merchants_pattern(changes: DataFrame, keep=()) -> DataFrame:
    """Upsert-track typing of merchant rows."""
    return changes.select(
        "merchant_id", pattern_timestamp("event_time").alias("event_time"), "mcc",
        "country", "is_active", "op", *keep)
