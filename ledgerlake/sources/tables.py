"""Loading the stored tables and feeds from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = ("txn_changes", "merchant_changes", "txn_raw_lines")
STATE_TABLES = ("txn_state", "merchant_state", "revenue_mart")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as `<folder>/<name>.parquet` (file or folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bucket_count(*tables: DataFrame, bucket_bytes: int = 64 << 20, least: int = 8) -> int:
    """Buckets for a keyed table made from stored ones: one for each
    `bucket_bytes` of their files, so that a bucket fits one task at any size."""
    stored = 0
    for table in tables:
        files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
        stored += files.agg(F.sum("file_size")).first()[0] or 0
    return max(least, -(-stored // bucket_bytes))
