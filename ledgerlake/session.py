"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = _dt.timezone.utc

# Parts that shuffled rows are dealt to at first.  Adaptive execution joins small
# parts but can't split one that is grouped by key, so there are enough for large tables.
SHUFFLED_PARTS = 400


def use_utc(spark: SparkSession) -> None:
    """All day boundaries in this library are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_tasks(spark: SparkSession) -> None:
    """Read files in pieces of at most 8 MB, small ones together, deal shuffled rows to
    many parts, and join small ones up to 16 MB.  A task that sorts or groups its rows takes many
    times that memory, and no more when the tables grow."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(8 << 20))
    spark.conf.set("spark.sql.files.openCostInBytes", str(256 << 10))
    parts = max(SHUFFLED_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(16 << 20))


def run_time() -> _dt.datetime:
    """One wall-clock instant for a whole run (audit stamps)."""
    return _dt.datetime.now(UTC).replace(microsecond=0)


def utc(text: str) -> _dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC datetime."""
    return in_utc(_dt.datetime.fromisoformat(text))


def in_utc(at: _dt.datetime) -> _dt.datetime:
    """The instant with its zone; a time without one counts as UTC.  Spark
    would read a literal without a zone in the local zone of the process."""
    return at.replace(tzinfo=UTC) if at.tzinfo is None else at.astimezone(UTC)


def instant(at: _dt.datetime) -> Column:
    """TIMESTAMP literal of an instant."""
    return F.lit(in_utc(at)).cast("timestamp")


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in spark.checkpoint.dir.

    Written tables and checkpoints live there, so every executor can reach
    them.  Only a local-mode session without a setting gets a fresh folder of
    its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
