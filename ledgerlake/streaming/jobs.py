"""Streaming ingestion and mart maintenance.

Each micro-batch is applied with the same batch operators as the scheduled
run (newest version wins, stored row wins an exact tie), which makes applying
a micro-batch twice harmless: foreachBatch is at-least-once, and a replayed
batch changes nothing.  State lives in the warehouse tables, not in the
streaming state store, because any old key can change and a watermark would
drop valid late changes.  Only the mart query writes the mart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.checks import latest_rows
from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse, days_of
from ledgerlake.schemas import MART_COLUMNS
from ledgerlake.session import run_time
from ledgerlake.sources.jsonl import number_lines


def _start(query, once: bool):
    if once:
        query.awaitTermination()
    return query


def _writer(stream: DataFrame, checkpoint: str, once: bool):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")


def ingest_transactions_stream(wh: Warehouse, changes: DataFrame, checkpoint: str,
                               once: bool = True, table: str = "transactions"):
    """Apply a stream of transaction change lines to the state table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_transactions(wh, batch, run_time(), table)

    return _start(_writer(changes, checkpoint, once).foreachBatch(apply).start(), once)


def ingest_merchants_stream(wh: Warehouse, changes: DataFrame, checkpoint: str,
                            once: bool = True, table: str = "merchants"):
    """Apply a stream of merchant change lines to the merchant table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_merchants(wh, batch, run_time(), table)

    return _start(_writer(changes, checkpoint, once).foreachBatch(apply).start(), once)


def ingest_folder_stream(wh: Warehouse, lines: DataFrame, checkpoint: str,
                         apply_lines: Callable[..., DataFrame] = ingest.ingest_transaction_lines, once: bool = True):
    """Apply delivered JSON Lines files to a stored table, each file once.

    `lines` is a stream from `jsonl.file_lines`; `apply_lines` is
    `ingest.ingest_transaction_lines` or `ingest.ingest_merchant_lines`.  With
    `once`, all files that are new since the last run are applied and the job
    ends; otherwise it goes on as files arrive."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_lines(wh, number_lines(batch), run_time())

    return _start(_writer(lines, checkpoint, once).foreachBatch(apply).start(), once)


def init_key_count(wh: Warehouse, tx_state: DataFrame, buckets: int = 64,
                   keys_table: str = "transaction_keys",
                   count_table: str = "transaction_key_count") -> None:
    """Seed the key set from the stored state.  The key set is bucketed by
    tx_id, so the per-micro-batch anti-join reads it without a shuffle."""
    keys = tx_state.where(F.col("tx_id").isNotNull()).select("tx_id").distinct()
    wh.save(keys.withColumn("added_by", F.lit("start")), keys_table, bucket_by=["tx_id"], buckets=buckets)
    wh.replace_table(count_table, wh.table(keys_table).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions_cnt"), F.lit("start").alias("counted_to")))


def count_keys_stream(wh: Warehouse, changes: DataFrame, checkpoint: str, once: bool = True,
                      keys_table: str = "transaction_keys", count_table: str = "transaction_key_count"):
    """Keep the number of distinct transaction keys (stored or seen in any
    change line with a key) current.

    Each micro-batch adds the number of its new keys to the stored count, so no
    key is counted again later.  Keys and count name the micro-batch that wrote
    them: one that runs again, as happens after a stop between the two writes,
    doesn't take its own keys for known ones, and is not added twice."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        run = f"{checkpoint}#{batch_id}"
        wh.recover(count_table)
        total, counted_to = wh.table(count_table).first()
        if counted_to == run:
            return
        known = wh.table(keys_table).where(F.col("added_by") != run)
        new = batch.where(F.col("tx_id").isNotNull()).select("tx_id").distinct().join(known, "tx_id", "left_anti")
        # staged first: the key table is read and appended in one step
        staged = wh.save(new.withColumn("added_by", F.lit(run)), f"{keys_table}__new")
        wh.append(staged, keys_table)
        wh.replace_table(count_table, staged.agg(
            (F.count(F.lit(1)) + total).cast("bigint").alias("transactions_cnt"), F.lit(run).alias("counted_to")))

    return _start(_writer(changes, checkpoint, once).foreachBatch(apply).start(), once)


def refresh_mart_stream(wh: Warehouse, tx_changes: DataFrame, merchant_changes: DataFrame, checkpoint: str,
                        once: bool = True, mart: str = "revenue_mart", top: str = "mart_top20"):
    """Maintain the mart from both change streams, read as one query, so the
    mart has one writer.

    Each micro-batch finds the days it touches (old and new days of
    changed keys, days of live transactions of changed merchants) against the
    state as it was, applies the changes, then rebuilds exactly those days.
    The days are stored before any change is applied and cleared after the
    rebuild, so a job stopped in between still rebuilds them when it resumes.
    The view of the 20 newest mart rows is rewritten after each rebuild."""
    due = f"{mart}__due"

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_ts = run_time()
        tx = batch.where("_feed = 'transactions'").select(*tx_changes.columns)
        merchants = batch.where("_feed = 'merchants'").select(*merchant_changes.columns)
        wh.recover(due)
        days = set(days_of(wh.table(due), "dt")) if wh.exists(due) else set()

        def keep(found: set) -> None:
            days.update(found)
            wh.replace_table(due, wh.spark.createDataFrame([(d,) for d in sorted(days)], "dt date"))

        refresh.ingest_noting_days(wh, tx, merchants, run_ts, keep)
        refresh.refresh_days(wh, sorted(days), run_ts, mart)
        wh.replace_table(top, latest_rows(wh.table(mart).select(*MART_COLUMNS), 20))
        wh.replace_table(due, wh.spark.createDataFrame([], "dt date"))

    feed = (tx_changes.withColumn("_feed", F.lit("transactions"))
            .unionByName(merchant_changes.withColumn("_feed", F.lit("merchants")), allowMissingColumns=True))
    return _start(_writer(feed, checkpoint, once).foreachBatch(apply).start(), once)
