"""How often jobs move stored rows, and what they write.  Rows are made up for the tests."""

import datetime as dt
import glob
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.plans.withdraw import withdraw_batch
from ledgerlake.schemas import MART_SCHEMA, MERCHANT_STATE_SCHEMA, TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import SHUFFLED_PARTS, run_folder, use_small_tasks
from ledgerlake.sources import jsonl

RUN = dt.datetime(2030, 1, 1)


def _row(key, day, amount, op="I"):
    return (key, dt.datetime(2025, 3, day, 8), "m", "u", Decimal(amount), "USD", "APPROVED", op, RUN)


def _loaded(spark, rows):
    wh = Warehouse(spark, run_folder(spark, "shuffles"))
    ingest.create_transactions(wh, spark.createDataFrame(rows, TXN_STATE_SCHEMA))
    return wh


def _stored(wh):
    return Counter((r.tx_id, r.event_date.day, int(r.amount)) for r in wh.table("transactions").collect())


@pytest.fixture
def rewrites(monkeypatch):
    """Plans of the rows that replace stored days."""
    plans, replace = [], Warehouse.replace_partitions

    def noted(self, table, new_rows, *args, **more):
        if table == "transactions":
            plans.append((new_rows._jdf.queryExecution().executedPlan().toString(), more.get("laid_out", False)))
        return replace(self, table, new_rows, *args, **more)

    monkeypatch.setattr(Warehouse, "replace_partitions", noted)
    return plans


def _shuffled_once(rewrites):
    (plan, laid_out), = rewrites
    return laid_out and plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_ingestion_shuffles_stored_rows_once(spark, rewrites):
    wh = _loaded(spark, [_row("a", 1, 1), _row("a", 1, 1), _row("b", 2, 2), _row("c", 2, 3), _row(None, 2, 4)])
    feed = [("a", "2025-03-02T09:00:00Z", "m", "u", "5", "USD", "APPROVED", "U", "f", 1, 1),
            ("d", "2025-03-01T09:00:00Z", "m", "u", "6", "USD", "APPROVED", "I", "f", 1, 2)]
    ingest.ingest_transactions(wh, spark.createDataFrame(feed, TXN_CHANGES_SCHEMA), RUN)
    assert _stored(wh) == Counter([("a", 2, 5), ("b", 2, 2), ("c", 2, 3), (None, 2, 4), ("d", 1, 6)])
    assert _shuffled_once(rewrites)


def test_new_rows_are_written_once(spark, rewrites):
    wh = _loaded(spark, [_row("a", 1, 1), _row("b", 2, 2)])
    feed = [("a", "2025-03-01T09:00:00Z", "m", "u", "5", "USD", "APPROVED", "U", "f", 1, 1),
            ("d", "2025-03-03T09:00:00Z", "m", "u", "6", "USD", "APPROVED", "I", "f", 1, 2)]
    ingest.ingest_transactions(wh, spark.createDataFrame(feed, TXN_CHANGES_SCHEMA), RUN)
    put_in = ingest.new_rows(wh)
    assert {(r.tx_id, r._former and int(r._former.amount)) for r in put_in.collect()} == {("a", 1), ("d", None)}
    assert set(put_in.inputFiles()) <= set(wh.table("transactions").inputFiles())
    assert _stored(wh) == Counter([("a", 1, 5), ("b", 2, 2), ("d", 3, 6)])


def test_withdrawal_leaves_stored_rows_in_their_tasks(spark, rewrites):
    wh = _loaded(spark, [_row("a", 1, 1), _row("b", 1, 2)])
    refresh.create_mart(wh, spark.createDataFrame([], MART_SCHEMA))
    ingest.create_merchants(wh, spark.createDataFrame([], MERCHANT_STATE_SCHEMA))
    feed = [("a", "2025-03-01T09:00:00Z", "m", "u", "5", "USD", "APPROVED", "U", "f", 1, 1),
            ("c", "2025-03-01T09:00:00Z", "m", "u", "6", "USD", "APPROVED", "I", "g", 2, 1)]
    ingest.ingest_transactions(wh, spark.createDataFrame(feed, TXN_CHANGES_SCHEMA), RUN, keep_replaced=True)
    rewrites.clear()
    withdraw_batch(wh, 2, RUN)
    assert _stored(wh) == Counter([("a", 1, 5), ("b", 1, 2)])
    (plan, laid_out), = rewrites
    assert laid_out and "REBALANCE" not in plan


def test_rows_of_few_days_are_loaded_without_a_shuffle(spark, monkeypatch):
    laid_out, save = [], Warehouse.save

    def noted(self, df, table, *args, **more):
        laid_out.append(more.get("laid_out", False))
        return save(self, df, table, *args, **more)

    monkeypatch.setattr(Warehouse, "save", noted)
    _loaded(spark, [_row("a", 1, 1), _row("b", 2, 2)])
    monkeypatch.setattr(ingest, "FEW_DAYS", 1)
    _loaded(spark, [_row("a", 1, 1), _row("b", 2, 2)])
    assert laid_out == [True, False]


def test_merge_shuffles_stored_rows_once(spark, rewrites):
    wh = _loaded(spark, [_row("a", 1, 1), _row("b", 2, 2), _row("c", 2, 3), _row(None, 2, 4)])
    source = [_row("a", 2, 5, "U"), _row("b", 3, 6, "D"), _row("x", 3, 7, "D"), _row("y", 3, 8), _row(None, 1, 9)]
    ingest.merge_into_days(wh, spark.createDataFrame(source, TXN_STATE_SCHEMA))
    assert _stored(wh) == Counter([("a", 2, 5), ("c", 2, 3), (None, 2, 4), ("y", 3, 8), (None, 1, 9)])
    assert _shuffled_once(rewrites)


def test_merge_replaces_every_copy(spark):
    wh = _loaded(spark, [_row("a", 1, 1), _row("a", 1, 1), _row("a", 3, 2), _row("b", 2, 2)])
    ingest.merge_into_days(wh, spark.createDataFrame([_row("a", 2, 5, "U")], TXN_STATE_SCHEMA))
    assert _stored(wh) == Counter([("a", 2, 5)] * 3 + [("b", 2, 2)])


def test_rejected_lines_of_many_batches_share_files(spark):
    wh = Warehouse(spark, run_folder(spark, "rejects"))
    rows = spark.range(40).selectExpr("CAST(id AS INT) batch_no", "'f' src_file", "1 line_no", "'bad_time' reason")
    for part in (rows.where("batch_no < 30"), rows):
        ingest.set_aside(wh, part, "rejects")
    assert wh.table("rejects").count() == 40
    assert len(wh.table("rejects").inputFiles()) < 20


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    for name, n in (("a", 500), ("b", 3)):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = jsonl.read_lines(spark, str(tmp_path))
        found = lines.collect()
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert "row_number" not in lines._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 503 and all(r.line_no == int(r.line) for r in found)


def test_change_feed_is_compressed(spark, tmp_path):
    feed = [("a", "2025-03-02T09:00:00Z", "m", "u", "5", "USD", "APPROVED", "U", "x_new.jsonl", 1, 1)]
    jsonl.write_change_feed(spark.createDataFrame(feed, TXN_CHANGES_SCHEMA), f"{tmp_path}/feed")
    assert glob.glob(f"{tmp_path}/feed/*/*/*.gz") and jsonl.read_change_feed(spark, f"{tmp_path}/feed").count() == 1


def test_shuffled_rows_go_to_many_small_parts(spark):
    use_small_tasks(spark)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) <= 8 << 20
    assert int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= SHUFFLED_PARTS
