"""Day-partitioned state: only touched days are rewritten, moved rows leave
their old day, emptied days are dropped, and an interrupted copy is finished
by the next run.  Rows are made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake.plans import ingest
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder

RUN = dt.datetime(2030, 1, 1)


def _state(spark):
    rows = [("a", dt.datetime(2025, 3, 1, 8), "m", "u", Decimal("1.00"), "USD", "APPROVED", "I", RUN),
            ("b", dt.datetime(2025, 3, 2, 8), "m", "u", Decimal("2.00"), "USD", "APPROVED", "I", RUN),
            ("c", dt.datetime(2025, 3, 3, 8), "m", "u", Decimal("3.00"), "USD", "APPROVED", "I", RUN)]
    return spark.createDataFrame(rows, TXN_STATE_SCHEMA)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(k, t, "m", "u", a, "USD", "APPROVED", op, "f", 1, i) for i, (k, t, a, op) in enumerate(rows)],
        TXN_CHANGES_SCHEMA)


def _files(location, table, day):
    folder = os.path.join(location.removeprefix("file:"), table, f"event_date={day}")
    return sorted(os.listdir(folder)) if os.path.isdir(folder) else None


def test_moved_row_leaves_old_day_and_empty_day_is_dropped(spark):
    wh = Warehouse(spark, run_folder(spark, "storage_test"))
    ingest.create_transactions(wh, _state(spark))
    untouched_before = _files(wh.location, "transactions", "2025-03-03")
    # b moves from 2025-03-02 to 2025-03-05; 2025-03-02 becomes empty
    ingest.ingest_transactions(wh, _feed(spark, [("b", "2025-03-05T09:00:00Z", "2.50", "U")]), RUN)
    rows = {r["tx_id"]: r for r in wh.table("transactions").collect()}
    assert len(rows) == 3
    assert str(rows["b"]["event_date"]) == "2025-03-05"
    parts = wh.partition_values("transactions", "event_date")
    assert "2025-03-02" not in parts and "2025-03-05" in parts
    assert _files(wh.location, "transactions", "2025-03-03") == untouched_before


def test_invalid_rows_are_set_aside(spark):
    wh = Warehouse(spark, run_folder(spark, "storage_test"))
    ingest.create_transactions(wh, _state(spark))
    ingest.ingest_transactions(wh, _feed(spark, [("a", "yesterday", "1.00", "U"),
                                                 ("a", "2025-03-09T00:00:00Z", "1,00", "U")]), RUN)
    reasons = sorted(r["reason"] for r in wh.table("transaction_rejects").collect())
    assert reasons == ["bad_amount", "bad_time"]
    assert {r["tx_id"]: r["amount"] for r in wh.table("transactions").collect()}["a"] == Decimal("1.00")


def test_interrupted_rewrite_is_finished_by_the_next_run(spark, monkeypatch):
    wh = Warehouse(spark, run_folder(spark, "storage_test"))
    ingest.create_transactions(wh, _state(spark))
    feed = _feed(spark, [("a", "2025-03-04T09:00:00Z", "9.00", "U"), ("b", "2025-03-03T09:00:00Z", "9.00", "U")])
    publish = Warehouse._publish

    def stop(self, table, folder, column, written, emptied):
        publish(self, table, folder, column, written[:1], [])
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('pending_parts'='{pending(folder, column, written, emptied)}')")
        raise OSError("stopped")

    def pending(folder, column, written, emptied):
        return json.dumps({"folder": folder, "column": column, "written": written, "emptied": emptied})

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_publish", stop)
        with pytest.raises(OSError):
            ingest.ingest_transactions(wh, feed, RUN)
    assert wh.recover("transactions") is True
    found = {r["tx_id"]: (str(r["event_date"]), r["amount"]) for r in wh.table("transactions").collect()}
    assert found == {"a": ("2025-03-04", 9), "b": ("2025-03-03", 9), "c": ("2025-03-03", 3)}
    assert wh.partition_values("transactions", "event_date") == ["2025-03-03", "2025-03-04"]
    assert wh.recover("transactions") is False


def test_files_of_a_table_that_was_never_registered_do_not_stop_a_run(spark):
    wh = Warehouse(spark, run_folder(spark, "storage_test"))
    spark.range(3).write.parquet(f"{wh.location}/half_written")
    for n in (5, 6):
        assert wh.save(spark.range(n), "half_written").count() == n


def test_second_ingest_of_same_feed_changes_nothing(spark):
    wh = Warehouse(spark, run_folder(spark, "storage_test"))
    ingest.create_transactions(wh, _state(spark))
    feed = _feed(spark, [("b", "2025-03-05T09:00:00Z", "2.50", "U"), ("d", "2025-03-04T00:00:00Z", "4.00", "I")])
    ingest.ingest_transactions(wh, feed, RUN)
    first = Counter(map(tuple, wh.table("transactions").collect()))
    ingest.ingest_transactions(wh, feed, dt.datetime(2031, 1, 1))
    assert Counter(map(tuple, wh.table("transactions").collect())) == first


def test_layers_are_databases_at_their_own_locations(spark):
    from ledgerlake.plans.warehouse import layers
    root = run_folder(spark, "layers_test")
    made = layers(spark, root, prefix="t_" + root[-8:].replace("-", "_") + "_")
    assert set(made) == {"ods", "dm"}
    for name, wh in made.items():
        assert wh.location.endswith("/" + name)
        assert spark.catalog.databaseExists(wh.database)
