"""Runs that are cut short, arrive in parts or start in another time zone.
All rows are made up for the tests."""

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.operators.revenue import trailing
from ledgerlake.functions.parsing import iso_timestamp
from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import MART_SCHEMA, MERCHANT_STATE_SCHEMA, TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder
from ledgerlake.sources import export
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs as streams

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def _changes(spark, rows):
    return spark.createDataFrame([(k, t, "m", "u", "1.00", "USD", "APPROVED", "U", f"f{n}", 1, n) for k, t, n in rows], TXN_CHANGES_SCHEMA)


def _warehouse(spark):
    wh = Warehouse(spark, run_folder(spark, "recovery_test"))
    at = dt.datetime(2025, 3, 1, 8)
    ingest.create_transactions(wh, spark.createDataFrame([("a", at, "m", "u", Decimal("1.00"), "USD", "APPROVED", "I", at)], TXN_STATE_SCHEMA))
    ingest.create_merchants(wh, spark.createDataFrame([("m", at, "5411", "DE", True, "I", at)], MERCHANT_STATE_SCHEMA))
    refresh.create_mart(wh, spark.createDataFrame([(at.date(), "m", "DE", "5411", Decimal("1.00"), 1, at)], MART_SCHEMA))
    return wh


def test_local_time_zone_does_not_move_the_window(spark, small_tables):
    here = jobs.trailing_window(spark, small_tables).count()
    code = ("import sys; from pyspark.sql import SparkSession; from ledgerlake import jobs;"
            "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate();"
            "print('ROWS', jobs.trailing_window(s, sys.argv[1]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(jobs.__file__)))
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": root}
    there = subprocess.run([sys.executable, "-c", code, small_tables], env=env, capture_output=True, text=True, check=True).stdout
    assert f"ROWS {here}" in there


def test_window_follows_its_parameter(spark, small_tables):
    at = dt.datetime(2025, 2, 27, tzinfo=dt.timezone.utc)
    state = read_table(spark, small_tables, "txn_state")
    assert jobs.trailing_window(spark, small_tables, as_of=at).count() == trailing(state, at).count() != jobs.trailing_window(spark, small_tables).count()


def test_rejects_add_up_and_replays_change_nothing(spark):
    wh = _warehouse(spark)
    for n in (1, 2, 3, 2):
        ingest.ingest_transactions(wh, _changes(spark, [("a", "yesterday", n)]), RUN)
    assert sorted(r["line_no"] for r in wh.table("transaction_rejects").collect()) == [1, 2, 3]


def test_interrupted_table_replacement_is_finished(spark, monkeypatch):
    wh = _warehouse(spark)
    new, save = wh.table("merchants").withColumn("country", wh.table("merchants").mcc), Warehouse.save

    def fail(self, df, table, **layout):
        if table == "merchants":
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            raise OSError("stopped")
        return save(self, df, table, **layout)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "save", fail)
        with pytest.raises(OSError):
            wh.replace_table("merchants", new)
    assert wh.recover("merchants")
    assert [r["country"] for r in wh.table("merchants").collect()] == ["5411"]
    assert not wh.recover("merchants")


def test_mart_stream_resumes_after_a_stop_before_the_rebuild(spark, monkeypatch, small_tables):
    wh, root = _warehouse(spark), run_folder(spark, "recovery_stream")
    _changes(spark, [("a", "2025-03-05T08:00:00Z", 1)]).write.parquet(f"{root}/t")
    merchants = read_table(spark, small_tables, "merchant_changes").limit(0)
    merchants.write.parquet(f"{root}/m")

    def run():
        feed = [spark.readStream.schema(s).parquet(f"{root}/{k}") for k, s in (("t", TXN_CHANGES_SCHEMA), ("m", merchants.schema))]
        return streams.refresh_mart_stream(wh, *feed, f"{root}/checkpoint")

    def stop(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "refresh_days", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert [(str(r["dt"]), r["tx_cnt"]) for r in wh.table("revenue_mart").collect()] == [("2025-03-05", 1)]


def test_key_count_is_right_after_a_stop_between_its_writes(spark, monkeypatch):
    wh, root = _warehouse(spark), run_folder(spark, "key_count_test")
    streams.init_key_count(wh, wh.table("transactions"), buckets=2)

    def run(*keys):
        _changes(spark, [(k, "2025-03-05T08:00:00Z", n) for n, k in enumerate(keys)]).write.mode("append").parquet(f"{root}/t")
        streams.count_keys_stream(wh, spark.readStream.schema(TXN_CHANGES_SCHEMA).parquet(f"{root}/t"), f"{root}/checkpoint")
        return wh.table("transaction_key_count").first()["transactions_cnt"]

    assert run("a", "b", "b", None) == 2
    replace = Warehouse.replace_table

    def stop(self, table, rows, **layout):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace_table", stop)
        with pytest.raises(Exception, match="stopped"):
            run("c", "b")

    def stop_after(self, table, rows, **layout):
        replace(self, table, rows, **layout)
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace_table", stop_after)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert run("d") == 4


def test_csv_export_keeps_values(spark):
    rows = [(" m ", 1), ("", 2), (None, 3), ('say "x", y', 4), ("two\nlines", 5), ("back\\slash", 6)]
    df, path = spark.createDataFrame(rows, "name string, n int"), run_folder(spark, "csv_test")
    export.export_csv(df, path)
    assert sorted(map(tuple, export.read_csv_export(spark, path, df.schema).collect()), key=lambda r: r[1]) == rows


def test_time_text_ends_with_the_text(spark):
    df = spark.createDataFrame([("2025-03-01T10:00:00Z",), ("2025-03-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(iso_timestamp("t")).collect()] == [False, True]
