"""JSON Lines parsing, change-feed round trip, CSV export and preview."""

import os
from collections import Counter

from ledgerlake import jobs
from ledgerlake.schemas import MART_SCHEMA
from ledgerlake.session import run_folder
from ledgerlake.sources import export, jsonl


def test_parse_lines_handles_odd_lines(spark):
    # made-up delivery lines: BOM, number amount, extra field, truncated, empty, HTML
    lines = [
        ("f", 1, '﻿{"tx_id": "t1", "amount": 20.50, "op": "I", "note": "žalias"}'),
        ("f", 2, '{"op": "U", "tx_id": "t2", "status": "APPROVED", "payload": {"x": [1, 2]}}'),
        ("f", 3, '{"tx_id": "t3", "amount": "7.0"'),
        ("f", 4, ""),
        ("f", 5, "<html><body>502</body></html>"),
        ("f", 6, '  {"tx_id": null, "op": null}  '),
        ("f", 7, '{"tx_id": "t7", "amount": 12345678901234567.25, "user_id": 1e3}'),
    ]
    df = spark.createDataFrame(lines, "src_file string, line_no int, line string")
    out = {r["line_no"]: r for r in jsonl.parse_lines(df).collect()}
    assert out[1]["tx_id"] == "t1" and out[1]["amount"] == "20.50" and out[1]["corrupt_line"] is None
    assert out[2]["tx_id"] == "t2" and out[2]["amount"] is None
    for n in (3, 4, 5):
        assert out[n]["tx_id"] is None and out[n]["corrupt_line"] == lines[n - 1][2]
    assert out[6]["tx_id"] is None and out[6]["corrupt_line"] is None
    assert out[7]["amount"] == "12345678901234567.25" and out[7]["user_id"] == "1e3"


def test_late_lines_split_into_valid_and_set_aside(spark, tables):
    good, bad = jsonl.parse_late_lines(spark.read.parquet(f"{tables}/txn_raw_lines.parquet"))
    total = spark.read.parquet(f"{tables}/txn_raw_lines.parquet").dropDuplicates(
        ["src_file", "line_no"]).count()
    assert good.count() + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0


def test_change_feed_round_trip(spark, small_tables):
    out = jobs.write_change_feed(spark, small_tables)
    src = jobs.distinct_change_lines(spark, small_tables)
    assert out.count() == src.count()
    cols = ["tx_id", "event_time", "merchant_id", "user_id", "amount", "currency", "status", "op"]
    assert Counter(map(tuple, out.select(*cols).collect())) == \
        Counter(map(tuple, src.select(*cols).collect()))


def test_csv_export_round_trip(spark, small_tables):
    mart = spark.read.parquet(f"{small_tables}/revenue_mart.parquet")
    back = jobs.csv_export_mart(spark, small_tables)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, mart.collect()))
    target = f"{run_folder(spark, 'csv_test')}/out"
    export.export_csv(mart, target, single_file=True)
    local = target.removeprefix("file:")
    part = [f for f in os.listdir(local) if f.endswith(".csv")][0]
    with open(os.path.join(local, part), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(MART_SCHEMA.fieldNames())


def test_preview_text_is_not_truncated(spark):
    df = spark.createDataFrame([("x" * 80, 1)], "a string, b int")
    text = export.text_table(df, 200)
    assert "x" * 80 in text and text.count("\n") == 5


def test_read_lines_numbers_lines_across_splits(spark):
    folder = run_folder(spark, "lines_test")
    # made-up delivery file of many short lines, written as one text file
    lines = [f'{{"tx_id": "t{i}", "op": "I"}}' for i in range(1, 3001)]
    spark.createDataFrame([(ln,) for ln in lines], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{folder}/feed")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = jsonl.read_lines(spark, f"{folder}/feed").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    assert len(got) == 3000
    assert all(r["line"] == lines[r["line_no"] - 1] for r in got)
