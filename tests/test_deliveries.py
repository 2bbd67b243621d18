"""Delivered folders of JSON Lines, and deliveries that are taken back.  All
lines are made up for the tests, some of them broken on purpose."""

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.plans.withdraw import withdraw_batch
from ledgerlake.schemas import MART_SCHEMA, MERCHANT_STATE_SCHEMA, TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder
from ledgerlake.sources import jsonl
from ledgerlake.streaming.jobs import ingest_folder_stream

T0 = dt.datetime(2025, 3, 1, 10)
RUN = dt.datetime(2030, 1, 1)
VALUES = ["tx_id", "event_time", "merchant_id", "user_id", "amount", "currency", "status", "op"]


def _warehouse(spark):
    wh = Warehouse(spark, run_folder(spark, "deliveries_test"))
    rows = [(f"k{i}", T0, "m", "u", Decimal(1), "USD", "APPROVED", "I", T0) for i in range(0, 12, 2)]
    ingest.create_transactions(wh, spark.createDataFrame(rows, TXN_STATE_SCHEMA))
    ingest.create_merchants(wh, spark.createDataFrame([("m", T0, "1", "DE", True, "I", T0)], MERCHANT_STATE_SCHEMA))
    refresh.create_mart(wh, spark.createDataFrame([], MART_SCHEMA))
    return wh


def _rows(df, columns=VALUES):
    return Counter(map(tuple, df.select(*columns).collect()))


def _changes(seed, n=200):
    rng = random.Random(seed)
    return [(f"k{rng.randrange(14)}", f"2025-03-0{rng.randrange(1, 4)}T1{rng.randrange(2)}:00:00Z", "m", "u", f"{rng.randrange(1, 99)}.50",
             "USD", rng.choice(["APPROVED", "DECLINED"]), rng.choice("IUD"), f"batch{b}_x{rng.randrange(3)}.jsonl", b, i)
            for i in range(n) for b in [rng.randrange(8, 12)]]


def test_folder_gives_one_state_however_files_arrive(spark, tmp_path):
    files = {}
    for *values, name, _, _ in _changes(4):
        files.setdefault(name, []).append(json.dumps(dict(zip(VALUES, values))))
    files["batch8_x0.jsonl"][1:1] = ["", "{broken", "<html>", '{"tx_id": "k1", "op": "I", "event_time": "soon", "amount": 2}']
    names, found = sorted(files), []
    for order in (names, names[::-1], random.Random(1).sample(names, len(names))):
        wh, folder = _warehouse(spark), tmp_path / str(len(found))
        folder.mkdir()
        steps = [order] if not found else [order[:3], order[3:8], order[8:]]
        for step in steps:
            for name in step:
                (folder / name).write_text("\n".join(files[name]) + "\n")
            ingest_folder_stream(wh, jsonl.file_lines(spark.readStream, str(folder)), f"{wh.location}/checkpoint")
        found.append(_rows(wh.table("transactions")))
        rejects = wh.table("transactions__line_rejects").collect()
        assert sorted((r.line_no, r.line, r.reason) for r in rejects) == [
            (2, "", "empty"), (3, "{broken", "not_json"), (4, "<html>", "not_json"), (5, files["batch8_x0.jsonl"][4], "bad_time")]
        assert {r.src_file.rsplit("/", 1)[1] for r in rejects} == {"batch8_x0.jsonl"}
    assert found[0] == found[1] == found[2]


def test_merchant_folder_reads_flags_as_text(spark, tmp_path):
    flags = ["true", '"TRUE"', "false", '"False"', "null", '"yes"', "1"]
    lines = ['{"merchant_id": "n%d", "event_time": "2025-03-01T00:00:00Z", "mcc": "0123", "country": "DE", "is_active": %s, "op": "I"}' % x for x in enumerate(flags)]
    (tmp_path / "batch1.jsonl").write_text("\n".join(lines))
    wh = _warehouse(spark)
    ingest_folder_stream(wh, jsonl.file_lines(spark.readStream, str(tmp_path)), f"{wh.location}/checkpoint", ingest.ingest_merchant_lines)
    found = {r.merchant_id: (r.is_active, r.mcc) for r in wh.table("merchants").where("merchant_id <> 'm'").collect()}
    assert [found[f"n{i}"] for i in range(7)] == [(x, "0123") for x in (True, True, False, False, None, None, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_withdrawing_a_batch_restores_state_and_mart(spark, seed):
    feed = spark.createDataFrame(_changes(seed), TXN_CHANGES_SCHEMA).cache()
    mart_columns = ["dt", "merchant_id", "gross_amount", "tx_cnt"]

    def run(batches):
        wh = _warehouse(spark)
        for b in batches:
            part = feed.where(f"batch_no = {b}")
            days = ingest.apply_transaction_rows(wh, ingest.valid_transaction_changes(part), RUN, keep_replaced=True)
            refresh.refresh_days(wh, days, RUN)
        return wh

    wh, expected = run([10, 8, 11, 9]), run([8, 10])
    before = _rows(wh.table("transactions"))
    files = {d: sorted(wh.table("transactions").where(f"event_date = '{d}'").inputFiles()) for d in wh.partition_values("transactions", "event_date")}
    assert withdraw_batch(wh, 77, RUN).count() == 0
    assert files == {d: sorted(wh.table("transactions").where(f"event_date = '{d}'").inputFiles()) for d in files}
    changed = withdraw_batch(wh, 11, RUN)
    after = _rows(wh.table("transactions"))
    restored = Counter({r[:1] + r[2:]: 1 for r in map(tuple, changed.where("action = 'restored'").collect())})
    removed = Counter({r[:1] + r[2:]: 1 for r in map(tuple, changed.where("action = 'removed'").collect())})
    assert after - before == restored and not removed - before and {r[0] for r in before - after} == {r[0] for r in restored + removed}
    withdraw_batch(wh, 9, RUN)
    assert _rows(wh.table("transactions")) == _rows(expected.table("transactions"))
    assert _rows(wh.table("revenue_mart"), mart_columns) == _rows(expected.table("revenue_mart"), mart_columns)
