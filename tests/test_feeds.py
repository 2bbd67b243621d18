"""Derived feeds: exact key samples, and applying a derived feed gives the
expected table.  Rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changes as ch
from ledgerlake.operators import feeds
from ledgerlake.operators.changes import MergeCardinalityError
from ledgerlake.operators.validate import valid_merchant_changes, valid_transaction_changes
from ledgerlake.plans import tracks
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import MERCHANT_STATE_COLUMNS, MERCHANT_STATE_SCHEMA, TXN_STATE_COLUMNS, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table

T = dt.datetime(2025, 2, 20, 8)
AT = dt.datetime(2025, 3, 1)


def _state(spark, n=20):
    rows = [(f"t{i:02d}", T, "m", "u", Decimal(f"{i}.25"), "USD", "APPROVED",
             "D" if i % 5 == 0 else "I", T) for i in range(n)]
    return spark.createDataFrame(rows, TXN_STATE_SCHEMA)


def test_pick_keys_exact_disjoint_repeatable(spark):
    st = _state(spark)
    a = {r["tx_id"]: r["role"] for r in feeds.pick_keys(st, 5, 3, seed=1).collect()}
    b = {r["tx_id"]: r["role"] for r in feeds.pick_keys(st, 5, 3, seed=1).collect()}
    c = {r["tx_id"]: r["role"] for r in feeds.pick_keys(st, 5, 3, seed=2).collect()}
    assert a == b and a != c
    assert sorted(a.values()).count("update") == 5 and sorted(a.values()).count("delete") == 3
    live = {r["tx_id"] for r in st.where("op <> 'D'").collect()}
    assert set(a) <= live


def test_pick_keys_fills_updates_first_when_few_keys(spark):
    st = _state(spark, 4)   # three live keys
    roles = sorted(r["role"] for r in feeds.pick_keys(st, 2, 3, seed=0).collect())
    assert roles == ["delete", "update", "update"]


def test_applying_derived_feed_gives_expected_state(spark):
    st = _state(spark)
    keys = feeds.pick_keys(st, 2, 2, seed=3)
    upd = feeds.as_updates(st, AT, "1.1", keys.where("role = 'update'"))
    dele = feeds.as_deletes(st, AT, keys.where("role = 'delete'"))
    wire = upd.unionByName(dele)
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    feed = wire.withColumns({"src_file": F.lit("derived"), "batch_no": F.lit(1),
                             "line_no": F.row_number().over(Window.orderBy("tx_id", "op"))})
    out = {r["tx_id"]: r for r in ch.apply_newest(st, valid_transaction_changes(feed), "tx_id", AT,
                                                  TXN_STATE_COLUMNS).collect()}
    before = {r["tx_id"]: r for r in st.collect()}
    for r in keys.collect():
        got = out[r["tx_id"]]
        if r["role"] == "update":
            want = (before[r["tx_id"]]["amount"] * Decimal("1.1")).quantize(Decimal("0.01"))
            assert got["op"] == "U" and got["amount"] == want and got["status"] == "APPROVED"
        else:
            assert got["op"] == "D" and got["amount"] == before[r["tx_id"]]["amount"]
    assert len(out) == len(before)


def test_strict_run_twice_fails_on_multiple_matches(spark, small_tables):
    wh = Warehouse(spark, run_folder(spark, "strict_twice"))
    c = read_table(spark, small_tables, "txn_changes")
    mc = read_table(spark, small_tables, "merchant_changes")
    tracks.run_strict(wh, c, mc, dt.datetime(2025, 3, 30, 12), AT)
    with pytest.raises(MergeCardinalityError):
        tracks.run_strict(wh, c, mc, dt.datetime(2025, 3, 30, 12), AT)


def test_merchant_records_apply_back_to_the_dimension(spark):
    state = spark.createDataFrame([("a", T, "5411", "DE", True, "I", T), ("b", T, "5812", "PL", True, "U", T), ("c", T, "5999", "LT", True, "D", T)],
                                  MERCHANT_STATE_SCHEMA)
    snapshot = feeds.merchant_inserts(state)
    assert sorted(map(tuple, snapshot.collect())) == [("a", "2025-02-20T08:00:00Z", "5411", "DE", True, "I"), ("b", "2025-02-20T08:00:00Z", "5812", "PL", True, "I")]
    moved = feeds.merchant_updates(state.where("merchant_id = 'a'").withColumn("country", F.lit("LT")), AT)
    lines = moved.selectExpr("*", "'f' src_file", "1 batch_no", "1 line_no")
    after = ch.apply_newest(state, valid_merchant_changes(lines), "merchant_id", AT, MERCHANT_STATE_COLUMNS)
    assert sorted((r["merchant_id"], r["country"], r["op"]) for r in after.collect()) == [("a", "LT", "U"), ("b", "PL", "U"), ("c", "LT", "D")]
