"""Keyed mutation on small rows built here (made up for the tests), covering
each outcome of one change row, ties, and the laws of newest-wins."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlake.operators import changes as ch
from ledgerlake.operators.validate import valid_transaction_changes
from ledgerlake.schemas import STORED_TXN_COLUMNS, TXN_CHANGES_SCHEMA, TXN_STATE_COLUMNS, TXN_STATE_SCHEMA

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)
RUN = dt.datetime(2030, 1, 1)


def state(spark, rows):
    full = [(k, t, "m_1", "u_1", Decimal(a), "USD", "APPROVED", op, T0) for k, t, a, op in rows]
    return spark.createDataFrame(full, TXN_STATE_SCHEMA)


def feed(spark, rows):
    """rows: (tx_id, time text, amount text, op, batch, line, file)"""
    full = [(k, t, "m_1", "u_1", a, "USD", "APPROVED", op, f, b, n) for k, t, a, op, b, n, f in rows]
    return spark.createDataFrame(full, TXN_CHANGES_SCHEMA)


def by_key(df):
    return {r["tx_id"]: r for r in df.collect()}


def test_newest_wins_orders_by_time_then_kind_then_delivery(spark):
    st = state(spark, [("a", T0, "1.00", "I"), ("b", T0, "2.00", "I"), ("c", T0, "3.00", "I")])
    fd = feed(spark, [
        ("a", "2025-03-01T09:00:00Z", "9.00", "U", 1, 1, "f1"),   # older than stored: loses
        ("b", "2025-03-01T10:00:00Z", "9.00", "D", 1, 2, "f1"),   # same time, D > I: wins
        ("c", "2025-03-01T10:00:00Z", "9.00", "I", 1, 3, "f1"),   # exact tie: stored wins
        ("d", "2025-03-01T11:00:00Z", "4.00", "I", 1, 4, "f1"),
        ("d", "2025-03-01T11:00:00Z", "5.00", "D", 1, 5, "f1"),   # insert then delete at one instant
        ("e", "2025-03-01T11:00:00Z", "6.00", "U", 1, 6, "f1"),
        ("e", "2025-03-01T11:00:00Z", "7.00", "U", 2, 1, "f2"),   # later batch wins a tie
    ])
    out = by_key(ch.apply_newest(st, valid_transaction_changes(fd), "tx_id", RUN, TXN_STATE_COLUMNS))
    assert out["a"]["amount"] == Decimal("1.00") and out["a"]["ingest_ts"] == T0
    assert out["b"]["op"] == "D" and out["b"]["ingest_ts"] == RUN
    assert out["c"]["amount"] == Decimal("3.00") and out["c"]["ingest_ts"] == T0
    assert out["d"]["op"] == "D"
    assert out["e"]["amount"] == Decimal("7.00")
    assert len(out) == 5


def test_delete_is_not_final(spark):
    st = state(spark, [("a", T0, "1.00", "D")])
    fd = feed(spark, [("a", "2025-03-02T00:00:00Z", "8.00", "U", 3, 1, "f3")])
    out = by_key(ch.apply_newest(st, valid_transaction_changes(fd), "tx_id", RUN, TXN_STATE_COLUMNS))
    assert out["a"]["op"] == "U" and out["a"]["amount"] == Decimal("8.00")


def test_newest_wins_ignores_order_splits_and_replays(spark):
    """Few keys, times and kinds make many ties; every seed is one set of keys."""
    rows, rng = [], random.Random(7)
    for seed in range(150):
        for i in range(12):
            t = f"2025-03-01T1{rng.randrange(2)}:00:00Z"
            rows.append((f"s{seed}k{rng.randrange(3)}", t, f"{rng.randrange(1, 99)}.50", rng.choice("IUD"),
                         rng.randrange(1, 4), i, f"f{rng.randrange(2)}"))
    given = state(spark, [(f"s{i}k0", T0, "1.00", "I") for i in range(150)])
    kept = [c for c in STORED_TXN_COLUMNS if c != "ingest_ts"]

    def after(stored, lines):
        new = ch.apply_newest(stored, valid_transaction_changes(feed(spark, lines)), "tx_id", RUN, STORED_TXN_COLUMNS)
        return spark.createDataFrame(new.collect(), new.schema)

    given = given.selectExpr("*", "CAST(NULL AS STRING) AS src_file", "CAST(NULL AS INT) AS batch_no", "CAST(NULL AS INT) AS line_no")
    whole = set(after(given, rows).select(*kept).collect())
    rng.shuffle(rows)
    parts = given
    for lines in (rows[:700], rows[700:], rows[:900]):
        parts = after(parts, lines)
    assert set(parts.select(*kept).collect()) == whole


def test_three_clause_merge_outcomes(spark):
    st = state(spark, [("a", T0, "1.00", "I"), ("b", T0, "2.00", "I"), ("c", T0, "3.00", "I"),
                       ("c", T0, "3.50", "I")])  # c stored twice
    src = feed(spark, [
        ("a", "2025-02-01T00:00:00Z", "5.00", "U", 1, 1, "f"),   # matched, older: still replaces
        ("b", "2025-03-02T00:00:00Z", "5.00", "D", 1, 2, "f"),   # matched delete: removed
        ("c", "2025-03-02T00:00:00Z", "6.00", "U", 1, 3, "f"),   # both stored copies replaced
        ("d", "2025-03-02T00:00:00Z", "7.00", "D", 1, 4, "f"),   # unmatched delete: ignored
        ("e", "2025-03-02T00:00:00Z", "8.00", "I", 1, 5, "f"),   # unmatched insert
        ("e", "2025-03-02T00:00:00Z", "8.00", "I", 1, 6, "f"),   # repeated: inserted again
        (None, "2025-03-02T00:00:00Z", "9.00", "I", 1, 7, "f"),  # null key: inserted
        ("a2", "2025-03-02T00:00:00Z", "9.00", "x", 1, 8, "f"),  # unknown op: ignored
    ])
    from ledgerlake.operators.validate import type_transactions
    out = ch.merge_rows(st, type_transactions(src, RUN), ["tx_id"], TXN_STATE_COLUMNS, op_col="op")
    rows = out.collect()
    keys = sorted((r["tx_id"] or "") for r in rows)
    assert keys == ["", "a", "c", "c", "e", "e"]
    amounts = {r["tx_id"]: r["amount"] for r in rows}
    assert amounts["a"] == Decimal("5.00") and amounts["c"] == Decimal("6.00")


def test_merge_fails_on_multiple_matches(spark):
    st = state(spark, [("a", T0, "1.00", "I")])
    src = feed(spark, [("a", "2025-03-02T00:00:00Z", "5.00", "U", 1, 1, "f"),
                       ("a", "2025-03-03T00:00:00Z", "6.00", "U", 1, 2, "f")])
    from ledgerlake.operators.validate import type_transactions
    with pytest.raises(ch.MergeCardinalityError):
        ch.merge_rows(st, type_transactions(src, RUN), ["tx_id"], TXN_STATE_COLUMNS, op_col="op")


def test_keyed_upsert_later_batch_wins_and_stores_any_op(spark):
    st = state(spark, [("a", T0, "1.00", "I")]).drop("ingest_ts")
    src = feed(spark, [("a", "2025-03-05T00:00:00Z", "2.00", "U", 1, 1, "f1"),
                       ("a", "2025-03-01T00:00:00Z", "3.00", "zz", 2, 1, "f2"),
                       (None, "2025-03-01T00:00:00Z", "3.00", "I", 2, 2, "f2")])
    from ledgerlake.operators.validate import type_transactions_pattern
    cols = [c for c in TXN_STATE_COLUMNS if c != "ingest_ts"]
    typed = type_transactions_pattern(src, keep=["src_file", "batch_no", "line_no"])
    out = ch.upsert_latest(st, typed, "tx_id", cols).collect()
    assert len(out) == 1 and out[0]["op"] == "zz" and out[0]["amount"] == Decimal("3.00")
