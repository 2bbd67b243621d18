"""Merchant periods, payments placed in them, and records that carry merchants
to another system.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import changes as ch
from ledgerlake.operators import feeds, history, revenue, validate
from ledgerlake.schemas import MERCHANT_CHANGES_SCHEMA, MERCHANT_STATE_COLUMNS, MERCHANT_STATE_SCHEMA, TXN_STATE_SCHEMA

T0 = dt.datetime(2025, 3, 1)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _feed(spark, seed, merchants=40, lines=300):
    """Few instants and values, so that ties, repeats and gaps are common."""
    rng = random.Random(seed)
    stored = [(f"m{i}", _at(60), rng.choice(["1", None]), "DE", rng.choice([True, None]), rng.choice("IUD"), T0) for i in range(0, merchants, 2)]
    rows = [(f"m{rng.randrange(merchants)}", _at(30 * rng.randrange(80)).strftime("%Y-%m-%dT%H:%M:%SZ"), rng.choice(["1", "2", None]),
             "DE", rng.choice([True, None]), rng.choice("IUUUD"), f"f{rng.randrange(2)}", rng.randrange(3), n) for n in range(lines)]
    return (spark.createDataFrame(stored, MERCHANT_STATE_SCHEMA), stored,
            spark.createDataFrame(rows + rows[:20], MERCHANT_CHANGES_SCHEMA), rows)


def _attributes_at(stored, rows, merchant, instant):
    """The version that holds at an instant, from all versions up to it."""
    versions = [(r[1], "IUD".index(r[5]), 1, 0, 0, "", r[2:5], r[5]) for r in stored if r[0] == merchant]
    versions += [(dt.datetime.fromisoformat(r[1][:-1]), "IUD".index(r[5]), 0, r[7], r[8], r[6], r[2:5], r[5]) for r in rows if r[0] == merchant]
    past = [v for v in versions if v[0] <= instant]
    last = max(past, key=lambda v: v[:6], default=None)
    return None if last is None or last[7] == "D" else last[6]


def test_periods_hold_what_was_known_at_each_instant(spark):
    state, stored, changes, rows = _feed(spark, 1)
    valid = validate.valid_merchant_changes(changes, once=False)
    periods = {}
    for r in history.merchant_history(state, valid).collect():
        periods.setdefault(r.merchant_id, []).append((r.valid_from, r.valid_to or dt.datetime.max, (r.mcc, r.country, r.is_active)))
    for merchant in {r[0] for r in stored + rows}:
        own = sorted(periods.get(merchant, []), key=lambda p: p[0])
        assert all(a[1] <= b[0] and (a[1] < b[0] or a[2] != b[2]) for a, b in zip(own, own[1:]))
        for minutes in range(0, 2500, 15):
            found = [p[2] for p in own if p[0] <= _at(minutes) < p[1]]
            expected = _attributes_at(stored, rows, merchant, _at(minutes))
            assert found == ([] if expected is None else [expected])
    live = revenue.live(ch.newest_rows(state, valid, "merchant_id"))
    assert {r[0] for r in live.select("merchant_id").collect()} == {m for m, own in periods.items() if any(p[1] == dt.datetime.max for p in own)}


def test_revenue_goes_to_the_segment_of_its_time(spark):
    state, stored, changes, rows = _feed(spark, 2)
    rng = random.Random(5)
    payments = [(f"t{i}", _at(rng.randrange(2500)), rng.choice(["m0", "m0", f"m{rng.randrange(42)}", None]), "u", Decimal(rng.randrange(1, 999)) / 100 if i % 7 else None,
                 "USD", rng.choice(["APPROVED", "DECLINED", None]), "I", T0) for i in range(600)]
    expected = {}
    for _, at, merchant, _, amount, _, status, _, _ in payments:
        mcc, country, _ = _attributes_at(stored, rows, merchant, at) or (None, None, None)
        gross, n = expected.get((at.date(), country, mcc), (Decimal(0), 0))
        expected[at.date(), country, mcc] = gross + (amount or 0 if status == "APPROVED" else 0), n + 1
    periods = history.merchant_history(state, validate.valid_merchant_changes(changes))
    found = history.segment_revenue(spark.createDataFrame(payments, TXN_STATE_SCHEMA), periods)
    assert {(r.dt, r.country, r.mcc): (r.gross_amount, r.tx_cnt) for r in found.collect()} == expected


def test_sync_records_bring_a_copy_up_to_date(spark):
    state, _, changes, _ = _feed(spark, 3)
    current = ch.newest_rows(state, validate.valid_merchant_changes(changes), "merchant_id").select(*MERCHANT_STATE_COLUMNS)
    live = lambda df: Counter(map(tuple, revenue.live(df).select("merchant_id", "mcc", "country", "is_active").collect()))
    for copy in (state, state.limit(0), revenue.live(state)):
        records = feeds.merchant_sync(current, copy)
        source = validate.type_merchants(records, T0)
        merged = ch.merge_rows(copy, source, ["merchant_id"], MERCHANT_STATE_COLUMNS, op_col="op")
        assert live(merged) == live(current)
    snapshot = feeds.merchant_sync(current, state.limit(0))
    assert snapshot.where("op <> 'I'").count() == 0 and snapshot.count() == revenue.live(current).count()
    assert feeds.merchant_sync(current, current).count() == 0


def test_tracks_beside_the_correct_figures(spark, tmp_path):
    """One merchant is delivered twice, one payment updated, one deleted."""
    line = lambda k, op, n, amount="5.00": (k, "2025-03-30T08:00:00Z", "m", "u", amount, "USD", "APPROVED", op, "f", 1, n)
    spark.createDataFrame([line("a", "I", 1), line("b", "I", 2), line("b", "U", 3, "7.00"), line("c", "I", 4), line("c", "D", 5)],
                          "tx_id string, event_time string, merchant_id string, user_id string, amount string, currency string, "
                          "status string, op string, src_file string, batch_no int, line_no int").write.parquet(f"{tmp_path}/txn_changes.parquet")
    spark.createDataFrame([("m", "2025-03-01T00:00:00Z", "1", "DE", True, "I", "g", 1, 1), ("m", "2025-03-02T00:00:00Z", "2", "DE", True, "U", "g", 1, 2)],
                          MERCHANT_CHANGES_SCHEMA).write.parquet(f"{tmp_path}/merchant_changes.parquet")
    (row,) = jobs.compare_tracks(spark, str(tmp_path)).collect()
    assert (row.merge_gross, row.merge_cnt) == (44, 8)  # a, b twice and c, once for each version of m
    assert (row.upsert_gross, row.upsert_cnt) == (12, 3)
    assert (row.correct_gross, row.correct_cnt) == (12, 2)
