"""Revenue rules on small rows built here (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from ledgerlake.operators import revenue
from ledgerlake.schemas import MERCHANT_STATE_SCHEMA, TXN_STATE_SCHEMA

AS_OF = dt.datetime(2025, 3, 1, 12)
T = dt.datetime(2025, 2, 28, 10)


def test_trailing_bound_is_an_inclusive_instant_with_no_upper_bound(spark):
    rows = [(k, t, "m", "u", Decimal("1.00"), "USD", "APPROVED", "I", t) for k, t in [
        ("edge", dt.datetime(2025, 2, 27, 12)), ("before", dt.datetime(2025, 2, 27, 11, 59, 59)),
        ("future", dt.datetime(2025, 3, 9))]]
    df = spark.createDataFrame(rows, TXN_STATE_SCHEMA)
    keys = sorted(r["tx_id"] for r in revenue.trailing(df, AS_OF, 2).collect())
    assert keys == ["edge", "future"]


def test_modes_count_and_sum_as_specified(spark):
    tx = spark.createDataFrame([
        ("a", T, "m1", "u", Decimal("10.00"), "USD", "APPROVED", "I", T),
        ("b", T, "m1", "u", Decimal("5.00"), "EUR", "DECLINED", "I", T),
        ("c", T, "m1", "u", None, "USD", "APPROVED", "U", T),
        ("d", T, "m1", "u", Decimal("7.00"), "USD", "APPROVED", "D", T),
        ("e", T, "m2", "u", Decimal("2.00"), "USD", "DECLINED", "I", T),
        ("f", T, "m_unknown", "u", Decimal("1.00"), "USD", "APPROVED", "I", T),
    ], TXN_STATE_SCHEMA)
    m = spark.createDataFrame([
        ("m1", T, "5411", "LT", True, "I", T), ("m2", T, "5812", "PL", True, "D", T),
    ], MERCHANT_STATE_SCHEMA)

    def rows(mode):
        out = revenue.daily_revenue(tx, m, AS_OF, AS_OF, mode=mode).collect()
        return {(r["merchant_id"], r["country"]): (r["gross_amount"], r["tx_cnt"]) for r in out}

    assert rows("latest") == {("m1", "LT"): (Decimal("10.00"), 3), ("m2", None): (Decimal("0.00"), 1),
                              ("m_unknown", None): (Decimal("1.00"), 1)}
    assert rows("strict")[("m1", "LT")] == (Decimal("17.00"), 4)
    assert rows("strict")[("m2", "PL")] == (Decimal("0.00"), 1)
    assert rows("soft")[("m1", "LT")] == (Decimal("10.00"), 4)


def test_duplicate_merchant_multiplies_rows_in_strict_mode(spark):
    tx = spark.createDataFrame([("a", T, "m1", "u", Decimal("10.00"), "USD", "APPROVED", "I", T)],
                               TXN_STATE_SCHEMA)
    m = spark.createDataFrame([("m1", T, "5411", "LT", True, "I", T),
                               ("m1", T, "5411", "LT", True, "U", T),
                               ("m1", T, "5999", "DE", True, "U", T)], MERCHANT_STATE_SCHEMA)
    out = {(r["country"]): (r["gross_amount"], r["tx_cnt"])
           for r in revenue.daily_revenue(tx, m, AS_OF, AS_OF, mode="strict").collect()}
    assert out == {"LT": (Decimal("20.00"), 2), "DE": (Decimal("10.00"), 1)}
