import datetime as dt
from decimal import Decimal

from ledgerlake.functions import amount_decimal, iso_timestamp, pattern_timestamp, wire_time


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr("v").alias("r")).first()["r"]


def test_iso_timestamp_layouts(spark):
    cases = {
        "2025-03-07T10:15:00Z": dt.datetime(2025, 3, 7, 10, 15),
        "2025-03-07 10:15:00": dt.datetime(2025, 3, 7, 10, 15),
        "2025-03-07T12:15:00+02:00": dt.datetime(2025, 3, 7, 10, 15),
        "2025-03-07T10:15:00.250Z": dt.datetime(2025, 3, 7, 10, 15, 0, 250000),
        "2025-02-30T10:00:00Z": None,
        "07/03/2025 10:15": None,
        "not a time": None,
        "": None,
        "2025-03-07": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, iso_timestamp, text) == want, text


def test_pattern_timestamp_is_strict(spark):
    assert _one(spark, pattern_timestamp, "2025-03-07T10:15:00Z") == dt.datetime(2025, 3, 7, 10, 15)
    for text in ["2025-03-07 10:15:00", "2025-03-07T10:15:00.250Z", "2025-03-07T12:15:00+02:00",
                 "2025-02-30T10:00:00Z"]:
        assert _one(spark, pattern_timestamp, text) is None, text


def test_amount_rules(spark):
    cases = {"7.0": Decimal("7.00"), "20.55": Decimal("20.55"), " 15.20": Decimal("15.20"),
             "1e3": Decimal("1000.00"), "12.345": Decimal("12.35"), "-5.00": Decimal("-5.00"),
             "12,50": None, "x": None, "N/A": None, "": None, None: None,
             "99999999999999999999": None}
    for text, want in cases.items():
        assert _one(spark, amount_decimal, text) == want, text


def test_wire_time_round_trip(spark):
    df = spark.createDataFrame([("2025-03-07T10:15:09Z",)], "v string")
    out = df.select(wire_time(iso_timestamp("v")).alias("w")).first()["w"]
    assert out == "2025-03-07T10:15:09Z"
