"""Days that deliveries affect, noted while they are ingested.  Rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import MERCHANT_CHANGES_SCHEMA, MERCHANT_STATE_SCHEMA, TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder

RUN = dt.datetime(2030, 1, 1)


def _stored(key, day, merchant="m"):
    return (key, dt.datetime(2025, 3, day, 8), merchant, "u", Decimal(1), "USD", "APPROVED", "I", RUN)


def _change(key, day, line):
    return (key, f"2025-03-{day:02}T09:00:00Z" if day else "yesterday", "m", "u", "5", "USD", "APPROVED", "U", "f", 1, line)


@pytest.mark.parametrize("feed, merchants, expected", [
    ([("a", 9), ("a", 8), ("new", 11)], [], {1, 2, 8, 9, 11}),  # stored twice; an older change of the same key
    ([("b", 2)], [], {2, 3}),  # loses to the stored row
    ([("b", None), (None, 5)], [], set()),  # no valid change
    ([], ["n"], {4}),
    ([], [], set()),
])
def test_ingestion_notes_the_affected_days(spark, feed, merchants, expected):
    wh = Warehouse(spark, run_folder(spark, "noted_days"))
    ingest.create_transactions(wh, spark.createDataFrame(
        [_stored("a", 1), _stored("a", 2), _stored("b", 3), _stored("c", 4, "n"), _stored("d", 5)], TXN_STATE_SCHEMA))
    ingest.create_merchants(wh, spark.createDataFrame([], MERCHANT_STATE_SCHEMA))
    changes = spark.createDataFrame([_change(key, day, n) for n, (key, day) in enumerate(feed)], TXN_CHANGES_SCHEMA)
    merchant_changes = spark.createDataFrame(
        [(m, "2025-03-09T09:00:00Z", "5411", "DE", True, "U", "g", 1, n) for n, m in enumerate(merchants)], MERCHANT_CHANGES_SCHEMA)
    before, told = refresh.affected_day_list(wh, changes, merchant_changes), []

    def tell(days):
        told.append((set(days), wh.table("transactions").where("ingest_ts IS NULL OR src_file IS NOT NULL").count()))

    days = refresh.ingest_noting_days(wh, changes, merchant_changes, RUN, tell)
    assert {d.day for d in days} == expected and days == sorted(before)
    assert told == [(set(days), 0)]
