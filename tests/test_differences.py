"""The mart kept current by adding what deliveries changed.  All rows are made up
for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.operators import validate
from ledgerlake.operators.changes import newest_rows
from ledgerlake.operators.revenue import live, revenue_by_day
from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.plans.withdraw import withdraw_batch
from ledgerlake.schemas import MERCHANT_CHANGES_SCHEMA, MERCHANT_STATE_SCHEMA, TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder
from ledgerlake.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1, 10)
RUN = dt.datetime(2030, 1, 1)
FIGURES = ["dt", "merchant_id", "country", "mcc", "gross_amount", "tx_cnt"]


def _rows(df):
    return Counter(map(tuple, df.select(*FIGURES).collect()))


def _rebuilt(wh):
    return _rows(revenue_by_day(live(wh.table("transactions")), live(wh.table("merchants"))))


def _warehouse(spark, buckets=2):
    wh = Warehouse(spark, run_folder(spark, "differences_test"))
    rows = [(f"k{i}", T0 + dt.timedelta(days=i % 5), f"m{i % 3}", "u", None if i == 4 else Decimal(i), "USD", "APPROVED", "ID"[i == 6], T0)
            for i in range(0, 14, 2)]
    ingest.create_transactions(wh, spark.createDataFrame(rows, TXN_STATE_SCHEMA), index_buckets=buckets)
    merchants = [(f"m{i}", T0, "1", "DE", True, "I", T0) for i in range(2)]
    ingest.create_merchants(wh, spark.createDataFrame(merchants, MERCHANT_STATE_SCHEMA))
    refresh.create_mart(wh, revenue_by_day(live(wh.table("transactions")), live(wh.table("merchants")), T0))
    return wh


def _feeds(spark, seed, batch):
    rng = random.Random(seed)
    tx = [(f"k{rng.randrange(16)}", f"2025-03-0{rng.randrange(1, 7)}T1{rng.randrange(2)}:00:00Z", rng.choice(["m0", "m1", "m2", None]), "u",
           f"{rng.randrange(1, 99)}.50", "USD", rng.choice(["APPROVED", "DECLINED"]), rng.choice("IUD"), "f", batch, i) for i in range(12)]
    merchants = [(f"m{rng.randrange(4)}", f"2025-03-0{rng.randrange(1, 7)}T12:00:00Z", str(rng.randrange(3)), rng.choice(["DE", "FR", None]),
                  True, rng.choice("IUD"), "g", batch, i) for i in range(2)]
    return spark.createDataFrame(tx, TXN_CHANGES_SCHEMA), spark.createDataFrame(merchants, MERCHANT_CHANGES_SCHEMA)


def test_added_differences_equal_a_rebuild(spark):
    wh = _warehouse(spark)
    for batch in range(3):
        mart = refresh.update_by_difference(wh, *_feeds(spark, batch, batch), RUN)
        assert _rows(mart) == _rebuilt(wh)
    again = refresh.update_by_difference(wh, *_feeds(spark, 2, 2), dt.datetime(2031, 1, 1))
    assert _rows(again) == _rebuilt(wh)
    assert again.where("last_update_ts > '2030-06-01'").count() == 0


@pytest.mark.parametrize("cut", ["before the state", "after the state", "after the merchants", "after the mart"])
def test_a_cut_run_is_finished_by_the_next_one(spark, monkeypatch, cut):
    wh = _warehouse(spark)
    replace, publish = Warehouse.replace_partitions, Warehouse._publish

    def stopped_replace(self, table, *args, **notes):
        if (cut, table) in (("before the state", "transactions"), ("after the merchants", "revenue_mart")):
            raise OSError("stopped")
        return replace(self, table, *args, **notes)

    def stopped_publish(self, table, **pending):
        if (cut, table) in (("after the state", "transactions"), ("after the mart", "revenue_mart")):
            raise OSError("stopped")
        publish(self, table, **pending)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace_partitions", stopped_replace)
        m.setattr(Warehouse, "_publish", stopped_publish)
        with pytest.raises(OSError):
            refresh.update_by_difference(wh, *_feeds(spark, 5, 1), RUN)
    mart = refresh.update_by_difference(wh, *_feeds(spark, 6, 2), RUN)
    assert _rows(mart) == _rebuilt(wh)


def test_key_index_finds_all_stored_versions(spark):
    """With an index or without, withdrawals between deliveries included."""
    found = []
    for buckets in (0, 3):
        wh = _warehouse(spark, buckets)
        for batch in (1, 2):
            ingest.ingest_transactions(wh, _feeds(spark, batch, batch)[0], RUN, keep_replaced=True)
        withdraw_batch(wh, 2, RUN)
        ingest.ingest_transactions(wh, _feeds(spark, 3, 3)[0], RUN)
        found.append(Counter(map(tuple, wh.table("transactions").collect())))
    assert found[0] == found[1]
    assert max(Counter(r[0] for r in found[0]).values()) == 1


def test_job_equals_the_mart_of_the_new_state(spark, small_tables):
    tx, c, m, mc = (read_table(spark, small_tables, n) for n in ("txn_state", "txn_changes", "merchant_state", "merchant_changes"))
    new_tx = newest_rows(tx, validate.valid_transaction_changes(c, once=False), "tx_id")
    new_m = newest_rows(m, validate.valid_merchant_changes(mc, once=False), "merchant_id")
    assert _rows(jobs.update_mart_by_difference(spark, small_tables)) == _rows(revenue_by_day(live(new_tx), live(new_m)))
