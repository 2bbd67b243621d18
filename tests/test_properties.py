"""Laws of the mart: an incremental refresh equals a full rebuild on the days
it rebuilds, and rebuilt days count exactly the live rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators import revenue
from ledgerlake.plans import ingest, refresh
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.session import run_folder, run_time
from ledgerlake.sources.tables import read_table

COLS = ["dt", "merchant_id", "country", "mcc", "gross_amount", "tx_cnt"]


def _warehouse(spark, folder):
    wh = Warehouse(spark, run_folder(spark, "law_test"))
    ingest.create_transactions(wh, read_table(spark, folder, "txn_state"))
    ingest.create_merchants(wh, read_table(spark, folder, "merchant_state"))
    refresh.create_mart(wh, read_table(spark, folder, "revenue_mart"))
    return wh


def test_incremental_refresh_equals_full_rebuild_on_affected_days(spark, small_tables):
    wh = _warehouse(spark, small_tables)
    c = read_table(spark, small_tables, "txn_changes")
    mc = read_table(spark, small_tables, "merchant_changes")
    days = refresh.affected_day_list(wh, c, mc)
    run_ts = run_time()
    ingest.ingest_transactions(wh, c, run_ts)
    ingest.ingest_merchants(wh, mc, run_ts)
    mart = refresh.refresh_days(wh, days, run_ts)
    full = revenue.revenue_by_day(revenue.live(wh.table("transactions")),
                                  revenue.live(wh.table("merchants")), run_ts)
    pick = F.col("dt").isin(days)
    assert Counter(map(tuple, mart.where(pick).select(*COLS).collect())) == \
        Counter(map(tuple, full.where(pick).select(*COLS).collect()))


def test_rebuilt_days_count_the_live_rows(spark, small_tables):
    mart = jobs.refresh_revenue_mart(spark, small_tables)
    cutoff = dt.date(2025, 3, 28)
    counted = mart.where(F.col("dt") >= F.lit(cutoff)).agg(F.sum("tx_cnt")).first()[0]
    state = jobs.ingest_transactions(spark, small_tables)
    live = revenue.live(state).where(F.to_date("event_time") >= F.lit(cutoff)).count()
    assert counted == live


def test_rebuild_equivalence_differs_only_on_days_not_refreshed(spark, small_tables):
    diff = jobs.mart_rebuild_equivalence(spark, small_tables)
    assert diff.where(F.col("day_refreshed")).count() == 0
    # what differs lies on days the delivery leaves alone: days already stale
    # in the given mart, or days the given mart never held (older days come
    # into view when late changes extend the mart backwards)
    given = jobs.mart_state_diff(spark, small_tables)
    stale_days = {r[0] for r in given.select("dt").distinct().collect()}
    mart = read_table(spark, small_tables, "revenue_mart")
    built_days = {r[0] for r in mart.select("dt").distinct().collect()}
    for (day,) in diff.select("dt").distinct().collect():
        assert day in stale_days or day not in built_days, day
