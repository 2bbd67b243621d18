"""Physical plans: filters and columns reach the scans, the trailing refresh
prunes day partitions, and no operator runs Python per row or pairs all rows."""

from ledgerlake import jobs
from ledgerlake.operators import revenue
from ledgerlake.plans import ingest
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.session import run_folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_filter_is_pushed_to_the_scan(spark, tables):
    text = plan(jobs.daily_revenue(spark, tables))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in text
    assert "CartesianProduct" not in text and "BatchEvalPython" not in text


def test_revenue_aggregates_before_the_merchant_join(spark, tables):
    text = jobs.daily_revenue(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    # the per-day aggregate sits below the join with the merchant dimension
    assert text.index("Join LeftOuter") < text.rindex("Aggregate")


def test_refresh_from_cutoff_prunes_day_partitions(spark, small_tables):
    wh = Warehouse(spark, run_folder(spark, "plan_test"))
    ingest.create_transactions(wh, spark.read.parquet(f"{small_tables}/txn_state.parquet"))
    tx = wh.table("transactions").where("event_date >= DATE'2025-02-27'")
    text = plan(revenue.live(tx))
    assert "PartitionFilters: [isnotnull(event_date" in text


def test_no_python_or_cartesian_operators_in_jobs(spark, tables):
    for name in ["latest_per_key", "outdated_changes", "mart_state_diff", "affected_days",
                 "unknown_merchants", "match_changes", "feed_batch_stats", "feed_delivery_lag"]:
        text = plan(getattr(jobs, name)(spark, tables))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_delivery_lag_reads_only_the_columns_it_uses(spark, tables):
    text = plan(jobs.feed_delivery_lag(spark, tables))
    # the batch clocks read two columns; the lines leave out the four
    # descriptive columns that neither validation nor the lag needs
    assert "ReadSchema: struct<event_time:string,batch_no:int>" in text
    for column in ("merchant_id", "user_id", "currency", "status"):
        assert column not in text, column
    assert "PushedFilters: [IsNotNull(tx_id), In(op, [D,I,U])" in text
