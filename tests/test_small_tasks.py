"""Jobs keep the rows of one task few."""

from ledgerlake import jobs


def test_jobs_read_and_shuffle_small_pieces(spark, small_tables):
    jobs.feed_batch_stats(spark, small_tables)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes")) <= 32 << 20
    assert int(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")) <= 16 << 20


def _deals_rows_first(df, work):
    """Whether rows leave the tasks that read them before `work` holds them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rindex(work) < plan.rindex("Exchange hashpartitioning")


def test_distinct_lines_are_not_held_where_they_are_read(spark, small_tables):
    assert _deals_rows_first(jobs.distinct_change_lines(spark, small_tables), "HashAggregate")


def test_missed_changes_are_not_held_where_they_are_read(spark, small_tables):
    assert _deals_rows_first(jobs.missed_late_changes(spark, small_tables), "HashAggregate")


def test_versions_are_not_sorted_where_they_are_read(spark, small_tables):
    assert _deals_rows_first(jobs.repeated_charges(spark, small_tables), "WindowGroupLimit")
    assert _deals_rows_first(jobs.latest_per_key(spark, small_tables), "WindowGroupLimit")
