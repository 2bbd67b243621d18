"""Every job that has a plain-SQL statement returns what DuckDB returns for
that SQL over the same tables (run-time stamps left out)."""

import os

import pytest

from compare import assert_same
from ledgerlake import jobs
from ledgerlake.operators import reference_sql, reference_sql_names

RUN_TIME_COLUMNS = {
    "daily_revenue": ["last_update_ts"], "daily_revenue_strict": ["last_update_ts"],
    "daily_revenue_soft": ["last_update_ts"], "refresh_whole_days": ["last_update_ts"],
    "refresh_revenue_mart": ["last_update_ts"], "strict_first_load": ["last_update_ts"],
    "ingest_transactions": ["ingest_ts"], "ingest_merchants": ["ingest_ts"],
    "merge_transactions": ["ingest_ts"], "merge_first_load": ["ingest_ts"],
    "soft_upsert_run": ["last_update_ts"], "refresh_affected_days": ["last_update_ts"],
    "type_transactions": ["ingest_ts"], "type_merchants": ["ingest_ts"],
    "merge_merchants": ["ingest_ts"], "merge_mart": ["last_update_ts"],
    "upsert_mart": ["last_update_ts"],
    # ties across the 20th place are interchangeable, so only the keys count
    "mart_top20": ["country", "mcc", "gross_amount", "tx_cnt", "last_update_ts"],
}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, tables, name):
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, tables, reference_sql(name), RUN_TIME_COLUMNS.get(name, ()))


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
