"""What an ingestion stores on its way."""

from ledgerlake.plans import ingest
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.session import run_folder, run_time
from ledgerlake.sources.tables import read_table


def test_ingestion_stores_only_changes_that_win(spark, small_tables):
    wh = Warehouse(spark, run_folder(spark, "ingest_steps"))
    ingest.create_transactions(wh, read_table(spark, small_tables, "txn_state"))
    ingest.ingest_transactions(wh, read_table(spark, small_tables, "txn_changes"), run_time())
    stored = {t.name for t in spark.catalog.listTables(wh.database)}
    assert stored == {"transactions", "transactions__winners", "transaction_rejects"}
