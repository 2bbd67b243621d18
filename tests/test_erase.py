"""Erasing users.  All users, payments and broken lines are made up for the tests."""

import datetime as dt
import json
import os

from ledgerlake.operators.validate import valid_transaction_changes
from ledgerlake.plans import erase, ingest
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import TXN_CHANGES_SCHEMA, TXN_STATE_SCHEMA
from ledgerlake.session import run_folder
from ledgerlake.sources import jsonl
from ledgerlake.sources.tables import read_table

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)

LINES = [
    # line as delivered, line after erasing u_1 and 77
    ('{"tx_id": "a", "user_id": "u_1", "amount": 1.50, "note": "u_1 \\u00e9 }{"}', '{"tx_id": "a", "user_id": "erased", "amount": 1.50, "note": "u_1 \\u00e9 }{"}'),
    ('{"user_id":"u\\u005f1","more":{"user_id":"u_1"}}', '{"user_id":"erased","more":{"user_id":"u_1"}}'),
    ('{"more":[{"user_id":"u_1"}],"user\\u005fid" : 77}', '{"more":[{"user_id":"u_1"}],"user\\u005fid" : "erased"}'),
    ('{"user_id":"u_12"}', '{"user_id":"u_12"}'),
    ('{"tx_id":"u_1","user_id":null}', '{"tx_id":"u_1","user_id":null}'),
    ('{"tx_id": "b", "user_id": "u_1", "am', ""),
    ("<html>502</html>", "<html>502</html>"),
    ("", ""),
    (None, None),
    ('﻿{"user_id":"u_1","payload":"' + "\\n\\\"x" * 50_000 + '"}', '﻿{"user_id":"erased","payload":"' + "\\n\\\"x" * 50_000 + '"}'),
]


def _stored(spark, lines):
    wh = Warehouse(spark, run_folder(spark, "erase_test"))
    at = dt.datetime(2025, 3, 1, 8)
    state = [("a", at, "m", "u_1", None, "USD", "APPROVED", "I", at), ("b", None, "m", "u_1", None, "USD", "APPROVED", "I", at),
             ("c", at + dt.timedelta(days=1), "m", "u_2", None, "USD", "APPROVED", "I", at), ("d", at, "m", None, None, "USD", "APPROVED", "I", at)]
    ingest.create_transactions(wh, spark.createDataFrame(state, TXN_STATE_SCHEMA))
    changes = [("a", "2025-03-01T08:00:00Z", "m", u, "1.00", "USD", "APPROVED", "U", f, 1, n) for n, (u, f) in enumerate(
        [("u_1", "x/1.jsonl"), ("u_1", "x/1.jsonl"), ("u_2", "x/1.jsonl"), ("u_2", "y's.jsonl"), ("u_1", None), (None, None)])]
    erase.keep_delivery(wh, spark.createDataFrame(changes, TXN_CHANGES_SCHEMA), "txn_changes")
    rows = [("late.jsonl", n, line) for n, line in enumerate(lines)]
    erase.keep_delivery(wh, spark.createDataFrame(rows, "src_file string, line_no int, line string"), "txn_raw_lines")
    return wh


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_the_user_id_goes_and_a_second_run_changes_nothing(spark):
    wh = _stored(spark, [before for before, _ in LINES])
    untouched = {t: {f for f in wh.table(t).where(c).select("_metadata.file_path").distinct().toPandas()["file_path"]}
                 for t, c in (("transactions", "tx_id = 'c'"), ("txn_changes", "src_file LIKE 'y%'"))}
    assert _rows(erase.erase_users(wh, ["u_1", "77"])) == sorted([
        ("transactions", "2025-03-01", 1), ("transactions", None, 1), ("txn_changes", "x/1.jsonl", 2), ("txn_changes", None, 1),
        ("txn_raw_lines", "late.jsonl", 5)], key=repr)
    assert [r[0] for r in wh.table("txn_raw_lines").orderBy("line_no").select("line").collect()] == [after for _, after in LINES]
    assert _rows(wh.table("transactions").select("tx_id", "user_id")) == [("a", "erased"), ("b", "erased"), ("c", "u_2"), ("d", None)]
    assert wh.table("txn_changes").count() == 6 and wh.table("txn_changes").where("user_id = 'u_1'").count() == 0
    for table, files in untouched.items():
        assert files <= set(wh.table(table).select("_metadata.file_path").distinct().toPandas()["file_path"])
    old = [r[0] for r in wh.table(erase.OLD_FILES).select("path").distinct().collect()]
    assert len(old) == 5 and all(os.path.exists(p.removeprefix("file:").replace("//", "/")) for p in old)
    assert _rows(erase.erase_users(wh, ["u_1", "77"])) == []


def test_replaying_erased_deliveries_gives_the_same_state(spark, small_tables):
    tx, changes, lines = (read_table(spark, small_tables, t) for t in ("txn_state", "txn_changes", "txn_raw_lines"))
    user = json.loads(lines.where("line LIKE '{%}'").first()["line"])["user_id"]

    def replayed(state, changes, lines, name):
        wh = Warehouse(spark, run_folder(spark, name))
        ingest.create_transactions(wh, state)
        good, _ = jsonl.parse_late_lines(lines)
        ingest.apply_transaction_rows(wh, ingest.with_late_lines(valid_transaction_changes(changes, once=False), good), RUN)
        return wh.table("transactions").drop("ingest_ts")

    wh = Warehouse(spark, run_folder(spark, "erase_replay"))
    ingest.create_transactions(wh, tx)
    erase.keep_delivery(wh, changes, "txn_changes")
    erase.keep_delivery(wh, lines, "txn_raw_lines")
    assert erase.erase_users(wh, [user]).where("source = 'txn_raw_lines'").count() == 1
    before = replayed(tx, changes, lines, "replay_before")
    after = replayed(wh.table("transactions"), wh.table("txn_changes").drop(erase.FILE), wh.table("txn_raw_lines").drop(erase.FILE), "replay_after")
    assert _rows(before.drop("user_id")) == _rows(after.drop("user_id"))
    assert after.where(after.user_id == user).count() == 0 < before.where(before.user_id == user).count()


def test_many_delivered_files_share_few_folders(spark):
    wh = Warehouse(spark, run_folder(spark, "erase_groups"))
    rows = spark.range(300).selectExpr("concat('file', id) AS src_file", "1 AS line_no", "'{}' AS line")
    erase.keep_delivery(wh, rows, "txn_raw_lines", 4)
    assert len(wh.partition_values("txn_raw_lines", erase.FILE)) == 4
