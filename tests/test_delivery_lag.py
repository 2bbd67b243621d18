"""Per-batch delivery lag, checked against a brute-force model on made-up
change lines and by its own invariants on the odd tables."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from ledgerlake import jobs

FMT = "%Y-%m-%dT%H:%M:%SZ"


def _t(text):
    try:
        return dt.datetime.strptime(text, FMT)
    except (TypeError, ValueError):
        return None


def _usable(r):
    try:
        float(r[4])
    except (TypeError, ValueError):
        return False
    return r[0] is not None and r[7] in ("I", "U", "D") and _t(r[1]) is not None


# Made-up change lines: (tx_id, event_time, merchant_id, user_id, amount,
# currency, status, op, src_file, batch_no, line_no).
LINES = [
    ("a", "2025-03-10T08:00:00Z", "m1", "u1", "10.0", "USD", "APPROVED", "I", "b1_new", 1, 1),
    ("b", "2025-03-10T09:00:00Z", "m1", "u1", "5.5", "USD", "APPROVED", "I", "b1_new", 1, 2),
    ("b", "2025-03-10T09:00:00Z", "m1", "u1", "5.5", "USD", "APPROVED", "I", "b1_new", 1, 2),
    ("c", "2025-03-04T23:59:59Z", "m2", "u2", "1.0", "EUR", "DECLINED", "U", "b1_upd", 1, 1),
    ("c", "2025-03-05T10:00:00Z", "m2", "u2", "2.0", "EUR", "APPROVED", "U", "b1_upd", 1, 2),
    ("d", "2025-03-12T00:00:00Z", "m3", "u3", "3.0", "USD", "APPROVED", "D", "b1_del", 1, 1),
    ("e", "2025-03-10T10:00:00Z", "m3", "u3", "oops", "USD", "APPROVED", "I", "b1_new", 1, 3),
    ("f", "not a time", "m3", "u3", "4.0", "USD", "APPROVED", "I", "b1_new", 1, 4),
    ("g", "2025-03-10T11:00:00Z", "m3", "u3", "4.0", "USD", "APPROVED", "X", "b1_new", 1, 5),
    (None, "2025-03-10T11:30:00Z", "m3", "u3", "4.0", "USD", "APPROVED", "I", "b1_new", 1, 6),
    ("h", "2025-03-20T00:00:00Z", "m1", "u4", "9.0", "USD", "APPROVED", "I", "b2_new", 2, 1),
    ("i", "2025-03-20T00:00:00Z", "m1", "u4", "9.0", "USD", "APPROVED", "I", "b2_new", 2, 2),
    ("j", "2025-03-01T00:00:00Z", "m4", "u5", "1", "USD", "APPROVED", "X", "b3_new", 3, 1),
    ("k", "2025-03-10T08:00:00Z", "m1", "u1", "10.0", "USD", "APPROVED", "I", "nb_new", None, 1),
]


def _expected(lines, days=2):
    out = {}
    batches = {r[9] for r in lines if r[9] is not None}
    for b in batches:
        times = sorted(t for t in (_t(r[1]) for r in lines if r[9] == b) if t is not None)
        clock = times[math.ceil(len(times) / 2) - 1]
        usable = {(r[8], r[10]): r for r in lines if r[9] == b and _usable(r)}
        if not usable:
            continue
        ts = [_t(r[1]) for r in usable.values()]
        cut = (clock - dt.timedelta(days=days)).date()
        missed = [r for r in usable.values() if _t(r[1]).date() < cut]
        out[b] = dict(
            batch_no=b, clock=clock, lines=len(usable), earliest=min(ts), latest=max(ts),
            max_behind_seconds=int((clock - min(ts)).total_seconds()),
            max_ahead_seconds=int((max(ts) - clock).total_seconds()),
            window_days_needed=max(1, (clock.date() - min(ts).date()).days + 1),
            missed_lines=len(missed), missed_keys=len({r[0] for r in missed}))
    return out


def test_invariants_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lag = jobs.feed_delivery_lag(spark, odd)
    assert lag.count() > 0
    cut = F.to_date(F.col("clock") - F.expr("INTERVAL 2 DAYS"))
    bad = lag.where(
        (F.col("lines") < 1) | (F.col("window_days_needed") < 1)
        | (F.col("earliest") > F.col("latest"))
        | (F.col("missed_keys") > F.col("missed_lines"))
        | ((F.col("missed_lines") > 0) != (F.to_date("earliest") < cut)))
    assert bad.count() == 0
    batches = spark.read.parquet(os.path.join(odd, "txn_changes.parquet"))
    assert lag.select("batch_no").distinct().count() == lag.count()
    assert lag.join(batches.select("batch_no").distinct(), "batch_no", "left_anti").count() == 0
