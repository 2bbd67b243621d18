"""Late JSON lines applied on top of the regular feed, checked against a
brute-force model written with the Python standard library."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from ledgerlake import jobs
from ledgerlake.sources.jsonl import parse_lines

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$")
NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
RANK = {"I": 0, "U": 1, "D": 2}


def to_time(text):
    if text is None or not ISO.match(text):
        return None
    t = text.replace(" ", "T").replace("Z", "+00:00")
    if not re.search(r"[+-]\d{2}(:?\d{2})?$", t[19:]):
        t += "+00:00"
    elif re.search(r"[+-]\d{2}$", t):
        t += ":00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def to_amount(text):
    if text is None:
        return None
    t = text.strip()
    if not NUM.match(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def valid(row):
    t, a = to_time(row["event_time"]), to_amount(row["amount"])
    if row["tx_id"] is None or row["op"] not in RANK or t is None or a is None:
        return None
    return dict(row, event_time=t, amount=a)


def late_rows(lines, rejects=None):
    """Parsed late lines, one per position; lines that are not one JSON
    object go to `rejects` as (src_file, line_no, line, reason)."""
    seen, out = set(), []
    for r in lines:
        if (r["src_file"], r["line_no"]) in seen:
            continue
        seen.add((r["src_file"], r["line_no"]))
        text = r["line"].lstrip("﻿").strip()
        try:
            obj = json.loads(text, parse_float=str, parse_int=str)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            if rejects is not None:
                rejects.append((r["src_file"], r["line_no"], r["line"],
                                "empty" if text == "" else "not_json"))
            continue
        row = {}
        for f in ["tx_id", "event_time", "merchant_id", "user_id", "amount", "currency",
                  "status", "op"]:
            v = obj.get(f)
            row[f] = None if v is None else ("true" if v is True else "false" if v is False
                                             else v if isinstance(v, str) else json.dumps(v))
        row.update(src_file=r["src_file"], line_no=r["line_no"])
        out.append(row)
    return out


def test_late_lines_brute_force(spark, small_tables):
    changes = [r.asDict() for r in spark.read.parquet(f"{small_tables}/txn_changes.parquet").collect()]
    lines = [r.asDict() for r in spark.read.parquet(f"{small_tables}/txn_raw_lines.parquet").collect()]
    state = [r.asDict() for r in spark.read.parquet(f"{small_tables}/txn_state.parquet").collect()]
    best = {}

    def offer(key, order, row):
        if key not in best or order > best[key][0]:
            best[key] = (order, row)

    for s in state:
        offer(s["tx_id"], (s["event_time"], RANK.get(s["op"], -1), 1, 0, 0, "", 0, ""), s)
    for c in changes:
        v = valid(c)
        if v:
            offer(v["tx_id"], (v["event_time"], RANK[v["op"]], 0, 0, v["batch_no"], "",
                               v["line_no"], v["src_file"]), v)
    for c in late_rows(lines):
        v = valid(c)
        if v:
            offer(v["tx_id"], (v["event_time"], RANK[v["op"]], 0, 1, 0, v["src_file"],
                               v["line_no"], v["src_file"]), v)
    cols = ["tx_id", "event_time", "merchant_id", "user_id", "amount", "currency", "status", "op"]
    want = sorted(tuple(r[c] for c in cols) for _, r in best.values())
    got = sorted(tuple(r) for r in jobs.ingest_late_lines(spark, small_tables).select(*cols).collect())
    assert got == want


def reason(row):
    if row["tx_id"] is None:
        return "null_key"
    if row["op"] not in RANK:
        return "bad_op"
    if to_time(row["event_time"]) is None:
        return "bad_time"
    if to_amount(row["amount"]) is None:
        return "bad_amount"
    return None


def test_late_line_quarantine_brute_force(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/txn_raw_lines.parquet").collect()
    lines = [r.asDict() for r in raw]
    text = {(r["src_file"], r["line_no"]): r["line"] for r in lines}
    want = []
    for row in late_rows(lines, want):
        why = reason(row)
        if why:
            key = (row["src_file"], row["line_no"])
            want.append((*key, text[key], why))
    got = jobs.quarantine_late_lines(spark, small_tables)
    assert got.columns == ["src_file", "line_no", "line", "reason"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_line_is_one_json_object(spark):
    """Lines made up for the test."""
    good = {'{"extra":{"amount":5,"tx_id":7},"tx_id":"t1","amount":"10.00"}': ("t1", "10.00"),
            '{"tx_id":"t2","extra":{"amount":5},"amount":12345678901234.50}': ("t2", "12345678901234.50"),
            '{"tx_id":7,"amount":1e3}': ("7", "1e3"),
            '{"tx_id":"007","extra":{"tx_id":7},"amount":null}': ("007", None),
            "{}": (None, None)}
    bad = ['{"tx_id":"a"}{"tx_id":"b"}', '{"tx_id":"a"},{"tx_id":"b"}', "{'tx_id':'a'}", '{"tx_id":"a"} x', '{"tx_id":"a","amount":NaN}',
           '{"tx_id":"a"} x}', "[{}]", "5", "", '{"tx_id":']
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate([*good, *bad])], "src_file string, line_no int, line string")
    found = parse_lines(lines).orderBy("line_no").collect()
    assert [(r["tx_id"], r["amount"]) for r in found[:len(good)]] == list(good.values())
    assert [r["corrupt_line"] for r in found] == [None] * len(good) + bad
