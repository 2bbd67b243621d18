"""Conversation repair against a search over all edits of short made-up chats."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerlake.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place long"


def _chat(rng, n):
    """Made-up turns, many of them broken."""
    roles = ["system", "user", "assistant", "user", "assistant", "user", None, "tool", ""]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why?  ", "é…", "a:b\nc."]
    return [(rng.choice([None, t, t, t + 2]), rng.choice(roles), rng.choice(texts)) for t in range(n)]


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        out.append(1 if not shown else 2 if (role, text) in seen else 3 if shown[-1] not in ".!?" else 0)
        seen.add((role, text))
    return out


def _cheapest(turns, faults):
    """Least (cost, edits) over every way to edit, by uniform-cost search."""
    queue, done = [(0, "", 0, (), "")], set()
    while queue:
        cost, edits, at, turned, shape = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, edits, turned
        state = (at, shape[-1:], edits)
        if state in done or not re.fullmatch("s?(ua)*u?", shape) or len(edits) > 2 * len(turns) + 2:
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, edits + "I", at, (*turned, f"{role}:"), shape + role[0]))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(queue, (cost + 3, edits + "D", at + 1, turned, shape))
        if faults[at] not in (1, 2):
            extra = faults[at] == 3
            heapq.heappush(queue, (cost + extra, edits + "K", at + 1, (*turned, f"{role}:{text}"), shape + (role[:1] or "?")))
            for other in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, (*turned, f"{other}:{text}"), shape + other[0]))


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(3)
    return {i: _chat(rng, rng.randint(1, 6)) for i in range(150)} | {None: [(0, "user", "Hm?"), (1, "assistant", "Hm.")]}


def test_repair_is_the_cheapest(spark, chats, monkeypatch):
    monkeypatch.setattr(cr, "POINTER_BYTES", 8)
    rows = [(i, *turn, "x", 1) for i, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = cr.repair_conversations(table).cache()
    written = {}
    for r in sorted(cr.repaired_turns(table, repairs).collect(), key=lambda r: r.turn):
        written.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        faults = _faults(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        cost, edits, turned = _cheapest(turns, faults)
        r = found[i]
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(k) for k in (1, 2, 3))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert (r.cost, r.audit) == (cost, edits), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(turned).encode()).hexdigest()
        assert tuple(written.get(i, ())) == turned


def test_long_conversation_and_empty_table(spark):
    """Twenty thousand made-up turns, each tenth one missing."""
    turns = spark.range(20_000).where("id % 10 != 3").selectExpr(
        "7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    r = cr.repair_conversations(turns).first()
    assert (r.gaps, r.illegal, r.duplicate, r.cost) == (2000, 2000, 0, 4000)
    assert len(r.audit.replace("D", "")) % 2 == 0 and cr.repair_conversations(turns.limit(0)).count() == 0
