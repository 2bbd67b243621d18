"""Cheapest repair of broken conversations.

A whole conversation is nothing, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Turns may be kept,
given another role or deleted, and empty turns may be inserted.

All turns of a conversation go to one partition, sorted, and stream through a
task.  It carries a small dynamic program across Arrow batches: for each role
that the repaired turns may end with, the cheapest cost and a running hash.  The
choices made, four bytes a turn, are spilled to a file of the task once a
conversation is long, so memory doesn't grow with a conversation's turns.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

#: What the repaired turns end with: nothing yet, or a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The turn that may follow.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: What can happen at one turn, in the order of its code in a back pointer.
MOVES = (DELETE, KEEP, REROLE, INSERT + KEEP, INSERT + REROLE)

#: Bytes of back pointers held in memory.
POINTER_BYTES = 1 << 20

_BLANK_CHARACTERS = " \t\n\v\f\r"
_REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string, roles string")


def _kept(state: int, initial: str) -> int | None:
    """What the turns end with after keeping one with this initial."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


@lru_cache(maxsize=None)
def _step(costs: tuple, order: tuple, initial: str, fault: int) -> tuple[int, tuple, tuple, tuple]:
    """One turn of the dynamic program.

    `costs` holds the cost of each ending above the cheapest (None: out of
    reach) and `order` ranks their edits in text order; edits of different
    endings always differ, and none is the start of another.  Returns what the
    cheapest cost grows by, both tuples after the turn, and for each reachable
    ending (ending, former ending, code of the move).
    """
    found: dict[int, tuple] = {}
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for state, cost in enumerate(costs):
        if cost is None:
            continue
        after_insert = NEXT[state]
        moves = [(DELETE, state, DELETE_COST)]
        if fault not in (BLANK, DUPLICATE):
            moves += [(KEEP, _kept(state, initial), extra), (REROLE, NEXT[state], REROLE_COST + extra),
                      (INSERT + KEEP, _kept(after_insert, initial), INSERT_COST + extra),
                      (INSERT + REROLE, NEXT[after_insert], INSERT_COST + REROLE_COST + extra)]
        for letters, ending, price in moves:
            if ending is not None:
                way = (cost + price, order[state], letters, state)
                found[ending] = min(found.get(ending, way), way)
    least = min(way[0] for way in found.values())
    ranked = sorted(found, key=lambda ending: found[ending][1:3])
    return (least, tuple(found[e][0] - least if e in found else None for e in range(4)),
            tuple(ranked.index(e) if e in found else None for e in range(4)),
            tuple((e, way[3], MOVES.index(way[2])) for e, way in found.items()))


class _Conversation:
    """Running repair of one conversation."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.cost = conv_id, 0
        self.costs, self.order = (0, None, None, None), (0, None, None, None)
        self.hashes = {START: hashlib.sha256()}
        self.pointers, self.file, self.turns = bytearray(), None, 0
        self.faults, self.illegal, self.initial = [0, 0, 0, 0], 0, None
        self.first_number = self.number = None
        self.numbers = 0

    def add(self, turn: str | None, role: str, text: str, fault: int) -> None:
        if turn is not None and turn != self.number:
            self.first_number = self.first_number or turn
            self.number, self.numbers = turn, self.numbers + 1
        initial = role[:1]
        if self.turns and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial, self.turns = initial, self.turns + 1
        self.faults[fault] += 1
        least, self.costs, self.order, ways = _step(self.costs, self.order, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += least
        hashes, pointer = {}, bytearray(4)
        for ending, state, move in ways:
            pointer[ending] = state << 4 | move
            hashes[ending] = self._written(state, MOVES[move], role, text)
        self.hashes = hashes
        self.pointers += pointer
        if len(self.pointers) >= POINTER_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.write(self.pointers)
            self.pointers = bytearray()

    def _written(self, state: int, move: str, role: str, text: str):
        """Hash of the repaired turns after a move."""
        written = self.hashes[state]
        if move == DELETE:
            return written
        written = written.copy()
        for letter in move:
            if state != START:
                written.update(b"\n")
            state = NEXT[state]
            written.update(f"{role}:{text}".encode() if letter == KEEP
                           else f"{ROLE[state]}:".encode() if letter == INSERT else f"{ROLE[state]}:{text}".encode())
        return written

    def _blocks(self) -> Iterator[bytes]:
        """Blocks of back pointers, last first."""
        yield bytes(self.pointers)
        end = self.file.tell() if self.file else 0
        while end:
            end -= POINTER_BYTES
            self.file.seek(end)
            yield self.file.read(POINTER_BYTES)

    def result(self) -> tuple:
        closing = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
        cost, _, state = min((cost + INSERT_COST * len(closing[e]), self.order[e], e)
                             for e, cost in enumerate(self.costs) if cost is not None)
        written = self._written(state, closing[state], "", "") if closing[state] else self.hashes[state]
        backwards, roles = bytearray(closing[state].encode()), bytearray({SYSTEM: b"au", USER: b"a"}.get(state, b""))
        for block in self._blocks():
            for at in range(len(block) - 4, -1, -4):
                former, move = block[at + state] >> 4, MOVES[block[at + state] & 15]
                backwards += move[::-1].encode()
                if move != DELETE:
                    roles.append(b"?sua"[state])
                    if len(move) == 2:
                        roles.append(b"?sua"[NEXT[former]])
                state = former
        if self.file:
            self.file.close()
        gaps = int(self.number) - int(self.first_number) + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost + cost,
                backwards[::-1].decode(), written.hexdigest(), roles[::-1].decode())


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in _REPORT.split(", ")]
    current, done, held = None, [], 0
    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].tolist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.result())
                    held += len(done[-1][7])
                    if len(done) == 10_000 or held > POINTER_BYTES:
                        yield pd.DataFrame(done, columns=columns)
                        done, held = [], 0
                current = _Conversation(conv_id)
            current.add(*turn)
    if current is not None:
        done.append(current.result())
    yield pd.DataFrame(done, columns=columns)


def _plain(turns: DataFrame) -> DataFrame:
    """`conv_id`, `turn`, `role` and `text`, nulls of the last two as a space."""
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation.

    Takes `conv_id`, `turn`, `role` and `text`; a conversation's turns are
    ordered by `turn`, nulls first, then by role and text.  Returns `conv_id`,
    `gaps` (turn numbers that are missing), the turns that are `blank`,
    `duplicate` (role and text seen earlier) or `truncated` (no closing mark),
    each counted once by its first fault, `illegal` (neighbours that may not
    follow each other), the `cost` of the repair, its `audit` (K keep, R
    another role, D delete, I insert, in order; of equally cheap ones the first
    in text order), the hash `repaired_sha256` of the repaired turns, written as
    `role:text` lines, and `roles`, their initials.

    Blank and duplicate turns are always deleted.  Null roles and texts count as
    one space.  Rows without a conversation id form one conversation.  An empty
    table gives no rows.
    """
    blanks = F.lit(_BLANK_CHARACTERS)
    ended = F.right(F.rtrim("text", blanks), F.lit(1))
    # Both the window and the sort work inside the partitions by conversation.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = (_plain(turns).repartition("conv_id").withColumn("_copy", F.row_number().over(copies))
              .withColumn("fault", F.when(ended == "", BLANK).when(F.col("_copy") > 1, DUPLICATE)
                          .when(~ended.isin(".", "!", "?"), TRUNCATED).otherwise(0))
              .sortWithinPartitions("conv_id", *_order()))
    return (marked.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")
            .mapInPandas(_repair, _REPORT).withColumn("conv_id", F.col("conv_id").cast("long")))


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each repaired turn: its number, the place of the turn that it
    was (0: inserted), and its role unless it keeps its own."""
    for batch in batches:
        for conv_id, audit, roles in zip(*(batch[c].tolist() for c in ("conv_id", "audit", "roles"))):
            letters = np.frombuffer(audit.encode(), np.uint8)
            place = np.cumsum(letters != ord(INSERT))
            stays = letters != ord(DELETE)
            letters, place = letters[stays], np.where(letters == ord(INSERT), 0, place)[stays]
            named = np.where(np.frombuffer(roles.encode(), np.uint8) == ord("u"), "user", "assistant").astype(object)
            named[letters == ord(KEEP)] = None
            for a in range(0, len(letters), 10_000):
                part = slice(a, a + 10_000)
                yield pd.DataFrame({"conv_id": conv_id, "turn": np.arange(len(letters))[part], "place": place[part],
                                    "new_role": named[part]}).astype({"conv_id": object})


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: `conv_id`, `turn` (from 0),
    `role` and `text`.  `repairs` is what `repair_conversations` gives for the
    same turns."""
    numbered = _plain(turns).withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_order())))
    steps = repairs.select(F.col("conv_id").cast("string"), "audit", "roles").mapInPandas(
        _steps, "conv_id string, turn long, place long, new_role string").withColumn("conv_id", F.col("conv_id").cast("long"))
    same = steps["conv_id"].eqNullSafe(numbered["conv_id"]) & (steps["place"] == numbered["place"])
    return steps.join(numbered, same, "left").select(
        steps["conv_id"], steps["turn"], F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
