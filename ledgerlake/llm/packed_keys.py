"""Shuffling large sets of 64-bit keys as packed arrays.

A row per key would cost many times the key's own size, so a task deals its
keys to parts by hash range and sends one row of arrays for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose keys one part takes.
PART_BYTES = 64 << 20


def part_count(docs: DataFrame, text_col: str) -> int:
    """Parts to deal the keys of all texts to, so that one part's keys fit a task
    whatever the size of the corpus."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Hash range, from 0 to parts - 1, that each key falls into."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def dealt(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every part that occurs with the positions of its members, in order."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def tally(rows: np.ndarray) -> np.ndarray:
    """The rows that occur in a sorted array, and how often each does."""
    starts, lengths = runs(rows)
    return np.stack([rows[starts], lengths]).astype("<u4")


def from_tally(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    found, lengths = np.frombuffer(data, "<u4").astype(np.int64).reshape(2, -1)
    return found, lengths


def cut_bytes(keys: np.ndarray, width: int) -> bytes:
    """The lowest `width` bytes of each key."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def from_bytes(data: bytes, width: int) -> np.ndarray:
    keys = np.zeros((len(data) // width, 8), np.uint8)
    keys[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return keys.view("<u8").ravel()


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal keys."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]))
    return starts, np.diff(np.append(starts, len(sorted_keys)))
