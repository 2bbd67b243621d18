"""Vectorised helpers over the UTF-8 bytes of Arrow text columns.

Texts are handled in chunks of whole documents, so the numpy arrays of a task
stay small whatever the Arrow batch holds; one longer document is a chunk of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once.
CHUNK_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"

_rng = np.random.default_rng(20250301)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(BLANKS)] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Chunk(NamedTuple):
    """Consecutive rows of a text column: `data` holds their bytes end to end,
    row `first + i` is `data[bounds[i]:bounds[i + 1]]`."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Rows, counted from `first`, that hold the given byte positions."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 20) -> Iterator[Chunk]:
    """Cut a text column into chunks of at most `rows` texts; null texts count
    as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, first + rows)
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys one to one."""
    keys = keys ^ (keys >> np.uint64(31))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(29)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(32))


def prefix_sums(data: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial hash, with the factors that make the hash
    of `data[i:j]` equal to `(sums[j] - sums[i]) * factors[i]`."""
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * powers[:-1], out=sums[1:])
    return sums, inverses


def word_spans(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words (runs without blanks) of a chunk."""
    n = len(chunk.data)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    word = _IS_WORD[chunk.data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = chunk.bounds[(chunk.bounds > 0) & (chunk.bounds < n)]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a chunk with A-Z lower-cased, and for each
    row the index of its first word (one more entry closes the last row)."""
    starts, ends = word_spans(chunk)
    sums, inverses = prefix_sums(chunk.data, fold_case=True)
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, chunk.bounds)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of every range, end to end."""
    total = int(counts.sum())
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + shift
