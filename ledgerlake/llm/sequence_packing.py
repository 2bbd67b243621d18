"""Packing tokenised documents into training sequences.

Pieces are dealt to groups that one task can hold.  Each group is packed by
best fit, largest piece first; a swap-based local search then moves pieces
between underfull sequences, or exchanges one for one or two for one, always
increasing the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

SEQUENCE_TOKENS = 2048
END_ID = 0

#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class FastTokenizer:
    """Token ids of a byte-level BPE vocabulary, as `tokenizers` gives them.

    `tiktoken` merges the same vocabulary, whose ids are its merge ranks, in a
    fraction of the time; texts that hold a special token's string are left to
    `tokenizers`.
    """

    def __init__(self, file: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        self.special = [x["content"] for x in content["added_tokens"]]
        # Byte-level vocabularies write printable bytes as themselves and number the others from 256.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        to_byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(to_byte.__getitem__, word)): rank for word, rank in content["model"]["vocab"].items() if word not in self.special}
        self.encode = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.whole = Tokenizer.from_file(file)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(x in text for x in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return array("I", self.encode(text)).tobytes()


def tokenize(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
             sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces that fit a sequence: `doc_id`, `piece`,
    `start`, `length` and `ids` (little-endian unsigned 32-bit).  A document is
    its text's ids and an end id; only one longer than a sequence is cut, its
    first piece taking the rest of the division.  A null text counts as empty,
    a lone end id.  Null and repeated ids pass through."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = FastTokenizer(tokenizer_file).ids, END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = ids_of(text.as_py() or "") + end
                first = (len(ids) // 4 - 1) % sequence_tokens + 1
                edges = [0, *range(first, len(ids) // 4 + 1, sequence_tokens)]
                rows += [(doc_id.as_py(), k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                held += len(ids)
                if held > 1 << 22:
                    yield _pieces(rows)
                    rows, held = [], 0
            yield _pieces(rows)
    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                      ["doc_id", "piece", "start", "length", "ids"])


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of indices into `lengths`, filled by best fit in falling length."""
    bins, by_gap, gaps = [], [[] for _ in range(capacity + 1)], 0  # bit g of gaps: some bin has g left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := gaps >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            bins[chosen].append(item)
        else:
            gap, chosen = capacity, len(bins)
            bins.append([item])
        by_gap[gap - length].append(chosen)
        gaps |= 1 << (gap - length)
    return bins


def empty_bins(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search over underfull bins.  The emptiest bin gives length away:
    it moves a piece into another bin's gap, or swaps one or two of its pieces
    for a shorter one there.  Each step raises the sum of squared fills; bins
    that run empty are dropped.  It stops at the fewest possible bins, or when
    no bin has such a step left."""
    saved = len(bins) + -int(lengths.sum()) // capacity
    if saved <= 0:
        return bins
    bins, items = [list(b) for b in bins], len(lengths)
    # A place is a piece that can be taken in exchange, or, after all pieces, a bin's bare gap.
    where, back = np.empty(items + len(bins), np.int64), np.append(lengths, np.zeros(len(bins), np.int64))
    for number, b in enumerate(bins):
        where[b] = number
    where[items:] = np.arange(len(bins))
    fills = np.bincount(where[:items], lengths, len(bins)).astype(np.int64)
    moved = True
    while moved and saved:
        moved = False
        for giver in np.argsort(fills, kind="stable").tolist():
            # What a full bin gives cannot raise the sum.
            if not 0 < fills[giver] < capacity:
                continue
            while fills[giver]:
                others = (fills > 0) & (np.arange(len(bins)) != giver)
                gaps, lead = np.where(others, capacity - fills, 0)[where], np.maximum(fills[giver] - fills, 0)[where]
                places = np.flatnonzero(gaps > lead)
                if not len(places):
                    break
                gaps, lead, returned = gaps[places], lead[places], back[places]
                alike = {}
                for x in bins[giver]:
                    alike.setdefault(int(lengths[x]), []).append(x)
                pool = [x for same in alike.values() for x in same[:2]]
                gifts = {int(lengths[list(x)].sum()): x for x in [*combinations(pool, 2), *((x,) for x in pool)]}
                best = (0, (), 0)
                for length, gift in gifts.items():
                    gain = length - returned
                    gain[(gain > gaps) | (gain <= lead)] = 0
                    at = int(gain.argmax())
                    if gain[at] > best[0]:
                        best = int(gain[at]), gift, int(places[at])
                gained, gift, at = best
                if not gained:
                    break
                moved = True
                taker, taken = int(where[at]), [at] if at < items else []
                bins[giver] = [x for x in bins[giver] if x not in gift] + taken
                bins[taker] = [x for x in bins[taker] if x not in taken] + list(gift)
                where[taken], where[list(gift)] = giver, taker
                fills[giver] -= gained
                fills[taker] += gained
            saved -= fills[giver] == 0
            if not saved:
                break
    return [b for b in bins if b]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pieces_per_group: int = 16384) -> DataFrame:
    """Place pieces (`doc_id`, `piece`, `length` and any other light columns)
    into sequences: adds `sequence_id` and the piece's `offset` in it.  Groups
    are dealt by a hash of the piece, so their number grows with the input and
    each costs at most about one sequence more than packing them together."""
    shared_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = pieces.count() // pieces_per_group + 1
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(["doc_id", "piece"], kind="stable").reset_index(drop=True)
        lengths = rows["length"].to_numpy()
        bins = empty_bins(best_fit(lengths, sequence_tokens), lengths, sequence_tokens)
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = rows.iloc[order]
        rows["sequence_id"] = (int(key[0]) << 32) + np.repeat(np.arange(len(bins)), sizes)
        rows["offset"] = ends - lengths[order] - (ends - lengths[order])[first]
        return rows[names]

    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)))
            .groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long"))
