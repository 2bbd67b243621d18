"""Text scoring with an interpolated modified Kneser-Ney trigram model.

A text is its words and an end mark, and two end marks stand before it, so each
token is the last word of one triple.  Spark deals the triples by their middle
word: then one task sees all words around it and can derive the lower levels from
distinct triples.  A pair counts as often as different words stand before it, a
word as often as different words do.  Triples around very frequent middle words
are dealt by more of their words, and what that splits is added up afterwards.

Each task stores its share as sorted hash arrays in the shared folder, and scoring
workers memory-map those files, so a worker reads only the pages that it searches,
however large the model is.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.packed_keys import cut_bytes, dealt, from_bytes, part_of, runs
from ledgerlake.llm.text_bytes import Chunk, chunks, mix, word_hashes
from ledgerlake.session import run_folder

#: Word hashes have 56 bits, the upper ones of 64.
_WORD_MASK = np.uint64(0xFFFFFFFFFFFFFF00)
END = np.uint64(0x1F83D9ABFB41BD00)

#: Bytes kept of the hashes of a triple's last word; of its first word, four are.
LAST_BYTES = 5
_LAST_SHIFT = np.uint64(64 - 8 * LAST_BYTES)

#: Text bytes scored at once: many tokens of a part are looked up together.
SCORED_BYTES = 4 << 20

#: Text bytes for each part of the model, which one task builds.
PART_BYTES = 32 << 20

#: Middle words around which triples are spread over parts, at most.
FREQUENT_WORDS = 200

#: Contexts that more words follow have their figures stored.
LONG = 32

#: How often a context occurs, and how many words follow it once, twice and more often.
_FIGURES = ("total", "once", "twice", "more")
_CONTEXT = np.dtype([(f, "<u8") for f in _FIGURES])
_WORD = np.dtype([("tokens", "<u8"), *((f, "<u4") for f in _FIGURES)])

_DEAL = "part int, kind int, first binary, second binary, third binary, numbers binary"
_DEAL_NAMES = ("part", "kind", "first", "second", "third", "numbers")
_DEAL_SCHEMA = pa.schema([(n, pa.int32() if n in ("part", "kind") else pa.binary()) for n in _DEAL_NAMES])
TRIPLES, BEFORE, FREQUENT_PAIRS, SUMS = range(4)


class NgramModel(NamedTuple):
    """Where the hash arrays lie, and the figures that smoothing needs."""

    folder: str
    parts: int
    spread: np.ndarray     # frequent words, sorted; triples around them are dealt by more than the middle word
    tokens: int
    words: int
    pairs: int
    distinct: int          # tokens that differ; `words` tells them apart by fewer bits
    discounts: np.ndarray  # of triples, pairs and words, for counts of 0, 1, 2 and more
    left_over: float       # mass of the word distribution that goes to all words alike
    frequent: np.ndarray   # figures of the frequent words
    contexts: np.ndarray   # figures of the pairs of two frequent words


def text_tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of a chunk's texts end to end, and where each text starts."""
    words, first = word_hashes(chunk)
    rows = len(first) - 1
    tokens = np.full(len(words) + rows, END)
    tokens[np.arange(len(words)) + np.repeat(np.arange(rows), np.diff(first))] = words & _WORD_MASK
    return tokens, first[:-1] + np.arange(rows)


def _histories(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word two before each token and the one before it."""
    before = np.concatenate([[END], tokens[:-1]])
    return np.where(before == END, END, np.concatenate([[END], before[:-1]])), before


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first + second * np.uint64(0x9FB21C651E98DF25))


def _place(spread: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each word's place among the frequent ones, or -1."""
    at = np.minimum(np.searchsorted(spread, words), len(spread) - 1)
    return np.where(spread[at] == words, at, -1)


class _Triples(NamedTuple):
    """Triples in the parts of their hashes that are shuffled."""

    first: np.ndarray   # upper 32 bits
    middle: np.ndarray
    last: np.ndarray    # upper 40 bits

    @classmethod
    def of(cls, tokens: np.ndarray) -> _Triples:
        first, middle = _histories(tokens)
        return cls(first >> np.uint64(32), middle, tokens >> _LAST_SHIFT)

    def take(self, at: np.ndarray) -> _Triples:
        return _Triples(*(x[at] for x in self))

    def places(self, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _place(spread >> np.uint64(32), self.first), _place(spread, self.middle)

    def context(self) -> np.ndarray:
        return _joined(self.middle, self.first)

    def keys(self) -> np.ndarray:
        """56 bits that keep the triples of a context together."""
        return (self.context() & np.uint64(0xFFFFFFFF)) << np.uint64(24) | self.last & np.uint64(0xFFFFFF)

    def parts(self, places: tuple[np.ndarray, np.ndarray], parts: int) -> np.ndarray:
        """Around an ordinary word, all triples share a part; around a frequent
        one, those of a context do, unless both its words are frequent."""
        first, middle = places
        context = self.context()
        return part_of(np.where(middle < 0, self.middle, np.where(first < 0, context, _joined(context, self.last))), parts)


def _pair_keys(middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """48 bits for a middle and a last word."""
    return _joined(middle, last) >> np.uint64(16)


def _row(part: int, kind: int, *values: bytes) -> dict:
    return dict(zip(_DEAL_NAMES, (part, kind, *values)))


def _deal_triples(spread: np.ndarray, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct triples of each batch with their counts, by part."""
        for batch in batches:
            tokens = np.concatenate([np.empty(0, np.uint64), *(text_tokens(c)[0] for c in chunks(batch.column(0)))])
            triples = _Triples.of(tokens)
            whole = _joined(triples.context(), triples.last)
            order = np.argsort(whole)
            starts, counts = runs(whole[order])
            triples = triples.take(order[starts])
            del tokens, whole, order
            for part, own in dealt(triples.parts(triples.places(spread), parts)):
                own = own[np.lexsort((triples.first[own], triples.middle[own]))]
                some = triples.take(own)
                heads, lengths = runs(some.middle)
                yield pa.RecordBatch.from_pylist([_row(
                    part, TRIPLES, cut_bytes(some.middle[heads] >> np.uint64(8), 7), some.first.astype("<u4").tobytes(),
                    cut_bytes(some.last, LAST_BYTES), np.concatenate([lengths, counts[own]]).astype("<u4").tobytes())], _DEAL_SCHEMA)
    return deal


def _open(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _store(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step; a task that runs again
    writes the same file again."""
    files, path = _open(folder)
    part = f"{path}/{name}.{os.getpid()}-{os.urandom(4).hex()}"
    with files.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).tobytes())
    files.move(part, f"{path}/{name}")


def _store_table(folder: str, name: str, keys: np.ndarray, counts: np.ndarray, width: int) -> None:
    """Store sorted keys with counts.  An index holds the upper 16 bits of the
    keys, arrays their lower `width` bytes and counts up to 255."""
    upper = np.searchsorted(keys >> np.uint64(8 * width), np.arange(65537, dtype=np.uint64))
    _store(folder, f"{name}-index", upper.astype("<u4"))
    _store(folder, f"{name}-low", (keys & np.uint64(0xFFFFFFFF)).astype("<u4"))
    if width == 5:
        _store(folder, f"{name}-high", (keys >> np.uint64(32)).astype(np.uint8))
    _store(folder, f"{name}-counts", np.minimum(counts, 255).astype(np.uint8))
    often = np.flatnonzero(counts >= 255)
    _store(folder, f"{name}-often", np.stack([often, counts[often]]).astype("<u8"))


def _figures(counts: np.ndarray, starts: np.ndarray, kind: np.dtype = _CONTEXT) -> np.ndarray:
    """Figures of runs of counts."""
    found = np.zeros(len(starts), kind)
    if len(starts):
        for name, values in zip(_FIGURES, (counts, counts == 1, counts == 2, counts > 2)):
            found[name] = np.add.reduceat(values.astype(np.int64), starts)
    return found


def _first_four(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def _pairs(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every distinct key one place where it stands, and its sum of numbers."""
    order = np.argsort(keys)
    starts, _ = runs(keys[order])
    return order[starts], np.add.reduceat(numbers[order].astype(np.int64), starts) if len(starts) else np.empty(0, np.int64)


class _Sums:
    """Names of the sums that all parts add to: figures of pairs of frequent
    words, of frequent words, and totals."""

    def __init__(self, frequent: int):
        self.words = 4 * frequent * frequent
        self.totals = self.words + 5 * frequent
        self.size = self.totals + 16


def _store_triples(folder: str, spread: np.ndarray, parts: int):
    def store(group: pa.Table) -> pa.Table:
        """Merge a part's triples and store them with what they tell of pairs
        and middle words; pass on what other parts have a share in."""
        part, names = group["part"][0].as_py(), _Sums(len(spread))
        found = [[np.empty(0, np.uint64)] for _ in range(4)]
        # Short keys can take two triples for one, so words are counted before triples are merged.
        seen, tokens = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for row in group.to_batches(max_chunksize=1):
            first, second, third, numbers = (row.column(c)[0].as_py() for c in _DEAL_NAMES[2:])
            heads, numbers = from_bytes(first, 7) << np.uint64(8), np.frombuffer(numbers, "<u4")
            for into, values in zip(found, (np.frombuffer(second, "<u4").astype(np.uint64), np.repeat(heads, numbers[:len(heads)]),
                                            from_bytes(third, LAST_BYTES), numbers[len(heads):])):
                into.append(values)
            seen.append(heads)
            tokens.append(np.add.reduceat(numbers[len(heads):].astype(np.int64), np.cumsum(numbers[:len(heads)], dtype=np.int64) - numbers[:len(heads)]))
        seen, tokens = np.concatenate(seen), np.concatenate(tokens)
        at, tokens = _pairs(seen, tokens)
        seen = seen[at]
        *triples, counts = map(np.concatenate, found)
        del found
        triples = _Triples(*triples)
        keys = triples.keys()
        at, counts = _pairs(keys, counts)
        triples, keys = triples.take(at), keys[at]
        _store_table(folder, f"triples-{part}", keys, counts, 5)
        first, middle = triples.places(spread)

        starts, lengths = runs(keys >> np.uint64(24))
        figures = _figures(counts, starts)
        shared = (first[starts] >= 0) & (middle[starts] >= 0)
        largest = np.maximum.reduceat(counts, starts) if len(starts) else counts
        long = ~shared & ((lengths > LONG) | (largest >= 255))
        _store(folder, f"contexts-{part}", keys[starts[long]] >> np.uint64(24))
        _store(folder, f"context-figures-{part}", figures[long])
        sums = [((first[starts[shared]] * len(spread) + middle[starts[shared]])[:, None] * 4 + np.arange(4), figures[shared].view("<u8").reshape(-1, 4))]
        frequent = middle >= 0
        place = _place(spread, seen)
        sums.append((names.words + 5 * place[place >= 0], tokens[place >= 0]))
        seen, tokens = seen[place < 0], tokens[place < 0]
        sums.append(([names.totals + 15], [len(seen)]))
        sums.append((names.totals + np.arange(4), _first_four(counts)))
        sums.append(([names.totals + 12], [counts.sum()]))

        at, before = _pairs(_joined(triples.middle, triples.last), np.ones(len(keys), np.int64))
        common = frequent[at]
        out = []
        some, values = at[common], before[common]
        for p, own in dealt(part_of(triples.last[some] << _LAST_SHIFT, parts)):
            out.append(_row(p, FREQUENT_PAIRS, middle[some[own]].astype("<u2").tobytes(), b"", cut_bytes(triples.last[some[own]], LAST_BYTES),
                            values[own].astype("<u4").tobytes()))
        at, before = at[~common], before[~common]
        pair_keys = _pair_keys(triples.middle[at], triples.last[at])
        order = np.argsort(pair_keys)
        _store_table(folder, f"pairs-{part}", pair_keys[order], before[order], 4)
        sums.append((names.totals + 4 + np.arange(4), _first_four(before)))

        order = np.argsort(triples.middle[at])
        starts, _ = runs(triples.middle[at][order])
        words = np.zeros(len(seen), _WORD)
        words[np.searchsorted(seen, triples.middle[at[order[starts]]])] = _figures(before[order], starts, _WORD)
        words["tokens"] = tokens
        _store(folder, f"words-{part}", seen)
        _store(folder, f"word-figures-{part}", words)

        last, after = _pairs(triples.last[at], np.ones(len(at), np.int64))
        last = triples.last[at[last]]
        for p, own in dealt(part_of(last << _LAST_SHIFT, parts)):
            out.append(_row(p, BEFORE, b"", b"", cut_bytes(last[own], LAST_BYTES), after[own].astype("<u4").tobytes()))
        return pa.Table.from_pylist([*out, *_sum_rows(sums, parts)], _DEAL_SCHEMA)
    return store


def _sum_rows(sums: list[tuple], parts: int) -> Iterator[dict]:
    """Sums by name, each name sent to one part."""
    name = np.concatenate([np.asarray(n, np.int64).ravel() for n, _ in sums])
    value = np.concatenate([np.asarray(v, np.int64).ravel() for _, v in sums])
    at, value = _pairs(name, value)
    for part, own in dealt(name[at] % parts):
        yield _row(part, SUMS, name[at[own]].astype("<i8").tobytes(), b"", b"", value[own].astype("<i8").tobytes())


def _store_last_words(folder: str, spread: np.ndarray):
    def store(group: pa.Table) -> pa.Table:
        """Merge a part's last words and their pairs with frequent words, store
        both, and return all sums by name."""
        part, names = group["part"][0].as_py(), _Sums(len(spread))
        last, after = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        middle, end, before = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        name, value = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for row in group.to_batches(max_chunksize=1):
            kind, first, _, third, numbers = (row.column(c)[0].as_py() for c in _DEAL_NAMES[1:])
            if kind == SUMS:
                name.append(np.frombuffer(first, "<i8"))
                value.append(np.frombuffer(numbers, "<i8"))
            elif kind == BEFORE:
                last.append(from_bytes(third, LAST_BYTES))
                after.append(np.frombuffer(numbers, "<u4").astype(np.int64))
            else:
                middle.append(np.frombuffer(first, "<u2").astype(np.int64))
                end.append(from_bytes(third, LAST_BYTES))
                before.append(np.frombuffer(numbers, "<u4").astype(np.int64))
        middle, end, before = map(np.concatenate, (middle, end, before))
        keys = _pair_keys(spread[middle], end)
        at, before = _pairs(keys, before)
        _store_table(folder, f"frequent-pairs-{part}", keys[at], before, 4)
        for j, values in enumerate((before, before == 1, before == 2, before > 2)):
            name.append(names.words + 5 * middle[at] + 1 + j)
            value.append(values.astype(np.int64))
        last, after = np.concatenate([*last, end[at]]), np.concatenate([*after, np.ones(len(at), np.int64)])
        at, after = _pairs(last, after)
        _store(folder, f"last-words-{part}", last[at])
        _store(folder, f"last-counts-{part}", after.astype("<u8"))
        name.append(names.totals + np.array([*range(4, 12), 13, 14]))
        value.append(np.array([*_first_four(before), *_first_four(after), len(after), after.sum()], np.int64))
        name, value = np.concatenate(name), np.concatenate(value)
        at, value = _pairs(name, value)
        return pa.table({"name": name[at], "value": value})
    return store


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are
    1, 2, 3 and 4; a half, one and one and a half where there are too few."""
    if min(seen) <= 0:
        return np.array([0, 0.5, 1, 1.5])
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0, *(max(0.0, min(k, k - (k + 1) * y * seen[k] / seen[k - 1])) for k in (1, 2, 3))])


def train_ngram_model(texts: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> NgramModel:
    """Count `texts`, all of them, and store the model in a new folder under
    the session's shared one.  Null texts count as empty ones.  The number of
    parts follows from the size of the texts.

    Which words are so frequent that triples around them are spread is judged by
    the thousand texts whose ids come first in a seeded order; that decides where
    triples are counted, not what is counted."""
    spark = texts.sparkSession
    folder = run_folder(spark, "ngrams")
    folder = folder if ":" in folder.split("/")[0] else f"file://{os.path.abspath(folder)}"
    files, path = _open(folder)
    files.create_dir(path)
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)
    ids = texts.select(F.col(id_col).alias("_first")).where("_first is not null").orderBy(F.xxhash64("_first", F.lit(3)), "_first").limit(1000)
    sample = texts.join(F.broadcast(ids), F.col(id_col) == F.col("_first")).select(F.explode(F.split(F.lower(text_col), r"[\x20\x09-\x0D]+")).alias("word")).where("word <> ''")
    common = [r[0] for r in sample.groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()]
    hashes = [word_hashes(c)[0] & _WORD_MASK for c in chunks(pa.array(common, pa.string()))]
    spread = np.unique(np.concatenate([*hashes, [END]]).astype(np.uint64))

    rows = (texts.select(F.col(text_col).cast("string")).mapInArrow(_deal_triples(spread, parts), _DEAL)
            .groupBy("part").applyInArrow(_store_triples(folder, spread, parts), _DEAL)
            .groupBy("part").applyInArrow(_store_last_words(folder, spread), "name long, value long")
            .groupBy("name").agg(F.sum("value").alias("value")).collect())
    names = _Sums(len(spread))
    sums = np.zeros(names.size, np.int64)
    for name, value in rows:
        sums[name] = value
    seen, (tokens, words, pairs, distinct) = sums[names.totals:names.totals + 12].reshape(3, 4), sums[names.totals + 12:].tolist()
    discounts = np.stack([_discounts(x) for x in seen])
    once, twice = seen[2][:2]
    frequent = np.zeros(len(spread), _WORD)
    for name, values in zip(_WORD.names, sums[names.words:names.totals].reshape(-1, 5).T):
        frequent[name] = values
    return NgramModel(folder, parts, spread, tokens, words, pairs, distinct + int((frequent["tokens"] > 0).sum()), discounts,
                      float(discounts[2] @ [0, once, twice, words - once - twice]), frequent,
                      sums[:names.words].astype("<u8").view(_CONTEXT))


class _HashArrays:
    """The model's files, mapped when first searched."""

    def __init__(self, folder: str):
        self.folder, self.open = folder, {}

    def array(self, name: str, dtype: str | np.dtype) -> np.ndarray:
        if name not in self.open:
            files, path = _open(self.folder)
            info = files.get_file_info(f"{path}/{name}")
            if not info.size:
                self.open[name] = np.empty(0, dtype)
            elif isinstance(files, pa.fs.LocalFileSystem):
                self.open[name] = np.memmap(info.path, dtype, "r")
            else:  # what lies elsewhere is copied once; the copy goes with the worker
                with files.open_input_stream(info.path) as source, tempfile.TemporaryFile() as copy:
                    shutil.copyfileobj(source, copy)
                    self.open[name] = np.memmap(copy, dtype, "r")
            self.open[name] = np.asarray(self.open[name])
        return self.open[name]


class _Table:
    """Keys with counts, as `_store_table` leaves them."""

    def __init__(self, arrays: _HashArrays, name: str, width: int):
        self.index, self.low, self.small = (arrays.array(f"{name}-{x}", t) for x, t in (("index", "<u4"), ("low", "<u4"), ("counts", "u1")))
        self.high = arrays.array(f"{name}-high", "u1") if width == 5 else None
        self.often, self.shift = arrays.array(f"{name}-often", "<u8").reshape(2, -1), np.uint64(8 * width)

    def lower(self, at: np.ndarray) -> np.ndarray:
        low = self.low[at].astype(np.uint64)
        return low if self.high is None else low | self.high[at].astype(np.uint64) << np.uint64(32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First place whose key is not smaller than a wanted one, the end of the
        keys that share its upper bits, and the lower bits.  Sorted keys are found
        fastest."""
        lower = keys & ((np.uint64(1) << self.shift) - np.uint64(1))
        upper = (keys >> self.shift).astype(np.int64)
        if not len(self.low):
            return np.zeros_like(upper), np.zeros_like(upper), lower
        at, end = self.index[upper].astype(np.int64), self.index[upper + 1].astype(np.int64)
        left, limit = end - at, len(self.low) - 1
        for _ in range(int(left.max(initial=0)).bit_length()):
            half = left >> 1
            smaller = (self.lower(np.minimum(at + half, limit)) < lower) & (left > 0)
            at += (half + 1) * smaller
            left = np.where(smaller, left - half - 1, half)
        return at, end, lower

    def counts(self, at: np.ndarray) -> np.ndarray:
        found = self.small[at].astype(np.int64)
        if len(often := np.flatnonzero(found == 255)):
            found[often] = self.often[1, np.searchsorted(self.often[0], at[often].astype(np.uint64))]
        return found

    def count_of(self, keys: np.ndarray) -> np.ndarray:
        at, end, lower = self.find(keys)
        inside = np.flatnonzero(at < end)
        equal = inside[self.lower(at[inside]) == lower[inside]]
        found = np.zeros(len(keys), np.int64)
        found[equal] = self.counts(at[equal])
        return found


class _Scorer:
    """Looks up tokens in the stored model."""

    def __init__(self, model: NgramModel):
        self.model, self.arrays = model, _HashArrays(model.folder)

    def words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Figures of words, and before how many words each stands."""
        model, array = self.model, self.arrays.array
        figures, before = np.zeros(len(words), _WORD), np.zeros(len(words), np.int64)
        for part, own in dealt(part_of(words, model.parts)):
            for keys, wanted, into, values in (
                    (array(f"words-{part}", "<u8"), words[own], figures, array(f"word-figures-{part}", _WORD)),
                    (array(f"last-words-{part}", "<u8"), words[own] >> _LAST_SHIFT, before, array(f"last-counts-{part}", "<u8"))):
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    hit = keys[at] == wanted
                    into[own[hit]] = values[at[hit]]
        place = _place(model.spread, words)
        figures[place >= 0] = model.frequent[place[place >= 0]]
        return figures, before

    def pairs(self, triples: _Triples, places: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """How many words stand before each pair of middle and last word."""
        model, found = self.model, np.zeros(len(triples.last), np.int64)
        keys, frequent = _pair_keys(triples.middle, triples.last), places[1] >= 0
        for name, some, deal_by in (("pairs", ~frequent, triples.middle), ("frequent-pairs", frequent, triples.last << _LAST_SHIFT)):
            some = np.flatnonzero(some)
            for part, own in dealt(part_of(deal_by[some], model.parts)):
                own = some[own]
                own = own[np.argsort(keys[own])]
                found[own] = _Table(self.arrays, f"{name}-{part}", 4).count_of(keys[own])
        return found

    def triples(self, triples: _Triples, places: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Counts of triples and figures of their contexts."""
        model = self.model
        counts, figures = np.zeros(len(triples.last), np.int64), np.zeros(len(triples.last), _CONTEXT)
        keys = triples.keys()
        for part, own in dealt(triples.parts(places, model.parts)):
            table = _Table(self.arrays, f"triples-{part}", 5)
            own = own[np.argsort(keys[own])]
            counts[own] = table.count_of(keys[own])
            contexts = keys[own] >> np.uint64(24)
            starts, lengths = runs(contexts)
            figures[own] = np.repeat(self._contexts(table, part, contexts[starts]), lengths)
        first, middle = places
        shared = (first >= 0) & (middle >= 0)
        figures[shared] = model.contexts[first[shared] * len(model.spread) + middle[shared]]
        return counts, figures

    def _contexts(self, table: _Table, part: int, contexts: np.ndarray) -> np.ndarray:
        """Figures of distinct contexts: stored ones, or those of the few
        triples that each has."""
        found = np.zeros(len(contexts), _CONTEXT)
        stored = self.arrays.array(f"contexts-{part}", "<u8")
        is_stored = np.zeros(len(contexts), bool)
        if len(stored):
            at = np.minimum(np.searchsorted(stored, contexts), len(stored) - 1)
            is_stored = stored[at] == contexts
            found[is_stored] = self.arrays.array(f"context-figures-{part}", _CONTEXT)[at[is_stored]]
        left = np.flatnonzero(~is_stored)
        at, end, lower = table.find(contexts[left] << np.uint64(24))
        sums = np.zeros((len(contexts), len(_FIGURES)), np.uint64)
        for _ in range(LONG):  # pairs of frequent words, whose figures are not here, may have more
            if not len(left):
                break
            same = np.flatnonzero(at < end)
            same = same[table.lower(at[same]) >> np.uint64(24) == lower[same] >> np.uint64(24)]
            left, at, end, lower = left[same], at[same], end[same], lower[same]
            count = table.small[at]
            sums[left, 0] += count
            sums[left, np.minimum(count, 3)] += np.uint64(1)
            at += 1
        return np.where(is_stored, found, sums.view(_CONTEXT).ravel())

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of every token after the two
        before it."""
        model = self.model
        distinct, place = np.unique(tokens, return_inverse=True)
        figures, before = self.words(np.append(distinct, END))
        triples = _Triples.of(tokens)
        places = triples.places(model.spread)
        middle = figures[np.concatenate([[len(distinct)], place[:-1]])]
        alike = 1 / (model.words + 1)
        before = before[place]
        chance = (_taken(before, model.discounts[2]) + model.left_over * alike) / model.pairs if model.pairs else np.full(len(tokens), alike)
        for discounts, count, context in ((model.discounts[1], self.pairs(triples, places), middle), (model.discounts[0], *self.triples(triples, places))):
            rest = discounts[1] * context["once"] + discounts[2] * context["twice"] + discounts[3] * context["more"]
            longer = (_taken(count, discounts) + rest * chance) / np.maximum(context["total"], 1)
            chance = np.where(context["total"] > 0, longer, chance)
        return figures["tokens"][place].astype(np.int64), np.log10(chance)


def _taken(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - discounts[np.minimum(counts, 3)], 0)


def score_texts(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of `docs`: `doc_id`, `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, `base_score` (log10 probability under
    word counts alone, a half added to each), `score` (under the trigram model)
    and `perplexity`.  A null text counts as empty, a lone end mark.  Null and
    repeated ids pass through; other columns are ignored.  Where nothing was
    learnt, scores are 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            for chunk in chunks(batch.column(1), SCORED_BYTES):
                tokens, first = text_tokens(chunk)
                count, logs = scorer.score(tokens)
                size = np.diff(np.append(first, len(tokens)))
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                total = np.add.reduceat(logs, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.first:chunk.first + len(first)], pa.array(size), pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                     pa.array(np.full(len(first), model.tokens)), pa.array(np.add.reduceat(base, first)), pa.array(total), pa.array(10 ** (-total / size))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double")
