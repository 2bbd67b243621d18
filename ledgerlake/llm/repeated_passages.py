"""Removing passages that already stand earlier in the corpus.

Every window of a fixed length of bytes has an anchor, a substring chosen by its
content alone, so equal windows have equal anchors.  Runs of windows with one
anchor form segments.  Their hashes are dealt by anchor: of equal segments all
but the first are repeats as a whole, and anchors of one segment only hold no
repeats.  For the few anchors that stand in different segments, the text around
them goes into suffix arrays, sorted by the deep-shallow method, whose common
prefixes tell which single windows are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.packed_keys import cut_bytes, dealt, from_bytes, from_tally, part_count, part_of, runs, tally
from ledgerlake.llm.suffix_order import deep_shallow_order
from ledgerlake.llm.text_bytes import Chunk, chunks, mix, prefix_sums
from ledgerlake.session import shared_root

#: Bytes of an anchor.
ANCHOR_BYTES = 32

#: Bytes kept of an anchor's hash beside the part it is dealt to, and of a segment's.
KEY_BYTES, CONTENT_BYTES = 5, 6

_SEGMENT = np.dtype([("start", "<u4"), ("windows", "u1"), ("before", "u1")])


class Segments(NamedTuple):
    """Runs of window starts that share an anchor."""

    start: np.ndarray    # first window's start, in the chunk
    windows: np.ndarray  # how many windows
    anchor: np.ndarray   # the anchor's start, in the chunk
    key: np.ndarray      # hash of the anchor
    content: np.ndarray  # hash of all bytes that the windows cover


def segments(chunk: Chunk, length: int, anchor_bytes: int) -> Segments:
    """Cut the windows of `length` bytes of each text into segments.  A
    window's anchor is the leftmost of its substrings of `anchor_bytes` with the
    smallest hash, so equal windows have equal anchors at equal offsets."""
    count = len(chunk.data) - length + 1
    if count <= 0:
        return Segments(*(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)))
    sums, inverses = prefix_sums(chunk.data, fold_case=False)
    hashes = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * inverses[:-anchor_bytes]
    # Hash above, position below: the minimum is the leftmost smallest.
    least = (hashes * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = length - anchor_bytes + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(chunk.bounds) - 1, dtype=np.int32), np.diff(chunk.bounds))
    inside = row[:count] == row[length - 1:]
    opens = inside.copy()
    opens[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    start = np.flatnonzero(opens)
    breaks = np.append(np.flatnonzero(opens | ~inside), count)
    windows = breaks[np.searchsorted(breaks, start, side="right")] - start
    anchor, end = anchor[start], start + windows + length - 1
    content = mix((sums[end] - sums[start]) * inverses[start] + windows.astype(np.uint64))
    return Segments(start, windows, anchor, mix(hashes[anchor]), content)


_DEAL = "part int, block long, counts binary, segments binary, keys binary, contents binary, ids binary, texts binary"
_DEAL_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), *((c.split()[0], pa.binary()) for c in _DEAL.split(", ")[2:])])
_FOUND = "doc_id long, text_key long, removed binary, open binary, keys binary"
_AROUND = "part int, keys binary, ids binary, segments binary, texts binary"
_AROUND_SCHEMA = pa.schema([("part", pa.int32()), *((c.split()[0], pa.binary()) for c in _AROUND.split(", ")[1:])])


def _deal_segments(length: int, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Segments of a block of documents by the part of their anchor."""
        for number, batch in enumerate(batches):
            block = TaskContext.get().partitionId() << 32 | number
            documents, items, keys, contents = [], [], [], []
            for chunk in chunks(batch.column(2)):
                found = segments(chunk, length, ANCHOR_BYTES)
                row = chunk.row_of(found.start)
                item = np.empty(len(row), _SEGMENT)
                item["start"], item["windows"], item["before"] = found.start - chunk.bounds[row], found.windows, found.anchor - found.start
                for have, new in zip((documents, items, keys, contents), (row + chunk.first, item, found.key, found.content)):
                    have.append(new)
            if not documents:
                continue
            document, item, key, content = map(np.concatenate, (documents, items, keys, contents))
            ids = batch.column(0).to_numpy().astype("<i8")
            rows = [dict(part=block % parts, block=block, ids=ids.tobytes(), texts=batch.column(1).to_numpy().astype("<i8").tobytes())]
            for part, own in dealt(part_of(key, parts)):
                counts = tally(document[own])
                rows.append(dict(part=part, block=block, ids=ids[counts[0]].tobytes(), segments=item[own].tobytes(),
                                 keys=cut_bytes(key[own], KEY_BYTES), counts=counts.tobytes(),
                                 contents=cut_bytes(content[own], CONTENT_BYTES)))
            yield pa.RecordBatch.from_pylist(rows, _DEAL_SCHEMA)
    return deal


def _judge_segments(group: pa.Table) -> pa.Table:
    """Of a part's segments, keep repeats of an earlier equal segment (marked
    by a content of 1) and first ones whose anchor has others (0)."""
    rows = group.to_pylist()
    out, rows = [r for r in rows if r["texts"]], [r for r in rows if not r["texts"]]
    if rows:
        counts = [from_tally(r["counts"]) for r in rows]
        ids = np.concatenate([np.repeat(np.frombuffer(r["ids"], "<i8"), often) for r, (_, often) in zip(rows, counts)])
        item = np.concatenate([np.frombuffer(r["segments"], _SEGMENT) for r in rows])
        key = np.concatenate([from_bytes(r["keys"], KEY_BYTES) for r in rows])
        same = mix(key * np.uint64(0x9FB21C651E98DF25) + np.concatenate([from_bytes(r["contents"], CONTENT_BYTES) for r in rows]))
        order = np.lexsort((item["start"], ids, same))
        starts, lengths = runs(same[order])
        first = np.repeat(order[starts], lengths)
        repeat = np.zeros(len(key), bool)
        repeat[order] = (ids[order] != ids[first]) | (item["start"][order] != item["start"][first])
        kinds = np.sort(key[order[starts]])
        at, number = runs(kinds)
        shared = np.isin(key, kinds[at[number > 1]])
        edges = np.cumsum([0, *(int(often.sum()) for _, often in counts)])
        for row, count, a, b in zip(rows, counts, edges, edges[1:]):
            keep = (repeat | shared)[a:b]
            if keep.any():
                out.append(row | dict(ids=None, counts=tally(np.repeat(*count)[keep]).tobytes(), segments=item[a:b][keep].tobytes(),
                                      keys=cut_bytes(key[a:b][keep], KEY_BYTES), contents=repeat[a:b][keep].astype(np.uint8).tobytes()))
    return pa.Table.from_pylist(out, _DEAL_SCHEMA)


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sorted union of spans that overlap or touch, as rows of start and end."""
    if not len(start):
        return np.empty((0, 2), "<u4")
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.append(True, start[1:] > reach[:-1])
    return np.stack([start[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(reach) - 1)]], 1).astype("<u4")


def _gather_documents(length: int):
    def gather(group: pa.Table) -> pa.Table:
        """A block's documents with their repeated spans and open segments."""
        rows = group.to_pylist()
        about = next(r for r in rows if r["texts"])
        ids, texts = np.frombuffer(about["ids"], "<i8"), np.frombuffer(about["texts"], "<i8")
        rows = [r for r in rows if r["segments"]]
        document = np.concatenate([np.empty(0, np.int64), *(np.repeat(*from_tally(r["counts"])) for r in rows)])
        item = np.concatenate([np.empty(0, _SEGMENT), *(np.frombuffer(r["segments"], _SEGMENT) for r in rows)])
        repeat = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(r["contents"], np.uint8) for r in rows)]) == 1
        key = np.concatenate([np.empty(0, np.uint64), *(from_bytes(r["keys"], KEY_BYTES) | np.uint64(r["part"] << 8 * KEY_BYTES) for r in rows)])
        order, edges, out = np.argsort(document, kind="stable"), np.cumsum(np.append(0, np.bincount(document, minlength=len(ids)))), []
        for k in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[k]:edges[k + 1]]
            gone, left = item[own[repeat[own]]], own[~repeat[own]]
            start = gone["start"].astype(np.int64)
            out.append(dict(doc_id=int(ids[k]), text_key=int(texts[k]), removed=_spans(start, start + gone["windows"] + length - 1).tobytes(),
                            open=item[left].tobytes() or None, keys=key[left].tobytes()))
        return pa.Table.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), *((c, pa.binary()) for c in ("removed", "open", "keys"))]))
    return gather


def _deal_texts(length: int, parts: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of open segments, by the part of their anchor."""
        for batch in batches:
            ids, items, keys, texts = [], [], [], []
            for row in batch.to_pylist():
                text, item = row["text"].encode("utf-8", "surrogatepass"), np.frombuffer(row["open"], _SEGMENT)
                ids.append(np.full(len(item), row["doc_id"], "<i8"))
                items.append(item)
                keys.append(np.frombuffer(row["keys"], "<u8"))
                texts += [text[a:a + n + length - 1] for a, n in zip(item["start"].tolist(), item["windows"].tolist())]
            if texts:
                doc, item, key = map(np.concatenate, (ids, items, keys))
                yield pa.RecordBatch.from_pylist([
                    dict(part=part, keys=key[own].tobytes(), ids=doc[own].tobytes(), segments=item[own].tobytes(), texts=b"".join([texts[k] for k in own.tolist()]))
                    for part, own in dealt((mix(key) % np.uint64(parts)).astype(np.int64))], _AROUND_SCHEMA)
    return deal


def repeated_windows(doc: np.ndarray, item: np.ndarray, texts: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments, by number, and window starts in their documents that repeat
    an earlier window of another segment with the same anchor.

    Two windows with their anchors at the same offset are equal if the texts
    agree far enough to the right and to the left of the anchor.  Both are read
    off suffix arrays: rows share d bytes if no neighbours between them
    share fewer."""
    width = -(-length // 8) * 8
    sizes = item["windows"].astype(np.int64) + length - 1
    anchor = np.cumsum(sizes) - sizes + item["before"]
    data = np.concatenate([np.zeros(width, np.uint8), np.frombuffer(texts, np.uint8), np.zeros(width, np.uint8)])
    steps = np.arange(width)
    right = np.where(steps < (sizes - item["before"])[:, None], data[anchor[:, None] + width + steps], 0).astype(np.uint8)
    left = np.where(steps < item["before"][:, None], data[anchor[:, None] + width - 1 - steps], 0).astype(np.uint8)
    classes = []
    for side in (right, left):
        order, common = deep_shallow_order(side)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        classes.append((common, place))
    earliest = np.lexsort((item["start"] + item["before"].astype(np.int64), doc))
    before, windows = item["before"].astype(np.int64)[earliest], item["windows"].astype(np.int64)[earliest]
    found, at = [], []
    for offset in range(length - ANCHOR_BYTES + 1):
        own = earliest[(before >= offset) & (before - offset < windows)]
        if len(own) > 1:
            (common, place), (common_left, place_left) = classes
            same = np.cumsum(common < length - offset)[place[own]] * (len(item) + 1) + np.cumsum(common_left < offset)[place_left[own]]
            _, first, which = np.unique(same, return_index=True, return_inverse=True)
            start = item["start"][own].astype(np.int64) + item["before"][own] - offset
            first = first[which]
            again = (doc[own] != doc[own[first]]) | (start != start[first])
            found.append(own[again])
            at.append(start[again])
    return (np.concatenate(found), np.concatenate(at)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def _search_texts(length: int):
    def search(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        doc = np.concatenate([np.frombuffer(r["ids"], "<i8") for r in rows])
        item = np.concatenate([np.frombuffer(r["segments"], _SEGMENT) for r in rows])
        found, start = repeated_windows(doc, item, b"".join([r["texts"] for r in rows]), length)
        order = np.lexsort((start, doc[found]))
        owner, start = doc[found][order], start[order]
        edges, counts = runs(owner)
        return pa.table({"doc_id": pa.array(owner[edges], pa.int64()),
                         "more": pa.array([_spans(start[a:a + n], start[a:a + n] + length).tobytes() for a, n in zip(edges, counts)], pa.binary())})
    return search


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated spans."""
    for batch in batches:
        out = []
        for doc_id, text, removed, more in zip(*(c.to_pylist() for c in batch.columns)):
            data = (text or "").encode("utf-8", "surrogatepass")
            both = np.frombuffer(b"".join([removed or b"", *(more or [])]), "<u4").reshape(-1, 2).astype(np.int64)
            spans = _spans(both[:, 0], both[:, 1])
            edges = [0, *spans.ravel().tolist(), len(data)]
            kept = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
            out.append((doc_id, len(data), len(data) - len(kept), len(spans), kept, spans.ravel().tolist()))
            if sum(len(x[4]) for x in out[-50:]) > 1 << 22 or len(out) >= 1000:
                yield _texts_batch(out)
                out = []
        yield _texts_batch(out)


def _texts_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts
    earlier: in a document with a smaller id, or before it in the same one.

    Texts are taken as UTF-8; matches never cross documents and are judged on
    the texts as given.  Returns one row per row of `docs` with a non-null id:
    `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs), `kept`
    (remaining bytes, which may split a character) and `spans` (start and end
    of each run).  A null text counts as empty, and texts shorter than `length`
    stay whole.  An id names one text: rows that repeat both count as one document.
    Other columns are ignored; an empty table gives an empty result.  `docs` must
    give the same rows in the same order when read again, as a stored table does.
    """
    shared_root(docs.sparkSession)
    parts = part_count(docs, text_col)
    docs = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text"))
    found = (docs.mapInArrow(_deal_segments(length, parts), _DEAL)
             .groupBy("part").applyInArrow(_judge_segments, _DEAL)
             .groupBy("block").applyInArrow(_gather_documents(length), _FOUND).dropDuplicates(["doc_id", "text_key"]).checkpoint())
    more = (docs.join(found.where("open is not null").drop("removed"), ["doc_id", "text_key"]).select("doc_id", "text", "open", "keys")
            .mapInArrow(_deal_texts(length, parts), _AROUND)
            .groupBy("part").applyInArrow(_search_texts(length), "doc_id long, more binary")
            .groupBy("doc_id").agg(F.collect_list("more").alias("more")))
    return (docs.join(found.select("doc_id", "text_key", "removed"), ["doc_id", "text_key"], "left").join(more, "doc_id", "left")
            .select("doc_id", "text", "removed", "more")
            .mapInArrow(_cut_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, spans array<long>"))
