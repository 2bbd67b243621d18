"""Exact deduplication by deterministic block naming.

A normalised text is cut into fixed-size blocks.  Equal blocks get one integer
name: Spark sorts them and each sorted run of equal blocks takes the next
number.  Adjacent names are then paired and the pairs named in the same way,
halving the length each time, until every document has a single name.  Names
are injective at each level, so two documents share their last name exactly if
their normalised texts are equal; no hash collision can join different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text_bytes import BLANKS

#: Names given by one task; the task's number makes the upper part of a name.
NAMES_PER_TASK = 1 << 40

#: A block or pair of one text: smallest id and digest of the text's copies in
#: one Arrow batch, that batch's number, how many copies, place in the text.
_ITEM_COLUMNS = ["first_id", "text_sha256", "unit", "copies", "at"]
_ITEM = "first_id long, text_sha256 string, unit long, copies long, at long"


def single_blanks(text: str | None) -> bytes:
    """UTF-8 text with every run of blanks replaced by one space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return b""
    words = b" ".join(data.split())
    if not words:
        return b" "
    return b" " * (data[0] in BLANKS) + words + b" " * (data[-1] in BLANKS)


def _local_copies(batch: pa.RecordBatch) -> tuple[dict[bytes, list[int]], list[int]]:
    """Rows of an Arrow batch by normalised text, and the batch's ids."""
    ids, groups = batch.column(0).to_pylist(), {}
    for row, text in enumerate(batch.column(1)):
        groups.setdefault(single_blanks(text.as_py()), []).append(row)
    return groups, ids


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document with the first of its copies within the same batch."""
    for batch in batches:
        groups, ids = _local_copies(batch)
        out = [(ids[row], min(ids[r] for r in rows), sha)
               for text, rows in groups.items() for sha in [hashlib.sha256(text).hexdigest()] for row in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
            ["doc_id", "first_id", "text_sha256"])


def _blocks(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of one document per distinct text of a batch."""
        for number, batch in enumerate(batches):
            unit = TaskContext.get().partitionId() << 32 | number
            groups, ids = _local_copies(batch)
            rows = []
            for text, copies in groups.items():
                first, sha = min(ids[r] for r in copies), hashlib.sha256(text).hexdigest()
                rows += [(first, sha, unit, len(copies), at // size, text[at:at + size])
                         for at in range(0, max(len(text), 1), size)]
                if len(rows) >= 1000:
                    yield _block_batch(rows)
                    rows = []
            yield _block_batch(rows)
    return cut


def _block_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                      [*_ITEM_COLUMNS, "content"])


def _name_runs(key_columns: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the runs of equal keys of a sorted partition; the keys are
        the last columns and are replaced by the name."""
        next_name, last = TaskContext.get().partitionId() * NAMES_PER_TASK - 1, None
        for batch in batches:
            kept = batch.num_columns - key_columns
            names = []
            for key in zip(*(batch.column(k).to_pylist() for k in range(kept, batch.num_columns)), strict=True):
                if key != last:
                    next_name, last = next_name + 1, key
                names.append(next_name)
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], pa.array(names, pa.int64())],
                                             [*batch.schema.names[:kept], "name"])
    return name


def _named(items: DataFrame, *keys: str) -> DataFrame:
    """Give rows with equal keys one integer name, different from all others."""
    parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (items.select(*_ITEM_COLUMNS, *keys).repartition(parts, *keys).sortWithinPartitions(*keys)
            .mapInArrow(_name_runs(len(keys)), f"{_ITEM}, name long"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = 8192) -> DataFrame:
    """Group documents whose texts are equal up to the length of blank runs.

    Returns one row per row of `docs` with a non-null id: `doc_id`, `keep_id`
    (smallest id of the group), `group_size`, `kept` and `text_sha256` of the
    normalised text.  A null text counts as empty, so all null and empty texts
    are one group.  Rows that repeat an id are members like any other, and all
    rows with the kept id count as kept.  Other columns are ignored; an empty
    table gives an empty result.

    Copies that meet in one Arrow batch are folded before the shuffle, so a
    text that makes up a third of all rows reaches a naming task once per
    batch, not once per row.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    items = _named(docs.mapInArrow(_blocks(block_bytes), f"{_ITEM}, content binary"), "content")
    for _ in range(max(0, -(-longest // block_bytes) - 1).bit_length()):
        pairs = (items.groupBy(*_ITEM_COLUMNS[:-1], F.shiftright("at", 1).alias("pair"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                      F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"))
                 .withColumnRenamed("pair", "at"))
        items = _named(pairs, "left", "right")
    groups = items.selectExpr("first_id", "text_sha256", "min(first_id) over (partition by name) keep_id",
                              "sum(copies) over (partition by name) group_size")
    groups = groups.groupBy("first_id", "text_sha256").agg(F.min("keep_id").alias("keep_id"),
                                                           F.max("group_size").alias("group_size"))
    members = docs.mapInArrow(_members, "doc_id long, first_id long, text_sha256 string")
    return (members.join(groups, ["first_id", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay: one id per group of equal texts.  Rows
    with a null id stay, as nothing can name them."""
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept").select("doc_id")
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")
