"""Exact top-k inner-product search with norm buckets.

Vectors are sorted by length and cut into buckets.  The bucket of the longest
vectors gives every query a first k-th best score.  In each later bucket that
score and the bucket's greatest length make a local cosine threshold.  A
threshold over one skips the bucket; a high one prunes by the range that the
query's largest coordinate leaves open, a lower one by length.  What remains
is verified by whole products, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

#: Local cosine threshold from which coordinates prune better than lengths.
COORDINATE_FROM = 0.8

#: Floor of a query that has no k-th best score yet.
LOWEST = np.iinfo(np.int64).min

_HIT = "query_id long, vec_id long, score long"


def scaled_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is
    null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _to_blocks(rows_per_block: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the sorted rows of a partition in blocks."""
        seen = 0
        for batch in batches:
            numbers = (np.arange(seen, seen + batch.num_rows) // rows_per_block) + (TaskContext.get().partitionId() << 32)
            seen += batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *batch.columns], ["bucket", *batch.schema.names])
    return cut


def _matrix(rows: list[dict], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block's rows; short vectors are filled with 0."""
    vectors = np.zeros((len(rows), width), np.int64)
    for row, found in zip(vectors, rows):
        row[:len(found["vector"])] = found["vector"]
    return np.array([r["vec_id"] for r in rows]), vectors


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole-number inner products; floating point only where it is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def search_bucket(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, floor_ids: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k best of one bucket for each query, ties to smaller ids, without
    those that cannot reach the query's floor, its k-th best score so far.  An equal
    score counts only with a smaller id than the floor's, so copies of one vector
    don't come back from every bucket.  `vectors` fall in length."""
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
    own = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(floors > 0, floors / (own * lengths[0]), -1.0)
    by_coordinate = (cosine >= COORDINATE_FROM) & (cosine <= 1 + 1e-9)
    for q in np.flatnonzero(by_coordinate):
        # Angles between the query, a candidate and an axis bound each other's differences.
        focus = int(np.abs(queries[q]).argmax())
        axis, most = np.arccos(np.clip(queries[q, focus] / own[q], -1, 1)), np.arccos(min(cosine[q], 1.0)) + 1e-6
        share = vectors[:, focus] / np.maximum(lengths, 1e-12)
        near = np.flatnonzero((share >= np.cos(min(np.pi, axis + most)) - 1e-9) & (share <= np.cos(max(0.0, axis - most)) + 1e-9))
        yield _best(query_ids[q:q + 1], queries[q:q + 1], floors[q:q + 1], floor_ids[q:q + 1], ids[near], vectors[near], k)
    # Queries with like floors share a product over the vectors long enough for any of them.
    rest = np.flatnonzero(cosine < COORDINATE_FROM)
    least = np.where(floors > 0, floors / np.maximum(own, 1e-12), 0)[rest]
    rest, least = rest[np.argsort(least)], np.sort(least)
    for at in range(0, len(rest), 256):
        some = rest[at:at + 256]
        reach = int(np.searchsorted(-lengths, -(least[at] - 1e-6), side="right")) if least[at] > 0 else len(ids)
        yield _best(query_ids[some], queries[some], floors[some], floor_ids[some], ids[:reach], vectors[:reach], k)


def _best(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, floor_ids: np.ndarray, ids: np.ndarray,
          vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    ids, scores = ids[order], _products(queries, vectors[order])
    better = (scores > floors[:, None]) | (scores == floors[:, None]) & (ids[None] < floor_ids[:, None])
    live = better & (ids[None] != query_ids[:, None])
    row, column = [], []
    for q in range(len(queries)):
        found = np.flatnonzero(live[q])
        if len(found) > k:
            values = scores[q, found]
            kth = np.partition(values, len(values) - k)[len(values) - k]
            above = found[values > kth]
            found = np.concatenate([above, found[values == kth][:k - len(above)]])
        row.append(np.full(len(found), q))
        column.append(found)
    row, column = np.concatenate(row), np.concatenate(column)
    return query_ids[row], ids[column], scores[row, column]


def _search(k: int, width: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                asked, given = (batch.column(c)[at].as_py() for c in ("queries", "vectors"))
                query_ids, queries = _matrix(asked, width)
                ids, vectors = _matrix(given, width)
                order = np.lexsort((ids, -(vectors.astype(np.float64) ** 2).sum(1)))
                floors = np.array([LOWEST if q["floor"] is None else q["floor"] for q in asked])
                floor_ids = np.array([0 if q["floor_id"] is None else q["floor_id"] for q in asked])
                for found in search_bucket(query_ids, queries, floors, floor_ids, ids[order], vectors[order], k):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])
    return search


def _count_edges(edges: list[float], side: str) -> Callable[[Column], Column]:
    """How many edges of query blocks lie below a value, or (side right) at it, too."""
    @F.pandas_udf("long")
    def count(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, values, side=side))
    return count


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, rows_per_block: int = 8192) -> DataFrame:
    """The k candidates with the greatest inner products for every query.

    Both tables have `vec_id` and `vector` (array<long>, as scaled_components
    makes it); null ids and vectors take no part, rows that repeat an id count
    as one, and a query is no candidate of its own.  Returns `query_id`, `rank`
    from 1, `vec_id` and `score`, ties to the smaller id; fewer rows if there are
    fewer candidates, none for an empty table.  Shorter vectors count as filled
    with 0.

    Query blocks meet buckets one pair at a time; no task holds more than
    one block of each.  Queries are put in blocks by the least length that can
    reach their k-th best score, so a bucket is sent only to blocks for which
    its vectors are long enough.
    """
    shared_root(queries.sparkSession)

    def once(table: DataFrame) -> DataFrame:
        return (table.select(F.col("vec_id").cast("long"), "vector").where("vec_id is not null and vector is not null")
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))

    queries, candidates = once(queries).checkpoint(), once(candidates).checkpoint()
    (asked, width), (rows, other_width) = (t.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first() for t in (queries, candidates))
    query_blocks, width = 2 * asked // rows_per_block + 1, max(width, other_width)
    squares = lambda vector: F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    length = squares("vector")
    # The first bucket holds the longest vectors.
    buckets = (candidates.select(length.alias("length"), "vec_id", "vector")
               .repartitionByRange(rows // rows_per_block + 1, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
               .select("vec_id", "vector").mapInArrow(_to_blocks(rows_per_block), "bucket long, vec_id long, vector array<long>")
               .groupBy("bucket").agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors"), F.max(F.sqrt(length)).alias("longest")).checkpoint())

    def search(asking: DataFrame, among: DataFrame) -> DataFrame:
        # The margin covers rounding; without a positive floor any vector may do.
        needed = F.when(F.col("floor") > 0, F.col("floor") / F.sqrt(length) * (1 - 1e-9)).otherwise(-1.0)
        asking = asking.withColumn("needed", needed)
        shares = [i / query_blocks for i in range(1, query_blocks)]
        edges = asking.agg(F.percentile_approx("needed", shares, max(10_000, 20 * query_blocks))).first()[0] if shares else []
        below, up_to = _count_edges(edges or [], "left"), _count_edges(edges or [], "right")
        # Queries that lie on several equal edges are spread over the blocks between them.
        first, last = below(F.col("needed")), up_to(F.col("needed"))
        blocks = (asking.select("vec_id", "vector", "floor", "floor_id", first.alias("first"), last.alias("last"))
                  .groupBy((F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("last") - F.col("first") + 1)).alias("query_block"))
                  .agg(F.collect_list(F.struct("vec_id", "vector", "floor", "floor_id")).alias("queries")))
        return (among.withColumn("last", up_to(F.col("longest")))
                .withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))))
                .repartition(max(1, min(query_blocks * (rows // rows_per_block + 1), 10_000)), "query_block", "bucket")
                .join(blocks, "query_block").select("queries", "vectors").mapInArrow(_search(k, width), _HIT))

    best = search(queries.withColumns({c: F.lit(None).cast("long") for c in ("floor", "floor_id")}), buckets.where("bucket = 0")).checkpoint()
    floors = _ranked(best, k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor"), F.col("vec_id").alias("floor_id"))
    more = search(queries.join(floors, "vec_id", "left"), buckets.where("bucket > 0"))
    return _ranked(best.unionByName(more), k).select("query_id", "rank", "vec_id", "score")
