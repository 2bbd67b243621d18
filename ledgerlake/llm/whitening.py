"""Whitening of embeddings along their principal components.

The components come from Chebyshev-filtered subspace iteration.  Spark only ever
multiplies the centred vectors with a narrow block of directions and back; a
polynomial recurrence over such passes damps the unwanted part of the spectrum,
then the block is made orthogonal and rotated to the best directions within it
(Rayleigh-Ritz).  This repeats until the residuals certify every component.  The
driver holds a few matrices of one vector's width, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import run_folder

#: Directions followed besides the wanted ones: they separate both parts of the spectrum.
GUARD = 16
#: Passes of one filter, and residual of a component relative to the greatest variance.
DEGREE = 12
TOLERANCE = 2e-14
MOST_ROUNDS = 60

#: Rows multiplied at once.
ROWS = 8192


class Whitening(NamedTuple):
    """`n` distinct vectors with per-dimension `sums`; unit `components` in
    columns, by falling `variances`, and each one's share of all variance;
    `identity_error` is the largest entry of the whitened vectors' covariance
    minus the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.sums, self.n)


def fixed_point(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """floor(scale * x) + shift of each component as a long; null if the vector
    or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def _centred(vectors: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Vectors minus their mean.  The whole part of the mean goes first, so
    that no digit is lost however far the vectors lie from 0."""
    whole = sums // n
    return (vectors - whole) - (sums - n * whole) / n


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added(vectors: DataFrame, width: int, groups: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of `part` over blocks of vectors.  Each task adds up its own blocks
    and `groups` tasks add up theirs, so the driver receives few matrices."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                value = part(_matrix(batch.column(0).slice(start, ROWS), width))
                total = value if total is None else total + value
        if total is not None:
            yield _sent(total)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                value = _received(value.as_py())
                total = value if total is None else total + value
        if total is not None:
            yield _sent(total)

    sent = vectors.select("x").mapInArrow(first, "value binary").repartition(groups).mapInArrow(second, "value binary")
    return sum(_received(row[0]) for row in sent.collect())


def _sent(value: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([value.dtype.char.encode() + value.tobytes()])], ["value"])


def _received(value: bytes) -> np.ndarray:
    return np.frombuffer(value, chr(value[0]), offset=1)


def fit_whitening(vectors: DataFrame, components: int = 16, guard: int = GUARD, tolerance: float = TOLERANCE) -> Whitening | None:
    """Fit the leading `components` to the distinct vectors of column `x`
    (arrays of longs; `fixed_point` makes them).

    Null vectors take no part.  All vectors must have one length: those of
    another length than most take no part either.  Components without variance
    are left out, so fewer may come back.  Returns None without vectors.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    vectors.where("x is not null").select("x").distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    sizes = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if sizes is None or not sizes["width"]:
        return None
    width, n = sizes
    fit = fit.where(F.size("x") == width)
    groups = max(1, math.isqrt(fit.select(F.spark_partition_id()).distinct().count()))
    sums = _added(fit, width, groups, lambda x: x.sum(axis=0))

    def times(block: np.ndarray) -> np.ndarray:
        """Covariance times a block of directions, in one pass."""
        def part(x: np.ndarray) -> np.ndarray:
            x = _centred(x, sums, n)
            return (x.T @ (x @ block)).ravel()
        return _added(fit, width, groups, part).reshape(width, -1) / n

    trace = float(_added(fit, width, groups, lambda x: np.square(_centred(x, sums, n)).sum(axis=0)).sum()) / n
    if not trace:
        return Whitening(n, sums, np.empty((width, 0)), np.empty(0), np.empty(0), 0.0)
    wanted, size = min(components, width), min(components + guard, width)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((width, size)))[0]
    best = np.inf
    for _ in range(MOST_ROUNDS):
        image = times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / values[0]
        # At the limit of double precision the residuals stop to fall.
        if residual <= tolerance or size == width or (residual < 1e-11 and residual > best / 2):
            break
        best = min(best, residual)
        basis = np.linalg.qr(_filtered(times, basis, image, max(values[-1], 1e-12 * values[0])))[0]
    else:
        raise ArithmeticError(f"no certified components after {MOST_ROUNDS} rounds: residual {residual:.1e}")
    kept = int((values[:wanted] > 1e-12 * values[0]).sum())
    values, basis = values[:kept], basis[:, :kept]

    def whitened_products(x: np.ndarray) -> np.ndarray:
        z = _centred(x, sums, n) @ basis / np.sqrt(values)
        return (z.T @ z).ravel()
    error = np.abs(_added(fit, width, groups, whitened_products).reshape(kept, kept) / n - np.eye(kept)).max()
    return Whitening(n, sums, basis, values, values / trace, float(error))


def _filtered(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, edge: float) -> np.ndarray:
    """Chebyshev polynomial of the covariance applied to the basis: at most 1
    for variances from 0 to `edge`, growing steeply above.  `image` is the
    covariance times the basis, which saves the first pass."""
    half = edge / 2
    before, now = basis, (image - half * basis) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (times(now) - half * now) / half - before
        scale = np.linalg.norm(now, axis=0)  # one factor for both terms keeps the recurrence
        before, now = before / scale, now / scale
    return now


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id") -> DataFrame:
    """Every vector of column `x` along every component: `vec_id`, `component`
    (from 1), `n`, `deviation` (exact sum over dimensions of (n * x - sum)^2, as
    long as it fits a long), `whitened`, `explained`, `identity_error`.

    Null vectors and those of another length than the fitted ones give no rows;
    repeated rows and null ids stay."""
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    names = [field.split()[0] for field in schema.split(", ")]
    width, k = model.components.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = model.components / np.sqrt(model.variances)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                ids, column = (c.slice(start, ROWS) for c in batch.columns)
                x = _matrix(column, width)
                deviation = np.square(model.n * x - model.sums).sum(axis=1)
                rows = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), model.n)), pa.array(deviation[rows]),
                    pa.array((model.centred(x) @ directions).ravel()), pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(rows), model.identity_error))], names)

    return (vectors.where(F.size("x") == width).select(F.col(id_col).cast("long"), "x").mapInArrow(project, schema))
