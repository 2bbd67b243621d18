"""Whitening against a dense eigendecomposition of small made-up vectors."""

import numpy as np
import pytest

from ledgerlake.llm.whitening import fit_whitening, fixed_point, whiten
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((700, 40)) * np.linspace(3, 1, 40)).astype(np.float32).tolist()
    odd = [None, [], x[0][:39], [None, *x[0][1:]], [float("nan"), *x[0][1:]], [float("inf"), *x[0][1:]], x[1], x[1]]
    rows = [(i, v, 9, "n") for i, v in enumerate(x + odd)] + [(None, x[2], 9, "n")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return df.select("vec_id", "component", fixed_point(F.col("embedding")).alias("x"))


def test_matches_dense_decomposition(vectors):
    rows = [r for r in vectors.collect() if r.x is not None and len(r.x) == 40]
    x = np.array([r.x for r in rows], np.int64)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    expected = (x - fit.mean(axis=0)) @ basis[:, :16] / np.sqrt(values[:16])
    deviation = np.square(n * x - fit.sum(axis=0)).sum(axis=1)
    found = whiten(vectors, fit_whitening(vectors)).collect()
    assert len(found) == 16 * len(rows) and {r.n for r in found} == {n}
    at = {r.vec_id: k for k, r in enumerate(rows)}
    got = np.zeros_like(expected)
    for r in found:
        got[at[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == deviation[at[r.vec_id]]
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-9


def test_without_variance_or_rows(spark, vectors):
    assert whiten(vectors, fit_whitening(vectors.limit(0))).count() == 0
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")
    assert whiten(same, fit_whitening(same)).count() == 0
    line = spark.createDataFrame([(k, [k, 2 * k, 0]) for k in range(9)], "vec_id long, x array<long>")
    found = whiten(line, fit_whitening(line)).collect()
    assert {r.component for r in found} == {1} and found[0].explained == pytest.approx(1)
