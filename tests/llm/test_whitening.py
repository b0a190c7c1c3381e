"""Whitened components against an eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from voltaic.llm.whitening import SHIFT, Spectrum, whiten


@pytest.mark.parametrize("rows,size", [(300, 12), (5, 12), (9, 1), (1, 3)])
def test_merged_spectrum(rows, size):
    """Few rows, a constant dimension and two equal ones leave eigenvalues of zero."""
    x = np.random.default_rng(rows).integers(-40, 40, (rows, size)) + SHIFT
    if size > 3:
        x[:, 3], x[:, 2] = x[:, 1], 5
    found = Spectrum.empty(size)
    for part in np.array_split(x, min(4, rows)):
        found = found.merge(Spectrum.empty(size).add(part))
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert found.count == rows and (found.total == x.sum(axis=0)).all()
    assert found.vectors * found.values @ found.vectors.T == pytest.approx(scatter, abs=1e-9 * max(1, scatter.max()))
    assert found.vectors.T @ found.vectors == pytest.approx(np.eye(size), abs=1e-9)


def test_whitened_rows(spark):
    """Rows made up for the test, with copies, nulls, odd entries, repeated ids and a vector of another length."""
    rng = np.random.default_rng(2)
    vectors = [[float(v) for v in rng.normal(0, [0.5, 0.3, 0.2, 0.1])] for _ in range(200)]
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(i, vectors[7], 0) for i in (7, 7, 900, None)]
    odd = [None, [], [1.0, None, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0], [float("inf")] * 4, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n int")
    found = whiten(table.repartition(5), components=3).collect()
    assert len(found) == 3 * 204

    x = np.unique(np.floor(64 * np.array(vectors)).astype(int) + SHIFT, axis=0)
    n, total = len(x), x.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in found:
        steps = np.floor(64 * np.array(vectors[7 if r.vec_id in (None, 900) else r.vec_id])).astype(int) + SHIFT
        expected = (steps - total / n) @ directions[:, -r.component] / np.sqrt(variance[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-8)
        assert r.explained == pytest.approx(variance[-r.component] / variance.sum())
        assert r.n == n and r.deviation == ((n * steps - total) ** 2).sum() and r.identity_error < 1e-9
    signs = {(r.component, r.whitened > 0) for r in found if r.vec_id == 7}
    assert len(signs) == 3


def test_nothing_to_whiten(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
