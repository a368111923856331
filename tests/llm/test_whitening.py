"""Whitening agrees with a full eigendecomposition and with exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import whitening


def covariance(seed: int, values: list[float]) -> np.ndarray:
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize("values", [[9, 7, 5, 3, 2, 1], [4, 4, 4, 1, 1, 0], [1e6, 1e6 - 1e-3, 3e3, 1e3], [5, 0, 0], [2.0], [1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.4]])
def test_leading_eigenpairs_equal_a_full_decomposition(values):
    matrix = covariance(len(values), values)
    exact = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    assert all(whitening.eigenvalues_above(matrix, s) == (exact > s).sum() for s in (0.5, 1.5, 4.5, 8.0))
    found, vectors = whitening.leading_eigenpairs(matrix)
    expected = [v for v in exact[:4] if v > 1e-9 * exact[0]]
    assert found == pytest.approx(expected, rel=1e-9)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * found, abs=1e-9 * exact[0])


def test_columns_equal_exact_sums(spark):
    random = np.random.default_rng(3)
    vectors = [(random.standard_normal(6) * [5, 4, 3, 2, 1, 1]).tolist() for _ in range(200)]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(k, v, 1) for k, v in enumerate(vectors + vectors[:50] + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x long")).collect()
    x = np.floor(np.array(vectors + vectors[:50]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(x)
    for r in got:
        k = -r.component
        assert r.n == n and r.deviation == ((n * x[r.id] - total) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((x[r.id] - total / n) @ directions[:, k] / np.sqrt(values[k])), abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [None]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whitening.whiten(rows).collect() == []
