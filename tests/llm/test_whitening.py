"""Whitened embeddings against numpy's eigenvectors, and the single steps on odd matrices."""

from __future__ import annotations

import numpy as np
import pytest

from layercake.llm.whitening import leading_components, leading_eigenvalues, tridiagonal, whitened_vectors

rng = np.random.default_rng(2)


def spread_like(values: list[float]) -> np.ndarray:
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize(
    "matrix",
    [
        spread_like([9, 5, 3, 2, 1, 0.5, 0.1]), spread_like([4, 4, 4, 1, 1, 0, 0]), spread_like([1, 1 - 1e-9, 1 - 2e-9, 0.3, 0.2]),
        np.diag([1.0, 5.0, 3.0]), np.eye(6), np.zeros((4, 4)), np.array([[2.5]]), np.ones((5, 5)), spread_like(list(np.linspace(1, 2, 64))) * 1e9,
    ],
)
def test_leading_components(matrix):
    values, vectors = leading_components(matrix, 4)
    k, size = min(4, len(matrix)), max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)


def test_tridiagonal_keeps_the_eigenvalues():
    matrix = spread_like([7, 3, 3, 1, 0.2, 0])
    d, e, q = tridiagonal(matrix)
    t = np.diag(d) + np.diag(e, 1) + np.diag(e, -1)
    assert np.allclose(q @ t @ q.T, matrix) and np.allclose(leading_eigenvalues(d, e, 6), [7, 3, 3, 1, 0.2, 0])


def test_whitened_vectors(spark):
    x = rng.standard_normal((300, 8)) * np.array([3, 2, 1.5, 1, 0.3, 0.2, 0.1, 0.1]) + 2
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(i, x[0].tolist(), "copy") for i in range(300, 500)] + [(0, x[1].tolist(), None)]
    odd = [(900, None, ""), (901, [None, *x[0].tolist()[1:]], ""), (902, [float("nan")] * 8, ""), (903, [float("inf")] * 8, ""), (904, [1.0], ""), (905, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened string").repartition(4)
    got = whitened_vectors(table).collect()
    whole = {(i, k): np.floor(256 * np.array(v, np.float32).astype(float)) for k, (i, v, _) in enumerate(rows)}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, centre, v = len(fit), fit.sum(0), np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = sorted((i, int(((n * w - centre) ** 2).sum()), *np.abs((w - centre / n) @ vectors / np.sqrt(values))) for (i, _), w in whole.items())
    assert len(got) == len(want) and all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.allclose(got[0].explained, values / np.trace(v))
    assert np.allclose(sorted((r.vec_id, r.deviation, *map(abs, r.whitened)) for r in got), want)


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in whitened_vectors(table).orderBy("vec_id").collect()] == [(1, 1, 0, []), (2, 1, 0, [])]
    assert whitened_vectors(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {len(r.whitened) for r in whitened_vectors(line).collect()} == {1}
