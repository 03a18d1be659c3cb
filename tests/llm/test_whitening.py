"""Whitening against numpy's own eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pitboss.llm.whitening import eigenvalues_above, leading_components, whiten

SCHEMA = "vec_id long, x string, embedding array<float>, component string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, "extra", v, "extra") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 1.0, 3.0]), np.ones((6, 6)), np.array([[0.0, 1.0], [1.0, 0.0]]), np.zeros((3, 3)),
    np.cov(np.random.default_rng(3).standard_normal((30, 100))), np.diag([2.0, 2.0, 2.0, 1.0]),
])
def test_components_are_eigenvectors_in_falling_order(matrix):
    truth = np.linalg.eigvalsh(matrix)[::-1]
    for shift in (-0.5, 0.5, 2.5):
        assert eigenvalues_above(matrix, shift) == (truth > shift).sum()
    values, vectors = leading_components(matrix)
    assert len(values) == min(4, (truth > 1e-9).sum())
    assert np.allclose(values, truth[:len(values)], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_coordinates_match_numpy(spark):
    vectors = np.random.default_rng(5).standard_normal((60, 6)).astype(np.float32) * np.arange(1, 7, dtype=np.float32)
    listed = [*vectors.tolist(), *[vectors[0].tolist()] * 30, None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = whiten(_frame(spark, listed)).collect()
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(90) for c in range(1, 5)]
    for r in rows:
        own, c = x[r.vec_id if r.vec_id < 60 else 0], r.component - 1
        assert r.n == 60 and r.deviation == ((60 * own - x.sum(axis=0)) ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs((own - x.mean(axis=0)) @ basis[:, c] / values[c] ** 0.5), abs=1e-9)
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_deviation_beyond_a_long_is_null(spark):
    rows = whiten(_frame(spark, [[1e9, 0.0], [-1e9, 1.0], [0.0, 0.0]])).collect()
    assert {r.vec_id: r.deviation for r in rows} == {0: None, 1: None, 2: 2 * 0 + 256 ** 2}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_give_no_rows(spark, vectors):
    assert whiten(_frame(spark, vectors)).collect() == []
