"""Whitening and its solver against NumPy's own decompositions."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.bidiagonal import right_singular_vectors
from tillroll.llm.whitening import fit_whitening, grid_vectors, identity_error, whiten

_random = np.random.default_rng(7)
MATRICES = {
    "random": _random.normal(size=(200, 30)), "graded": _random.normal(size=(200, 30)) * 10.0 ** np.linspace(-6, 0, 30), "few dimensions": _random.normal(size=(200, 4)) @ _random.normal(size=(4, 30)),
    "equal values": np.eye(12), "equal pairs": np.diag([3.0, 3, 2, 2, 2, 1, 0, 0]), "nearly equal": np.vstack([np.eye(20), 1e-9 * _random.normal(size=(50, 20))]), "one column": np.ones((5, 1)), "zeros": np.zeros((9, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_vectors_diagonalise(name):
    factor = np.linalg.qr(MATRICES[name], "r")
    squares, vectors = right_singular_vectors(factor, 8)
    values = np.linalg.svd(factor, compute_uv=False)
    assert np.allclose(np.sqrt(squares), values, rtol=1e-12, atol=1e-13 * values[0])
    assert vectors.shape[1] == min(8, int((values > 1e-13 * values[0]).sum()))
    strongest = squares[: vectors.shape[1]]
    assert np.allclose(vectors.T @ vectors, np.eye(len(strongest)), atol=1e-11)
    assert np.allclose((vectors.T @ factor.T @ factor @ vectors) / np.sqrt(np.outer(strongest, strongest)), np.eye(len(strongest)), atol=1e-11)


def test_whitened_vectors_equal_those_of_an_eigen_decomposition(spark):
    points = _random.normal(size=(400, 10)) * np.linspace(1, 3, 10)
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)] + [(400, [float(x) for x in points[0]])]
    odd = [(900, None), (901, [None] * 10), (902, [float("nan")] * 10), (903, [float("-inf")] + [0.0] * 9), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "'x' AS n", "'x' AS vector").repartition(21)
    vectors = grid_vectors(table)
    model = fit_whitening(vectors)
    grid = np.floor(1024 * np.array([row[1] for row in rows], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    apart = len(grid) * grid - grid.sum(axis=0)
    centred = apart / len(grid)
    values, axes = np.linalg.eigh(centred.T @ centred / len(grid))
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :8] / np.sqrt(values[:8])
    found = whiten(vectors, model).orderBy("vec_id", "component").collect()
    assert [r.vec_id for r in found[::8]] == list(range(401)) and {r.component for r in found} == set(range(1, 9))
    assert [r.deviation for r in found[::8]] == (apart**2).sum(axis=1).tolist()
    white = np.array([r.whitened for r in found]).reshape(-1, 8)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.allclose([r.explained for r in found[:8]], values[:8] / values.sum(), rtol=1e-10)
    assert identity_error(vectors, model) < 1e-10


def test_tables_without_variance_have_no_components(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert fit_whitening(grid_vectors(empty)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert fit_whitening(grid_vectors(same)).directions.shape == (2, 0)
