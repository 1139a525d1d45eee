"""Whitening against a dense eigendecomposition of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mawsim.llm import whitening

ODD = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [1.0] * 11 + [None]), (904, [float("inf")] * 12), (905, [1.0, 2.0])]


def dense(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    grid = np.floor(1024 * data).astype(np.int64) + 100_000
    far = grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(far.T @ far / len(far))
    return far, values[::-1], vectors[:, ::-1]


def test_components_equal_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((800, 12)) @ np.diag(np.arange(1, 13)) @ rng.standard_normal((12, 12)) / 9
    data[100:300] = data[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)] + ODD
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(40).withColumn("whitened", F.lit("clash"))
    model = whitening.fit(vectors, components=5)
    far, values, axes = dense(data)
    assert model.n == 800 and model.identity_error < 1e-10
    assert model.values == pytest.approx(values[:5], rel=1e-12)
    assert model.explained == pytest.approx(values[:5] / values.sum(), rel=1e-12)
    expected = far @ axes[:, :5] / np.sqrt(values[:5])
    found = {r["vec_id"]: r for r in whitening.whiten(vectors, model).collect()}
    assert set(found) == set(range(800))
    white = np.array([found[i]["whitened"] for i in range(800)])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white * signs - expected).max() < 1e-9
    grid = [[int(np.floor(1024 * x)) + 100_000 for x in v] for v in data.tolist()]
    sums = [sum(column) for column in zip(*grid)]
    assert all(found[i]["deviation"] == sum((800 * x - s) ** 2 for x, s in zip(grid[i], sums)) for i in range(800))


def test_updates_keep_the_spectrum_exact():
    rng = np.random.default_rng(5)
    # Repeated rows, constant numbers and directions that no row has.
    grid = rng.integers(-3, 3, (60, 4)).repeat(3, axis=0) @ rng.integers(-2, 3, (4, 9)) + 7
    whole, half = whitening.Spectrum.empty(9), whitening.Spectrum.empty(9)
    for start in range(0, 90, 7):
        whole.add_vectors(grid[start:min(start + 7, 90)])
    half.add_vectors(grid[90:])
    whole.add(half)
    scatter = np.cov(grid.T, bias=True) * len(grid)
    assert np.abs(whole.vectors * whole.values @ whole.vectors.T - scatter).max() < 1e-9 * np.abs(scatter).max()
    assert np.abs(whole.vectors.T @ whole.vectors - np.eye(9)).max() < 1e-12
    assert whole.n == 180 and (whole.sums == grid.sum(axis=0)).all()


def test_roots_solve_the_secular_equation():
    poles, squares = np.array([0.0, 1.0, 1.0 + 1e-9, 50.0]), np.array([1e-12, 3.0, 1e-6, 200.0])
    roots = poles + np.diagonal(whitening.secular_roots(poles, squares))
    weights = np.sqrt(squares)
    assert roots == pytest.approx(np.linalg.eigvalsh(np.diag(poles) + np.outer(weights, weights)), rel=1e-12, abs=1e-13)


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [0.5, 1.0]) for i in range(3)] + ODD[:5], "vec_id long, embedding array<float>")
    model = whitening.fit(same)
    assert model.n == 3 and model.identity_error is None
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(same.filter("vec_id < 3"), model).collect()] == [([], 0)] * 3
    empty = same.limit(0)
    assert whitening.fit(empty) is None and whitening.whiten(empty, None).count() == 0
    assert whitening.whiten(empty, None).columns == ["vec_id", "embedding", "whitened", "deviation"]


def test_deviations_beyond_63_bits_are_null():
    far = whitening.Whitener(10 ** 6, np.array([0, 0]), np.eye(2), np.ones(2), np.ones(2))
    assert far.deviations(np.array([[3000, 0], [3038, 1], [1, 2]])) == [9 * 10 ** 18, None, 5 * 10 ** 12]
