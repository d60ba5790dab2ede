"""Spectral divide and conquer against NumPy's solver, and whitening against direct computation on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fuelgauge.llm.spectral import eigenvectors, polar_factor
from fuelgauge.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, component string"


def spd(rng, values):
    turn = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [3.0], [0.0] * 4, [2.0] * 5, [5.0] * 4 + [1.0] * 6, list(range(1, 40)), [1e6] + [1.0] * 9, list(10.0 ** -np.arange(20)),
    [7.0] * 8 + [7.0000001], [-3.0, -1.0, 0.0, 2.0]])
def test_eigenvectors_match_numpy(values):
    matrix = spd(np.random.default_rng(len(values)), np.array(values, float))
    size = max(1e-300, np.abs(matrix).max())
    got, vectors = eigenvectors(matrix)
    assert np.allclose(got / size, np.linalg.eigvalsh(matrix)[::-1] / size, atol=1e-13)
    assert np.allclose(matrix @ vectors / size, vectors * got / size, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_polar_factor_is_the_sign_of_each_direction():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    factor = polar_factor(turn @ np.diag([9, 1, 1e-9, -1e-9, -2, -50]) @ turn.T)
    assert np.allclose(factor, turn @ np.diag([1, 1, 1, -1, -1, -1]) @ turn.T, atol=1e-6)


def directly(vectors, components):
    """The same figures with NumPy's own functions."""
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums, mean = len(fit), fit.sum(axis=0), fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    return n, ((n * x - sums) ** 2).sum(axis=1), ((x - mean) @ axes / np.sqrt(np.maximum(values, 1e-300)))[:, :components], \
        (values / values.sum())[:components]


def test_whitening_matches_direct_computation(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(0.5, 3, 20) + 5).astype(np.float32).tolist()
    vectors += vectors[:40]  # copies count once in the fit
    odd = [(900, None), (901, [float("nan")] * 20), (902, [1.0, None] * 10), (903, [float("-inf")] * 20), (904, []), (905, [1.0])]
    df = spark.createDataFrame([(i, v, "own column") for i, v in [*enumerate(vectors), *odd]], SCHEMA)
    rows = sorted(whiten_vectors(df, components=16).collect())
    n, deviation, white, explained = directly(vectors, 16)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(340) for c in range(1, 17)]
    assert {r.n for r in rows} == {n} == {300}
    assert [int(r.deviation) for r in rows[::16]] == deviation.tolist()
    got = np.array([r.whitened for r in rows]).reshape(-1, 16)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert np.allclose([r.explained for r in rows[:16]], explained, rtol=1e-9)
    assert {r.identity_error for r in rows} == {rows[0].identity_error} and rows[0].identity_error < 1e-9


def test_whitening_of_few_equal_and_large_vectors(spark):
    make = lambda rows: spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    assert whiten_vectors(make([])).count() == 0
    assert whiten_vectors(make([(1, [0.5, 0.5]), (2, [0.5, 0.5])])).count() == 0  # no variance to scale
    line = whiten_vectors(make([(None, [0.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])])).collect()
    assert sorted((abs(r.whitened), r.component, r.n) for r in line) == [(pytest.approx(1), 1, 2)] * 3
    # Squares beyond 64 bits stay exact.
    large = whiten_vectors(make([(1, [2.0 ** 35]), (2, [-2.0 ** 35]), (3, [1e30])])).collect()
    assert [int(r.deviation) for r in large] == [2 ** 84] * 2
