"""Whitening against a dense eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from meterflow.llm import whitening


@pytest.mark.parametrize("values", [[9, 7, 5, 5, 5, 1, 0.1], [3, 3, 3, 3], [1], [1e6, 1, 1e-3], [2, 2, 0, 0, 0]])
def test_leading_directions_match_the_eigenvalues(values):
    draw = np.random.default_rng(3)
    basis = np.linalg.qr(draw.normal(size=(len(values), len(values))))[0]
    matrix = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.leading_directions(matrix, 3)
    assert found == pytest.approx(values[:3], abs=1e-12 * values[0])
    assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-12 * values[0])
    assert vectors.T @ vectors == pytest.approx(np.eye(len(found)), abs=1e-12)


def test_polar_factor_is_orthogonal():
    signs = whitening.polar_factor(np.diag([5.0, -1e-9, 2.0]))
    assert signs == pytest.approx(np.diag([1, -1, 1]), abs=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(4)
    rows = 1000 + draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    table = [(k, None if v is None else list(v), "x") for k, v in enumerate([*map(list, rows.tolist()), rows[0].tolist(), *odd])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, whitened string")
    model = whitening.learn(frame, 4)
    found = {r.vec_id: r.whitened for r in whitening.whiten(frame, model).collect()}
    assert sorted(found) == list(range(301))
    assert found[300] == found[0]

    used = np.vstack([rows, rows[:1]])
    variances = np.linalg.eigvalsh(np.cov(used.T, bias=True))[::-1]
    assert model.count == 301
    assert model.variances == pytest.approx(variances[:4])
    assert model.explained == pytest.approx(variances[:4] / variances.sum())
    white = np.array([found[k] for k in range(301)])
    assert white.mean(axis=0) == pytest.approx(np.zeros(4), abs=1e-9)
    assert np.cov(white.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)
    assert model.identity_error < 1e-9


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0]), (None, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(frame, whitening.learn(frame)).collect()] == [[], [], []]
    empty = frame.limit(0)
    assert whitening.learn(empty) is None
    assert whitening.whiten(empty, None).count() == 0
