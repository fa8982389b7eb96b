"""Whitening against a dense eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.whitening import fit_whitening, largest_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [np.linspace(1, 2, 150) ** 3, [5.0, 5, 5, 4, 1, 0, 0], [0.0, 0, 0], np.r_[1e9, np.ones(60)]])
def test_eigenpairs_reach_double_precision(values):
    values = np.sort(np.asarray(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    calls = []
    found, vectors = largest_eigenpairs(lambda x: calls.append(x.shape) or matrix @ x, len(values), 4)
    size = max(values[0], 1)
    assert np.allclose(found, values[:4], rtol=0, atol=1e-13 * size)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-13


def test_whitened_vectors_equal_a_dense_solution(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(300, 10)) * np.linspace(3, 1, 10)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    copies = [(1000 + i, rows[7][1], "x") for i in range(200)]  # a third of all rows repeat one vector
    odd = [(2000, None, "x"), (2001, [], "x"), (2002, [float("nan")] * 10, "x"), (2003, [None] * 10, "x"), (2004, [1.0], "x")]
    table = spark.createDataFrame(rows + copies + odd, SCHEMA).repartition(5)
    model = fit_whitening(table)
    found = {r["vec_id"]: r for r in whiten(table, model).collect()}
    assert set(found) == {i for i, *_ in rows + copies}

    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    centred = whole - whole.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    dense = (centred @ axes / np.sqrt(values))[:, ::-1][:, :4]
    ours = np.array([found[i]["whitened"] for i in range(len(whole))])
    assert np.allclose(ours * np.sign((ours * dense).sum(0)), dense, atol=1e-10)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-12) and model.identity_error < 1e-12
    n, sums = len(whole), whole.sum(0)
    assert [found[i]["deviation"] for i in range(n)] == [sum(int(d) ** 2 for d in n * x - sums) for x in whole]
    assert found[1005]["whitened"] == found[7]["whitened"]


def test_tables_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)
    assert len(fit_whitening(same).values) == 0
    assert [r["whitened"] for r in whiten(same, fit_whitening(same)).collect()] == [[], [], []]
    assert fit_whitening(same.limit(0)) is None
    assert fit_whitening(spark.createDataFrame([(1, None, "x"), (2, [None], "x")], SCHEMA)) is None
