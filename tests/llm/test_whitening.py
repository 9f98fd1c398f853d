"""Whitening against numpy's eigenvalues on small made-up vectors."""

import math

import numpy as np
import pytest

from strata.llm.whitening import fit, jacobi, pivoted_cholesky, whiten


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").selectExpr("*", "'x' as steps", "0 as deviation")


def test_factor_and_rotations_give_eigenvectors():
    rng = np.random.default_rng(4)
    for size, rank in [(1, 1), (3, 2), (8, 8), (9, 9), (40, 12)]:
        half = rng.normal(size=(size, rank)) * 10.0 ** rng.uniform(-2, 2, rank)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        values, vectors = jacobi(factor)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
        assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9 * values[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    # Copies don't count in the fit, but get their rows.
    given = [*vectors.tolist(), *[vectors[0].tolist()] * 200, None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6]
    table = frame(spark, given).repartition(5)
    model = fit(table)
    steps = np.floor(256 * vectors.astype(float)).astype(np.int64)
    off = steps - steps.mean(axis=0)
    covariance = off.T @ off / 300
    assert model.rows == 300 and model.sums == steps.sum(axis=0).tolist() and model.identity_error < 1e-10
    assert np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:4]) and model.trace == pytest.approx(np.trace(covariance))
    rows = {r.vec_id: r for r in whiten(table, model).collect()}
    assert sorted(rows) == list(range(500))
    assert [rows[i].deviation for i in range(300)] == [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(row, model.sums)) for row in steps]
    found = np.array([rows[i].whitened for i in range(300)])
    assert np.allclose(found.T @ found / 300, np.eye(4)) and np.allclose(found.mean(axis=0), 0)
    assert np.allclose(found, off @ model.components.T / np.sqrt(model.variances))
    assert rows[400].whitened == rows[0].whitened


@pytest.mark.parametrize("vectors, directions", [([], None), ([None], None), ([[1.0, 2.0]] * 3, 0), ([[0.0, 1.0], [1.0, 1.0], [3.0]], 2),
                                                 ([[], []], 0), ([[1e30, 0.0], [0.0, 1.0]], 1)])
def test_few_or_uneven_vectors(spark, vectors, directions):
    table = frame(spark, vectors)
    model = fit(table)
    rows = whiten(table, model).collect()
    if directions is None:
        assert model is None and rows == []
    else:
        assert [len(r.whitened) for r in rows] == [directions] * len(vectors)
