"""Whitening equals a plain eigendecomposition, and its solver reaches double precision."""

from __future__ import annotations

import math

import numpy as np

from crashscope.llm.whitening import leading_eigenpairs, whiten

COLUMNS = "vec_id long, embedding array<double>, component string, x int"


def plain(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[int], int, float]:
    """Eigenvalues, eigenvectors, sums and number of the distinct whole-number vectors, and their whole variance."""
    fit = np.unique(np.floor(256 * np.stack(vectors)).astype(np.int64), axis=0)
    centred = fit - fit.mean(axis=0)
    covariance = centred.T @ centred / len(fit)
    values, directions = np.linalg.eigh(covariance)
    return values[::-1], directions[:, ::-1], fit.sum(axis=0).tolist(), len(fit), float(np.trace(covariance))


def test_solver_reaches_double_precision():
    draw = np.random.default_rng(3)
    for width, spread in ((50, 1.02), (120, 1.5), (7, 3.0), (1, 1.0)):
        basis = np.linalg.qr(draw.normal(size=(width, width)))[0]
        matrix = basis * spread ** -np.arange(width) @ basis.T
        values, vectors = leading_eigenpairs(lambda u: matrix @ u, width, 4)
        assert np.allclose(values, spread ** -np.arange(min(4, width)), rtol=1e-12)
        assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 2e-14
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_solver_meets_equal_and_missing_eigenvalues():
    values, vectors = leading_eigenpairs(lambda u: np.diag([2.0] * 3 + [1.0] * 30) @ u, 33, 4)
    assert np.allclose(values, [2, 2, 2, 1]) and np.allclose(vectors.T @ vectors, np.eye(4))
    assert np.array_equal(leading_eigenpairs(np.zeros_like, 20, 4)[0], np.zeros(4))


def test_whitened_rows_equal_plain_eigenvectors(spark):
    draw = np.random.default_rng(1)
    vectors = {i: draw.normal(0, 0.1, 12) * np.arange(1, 13) + 0.3 for i in range(400)}
    vectors |= {i: vectors[3] for i in range(400, 900)}  # copies don't weigh in the fit
    odd = [(None, vectors[5]), (3, vectors[3]), (901, None), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, [1.0, None] * 6), (905, []), (906, [1.0])]
    rows = [(i, None if v is None else list(map(float, v)) if None not in list(v) else v, "a", 7) for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    values, directions, sums, n, variance = plain(list(vectors.values()))
    found = whiten(table).collect()
    assert n == 400 and {r.n for r in found} == {n} and len(found) == 4 * 902
    assert max(r.identity_error for r in found) < 1e-12 and len({r.identity_error for r in found}) == 1
    signs = {}
    for r in found:
        x = np.floor(256 * np.array(vectors[5 if r.vec_id is None else r.vec_id])).astype(int)
        k = r.component - 1
        want = (x - np.array(sums) / n) @ directions[:, k] / math.sqrt(values[k])
        signs.setdefault(k, np.sign(want * r.whitened))
        assert math.isclose(r.whitened, signs[k] * want, abs_tol=1e-9)
        assert math.isclose(r.explained, values[k] / variance, rel_tol=1e-10)
        assert r.deviation == sum((n * int(c) - s) ** 2 for c, s in zip(x, sums))


def test_whitening_few_and_huge_vectors(spark):
    table = lambda vectors: spark.createDataFrame([(i, v, None, None) for i, v in enumerate(vectors)], COLUMNS)
    assert whiten(table([])).count() == 0
    assert whiten(table([[1.0, 2.0]] * 5)).count() == 0  # one distinct vector has no variance
    assert {r.component for r in whiten(table([[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [4.0, 8.0, 0.0]])).collect()} == {1}
    huge = whiten(table([[1e300, 0.0], [-1e300, 1.0], [0.5, 2.0]])).collect()
    assert len(huge) >= 3 and all(math.isfinite(r.whitened) and r.deviation is None for r in huge if r.vec_id < 2)
