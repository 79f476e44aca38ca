"""Whitening against NumPy's eigenvectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from geocyte.llm.spectral import leading_components
from geocyte.llm.whitening import whiten


def _turned(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(np.array(values, dtype=float)) @ basis.T


@pytest.mark.parametrize("matrix", [
    _turned(range(40)), _turned([5, 5, 5, 1] + [0] * 16), _turned([3] * 10 + [1] * 10), _turned(np.logspace(0, -14, 20)),
    np.ones((6, 6)), np.zeros((3, 3)), np.array([[0.0, 1.0], [1.0, 0.0]]), np.array([[7.0]])])
def test_components_are_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 4)
    size = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-13 * size)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_values_match_plain_arithmetic(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(v) for v in row] for row in rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]]
    vectors += vectors[:50] + [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]
    docs = spark.createDataFrame([(i, v, "x", 7) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, x string, n int")
    rows = {(r["vec_id"], r["component"]): r for r in whiten(docs.repartition(5)).collect()}
    x = np.floor(256 * np.array(vectors[:350], dtype=np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (fit - sums / n).T @ (fit - sums / n) / n
    values, axes = np.linalg.eigh(covariance)
    assert set(rows) == {(i, c) for i in range(350) for c in range(1, 5)}
    for c in range(1, 5):
        want = (x - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        got = np.array([rows[i, c]["whitened"] for i in range(350)])
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-9)
        assert rows[0, c]["explained"] == pytest.approx(values[-c] / np.trace(covariance), rel=1e-9)
    assert [rows[i, 1]["deviation"] for i in range(350)] == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]
    assert rows[0, 1]["n"] == n and rows[0, 1]["identity_error"] < 1e-9


def test_odd_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert {(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in same} == {
        (i, c, 1, 0, None) for i in (1, None) for c in (1, 2)}
    short = whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, [4e15, 0.0])], schema)).collect()
    assert len(short) == 6 and {r["deviation"] for r in short} >= {None}
