"""Contour eigensolver and whitened embeddings against plain linear algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from airshed.llm import feast, whitening

SPECTRA = {
    "equal": np.ones(40),
    "steep": 2.0 ** -np.arange(50),
    "crowded": 1 + 0.01 * np.random.default_rng(0).standard_normal(90),
    "low rank": np.r_[np.arange(1.0, 6), np.zeros(30)],
    "two groups": np.r_[np.full(20, 10.0), np.full(30, 1.0)],
    "nothing": np.zeros(6),
    "single": np.array([5.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenvalues(name):
    values = SPECTRA[name]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = feast.largest(matrix, 32)
    want = [v for v in sorted(values, reverse=True) if v > 0][:32]
    assert len(found) == len(want) and np.allclose(found, want, rtol=1e-6, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)
    assert feast.above(matrix, 0.37) == (values > 0.37).sum()


def test_whitened_rows(spark):
    """Rows with nulls, infinities, other lengths, a large common offset and repeated ids."""
    rng = np.random.default_rng(2)
    data = rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1000
    bad = [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] * 6, [1e300] * 6]
    rows = [(i // 2, v) for i, v in enumerate(data.tolist())] + [(1000 + i, v) for i, v in enumerate(bad)] + [(None, data[0].tolist())]
    got = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 4).toPandas()
    x = np.floor(64 * np.vstack([data, data[:1]])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = np.abs((x - sums / n) @ vectors / np.sqrt(values))
    assert len(got) == 4 * n and (got.n == n).all() and got.identity_error.max() < 1e-9
    assert np.allclose(np.sort(got.whitened.abs()), np.sort(want.ravel()), atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values / np.cov(x.T, bias=True).trace())
    assert sorted(got[got.component == 1].deviation) == sorted(int(sum((n * int(c) - int(s)) ** 2 for c, s in zip(r, sums))) for r in x)


def test_embeddings_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whitening.whitened(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, None)], kind)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], kind)).count() == 0
