"""Spectrum slicing and whitening against numpy's own eigenvalues and exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from aerodesk.llm.spectrum import count_above, leading_eigenpairs
from aerodesk.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def _rotated(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    m = q @ np.diag(values) @ q.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    [9.0, 7, 5, 3, 1, 0.5], [5.0, 5, 5, 4, 1, 1], [1.0] * 6, [3.0, 0, 0, 0, 0, 0], [0.0] * 6, [2.0, 1, 0, -1, -2, -7], [1 + 1e-9, 1, 1 - 1e-9, 0.1, 0, 0], [4.0],
])
def test_eigenpairs(values):
    m = _rotated(values)
    found, vectors = leading_eigenpairs(m, 4)
    assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13 * len(values) * 10)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(m @ vectors.T, vectors.T * found, atol=1e-12)
    for shift in (-3.3, 0.7, 4.5):
        assert count_above(m, shift) == sum(v > shift for v in values)


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((700, 12)) @ np.diag(np.linspace(0.05, 0.4, 12))).astype(np.float32)
    vectors[100:300] = vectors[100]  # many copies of one vector
    odd = [(2000, None), (2001, []), (2002, [0.1] * 11 + [None]), (2003, [float("nan")] * 12), (2004, [float("inf")] * 12), (2005, [0.5] * 3)]
    rows = [(i, v.tolist(), 7, "x") for i, v in enumerate(vectors)] + [(None, vectors[5].tolist(), 7, "x")] + [(i, v, 7, "x") for i, v in odd]
    embeddings = spark.createDataFrame(rows, SCHEMA)
    got = whiten(embeddings).toPandas()
    x = np.floor(np.vstack([vectors, vectors[5]]).astype(float) * 1024).astype(int)
    assert len(got) == 701 * 8 and set(got.n) == {701}
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    exact = ((701 * x - x.sum(0)) ** 2).sum(1)
    for component, rows in got.groupby("component"):
        rows = rows.dropna(subset="vec_id").sort_values("vec_id")
        want = (x - x.mean(0)) @ directions[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(rows.whitened - s * want[:700]).max() for s in (1, -1)) < 1e-9
        assert [int(v) for v in rows.deviation] == exact[:700].tolist()
        assert np.allclose(rows.explained, values[-component] / values.sum())
    assert got.identity_error.max() < 1e-9
    assert whiten(embeddings.limit(0)).count() == 0
    assert whiten(embeddings.where("vec_id = 3")).count() == 0
