"""Neighbour search against the inner products of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aerodesk.llm import neighbours
from aerodesk.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score double, block string"


def test_quantiles():
    assert abs(chi_square_quantile(0.95, 8) - 15.5073) < 1e-4
    assert abs(chi_square_quantile(0.5, 2) - 1.3863) < 1e-4


def _recall(spark, vectors, k=20):
    rows = [(i, v.tolist(), 0.5, "x") for i, v in enumerate(vectors)]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    v = vectors.astype(float)
    hits = total = 0
    for q in range(0, len(v), 20):
        scores = v @ v[q]
        want = [i for i in np.lexsort((np.arange(len(v)), -scores.round(12))) if i != q][:k]
        found = sorted(got[q])
        assert [r for r, _, _ in found] == list(range(1, k + 1)) and q not in [i for _, i, _ in found]
        assert all(abs(s - scores[i]) < 1e-12 for _, i, s in found)
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(want))
        total += k
    return hits / total


def test_recall(spark, monkeypatch):
    """Even, clustered and very uneven vectors, a third of them copies of one, in many small blocks."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(4)
    even = rng.standard_normal((1500, 32))
    clustered = rng.standard_normal((15, 32)).repeat(100, 0) * 3 + rng.standard_normal((1500, 32)) * rng.uniform(0.1, 2, (1500, 1))
    clustered[::3] = clustered[0]
    assert _recall(spark, even.astype(np.float32)) >= 0.95
    assert _recall(spark, clustered.astype(np.float32)) >= 0.95


def test_odd_rows(spark):
    """Unusable vectors take no part; with few candidates, all are returned; ties go by vec_id."""
    rows = [(0, [1.0, 0.0]), (20, [0.0, 2.0]), (20, [0.0, 2.0]), (3, [1.0, 1.0]), (2, [1.0, 1.0]), (40, None), (60, [0.0, 0.0]), (80, [1.0, None]),
            (5, [float("nan"), 1.0]), (6, [1.0]), (7, []), (None, [1.0, 1.0])]
    embeddings = spark.createDataFrame([(i, v, 0.5, "x") for i, v in rows], SCHEMA)
    got = sorted(tuple(r) for r in nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0).collect())
    assert got == [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 20, 0.0), (0, 4, 20, 0.0), (20, 1, 2, 2.0), (20, 2, 3, 2.0), (20, 3, 0, 0.0)]
    assert nearest_neighbours(embeddings.limit(0), F.lit(True)).count() == 0
