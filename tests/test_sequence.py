"""The skew-safe numbering and running sums agree with plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerodesk.functions.sequence import rank_within, running_min, running_sum, with_sequence


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of all rows, as a hot traveler would.
        key = 1 if rng.random() < 0.34 else rng.randint(2, 60)
        rows.append((i, key, rng.randint(0, 500), rng.randint(-50, 100)))
    return rows


def test_with_sequence_is_consecutive_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long").repartition(7)
    got = {r.id: r.seq for r in with_sequence(df, ["t", "id"], "seq", start=10).collect()}
    expected = {rid: 10 + i for i, (rid, *_rest) in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == expected


def test_running_sum_per_key_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long").repartition(5)
    got = {r.id: r.s for r in running_sum(df, ["k"], ["t", "id"], "v", "s").collect()}
    expected, totals = {}, {}
    for rid, k, t, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        totals[k] = totals.get(k, 0) + v
        expected[rid] = totals[k]
    assert got == expected


def test_running_min_per_key_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long").repartition(5)
    got = {r.id: r.m for r in running_min(df, ["k"], ["t", "id"], "v", "m").collect()}
    expected, lowest = {}, {}
    for rid, k, t, v in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        expected[rid] = lowest[k] = min(v, lowest.get(k, v))
    assert got == expected


def test_rank_within_descending_order(spark):
    rows = _rows(800)
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = {r.id: r.pos for r in rank_within(df, ["k"], [F.col("t").desc(), F.col("id").desc()], "pos").collect()}
    expected, seen = {}, {}
    for rid, k, t, v in sorted(rows, key=lambda r: (r[1], -r[2], -r[0])):
        seen[k] = seen.get(k, 0) + 1
        expected[rid] = seen[k]
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "id long, k long, t long, v long")
    assert with_sequence(df, ["t", "id"]).count() == 0
    assert running_sum(df, ["k"], ["t", "id"], "v", "s").count() == 0
