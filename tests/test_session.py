"""Stored steps keep their true size, and their files go when the job ends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerodesk.session import cut_lineage, ensure_checkpoint_dir, measured_steps


def test_size_estimates_do_not_grow_with_the_steps(spark):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    with measured_steps(spark):
        rows = cut_lineage(spark.range(100).select("id", (F.col("id") % 7).alias("v")))
        for _ in range(4):
            rows = cut_lineage(rows.join(rows.select("id", F.col("v").alias("w")), "id").select("id", (F.col("v") + F.col("w")).alias("v")))
        joined = rows.join(rows.select("id", F.col("v").alias("w")), "id")
        assert "BroadcastHashJoin" in joined._jdf.queryExecution().sparkPlan().toString()
        assert sorted(r.v for r in joined.collect()) == sorted(i % 7 * 16 for i in range(100))
    assert not [f for f in set(os.listdir(folder)) - before if f.startswith("steps-")]
