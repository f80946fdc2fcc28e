"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodesk.session import cut_lineage


def _pointed(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, so that every node sees all its neighbours."""
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of edges never grows and the rounds grow with the logarithm of
    the longest path. A node's smallest neighbour is a ``min`` combined
    inside each task, and the join that hands it out can be split by
    adaptive execution, so a node with a large share of all edges is not
    gathered in one task. Each round is stored in the shared checkpoint
    folder, so a lost executor costs one round.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        both = _pointed(edges)
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = cut_lineage(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        handed = small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(handed.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
