"""Approximate nearest neighbours by few stable projections and a kd-tree.

A projection on random normal directions is stable: the squared distance of
two projected points, divided by that of the vectors, follows a chi-square
distribution with one degree of freedom for each direction. So a kd-tree over
the projected points can hand out likely neighbours first. Their inner
products with the query are computed exactly, and the search stops once the
chi-square test says that a vector nearer than the neighbours at hand would
have been met by now with the chosen confidence.

The upper part of the tree deals the vectors out in blocks. A query first
searches its own block, which gives a bound on the distance of its neighbours,
and then only the blocks that this bound does not rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodesk.llm.whitening import usable_vectors
from aerodesk.session import cut_lineage

NEIGHBOURS = 20
DIRECTIONS = 8  # an even number
CONFIDENCE = 0.98
BLOCK_ROWS = 4096
_MAX_CELLS = 1024
_SAMPLE = 20_000
_LEAF = 64


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= middle / 2 / i
            total += term
        low, high = (middle, high) if 1 - exp(-middle / 2) * total < p else (low, middle)
    return high


class KdTree:
    """A balanced kd-tree over ``points``: each level halves every cell along its widest side."""

    def __init__(self, points: np.ndarray, levels: int):
        m = points.shape[1]
        self.levels, self.cells = levels, 1 << levels
        self.side, self.cut = np.zeros(self.cells, np.int64), np.full(self.cells, np.inf)
        low, high = np.full((2 * self.cells, m), -np.inf), np.full((2 * self.cells, m), np.inf)
        held = {1: points}
        for node in range(1, self.cells):
            inside = held.pop(node)
            if len(inside):
                self.side[node] = np.ptp(inside, 0).argmax()
                self.cut[node] = np.median(inside[:, self.side[node]])
            right = inside[:, self.side[node]] >= self.cut[node]
            for child, part in ((2 * node, inside[~right]), (2 * node + 1, inside[right])):
                held[child], low[child], high[child] = part, low[node], high[node]
            high[2 * node, self.side[node]] = low[2 * node + 1, self.side[node]] = self.cut[node]
        self.low, self.high = low[self.cells :], high[self.cells :]

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point, from 0."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.side[node]] >= self.cut[node])
        return node - self.cells


def _box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    total = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        at = points[:, i, None]
        total += np.maximum(np.maximum(low[:, i] - at, at - high[:, i]), 0) ** 2
    return total


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


class Search:
    """The search of many queries through one block of vectors.

    Inner products become distances by giving each vector one more entry, so
    that all have the length of the longest, ``reach``; queries have 0 there.
    """

    def __init__(self, k: int, reach: float, confidence: float = CONFIDENCE, degrees: int = DIRECTIONS):
        self.k, self.reach, self.factor = k, reach, chi_square_quantile(confidence, degrees)

    def radius(self, lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Up to this squared projected distance, neighbours with a score of at least ``scores`` are expected."""
        distance = np.maximum(self.reach**2 + lengths**2 - 2 * scores, 0)
        return self.factor * distance + 1e-9 * (self.reach**2 + lengths**2)

    def run(self, queries: pd.DataFrame, block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` nearest in ``block`` for each query, nearest first; missing ones have score -inf."""
        q, qp, qid = _vectors(queries.vector), _vectors(queries.point), queries.query_id.to_numpy()
        v, vp, vid = _vectors(block.vector), _vectors(block.point), block.vec_id.to_numpy()
        tree = KdTree(vp, max(0, (len(v) // _LEAF).bit_length() - 1))
        cell = tree.cell(vp)
        order = np.argsort(cell, kind="stable")
        v, vp, vid = v[order], vp[order], vid[order]
        starts = np.flatnonzero(np.r_[True, np.diff(cell[order]) > 0])
        ends = np.r_[starts[1:], len(v)]
        away = _box_distance(qp, np.minimum.reduceat(vp, starts), np.maximum.reduceat(vp, starts))
        turn = away.argsort(1).argsort(1)  # when each query would come to each leaf
        lengths = np.linalg.norm(q, axis=1)
        slack = 1e-12 * (self.reach + 1) * (lengths + 1)

        ids = np.zeros((len(q), self.k), np.int64)
        scores = np.full((len(q), self.k), -np.inf)
        known = queries.bound.to_numpy()  # a score that k other vectors reach
        first, last = 0, 1
        while first < len(starts):
            least = np.maximum(scores[:, -1], known)
            visits = (turn >= first) & (turn < last) & (away <= self.radius(lengths, least)[:, None])
            if not visits.any():
                break  # leaves come by distance, so all later ones are ruled out as well
            for leaf in np.flatnonzero(visits.any(0)):
                s, e = starts[leaf], ends[leaf]
                who = np.flatnonzero(visits[:, leaf])
                least = np.maximum(scores[who, -1], known[who])
                near = (q[who] @ v[s:e].T >= (least - slack[who])[:, None]) & (qid[who, None] != vid[None, s:e])
                some = near.any(1)
                who, near = who[some], near[some]
                a, b = np.nonzero(near)
                new = np.full(near.shape, -np.inf)
                new[a, b] = (q[who[a]] * v[s:e][b]).sum(1)  # equal vectors get equal scores, whatever their place
                all_scores = np.hstack([scores[who], new])
                all_ids = np.hstack([ids[who], np.broadcast_to(vid[s:e], near.shape)])
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.k]
                scores[who], ids[who] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
            first, last = last, 2 * last
        return ids, scores


_FOUND = "query_id long, vec_id long, score double"


def _search_blocks(visits: DataFrame, blocks: DataFrame, chunks: int, search: Search) -> DataFrame:
    """The best ``k`` of each visited block for each query.

    ``visits`` has one row for each query and block it visits. Many queries of
    one block are spread over ``chunks`` tasks, each with the block's rows.
    """
    spread = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))

    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        ids, scores = search.run(queries, block)
        found = scores > -np.inf
        return pd.DataFrame({"query_id": np.repeat(queries.query_id.to_numpy(), found.sum(1)), "vec_id": ids[found], "score": scores[found]})

    return visits.groupBy("block", "chunk").cogroup(spread.groupBy("block", "chunk")).applyInPandas(run, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``embeddings`` that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision. Equal scores are ranked by vec_id. A true neighbour is
    missed with a probability of at most 2 %. All rows are indexed; only the
    upper part of the tree is fitted on a sample of about 20,000 points, and
    cells that get more than their share of rows are split further.

    A row is never its own neighbour. Vectors that are null, zero, hold null or
    non-finite entries, or differ in length from most take no part, nor do rows without vec_id. A repeated
    row is a neighbour of its own; a repeated query is answered once.
    """
    spark = embeddings.sparkSession
    usable = usable_vectors(embeddings).where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda c: c != 0))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, c: total + c * c)
    sizes = usable.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("reach"))
    usual = sizes.orderBy(F.desc("n"), F.desc("d")).first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    d, n, reach = usual
    search = Search(k, reach)
    directions = np.random.default_rng(0).standard_normal((d + 1, DIRECTIONS))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            last = np.sqrt(np.maximum(reach**2 - (v**2).sum(1), 0))
            flat = v @ directions[:-1]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), batch.column("is_query"), pa.array([row.tobytes() for row in v], pa.binary()),
                pa.array([row.tobytes() for row in flat + last[:, None] * directions[-1]], pa.binary()),
                pa.array([row.tobytes() for row in flat], pa.binary()),
            ], ["vec_id", "is_query", "vector", "point", "query_point"])

    chosen = usable.where(F.size("embedding") == d).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    points = cut_lineage(chosen.mapInArrow(project, "vec_id long, is_query boolean, vector binary, point binary, query_point binary"))
    sample = points.select("point").sample(min(1.0, _SAMPLE / n), seed=0).toPandas()
    cells = min(_MAX_CELLS, ceil(n / BLOCK_ROWS))
    tree = KdTree(_vectors(sample.point) if len(sample) else np.empty((0, DIRECTIONS)), (cells - 1).bit_length())

    @F.pandas_udf("int")
    def cell_of(point: pd.Series) -> pd.Series:
        return pd.Series(tree.cell(_vectors(point)))

    placed = cut_lineage(points.select("vec_id", "vector", "point", cell_of("point").alias("cell"), F.monotonically_increasing_id().alias("row")))
    parts = np.ones(tree.cells, np.int64)
    for cell, rows in placed.groupBy("cell").count().collect():
        parts[cell] = ceil(rows / BLOCK_ROWS)
    first_block = np.r_[0, parts.cumsum()[:-1]]
    at = lambda values: F.array(*map(F.lit, values.tolist()))[F.col("cell")]
    blocks = placed.select((at(first_block) + F.col("row") % at(parts)).alias("block"), "vec_id", "vector", "point")

    queries = points.where("is_query").select(F.col("vec_id").alias("query_id"), "vector", F.col("query_point").alias("point"))
    queries = cut_lineage(queries.dropDuplicates(["query_id"]))
    chunks = max(1, ceil(queries.count() / BLOCK_ROWS))
    schema = "query_id long, vector binary, point binary, bound double, block long, chunk int"

    def route(home: bool):
        """Rows of ``visits``: to one block of the query's own cell, or to all others within its bound."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if not len(rows):
                    continue
                q = _vectors(rows.point)
                own = first_block[tree.cell(q)]
                if home:
                    visits = [[b] for b in own]
                else:
                    radius = search.radius(np.linalg.norm(_vectors(rows.vector), axis=1), rows.bound.to_numpy())
                    near = _box_distance(q, tree.low, tree.high) <= radius[:, None]
                    near = np.repeat(near, parts, axis=1)
                    near[np.arange(len(q)), own] = False
                    visits = [np.flatnonzero(row) for row in near]
                yield rows.assign(block=visits, chunk=rows.query_id % chunks).explode("block").dropna(subset="block").astype({"block": "int64", "chunk": "int32"})

        return run

    start = queries.withColumn("bound", F.lit(float("-inf"))).mapInPandas(route(home=True), schema)
    near = cut_lineage(_search_blocks(start, blocks, chunks, search))
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    bounded = queries.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    far = _search_blocks(bounded.mapInPandas(route(home=False), schema), blocks, chunks, search)
    return _best(near.unionByName(far), k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{location}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
