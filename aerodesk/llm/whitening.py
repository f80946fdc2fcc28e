"""Whitening embeddings: leading principal components, scaled to variance one.

Embedding spaces are often stretched along a few directions, which then rule
every similarity. Whitening projects each vector on the directions of largest
variance and divides by the spread there. The covariance matrix is added up
in tasks; only its ``d * d`` numbers reach the driver, which finds the leading
eigenvectors by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.spectrum import leading_eigenpairs
from aerodesk.session import cut_lineage

COMPONENTS = 8
GRID = 1024
_LARGEST = float(1 << 40)
_OUT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``embedding`` as doubles, without vectors that are null, empty or hold null or non-finite entries."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return vectors.where((F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))


def _grid(batch: pa.RecordBatch, base: np.ndarray | int = 0) -> np.ndarray:
    """Vectors as whole numbers of grid steps, less ``base``."""
    column = batch.column("embedding")
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(entries * GRID).astype(np.int64) - base


def _totals(vectors: DataFrame, partial, kind: str) -> list:
    """Sum, over all tasks, the array that ``partial`` makes of each batch; in order, as ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = partial(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    numbers = "long" if kind.startswith("decimal") else "double"
    rows = vectors.mapInArrow(run, f"place long, total {numbers}")
    return [r.total for r in rows.groupBy("place").agg(F.sum(F.col("total").cast(kind)).alias("total")).orderBy("place").collect()]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and leading component, numbered from 1 by falling variance.

    Entries are rounded down to a grid of 1/1024, so that means and deviations
    are exact sums of whole numbers in any order. ``whitened`` is the vector's
    centred projection divided by the component's standard deviation, which
    has mean 0 and variance 1 over all vectors. ``n`` is the number of vectors,
    ``deviation`` the squared distance from the mean, in grid steps, times
    ``n`` squared, ``explained`` the component's share of all variance and
    ``identity_error`` the largest entry by which the covariance of the
    whitened values differs from the identity matrix.

    Vectors that are null or empty, hold a null, non-finite or huge (2**40)
    entry, or differ in length from most take no part. Components without
    variance are left out, so one vector alone, or copies of one, give no row.
    Repeated rows come back repeated.
    """
    spark = embeddings.sparkSession
    vectors = usable_vectors(embeddings).where(F.forall("embedding", lambda c: F.abs(c) < _LARGEST))
    sizes = vectors.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), F.desc("d")).first()
    if usual is None:
        return spark.createDataFrame([], _OUT)
    d, n = usual
    vectors = vectors.where(F.size("embedding") == d)

    sums = [int(s) for s in _totals(vectors, lambda batch: _grid(batch).sum(0), "decimal(38,0)")]
    base = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])
    mean = rest / n  # of what is left after taking off the whole numbers in base

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = _grid(batch, base) - mean
        return centred.T @ centred

    covariance = np.array(_totals(vectors, scatter, "double")).reshape(d, d) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = leading_eigenpairs(covariance, components)
    spread = values > np.trace(covariance) * d * np.finfo(float).eps
    values, directions = values[spread], directions[spread]
    k = len(values)
    if not k:
        return spark.createDataFrame([], _OUT)
    scaled = (directions / np.sqrt(values)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            steps = _grid(batch, base)
            if float(np.abs(steps).max() + 1) ** 2 * float(n) ** 2 * d < 2**62:
                deviation = ((steps * n - rest) ** 2).sum(1)
            else:
                deviation = ((steps.astype(object) * n - rest.astype(object)) ** 2).sum(1)
            whitened = (steps - mean) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array([str(v) for v in deviation.tolist()]),
                pa.ListArray.from_arrays(pa.array(np.arange(0, whitened.size + 1, k, dtype=np.int32)), pa.array(whitened.ravel())),
            ], ["vec_id", "deviation", "whitened"])

    projected = cut_lineage(vectors.mapInArrow(project, "vec_id long, deviation string, whitened array<double>"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = projected.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    rows = projected.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def run_whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Whitened coordinates of every embedding; a deviation too large for a long is null."""
    found = whiten(spark.read.parquet(f"{location}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
