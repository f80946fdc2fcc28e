"""Word handling shared by the corpus operators, used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_LOWER = bytes(range(256)).lower()


def plain_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8, ASCII letters lowered and ASCII punctuation removed."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER, _PUNCTUATION).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int, seed: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive words; empty for shorter sequences."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = (out ^ hashes[i : i + n]) * np.uint64(seed)
            out ^= out >> np.uint64(29)
    return out


def texts(df: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``more``; other columns are left behind."""
    return df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple]], schema: str) -> DataFrame:
    """Turn each row into one output row with Python, in Arrow batches.

    ``make()`` runs once in each task and returns the function of a row's
    values. Memory is bounded by one Arrow batch.
    """
    out_type = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, step = to_arrow_schema(out_type), make()
        for batch in batches:
            rows = [step(*row) for row in zip(*(column.to_pylist() for column in batch.columns))]
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, out_type)
