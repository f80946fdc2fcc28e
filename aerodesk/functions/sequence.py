"""Distributed numbering and running sums that stay balanced under skew.

A plain ``row_number()`` over a window without ``partitionBy`` moves every
row to one task, and a window partitioned by a hot key (one traveler with a
third of all rows) puts that key in one task. The helpers here instead
range-partition the rows by the full sort order, so every task gets a
slice of about the same size whatever the key distribution, and then stitch
the slices together with a table holding one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _slices(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_sequence(df: DataFrame, order: Sequence[str | Column], name: str = "seq", start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be unique.

    The rows are range-partitioned on ``order`` and sorted inside each slice;
    each row's index inside its slice comes from
    ``monotonically_increasing_id``. The slices are materialised once so the
    numbers are stable if a task is redone, and a table of per-slice row
    counts (one row per slice, so its size is bounded by the slice count and
    broadcasting it is safe) gives each slice its starting offset.
    """
    order_cols = _cols(order)
    ranged = (
        df.repartitionByRange(_slices(df), *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    ranged = ranged.withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = ranged.join(F.broadcast(offsets), "_slice").withColumn(
        name, (start_col + F.col("_offset") + F.col("_local")).cast("long")
    )
    return out.drop("_mid", "_slice", "_local", "_offset")


def _running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    name: str,
    total: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``name`` = ``total`` of ``value`` over the rows of the same key up to this row.

    ``combine`` joins the totals of earlier and later rows. Rows are range-partitioned on the
    key and order together, so a hot key is spread over many slices. Inside
    a slice a window per (slice, key) adds up the rows; group sizes are
    bounded by the slice size. Only the first key of a slice can have rows in
    earlier slices, so a carry table with one row per slice, bounded by the
    slice count and therefore safe to broadcast, completes the totals.
    """
    key_cols = _cols(keys)
    order_cols = _cols(order)
    value_col = F.col(value) if isinstance(value, str) else value
    packed = df.withColumn("_key", F.struct(*key_cols)).withColumn("_value", value_col)
    ranged = packed.repartitionByRange(_slices(df), F.col("_key"), *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    ranged = cut_lineage(ranged)

    upto = Window.partitionBy("_slice", "_key").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", total("_value").over(upto))

    totals = ranged.groupBy("_slice", "_key").agg(total("_value").alias("_total"))
    firsts = totals.groupBy("_slice").agg(F.min("_key").alias("_first"))
    earlier = totals.alias("t").join(
        F.broadcast(firsts.alias("f")),
        (F.col("t._key") == F.col("f._first")) & (F.col("t._slice") < F.col("f._slice")),
    )
    carry = earlier.groupBy(F.col("f._slice").alias("_slice"), F.col("f._first").alias("_key")).agg(
        total("t._total").alias("_carry")
    )
    out = local.join(F.broadcast(carry), ["_slice", "_key"], "left").withColumn(
        name, combine(F.col("_local"), F.col("_carry"))
    )
    return out.drop("_key", "_value", "_slice", "_local", "_carry")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str | Column, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows of the same key up to this row.

    ``keys`` + ``order`` must be unique. No key is gathered in one task.
    """
    return _running(df, keys, order, value, name, F.sum, lambda later, earlier: later + F.coalesce(earlier, F.lit(0)))


def running_min(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str | Column, name: str) -> DataFrame:
    """Add ``name`` = smallest ``value`` of the same key up to this row; otherwise like :func:`running_sum`."""
    return _running(df, keys, order, value, name, F.min, F.least)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """1-based position of each row inside its key, following ``order``.

    The same skew-safe scan as :func:`running_sum`, counting rows.
    """
    return running_sum(df, keys, order, F.lit(1).cast("long"), name)
