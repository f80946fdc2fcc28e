"""What changed between two versions of the state tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodesk.sources.tables import Tables


def _as_text(column: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return column.cast("string")


def _compare(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    key = "code" if name == "airports" else "id"
    fields = [f for f in new.schema.fields if f.name != key]
    packed = lambda df: df.select(F.col(key), F.struct(*[f.name for f in fields]).alias("row"))
    both = packed(old).alias("o").join(packed(new).alias("n"), key, "full")
    before, after = F.col("o.row"), F.col("n.row")
    value = lambda change, column=None, was=None, now=None: F.struct(
        F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"),
        (F.lit(None) if was is None else was).cast("string").alias("old_value"), (F.lit(None) if now is None else now).cast("string").alias("new_value"))
    changed = F.filter(F.array(*[
        F.when(~before[f.name].eqNullSafe(after[f.name]), value("changed", f.name, _as_text(before[f.name], f.dataType), _as_text(after[f.name], f.dataType)))
        for f in fields]), lambda c: c.isNotNull())
    found = F.when(before.isNull(), F.array(value("added"))).when(after.isNull(), F.array(value("removed"))).otherwise(changed)
    differing = both.where(~before.eqNullSafe(after))  # most rows are equal; their values need not be laid out
    return differing.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.explode(found).alias("c")).select(
        "table_name", "row_key", "c.*")


def compare_versions(old: Tables, new: Tables) -> DataFrame:
    """One row for each row added or removed, and for each value changed, between two versions.

    Rows are matched by their key. Values are given as text: numbers with all
    decimal places, times to the microsecond, text as stored. Two nulls are
    equal. Equal versions give no row, however their files are split.
    """
    after = new.as_dict()
    return reduce(DataFrame.unionByName, [_compare(name, table, after[name]) for name, table in old.as_dict().items()])
