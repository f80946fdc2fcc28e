"""Ordered per-key folds that stream through each partition once.

Some rules are sequential within a key: a flight's seats are taken one
request after another, a wallet is debited one payment after another. The
rows are hash-partitioned by the key and sorted by (key, order) inside each
partition; one ``mapInPandas`` pass then walks the rows, starting a fresh
state whenever the key changes. Only the fold's state is held in memory,
never a whole group, and there is no per-group call overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_PANDAS_TYPES = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.BooleanType: "bool",
    T.DoubleType: "float64",
}


def ordered_fold(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    start: Callable[[object], object],
    step: Callable[[object, object], tuple | None],
    schema: str,
) -> DataFrame:
    """Fold the rows of each ``key`` in ``order``.

    ``start(row)`` makes the state for a key from its first row;
    ``step(state, row)`` updates it and returns an output tuple matching
    ``schema``, or ``None`` for no output.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_type = df.sparkSession.createDataFrame([], schema).schema
    names = out_type.fieldNames()
    dtypes = [_PANDAS_TYPES.get(type(f.dataType), "object") for f in out_type.fields]
    ready = df.repartition(slices, key).sortWithinPartitions(key, *order)

    def run(batches):
        current = object()
        state = None
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                k = getattr(row, key)
                if k != current:
                    current, state = k, start(row)
                result = step(state, row)
                if result is not None:
                    rows.append(result)
            yield pd.DataFrame({
                name: pd.Series([r[i] for r in rows], dtype=dtype) for i, (name, dtype) in enumerate(zip(names, dtypes))
            })

    return ready.mapInPandas(run, out_type)
