"""Label tables and the folds that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document, from 0 to ``folds`` - 1, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def clear_labels(labels: DataFrame, name: str) -> DataFrame:
    """(doc_id, label) with one row per document; unlabelled and contradictory documents are left out."""
    label = F.col(name).cast("int")
    return (
        labels.where(label.isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
        .where("label = _other")
        .drop("_other")
    )
