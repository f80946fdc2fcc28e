"""Finding benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity with it,
so the search is by containment: the share of the item's word shingles that
the document holds. Items are partitioned by size. In each partition an
item's MinHash sketch holds its lowest shingle hashes, one more than an item
of that size can lack at the threshold; so a document that holds enough of
the item always shares a value with the sketch, and no match is lost.
Shingles that fewer items hold come first, which keeps a phrase that many
items share from pairing its documents with all of them. Shared sketch
values give candidates, which are verified by exact containment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.text import map_rows, plain_words, shingle_hashes, texts, word_hashes
from aerodesk.session import cut_lineage

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
_FILTER_BITS = 1 << 24


def _shingles(text: str | None, size: int) -> tuple[int, np.ndarray]:
    """The shingle length of an item, ``size`` or all its words if it has fewer, and its shingles."""
    hashes = word_hashes(plain_words(text))
    size = min(size, len(hashes))
    return size, np.unique(shingle_hashes(hashes, size)).view(np.int64) if size else np.empty(0, np.int64)


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bit for each shingle hash of ``items``, folded to 2 MB however many items there are."""
    slot = F.col("h").bitwiseAND(F.lit(_FILTER_BITS - 1))
    words = (
        items.select(F.explode("shingles").alias("h"))
        .groupBy(F.shiftright(slot, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits"))
        .toPandas()
    )
    out = np.zeros(_FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def contained_items(
    documents: DataFrame, benchmark: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = MIN_CONTAINMENT, min_words: int = 1
) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds at least ``threshold`` of an item's shingles.

    Words are compared without ASCII case and punctuation. An item with fewer
    than ``shingle_words`` words is one shingle: a document holds it if all
    its words stand there in a row. Items with fewer than ``min_words`` words,
    and always those without any, match nothing. Rows that share an id count as
    one document or item made of all their texts. Rows without an id are
    passed over, as no result could name them.
    """
    sized = map_rows(
        benchmark.where("item_id is not null").select("item_id", "text"),
        lambda: lambda item_id, text: (item_id, *_shingles(text, shingle_words)),
        "item_id long, words int, shingles array<long>",
    ).where(F.col("words") >= min(min_words, shingle_words))
    single = cut_lineage(sized.select("item_id", "words", F.explode("shingles").alias("h")).distinct())
    lengths = sorted(r.words for r in single.select("words").distinct().collect())  # at most ``shingle_words`` of them
    held_by = single.groupBy("h").agg(F.count("*").alias("items"))
    items = cut_lineage(
        single.join(held_by, "h").groupBy("item_id").agg(F.sort_array(F.collect_set(F.struct("items", "h")))["h"].alias("shingles"))
    )
    bits = documents.sparkSession.sparkContext.broadcast(np.packbits(_filter_bits(items)))

    def make():
        known = np.unpackbits(bits.value).view(bool)

        def shared(doc_id, text):
            words = word_hashes(plain_words(text))
            h = np.concatenate([np.empty(0, np.uint64), *[shingle_hashes(words, n) for n in lengths]])
            hits = h[known[(h & np.uint64(_FILTER_BITS - 1)).astype(np.int64)]]
            return doc_id, np.unique(hits).view(np.int64) if len(hits) else None

        return shared

    held = map_rows(texts(documents.where("doc_id is not null")), make, "doc_id long, held array<long>").where("held is not null")
    held = cut_lineage(held)

    # items of one size class, from a power of two to the next, take the sketch size that its largest item needs
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    sketch = items.select(
        "item_id", F.explode(F.slice("shingles", F.lit(1), (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int"))).alias("h")
    )
    candidates = held.select("doc_id", F.explode("held").alias("h")).join(sketch, "h").select("doc_id", "item_id").distinct()
    shared = F.size(F.array_intersect("shingles", "held"))
    return (
        candidates.join(items, "item_id")
        .join(held, "doc_id")
        .select("doc_id", "item_id", (shared / F.size("shingles")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") >= threshold - 1e-9)
    )


def run_contained_items(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that is there."""
    read = lambda name: spark.read.parquet(f"{location}/{name}.parquet")
    return contained_items(read("documents"), read("benchmark"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark item; rows without an id stay.

    Items with fewer than ``SHINGLE_WORDS`` words do not count here, as
    ordinary language holds them too.
    """
    found = contained_items(documents, benchmark, min_words=SHINGLE_WORDS).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
