"""Near-duplicate detection with SimHash fingerprints.

A fingerprint has 64 bits, eight bytes in fixed positions. Two fingerprints
that differ in at most ``d`` bits differ in at most ``d`` bytes, so they
share at least ``8 - d`` bytes in place: the guaranteed minimum number of
matches. The index posts every fingerprint under each choice of that many
positional bytes, so fingerprints meet in a postings list exactly when their
tally of shared bytes reaches the minimum. A list's members differ only in
the ``d`` bytes left, so it holds at most 256**d fingerprints (65,536 for
two bits) however many documents are alike. Members are then verified by
their differing bits, and each is linked to one member of its own group,
never to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.components import connected_components
from aerodesk.llm.text import map_rows, texts
from aerodesk.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
_BYTES = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, ASCII letters lowered.
    A bit is set when it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct sorted fingerprints, the index of the first one in each one's linked group."""
    label = np.arange(len(values))
    while True:
        new = label.copy()
        for at in range(0, len(values), 256):
            near = np.bitwise_count(values[at : at + 256, None] ^ values[None, :]) <= max_bits
            new[at : at + 256] = np.where(near, label[None, :], len(values)).min(1)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that join all fingerprints within ``max_bits`` of each other into one component."""
    masks = []
    for kept in combinations(range(_BYTES), _BYTES - max_bits):
        mask = sum(0xFF << (8 * i) for i in kept)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    posted = fingerprints.select("fp", F.posexplode(F.array(*map(F.lit, masks))).alias("bytes", "mask")).select(
        F.col("bytes").cast("byte").alias("bytes"), F.col("fp").bitwiseAND(F.col("mask")).alias("shared"), "fp"
    )
    slices = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = posted.repartition(slices, "bytes", "shared").sortWithinPartitions("bytes", "shared", "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, t) for t in (np.int8, np.int64, np.int64)]
        for batch in _and_end(batches):
            if batch is not None:
                held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            which, shared, fp = held
            if not len(fp):
                continue
            starts = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (shared[1:] != shared[:-1])])
            whole = len(fp) if batch is None else starts[-1]  # the last list may go on in the next batch
            ends = np.r_[starts[1:], len(fp)]
            size = ends - starts
            done = ends <= whole
            two = starts[done & (size == 2)]
            two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= max_bits]
            a, b = [fp[two + 1]], [fp[two]]
            for s, e in zip(starts[done & (size > 2)], ends[done & (size > 2)]):
                first = _groups(fp[s:e], max_bits)
                linked = first != np.arange(e - s)
                a.append(fp[s:e][linked])
                b.append(fp[s:e][first[linked]])
            held = [h[whole:] for h in held]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return lists.mapInArrow(run, "a long, b long")


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``documents``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that a document reaches
    over links, itself included. Texts that are null or hold no word have
    fingerprint 0 and link like any other. Repeated rows come back repeated;
    a null doc_id counts as larger than any other, so a component is null
    only where no member has an id.
    """
    prints = cut_lineage(map_rows(
        texts(documents), lambda: lambda doc_id, text: (doc_id, fingerprint(text, shingle_words)), "doc_id long, fp long"
    ))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = cut_lineage(rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def run_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(spark.read.parquet(f"{location}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near copies: the smallest doc_id of each component stays, once.

    Rows without a doc_id cannot be named by a component and stay.
    """
    first = near_duplicates(documents).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.join(first, "doc_id").dropDuplicates(["doc_id"]).select(documents.columns)
    return named.unionByName(documents.where("doc_id is null"))
