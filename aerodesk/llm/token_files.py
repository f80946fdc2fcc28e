"""Token ids of a corpus as ORC files, in ascending doc_id order.

ORC packs integer columns with run-length encoding, cuts a file into stripes
that separate tasks can read, and keeps the range of doc_id for each stripe
and row group, with a Bloom filter beside it. A reader that asks for a few
documents skips the stripes and row groups that cannot hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.functions.sequence import running_sum
from aerodesk.llm.text import texts
from aerodesk.llm.tokens import encoder
from aerodesk.session import cut_lineage, new_folder

END_ID = 2
_ORDER = ["doc_id", "text_hash"]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write (doc_id, text_hash, ids) for every row of ``documents`` to the new folder ``folder``.

    ``ids`` are those of the whole text (null: empty) and ``end_id``. Files
    follow each other in ascending order of doc_id, nulls first; rows that
    share an id are ordered by a hash of their text. Each task writes one
    file, and a task that is run again after a loss writes the same file.
    """
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts(documents, F.xxhash64("text").alias("text_hash")).repartitionByRange(slices, *_ORDER).sortWithinPartitions(*_ORDER)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x + end for x in encoder(tokenizer_file).encode(batch.column("text").to_pylist())]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), lists], ["doc_id", "text_hash", "ids"])

    (
        ordered.mapInArrow(run, "doc_id long, text_hash long, ids array<int>")
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a folder of token files; a filter on doc_id reads only the row groups that may match."""
    return spark.read.schema("doc_id long, text_hash long, ids array<int>").orc(folder)


def token_index(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in token files.

    ``start`` counts the ids of all documents before it, and ``ids_crc32``
    is the unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<i4", copy=False)).cast("B")
            crc = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_tokens", "ids_crc32"])

    sizes = cut_lineage(files.mapInArrow(run, "doc_id long, text_hash long, n_tokens long, ids_crc32 long"))
    summed = running_sum(sizes.withColumn("corpus", F.lit(0)), ["corpus"], _ORDER, "n_tokens", "upto")
    return summed.select("doc_id", (F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the token files of ``documents`` and return where each document lies in them."""
    folder = new_folder(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{location}/documents.parquet"), folder, tokenizer_file)
    return token_index(read_token_files(spark, folder))
