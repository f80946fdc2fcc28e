"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences; what is left
of each is placed online by the sum-of-squares rule: it goes to the fill
level that makes the sum of the squared numbers of partially filled
sequences smallest. The rule keeps all levels in use, so that later pieces
find a sequence that they complete exactly. The numbers are held in an array
with one entry per level, so a placement costs the same for any corpus size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.text import texts
from aerodesk.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
_MAX_OPEN = 1024
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

Piece = tuple[int | None, int, int, bytes]  # document, its ids before the piece, its ids in all, the piece's ids


class SequencePacker:
    """Places pieces of at most ``size`` ids; gives out each sequence once it is full."""

    def __init__(self, size: int, first_id: int = 0):
        self.size, self._next = size, first_id
        self._counts = np.zeros(size + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self._n_open = 0

    def _level(self, n: int) -> int:
        """The fill level (0: a new sequence) at which ``n`` more ids keep the sum of squares smallest."""
        counts, last = self._counts, self.size - n
        change = counts[n:] - counts[: last + 1] + 1.0  # half of the change, from moving one sequence up by n
        change[0] = counts[n] + 0.5 * (n < self.size)
        if last:
            change[last] -= 0.5  # a full sequence leaves the array
        change[1:][counts[1 : last + 1] == 0] = np.inf
        return last - int(change[::-1].argmin())  # the fullest of equally good levels

    def _full(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, total, ids in pieces:
            yield doc_id, start, len(ids) // 4, total, self._next, offset, ids
            offset += len(ids) // 4
        self._next += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, width = len(ids) // 4, 4 * self.size
        for at in range(0, len(ids), width):
            piece = (doc_id, at // 4, total, ids[at : at + width])
            n = len(piece[3]) // 4
            level = self._level(n) if n < self.size else 0
            pieces = [piece]
            if level:
                pieces = self._open[level].pop() + pieces
                self._counts[level] -= 1
                self._n_open -= 1
            if level + n == self.size:
                yield from self._full(pieces)
            else:
                self._open[level + n].append(pieces)
                self._counts[level + n] += 1
                self._n_open += 1
        if self._n_open > _MAX_OPEN:
            yield from self.close(last=False)

    def close(self, last: bool = True) -> Iterator[tuple]:
        """Lay the pieces of all open sequences end to end, cutting them where a sequence is full.

        Only the last sequence stays short of ``size``; it is given out if
        ``last``, else it remains open.
        """
        waiting = [piece for level in self._open for pieces in level for piece in pieces]
        self._open, self._n_open = [[] for _ in range(self.size)], 0
        self._counts[:] = 0
        row, fill = [], 0
        for doc_id, start, total, ids in waiting:
            while ids:
                part, ids = ids[: 4 * (self.size - fill)], ids[4 * (self.size - fill) :]
                row.append((doc_id, start, total, part))
                start, fill = start + len(part) // 4, fill + len(part) // 4
                if fill == self.size:
                    yield from self._full(row)
                    row, fill = [], 0
        if row and last:
            yield from self._full(row)
        elif row:
            self._open[fill], self._n_open = [row], 1
            self._counts[fill] = 1


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens (ids of the whole document), sequence_id, offset (the piece's
    place in the sequence) and ids (little-endian unsigned 32-bit integers).
    A document's ids are those of its whole text (null: empty) and
    ``end_id``, so an empty one still has one id. Rows that share a doc_id
    are packed one by one. Every sequence is full but the last of each task;
    readers pad it. Each task packs its own share of the rows, with at most
    about a thousand open sequences in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SequencePacker(size, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = encoder(tokenizer_file).encode(batch.column("text").to_pylist())
            yield from _table(row for d, x in zip(batch.column("doc_id").to_pylist(), ids) for row in packer.add(d, x + end))
        yield from _table(packer.close())

    return texts(documents).mapInArrow(run, _SCHEMA)


def _table(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*rows))
    if columns:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [field.split()[0] for field in _SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)


def run_packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_corpus(spark.read.parquet(f"{location}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_corpus(documents: DataFrame) -> DataFrame:
    """:func:`pack_documents` with the vocabulary file in the folder that TOKENIZER_DIR names."""
    return pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
