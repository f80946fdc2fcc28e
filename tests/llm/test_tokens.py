"""Token files and packed sequences give back every document's ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerodesk.llm import packing, token_files
from aerodesk.llm.packing import SequencePacker
from aerodesk.llm.tokens import encoder
from aerodesk.session import new_folder


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text, end: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_encoder_equals_the_tokenizer(vocabulary, ids_of):
    rng = random.Random(2)
    parts = ["word", "Über", "naïve's", "it's", "don't.", "x1y2", "42", "...", "!?", "<|endoftext|>", "\n", "\t", "  ", "　", "\xa0", "é,", "中文。", "😀", "a\x1cb", "ª", "ǅ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", " ", "  "]) for _ in range(30)) for _ in range(400)]
    special = "<|endoftext|>"
    texts += [special, f"{special}start", f"in{special}side", f"in {special} side", f"end {special}", f"{special}{special} {special}", f"word {special}. ", f" {special}  x"]
    for _ in range(2):  # the second time, pieces come from memory
        assert [x + b"\0\0\0\0" for x in encoder(vocabulary).encode(texts)] == [ids_of(t, 0) for t in texts]


def test_token_files_round_trip(spark, odd, odd_rows, empty, vocabulary, ids_of):
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(odd, folder, vocabulary)
    files = token_files.read_token_files(spark, folder)
    index = token_files.token_index(files).orderBy("start").collect()
    want = sorted(((d, ids_of(t, 2)) for d, t in odd_rows), key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r.doc_id for r in index] == [d for d, _ in want]
    assert sorted((r.doc_id or 0, r.ids_crc32) for r in index) == sorted((d or 0, zlib.crc32(x)) for d, x in want)
    starts = np.cumsum([0, *[r.n_tokens for r in index]])
    assert [r.start for r in index] == starts[:-1].tolist() and starts[-1] == sum(len(x) for _, x in want) // 4
    (row,) = files.where("doc_id = 9").collect()
    assert np.array(row.ids, "<u4").tobytes() == dict(want)[9]

    folder = new_folder(spark, "tokens")
    token_files.write_token_files(empty, folder, vocabulary)
    assert token_files.token_index(token_files.read_token_files(spark, folder)).count() == 0


def test_packed_documents_hold_every_id_once(spark, odd, odd_rows, empty, vocabulary, ids_of):
    rows = packing.pack_documents(odd.coalesce(1), vocabulary).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
    lengths = sorted(sum(r.length for r in p) for p in sequences.values())
    assert set(lengths[1:]) == {1024} and lengths[0] <= 1024
    assert sum(r.length for r in rows) == sum(len(ids_of(t, 0)) for _, t in odd_rows) // 4
    long = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == 9)
    assert long == ids_of(dict(odd_rows)[9], 0)
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_placement_keeps_the_sum_of_squares_smallest():
    rng = random.Random(4)
    packer = SequencePacker(16)
    total, full = 0, []
    for _ in range(500):
        n = rng.randint(1, 15)
        counts = packer._counts.copy()
        sums = {}
        for level in [0, *np.flatnonzero(counts[: 16 - n + 1]).tolist()]:
            after = counts.copy()
            after[level] -= level > 0
            after[level + n] += level + n < 16
            sums[level] = int((after[1:16] ** 2).sum())
        assert sums[packer._level(n)] == min(sums.values())
        full += packer.add(1, bytes(4 * n))
        total += n
    full += packer.close()
    assert len({row[4] for row in full}) == -(-total // 16)  # no sequence but the last is short
