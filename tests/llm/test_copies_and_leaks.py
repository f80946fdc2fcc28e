"""Near-copies and benchmark leaks against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from corpora import prose, table

from aerodesk.llm import decontamination, simhash
from aerodesk.llm.components import connected_components


def _serial_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _serial_components(prints: list[int], links) -> list[int]:
    root = list(range(len(prints)))
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    texts = [prose(i, 400) for i in range(12)]
    for i in range(40):  # copies with a few words changed
        words = texts[i % 12].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " "]
    prints = [_serial_fingerprint(t) for t in texts]
    near = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = _serial_components(prints, near)
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert [got[i].fp % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 20


def test_components_of_a_long_chain(spark):
    nodes = list(range(300))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(1000, 1001), (1001, 1001)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {**{n: 0 for n in nodes}, 1000: 1000, 1001: 1000}


def test_odd_rows_keep_one_of_each(spark, odd, odd_rows, empty):
    assert simhash.near_duplicates(odd).count() == len(odd_rows)
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i) == [1, 2, 5, 8, 9, 10] and ids.count(None) == 2  # 2, 3 and 4 hold no word
    assert simhash.near_duplicates(empty).count() == 0 and simhash.keep_one_of_each(empty).count() == 0


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(i, prose(100 + i, 15 + 3 * i)) for i in range(12)]
    return items, spark.createDataFrame([*items, (50, None), (51, "too short"), (None, prose(3, 30))], "item_id long, text string")


def test_leaks_match_exact_containment(spark, benchmark):
    items, frame = benchmark
    rng = random.Random(5)
    docs = []
    for i in range(60):
        words = prose(500 + i, 300).split()
        item = items[i % 12][1].split()
        if i % 5:  # most documents hold an item, some of them damaged or cut
            item = item[: len(item) - i % 4 * 2]
            if i % 3 == 0:
                item[rng.randrange(len(item))] = "other"
            words[100:100] = [w.upper() for w in item]
        docs.append((i, " ".join(words)))

    def shingles(text):
        words = "".join(c for c in text.lower() if c.isalnum() or c == " ").split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = set()
    for d, text in docs:
        for i, item in items:
            share = len(shingles(text) & shingles(item)) / len(shingles(item))
            if share >= 0.8 - 1e-9:
                want.add((d, i, round(share, 9)))
    found = decontamination.contained_items(table(spark, docs), frame).collect()
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found} == want
    assert 10 < len(want) < 48
    left = decontamination.drop_contaminated(table(spark, docs), frame)
    assert {r.doc_id for r in left.collect()} == {d for d, _ in docs} - {d for d, _, _ in want}


def test_odd_rows_hold_no_leak(odd, odd_rows, empty, benchmark):
    _, frame = benchmark
    assert decontamination.drop_contaminated(odd, frame).count() == len(odd_rows)
    assert decontamination.contained_items(empty, frame).count() == 0
    assert decontamination.contained_items(odd, frame.limit(0)).count() == 0


def test_short_items_are_found_by_all_their_words(spark):
    items = spark.createDataFrame([(1, "Blue whale."), (2, "whale"), (3, "one two three four"), (4, ""), (5, "..."), (6, None)], "item_id long, text string")
    docs = table(spark, [(1, "a blue, WHALE sings"), (2, "whale blue"), (3, "one two three five four"), (4, "zero one two three four"), (5, None), (6, "whale")])
    found = decontamination.contained_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (4, 3, 1.0), (6, 2, 1.0)]
    assert decontamination.drop_contaminated(docs, items).count() == 6  # too short to tell from ordinary language


def test_items_that_share_a_phrase(spark):
    phrase = "choose the best answer to the question below"
    items = [(i, f"{phrase} {prose(900 + i, 20)}") for i in range(30)]
    docs = [(i, f"{prose(i, 50)} {items[i][1] if i < 5 else phrase} {prose(i + 50, 50)}") for i in range(20)]
    found = decontamination.contained_items(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]
