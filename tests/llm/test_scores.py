"""Classifiers separate what they should on held-out rows; searches and bounds equal brute force."""

from __future__ import annotations

import math
import random
import time
import zlib

import numpy as np
import pytest
from corpora import prose, table

from aerodesk.llm import quality, rules, toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: every fourth is junk with symbols, every fifth holds insults."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(1300):
        words = prose(1000 + i, 80).split()
        junk, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            for _ in range(3):
                words[rng.randrange(80)] = rng.choice(["zounds", "knavery", "knavish"])
        rows.append((i, " ".join(w + "###" if junk else w for w in words)))
        labels.append((i, int(not junk), int(toxic)))
    odd_labels = [(1, 1, 0), (2, 0, 1), (None, 1, 1), (5000, None, None), (6000, 3, 3)]  # repeated, contradictory, unusable
    return table(spark, rows), spark.createDataFrame(labels + odd_labels, "doc_id long, quality int, toxic int"), labels


def test_quality_on_held_out_rows(corpus):
    documents, labels, truth = corpus
    got = {r.doc_id: r for r in quality.score_quality(documents, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 4 == 2) for d, r in got.items())
    held = [(got[d].predicted, q) for d, q, _ in truth if got[d].held_out]
    assert len(held) > 100 and np.mean([p == q for p, q in held]) > 0.98
    kept = {r.doc_id for r in quality.keep_good_texts(documents, labels).collect()}
    assert kept == {d for d, r in got.items() if r.predicted}


def test_toxicity_on_held_out_rows(corpus):
    documents, labels, truth = corpus
    got = {r.doc_id: r for r in toxicity.score_toxicity(documents, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) for d, r in got.items())
    held = [(got[d].predicted, t) for d, _, t in truth if got[d].held_out]
    assert len(held) > 100 and np.mean([p == t for p, t in held]) > 0.97
    assert all(e.doc_id != d for d, r in got.items() for e in r.evidence)


def test_copies_of_examples_without_telling_words_have_evidence(spark):
    """Made-up texts: no word occurs often enough to tell the labels apart, yet one text repeats a toxic example."""
    rows = [(i, prose(5000 + i, 40)) for i in range(60)]
    learnt = [d for d, _ in rows if zlib.crc32(str(d).encode()) % 5]
    toxic = learnt[3]
    labels = spark.createDataFrame([(d, 1, int(d in learnt[3:6])) for d in learnt], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table(spark, [*rows, (900, dict(rows)[toxic])]), labels).collect()}
    nearest = got[900].evidence[0]
    assert (nearest.doc_id, nearest.label) == (toxic, 1) and abs(nearest.cosine - 1) < 1e-5


def test_counting_a_short_text_does_not_reread_remembered_words():
    count = toxicity._counter(np.arange(10, dtype=np.uint64), [])
    begun = time.process_time()
    count(" ".join(f"w{i}" for i in range(400_000)))
    learnt = time.process_time()
    for i in range(1000):
        count(f"w{i} new{i}")
    assert time.process_time() - learnt < learnt - begun


def test_examples_that_share_a_passage_all_stay(spark):
    passage = prose(77, 200)
    rows = [(i, f"{prose(7000 + i, 10)} {passage}") for i in range(20)] + [(20, f"{prose(7000, 10)} {passage}")]
    known = spark.createDataFrame([(i, i % 2) for i in range(21)], "doc_id long, label int")
    assert {r.doc_id for r in toxicity._examples(table(spark, rows), known).collect()} == set(range(20))


def test_rules_keep_good_documents(corpus):
    documents, labels, truth = corpus
    got = {r.doc_id: r for r in rules.apply_rules(documents, labels).collect()}
    assert all(got[d].kept == bool(q) for d, q, _ in truth)


def test_odd_rows_are_scored(odd, odd_rows, empty, no_labels, corpus):
    _, labels, _ = corpus
    for known in (labels, no_labels):
        for score in (quality.score_quality, toxicity.score_toxicity, rules.apply_rules):
            assert score(odd, known).count() == len(odd_rows)
            assert score(empty, known).count() == 0
    assert all(r.score < 1e-9 for r in toxicity.score_toxicity(odd, no_labels).collect())
    assert quality.keep_good_texts(odd, no_labels).count() == len(odd_rows)


def test_measures_against_plain_counts():
    text = "a b c d e f g h\nx # a b c d e f g h\n\nx  x x\nx  x x\n É|é"
    words = text.split()
    marked = set()
    for i in range(len(words) - 7):
        if sum(words[j : j + 8] == words[i : i + 8] for j in range(len(words) - 7)) > 1:
            marked |= set(range(i, i + 8))
    assert rules.measure(text) == (len(words), sum(map(len, words)), 2, 1, len(marked), 5, 5, 0)
    assert rules.measure(None) == (0,) * 8


@pytest.mark.parametrize("n, limit, chance", [(100, 0.05, 0.05), (500, 0.01, 0.001), (50, 0.01, 0.05)])
def test_bound_is_the_exact_binomial_one(n, limit, chance):
    k = rules.most_false_rejections(n, limit, chance)
    tail = lambda k: sum(math.comb(n, i) * limit**i * (1 - limit) ** (n - i) for i in range(k + 1))
    assert (k < 0 or tail(k) <= chance) and tail(k + 1) > chance


@pytest.mark.parametrize("terms, share", [(40, 0.1), (3000, 0.01)])
def test_block_max_search_equals_brute_force(terms, share):
    """With all terms frequent, and with most terms held as postings."""
    rng = np.random.default_rng(7)
    dense = rng.random((700, terms)) * (rng.random((700, terms)) < share)
    dense = dense[dense.any(1)]
    dense[500:520] = dense[500]  # ties, which go by doc_id
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    vectors = [(np.flatnonzero(v), v[v > 0].astype(np.float32)) for v in dense]
    ids = rng.permutation(len(dense))
    index = toxicity.ExampleIndex(ids.tolist(), [0] * len(dense), vectors, terms)
    asked = [*range(0, len(dense), 7), 500]
    for i, (rows, cosines) in zip(asked, index.nearest([vectors[i] for i in asked], 15, ids[asked].tolist())):
        want = np.sort(np.delete(dense @ dense[i], i))[::-1][:15]
        assert np.allclose(cosines, want[want > 0], atol=1e-5) and ids[i] not in index.doc_ids[rows]
    copies = sorted(ids[500:520].tolist())
    copies.remove(ids[500])
    assert index.doc_ids[rows].tolist() == copies[:15]


def test_scores_rest_on_plain_cosine(spark):
    """Cosines of the evidence equal those of TF-IDF vectors worked out with dictionaries."""
    rng = random.Random(8)
    words = prose(4, 300).lower().replace(".", "").split()
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randrange(5, 60))) for i in range(80)}
    learnt = [d for d in texts if zlib.crc32(str(d).encode()) % 5]
    labels = spark.createDataFrame([(d, 1, int(d % 9 == 0)) for d in learnt], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.evidence for r in toxicity.score_toxicity(table(spark, list(texts.items())), labels).collect()}
    held_by = {w: sum(w in t.split() for t in texts.values()) for w in words}
    known = {w for d in learnt for w in texts[d].split()}

    def vector(text):
        weights = {w: (1 + math.log(text.split().count(w))) * (1 + math.log(81 / (1 + (held_by[w] if w in known else 1)))) for w in set(text.split())}
        length = math.sqrt(sum(v * v for v in weights.values()))
        return {w: v / length for w, v in weights.items()}

    vectors = {d: vector(t) for d, t in texts.items()}
    for d in texts:
        cosines = sorted((sum(v * vectors[e].get(w, 0) for w, v in vectors[d].items()) for e in learnt if e != d), reverse=True)
        assert np.allclose([e.cosine for e in got[d]], cosines[:15], atol=1e-5)
