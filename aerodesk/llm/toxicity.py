"""Toxicity scores from the nearest labelled examples.

Examples and documents are compared by the exact cosine of TF-IDF vectors
over all words. Terms that tell the two labels apart, which are whole words
or the first letters of words (these catch inflected and compound forms),
count once more with a higher weight. The examples lie in an inverted index
cut into blocks; the largest weight of each frequent term in each block
bounds what any of its examples can reach, so a search skips every block
that cannot hold a nearer neighbour and still finds the nearest ones. Their
votes count by squared similarity, and a logistic fit turns votes into chances.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.labelled import clear_labels, fold
from aerodesk.llm.logistic import fit_logistic
from aerodesk.llm.text import map_rows, plain_words, texts
from aerodesk.session import cut_lineage

EXAMPLES_PER_LABEL = 10_000
MAX_TERMS = 4096
NEIGHBOURS = 15
_FOLDS, _HELD_OUT = 5, 0
_BLOCK = 128
_FREQUENT = 512  # terms kept as columns of a matrix; all others as postings
_FIRST_BLOCKS = 4  # searched first, to learn how near the neighbours are
_TEXTS = 256  # searched at once
_TIE = 1e-5
_LEAST = np.finfo(np.float32).tiny  # the least cosine above 0
_REMEMBERED = 1 << 20  # words
_TELLING_WEIGHT = 10.0
_MIN_EVIDENCE = 18.0  # of the G statistic; chance alone reaches it for one term in 45,000
_MIN_RATIO = 10.0
_STEM_LETTERS = (4, 5)
_EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]))


def _words(text: str) -> list[str]:
    return b" ".join(plain_words(text)).decode("utf-8", "replace").split()


def _stem(word: str, letters: int) -> str:
    return word[:letters] + "*"


class ExampleIndex:
    """Unit vectors of labelled examples in blocks.

    Frequent terms are columns of a matrix, with each block's largest
    weights; all other terms are postings, short enough to add up for every
    example.
    """

    def __init__(self, doc_ids: list[int], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        held_by = np.zeros(n_terms, np.int32)
        for terms, _ in vectors:
            held_by[terms] += 1
        main = [t[np.argsort(-w * held_by[t], kind="stable")[:8]].tolist() for t, w in vectors]
        order = sorted(range(len(vectors)), key=lambda i: (main[i], doc_ids[i]))  # alike examples share blocks
        self.doc_ids = np.array([doc_ids[i] for i in order], np.int64)
        self.labels = np.array([labels[i] for i in order], np.int8)
        frequent = np.argsort(-held_by, kind="stable")[:_FREQUENT]
        self._column = np.full(n_terms, -1, np.int16)
        self._column[frequent] = np.arange(len(frequent))
        self._matrix = np.zeros((-(-len(order) // _BLOCK), _BLOCK, len(frequent)), np.float32)
        self._from = np.r_[0, np.cumsum(np.where(self._column < 0, held_by, 0), dtype=np.int64)]
        postings = np.empty(self._from[-1], [("row", np.int32), ("weight", np.float32)])
        free = self._from[:-1].copy()
        for row, i in enumerate(order):
            terms, weights = vectors[i]
            column = self._column[terms]
            self._matrix[row // _BLOCK, row % _BLOCK, column[column >= 0]] = weights[column >= 0]
            at = free[terms[column < 0]]
            postings["row"][at], postings["weight"][at] = row, weights[column < 0]
            free[terms[column < 0]] += 1
        self._postings = postings.view(np.int64)  # a row and its weight side by side, read as one number
        self._most = self._matrix.max(1)
        self._row_of = {d: i for i, d in enumerate(self.doc_ids.tolist())}

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int, own: list[int | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each unit vector, (rows, cosines) of the ``k`` nearest examples with a cosine above 0.

        An example is left out for the text that has its doc_id in ``own``.
        Examples that are equally near to five digits are taken by doc_id. All texts that need a
        block are multiplied with it at once.
        """
        blocks, _, columns = self._matrix.shape
        if not blocks:
            return [(np.empty(0, np.int64), np.empty(0)) for _ in texts]
        frequent = np.zeros((len(texts), columns), np.float32)
        scores = np.zeros((len(texts), blocks * _BLOCK), np.float32)
        for i, (terms, weights) in enumerate(texts):
            column = self._column[terms]
            frequent[i, column[column >= 0]] = weights[column >= 0]
            rare, weights = terms[column < 0], weights[column < 0]
            if len(rare):
                first, end = self._from[rare], self._from[rare + 1]
                found = np.concatenate([self._postings[a:b] for a, b in zip(first.tolist(), end.tolist())]).view(np.int32)
                shares = found[1::2].view(np.float32) * np.repeat(weights, end - first)
                scores[i] = np.bincount(found[::2], shares, minlength=scores.shape[1])
            if own[i] in self._row_of:
                scores[i, self._row_of[own[i]]] = -np.inf
        scores = scores.reshape(len(texts), blocks, _BLOCK)
        bound = (scores.max(2) + frequent @ self._most.T) * (1 + 1e-5)  # single precision may round it down
        done = np.zeros(bound.shape, bool)

        def multiply(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(0)):
                who = np.flatnonzero(wanted[:, block])
                scores[who, block] += frequent[who] @ self._matrix[block].T
            done[wanted] = True

        first = np.argpartition(-bound, min(_FIRST_BLOCKS, blocks) - 1, 1)[:, :_FIRST_BLOCKS]
        best = np.zeros(bound.shape, bool)
        np.put_along_axis(best, first, True, 1)
        multiply(best)
        near = np.take_along_axis(scores, first[:, :, None], 1).reshape(len(texts), -1)
        least = np.zeros(len(texts), np.float32)
        if near.shape[1] >= k:
            least = np.maximum(np.partition(near, -k, axis=1)[:, -k] - _TIE, 0)
        multiply(~best & (bound >= least[:, None]) & (bound > 0))
        scores[~done] = -np.inf
        found = []
        for cosines, low in zip(scores.reshape(len(texts), -1), least):
            rows = np.flatnonzero(cosines >= max(low, _LEAST))
            rows = rows[np.lexsort((self.doc_ids[rows], -np.round(cosines[rows] / _TIE)))[:k]]
            found.append((rows, cosines[rows].astype(float)))
        return found


def _counter(vocabulary: np.ndarray, telling: list[str]) -> Callable[[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function of a text: its terms, their counts, and the counts of words outside ``vocabulary``.

    ``vocabulary`` holds sorted word hashes; terms are places in it, and after
    them those in ``telling``. Places are remembered for up to about a
    million words.
    """
    told = {t: len(vocabulary) + i for i, t in enumerate(telling)}
    places: dict[str, int] = {}
    tells: dict[str, list[int]] = {}  # only words with telling terms

    def learn(words: list[str]) -> None:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        at = np.searchsorted(vocabulary, hashes)
        at[at == len(vocabulary)] = 0
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(words), bool)
        places.update(zip(words, np.where(known, at, -1).tolist()))
        for word in words if told else ():
            terms = [told[t] for t in (word, *[word[:n] + "*" for n in _STEM_LETTERS if len(word) > n]) if t in told]
            if terms:
                tells[word] = terms

    def count(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Counter(_words(text))
        if len(places) > _REMEMBERED:
            places.clear()
            tells.clear()
        if new := [word for word in words if word not in places]:
            learn(new)
        hits: Counter[int] = Counter()
        for word in words.keys() & tells.keys():
            for term in tells[word]:
                hits[term] += words[word]
        at = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
        n = np.fromiter(words.values(), np.int64, len(words))
        known = at >= 0
        terms = np.concatenate([at[known], np.fromiter(hits, np.int64, len(hits))])
        return terms, np.concatenate([n[known], np.fromiter(hits.values(), np.int64, len(hits))]), n[~known]

    return count


def _unit(terms: np.ndarray, counts: np.ndarray, others: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit vector of a text. ``others`` are counts of words that no example holds; the last of ``idf`` is theirs."""
    weights = (1 + np.log(counts)) * idf[terms]
    return terms, weights / np.sqrt((weights**2).sum() + (((1 + np.log(others)) * idf[-1]) ** 2).sum())


def _pack(terms: np.ndarray, counts: np.ndarray, others: np.ndarray) -> bytes:
    """All three in a few bytes a term: terms in order as differences, and equal bytes of all numbers side by side."""
    order = np.argsort(terms)
    numbers = np.concatenate([[len(terms)], np.diff(terms[order], prepend=0), counts[order], others]).astype("<i4")
    return zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
    n = numbers[0]
    return np.cumsum(numbers[1 : n + 1]), numbers[n + 1 : 2 * n + 1], numbers[2 * n + 1 :]


def _document_counts(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs, and last the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                held_by[_unpack(packed)[0]] += 1
            held_by[-1] += batch.num_rows
        some = np.flatnonzero(held_by)
        for first in range(0, len(some), 10_000):
            part = some[first : first + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(held_by[part])], ["term", "n"])

    counts = counted.select("packed").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_terms + 1, np.int64)
    out[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return out


def _examples(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, label, text) of the labelled sample, one for each group of equal texts."""
    sample = None
    for label in (0, 1):
        some = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_LABEL)
        sample = some if sample is None else sample.union(some)

    def describe(doc_id, text, label):
        return doc_id, label, text, xxhash.xxh3_128_hexdigest(b" ".join(plain_words(text)))

    read = texts(documents).join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
    found = map_rows(read, lambda: describe, "doc_id long, label int, text string, copy string")
    return found.groupBy("copy", "label").agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("e")).select("label", "e.*")


def _telling_terms(examples: DataFrame) -> list[str]:
    """The terms, at most ``MAX_TERMS``, that occur most clearly more often under one label."""
    sizes = {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return []

    def terms(label, text):
        words = set(_words(text))
        return label, [*words, *{_stem(w, n) for n in _STEM_LETTERS for w in words if len(w) > n}]

    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    held = map_rows(examples.select("label", "text"), lambda: terms, "label int, words array<string>")
    counts = held.select("label", F.explode("words").alias("word")).groupBy("word").agg(toxic.alias("t"), clean.alias("c"))
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("t") + F.col("c")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    ratio = F.abs(F.log(((F.col("t") + 0.5) / sizes[1]) / ((F.col("c") + 0.5) / sizes[0])))
    evidence = 2 * (part(F.col("t"), both * share) + part(F.col("c"), both * (1 - share)))
    told = counts.withColumn("evidence", evidence).where((F.col("evidence") >= _MIN_EVIDENCE) & (ratio >= float(np.log(_MIN_RATIO))))
    return [r.word for r in told.orderBy(F.desc("evidence"), "word").limit(MAX_TERMS).collect()]


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted, evidence) for every row of ``documents``.

    Learns from labels (doc_id, toxic) outside the held-out fold. The
    examples are at most ``EXAMPLES_PER_LABEL`` documents of each label,
    those with the lowest hash of their doc_id, one for each group of
    texts with the same words and label; document frequencies come from all documents. Words that no
    example holds count towards a text's length as words of one document.
    ``evidence`` lists the nearest examples with their label and cosine; a
    document is never its own evidence, and equally near examples are taken
    by doc_id. Texts that share no word with any
    example, empty and null ones included, have no neighbours. Without
    labels, every text scores 0.
    """
    known = cut_lineage(clear_labels(labels, "toxic").where(fold(_FOLDS) != _HELD_OUT))
    examples = cut_lineage(_examples(documents, known))
    telling = _telling_terms(examples)

    def hashes(doc_id, text):
        return (np.fromiter(map(xxhash.xxh3_64_intdigest, set(_words(text))), np.uint64).view(np.int64).tolist(),)

    # the examples' words, as bounded as the examples are
    words = map_rows(examples.select("doc_id", "text"), lambda: hashes, "words array<long>").select(F.explode("words").alias("word")).distinct()
    vocabulary = np.sort(words.toArrow()["word"].to_numpy().view(np.uint64))
    n_terms = len(vocabulary) + len(telling)
    context = documents.sparkSession.sparkContext
    shared_terms = context.broadcast((telling, vocabulary))

    def make_packed():
        telling, vocabulary = shared_terms.value
        count = _counter(vocabulary, telling)
        return lambda doc_id, text: (doc_id, _pack(*count(text)))

    counted = cut_lineage(map_rows(texts(documents), make_packed, "doc_id long, packed binary"))
    held_by = _document_counts(counted, n_terms)
    idf = 1 + np.log((1 + held_by[-1]) / (1 + np.r_[held_by[:-1], 1]))
    idf[len(vocabulary) : -1] *= _TELLING_WEIGHT
    labelled = F.broadcast(examples.select("doc_id", "label"))  # as bounded as the sample
    found = counted.join(labelled, "doc_id").dropDuplicates(["doc_id"]).toArrow()
    vectors = []
    for packed in found["packed"]:
        terms, weights = _unit(*_unpack(packed.as_py()), idf)
        vectors.append((terms.copy(), weights.astype(np.float32)))
    index = ExampleIndex(found["doc_id"].to_pylist(), found["label"].to_pylist(), vectors, n_terms)
    del found, vectors
    shared = context.broadcast((index, idf))
    del index

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, idf = shared.value
        for batch in batches:
            for first in range(0, len(batch), _TEXTS):
                doc_ids, packed = (c.to_pylist() for c in batch.slice(first, _TEXTS).columns)
                near = index.nearest([_unit(*_unpack(p), idf) for p in packed], NEIGHBOURS, doc_ids)
                votes = [(index.labels[rows] == 1, cosines**2, (cosines**2).sum() or 1.0) for rows, cosines in near]
                evidence = [
                    [{"doc_id": d, "label": y, "cosine": c} for d, y, c in zip(index.doc_ids[rows].tolist(), index.labels[rows].tolist(), cosines.tolist())]
                    for rows, cosines in near]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array([float(v[toxic].sum() / total) for toxic, v, total in votes]),
                    pa.array([float(v[~toxic].sum() / total) for toxic, v, total in votes]), pa.array(evidence, _EVIDENCE),
                ], ["doc_id", "toxic", "clean", "evidence"])

    schema = "doc_id long, toxic double, clean double, evidence array<struct<doc_id: long, label: int, cosine: double>>"
    votes = cut_lineage(counted.mapInArrow(search, schema))

    seen = votes.join(labelled, "doc_id").groupBy("toxic", "clean", "label").count().collect()
    chances = np.array([-30.0, 0.0, 0.0])
    if seen:
        held = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
        label, n = np.array([r.label for r in seen]), np.array([r["count"] for r in seen], float)
        for y in (0, 1):  # the sample holds the labels in other shares than the corpus
            n[label == y] *= held.get(y, 0) / max(n[label == y].sum(), 1)
        votes_for = np.array([[1.0, r.toxic, r.clean] for r in seen])
        chances = fit_logistic(votes_for, label, n * len(seen) / n.sum(), penalty=0.1)
    score = 1 / (1 + F.exp(-(F.lit(float(chances[0])) + F.col("toxic") * float(chances[1]) + F.col("clean") * float(chances[2]))))
    held_out = F.coalesce(fold(_FOLDS) == _HELD_OUT, F.lit(False))
    return votes.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "evidence")


def run_toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples that speak for it."""
    return score_toxicity(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"))
