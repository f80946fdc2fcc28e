"""A text quality classifier learned from pairs of documents.

The Bradley-Terry model gives each document a score such that the chance
that one document is preferred to another is the logistic function of their
difference. The score is linear in features of the text, so it is learned by
logistic loss on the feature differences of (better, worse) pairs. A cutoff
from the score quantiles of both labels then separates what is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from aerodesk.llm.labelled import clear_labels, fold
from aerodesk.llm.logistic import fit_logistic
from aerodesk.session import cut_lineage

SAMPLE_PER_LABEL = 20_000
PAIRS_PER_DOCUMENT = 5
KEPT_SCORE = 0.7
_FOLDS, _HELD_OUT = 4, 2

_COMMON = b".,;:'\"?()-/"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _COMMON)
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
N_FEATURES = 17


def text_features(text: str | None) -> list[float]:
    """Shares that tell prose from junk, each also as a square root, and the logarithm of the length."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    without = lambda chars: (len(raw) - len(raw.translate(None, chars))) / size
    lines = [x for x in raw.split(b"\n") if x.strip()]
    shares = [
        without(_SYMBOLS),
        without(_UPPER),
        without(_DIGITS),
        without(_COMMON),
        sum(map(eq, words, words[1:])) / n,  # words that repeat the one before
        1 - len(set(words)) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        min(1.0, (size / n) / 100),
    ]
    return [*shares, *np.sqrt(np.maximum(shares, 0)).tolist(), float(np.log1p(len(words)))]


@F.pandas_udf(ArrayType(DoubleType()))
def features(text: pd.Series) -> pd.Series:
    return text.map(text_features, na_action=None)


def _learn(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss on the differences of better and worse documents."""
    rng = np.random.default_rng(0)
    n = PAIRS_PER_DOCUMENT * max(len(better), len(worse))
    first = np.resize(rng.permutation(len(better)), n)
    second = rng.permutation(np.resize(np.arange(len(worse)), n))
    spread = np.vstack([better, worse]).std(0) + 1e-9
    x = (better[first] - worse[second]) / spread
    return fit_logistic(x, np.ones(n), np.full(n, 1 / n), penalty) / spread


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the cutoff and spread of the weighted sums."""

    weights: tuple[float, ...]
    cutoff: float
    spread: float

    def score(self, features: str | Column) -> Column:
        """A score from 0 to 1; texts at the cutoff have ``KEPT_SCORE``."""
        pairs = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        total = F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b)
        at_cutoff = float(np.log(KEPT_SCORE / (1 - KEPT_SCORE)))
        return 1 / (1 + F.exp(-((total - self.cutoff) / self.spread + at_cutoff)))


def learn_quality(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from (doc_id, features) and labels (doc_id, quality), leaving the held-out fold alone.

    The weights come from at most ``SAMPLE_PER_LABEL`` documents of each
    label, those with the lowest hash of their doc_id. The cutoff lies
    halfway between the 99% quantile of the low-quality scores and the 1%
    quantile of the others, over all labelled documents outside the fold.
    Without documents of both labels nothing can be compared, and every text
    scores ``KEPT_SCORE``.
    """
    known = clear_labels(labels, "quality").where(fold(_FOLDS) != _HELD_OUT)
    known = cut_lineage(described.join(known, "doc_id").select("doc_id", "features", "label"))
    sample = {}
    for label in (0, 1):
        rows = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_LABEL)
        sample[label] = np.array([r.features for r in rows.select("features").collect()]).reshape(-1, N_FEATURES)
    if not (len(sample[0]) and len(sample[1])):
        return QualityModel((0.0,) * N_FEATURES, 0.0, 1.0)
    weights = _learn(sample[1], sample[0])
    raw = QualityModel(tuple(weights.tolist()), 0.0, 1.0)
    pairs = F.zip_with("features", F.array(*map(F.lit, raw.weights)), lambda x, w: x * w)
    total = F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b)
    quantile = lambda label, at: F.percentile_approx(F.when(F.col("label") == label, total), at, 10_000)
    low, high, mid_low, mid_high = known.select(quantile(0, 0.99), quantile(1, 0.01), quantile(0, 0.5), quantile(1, 0.5)).first()
    return QualityModel(raw.weights, (low + high) / 2, max(abs(mid_high - mid_low) / 10, 1e-9))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``.

    ``predicted`` is 1 for texts to keep, those that score at least
    ``KEPT_SCORE``. Null and empty texts are scored like others. Rows without
    a doc_id are scored too, and count as not held out.
    """
    described = cut_lineage(documents.select("doc_id", features("text").alias("features")))
    model = learn_quality(described, labels)
    scored = described.withColumn("score", model.score("features"))
    held_out = F.coalesce(fold(_FOLDS) == _HELD_OUT, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_SCORE).cast("int").alias("predicted"))


def run_quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"))


def keep_good_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``KEPT_SCORE``."""
    model = learn_quality(documents.select("doc_id", features("text").alias("features")), labels)
    return documents.where(model.score(features("text")) >= KEPT_SCORE).select(documents.columns)
