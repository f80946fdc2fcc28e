"""Made-up documents for the tests."""

from __future__ import annotations

import random

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "label int, score double, spans string, features string, row string, stratum string, ids string"
)


def prose(seed: int, words: int) -> str:
    """Made-up prose: sentences of random words of three to eight letters."""
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(3, 8))) for _ in range(9)]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])


def table(spark, rows):
    """A documents table with further columns whose names the operators also use."""
    return spark.createDataFrame([(d, t, "en", "s", len(t or ""), 7, 7.0, "x", "x", "x", "x", "x") for d, t in rows], SCHEMA)
