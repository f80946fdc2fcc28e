"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects texts in which a share, such as that of repeated words, is
too high. A cutoff is used only where an exact binomial bound on labelled
good documents shows that it rejects few of them. Bounds hold in each
stratum on its own, and for all rules, cutoffs and strata together.
"""

from __future__ import annotations

import math
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.labelled import clear_labels
from aerodesk.llm.text import map_rows, shingle_hashes, word_hashes
from aerodesk.session import cut_lineage

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
FALSE_REJECTION = 0.05
ERROR_CHANCE = 0.05
_WEIGHT_OF_GOOD = 20
_MIN_GOOD = 100
_SYMBOLS = b"#*$%&|<>"
_CUTOFFS = [round(0.02 * i, 2) for i in range(1, 50)]
_SHARES = {
    "symbols": "least(n_symbols / greatest(n_words, 1), 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "echoes": "n_echoes / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside a window of ``WINDOW_WORDS`` that occurs at least twice in the text."""
    windows = shingle_hashes(hashes, WINDOW_WORDS)
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """Counts of one text: words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_echoes, n_lines, n_capitals.

    Words are runs of anything but ASCII white space. An echo is a word that
    repeats the one before it.
    """
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    joined = b"".join(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode("utf-8")),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(word_hashes(words)),
        sum(map(eq, words, words[1:])),
        len(lines),
        len(joined) - len(joined.translate(None, bytes(range(65, 91)))),
    )


def most_false_rejections(n: int, limit: float, chance: float) -> int:
    """The most rejections among ``n`` good documents that still prove a rate of at most ``limit``; -1 if none do.

    With that many or fewer, a true rate above ``limit`` has at most
    ``chance`` of being missed: the exact binomial (Clopper-Pearson) bound.
    """
    below = 0.0
    for k in range(n + 1):
        below += math.exp(
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(limit) + (n - k) * math.log1p(-limit)
        )
        if below > chance:
            return k - 1
    return n


def certified_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[str, dict[str, float]]:
    """For each stratum, the cutoff of each rule that has one.

    ``measured`` has a stratum and one share for each rule. A cutoff needs
    proof that it rejects at most an equal part of ``FALSE_REJECTION`` for
    each rule; the chance of error is divided by the number of cutoffs,
    rules and strata tried. Among proven cutoffs the rule takes the one that
    rejects most low-quality documents, where a good one counts
    ``_WEIGHT_OF_GOOD`` times; it takes none if no cutoff is worth it. Strata
    with fewer than ``_MIN_GOOD`` good labelled documents prove nothing and
    have no cutoffs.
    """
    known = measured.join(clear_labels(labels, "quality"), "doc_id")
    sizes = known.groupBy("stratum").agg(F.sum("label").alias("good")).where(F.col("good") >= _MIN_GOOD)
    # a share's step is the number of cutoffs below it, so that few rows leave each task
    steps = [F.ceil(F.least(F.col(rule), F.lit(1.0)) / 0.02 - 1e-9).cast("int").alias(rule) for rule in _SHARES]
    long = known.select("stratum", "label", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), step.alias("step")) for rule, step in zip(_SHARES, steps)
    ])).alias("x")).select("stratum", "label", "x.*")
    counted = long.groupBy("stratum", "rule", "step", "label").count().join(sizes, "stratum").collect()
    strata = {r.stratum: int(r.good) for r in counted}
    tally = {(s, rule): np.zeros((2, len(_CUTOFFS) + 2), np.int64) for s in strata for rule in _SHARES}
    for r in counted:
        tally[r.stratum, r.rule][r.label, min(r.step, len(_CUTOFFS) + 1)] += r["count"]
    chance = ERROR_CHANCE / max(1, len(strata) * len(_SHARES) * len(_CUTOFFS))
    found: dict[str, dict[str, float]] = {}
    for stratum, good in strata.items():
        allowed = most_false_rejections(good, FALSE_REJECTION / len(_SHARES), chance)
        for rule in _SHARES:
            above = tally[stratum, rule][:, ::-1].cumsum(1)[:, ::-1]  # documents over each cutoff
            worth = [(int(above[0, i + 2] - _WEIGHT_OF_GOOD * above[1, i + 2]), c) for i, c in enumerate(_CUTOFFS) if above[1, i + 2] <= allowed]
            best, cutoff = max(worth, default=(0, 1.0))
            if best > 0:
                found.setdefault(stratum, {})[rule] = cutoff
    return found


def apply_rules(documents: DataFrame, labels: DataFrame, stratum: Column | None = None) -> DataFrame:
    """(doc_id, counts, base_failed, failed_rules, kept) for every row of ``documents``.

    ``base_failed`` marks texts with fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEATED_PERCENT`` percent of repeated ones; null and empty
    texts are among them. ``failed_rules`` names the certified rules that a
    text breaks in its stratum (by default its language; null is one too).
    """
    part = F.coalesce((F.col("lang") if stratum is None else stratum).cast("string"), F.lit(""))
    names = "n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_echoes, n_lines, n_capitals".split(", ")
    counts = map_rows(
        documents.select("doc_id", part.alias("stratum"), "text"),
        lambda: lambda doc_id, stratum, text: (doc_id, stratum, *measure(text)),
        "doc_id long, stratum string, " + ", ".join(f"{n} long" for n in names),
    )
    measured = cut_lineage(counts.select("*", *[F.expr(share).alias(rule) for rule, share in _SHARES.items()]))
    cutoffs = certified_cutoffs(measured, labels)
    broken = F.array(*[F.lit(None).cast("string")])
    for place, rules in cutoffs.items():
        tests = F.array(*[F.when(F.col(rule) > cutoff, F.lit(rule)) for rule, cutoff in rules.items()])
        broken = F.when(F.col("stratum") == place, tests).otherwise(broken)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", base_failed).withColumn("failed_rules", F.array_compact(broken))
    return judged.select("doc_id", *names, "base_failed", "failed_rules", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))


def run_rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    judged = apply_rules(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
