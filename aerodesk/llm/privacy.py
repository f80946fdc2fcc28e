"""Finding personal data by weak supervision, with DataFrame functions only.

Patterns propose spans. Three labelers vote on each: the strict format of its
kind, gazetteers of known endings and prefixes, and the words before it.
Expectation-maximisation estimates how reliable each labeler is from how
they agree, without any labelled text. Its verdicts train a classifier on
the votes and the look of each span, which decides on the kinds that patterns
alone cannot settle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.llm.logistic import fit_logistic
from aerodesk.llm.spans import digest_spans
from aerodesk.session import cut_lineage

# Possessive quantifiers (++) never give characters back, so long texts need neither stack nor repeated scans.
# \G allows a match right after the last one, which the look-behind would refuse.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "local_phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "hidden_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,63}+){1,5}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# What the format labeler asks of a proposed span.
_STRICT = {
    "local_phone": r"^\(?[2-9][0-9]{2}\)?.?[2-9][0-9]{2}.[0-9]{4}$",
    "hidden_email": r"^.*[\[(]dot[\])]\x20?[A-Za-z]{2,10}$|^.*\.[A-Za-z]{2,10}$",
    "iban": r"^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)[0-9]{2}[A-Z0-9\x20]*[0-9]{6,}",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
}
# Gazetteer: endings of mail domains, card issuers, country codes of accounts, calling codes, area codes.
_KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl|ch|at|eu|us|ca)$",
    "hidden_email": r"(?i)(?:com|org|net|edu|gov|info|io|uk|de|fr|es|it|nl|ch|at|eu|us|ca)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "ip": r"^(?!10\.|127\.|0\.|192\.168\.)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "local_phone": r"^\(?(?:2[0-9]{2}|[3-9][0-9]{2})",
    "iban": r"^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "national_id": r"^[0-8]",
}
_PERSONAL_WORDS = r"(?i)mail|contact|phone|mobile|\btel|\bcall|\bfax|card|visa|iban|account|\bssn|social|\bip\b|address|write to|reach"
_OTHER_WORDS = r"(?i)version|isbn|issn|order|invoice|serial|figure|chapter|section|part no|item|score"
_VOTES = ("format", "known", "context")
_LOOKS = ("kind", "length", "before", "after")
_TRAITS = (*_VOTES, *_LOOKS)
_RUN = 64
_BLOCK = 1000
_HIT = "array<struct<start: int, end: int, value: string>>"


def _runs(items: Column) -> Column:
    """``items`` cut into arrays of at most ``_RUN``, at least one."""
    starts = lambda all_: F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(_RUN))
    return F.flatten(F.transform(F.array(items), lambda all_: F.transform(starts(all_), lambda i: F.slice(all_, i, F.lit(_RUN)))))


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of each match in ``text``: what lies between matches gives their places.

    Places are added up in runs of ``_RUN`` matches and then over the runs, so
    that a text with many matches does not copy a long array for each.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))
    )
    runs = _runs(F.filter(pieces, lambda p: p["value"].isNotNull()))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        hit = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["hits"], F.array(hit)).alias("hits"))

    def move(done: Column, run: Column) -> Column:
        moved = F.transform(
            run["hits"], lambda h: F.struct((h["start"] + done["at"]).alias("start"), (h["end"] + done["at"]).alias("end"), h["value"].alias("value"))
        )
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["hits"], F.array(moved)).alias("hits"))

    first = lambda of: F.struct(F.lit(0).alias("at"), F.array().cast(of).alias("hits"))
    return F.aggregate(F.transform(runs, lambda run: F.aggregate(run, first(_HIT), step)), first(f"array<{_HIT}>"), move, lambda done: F.flatten(done["hits"]))


def _part(blocks: Column, start: Column, length: Column) -> Column:
    """At most ``_BLOCK`` characters of a text from ``start`` (0: the first), read from its ``blocks`` alone."""
    block = F.floor(start / _BLOCK).cast("int")
    near = F.concat(F.coalesce(F.get(blocks, block), F.lit("")), F.coalesce(F.get(blocks, block + 1), F.lit("")))
    return F.substring(near, start % _BLOCK + 1, length)


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _described(blocks: Column, kind: str, hits: Column) -> Column:
    """Add each labeler's vote (1, -1 or 0 for none) and the look of the span."""

    def describe(hit: Column) -> Column:
        value = hit["value"]
        words = _part(blocks, F.greatest(hit["start"] - 40, F.lit(0)), F.least(hit["start"], F.lit(40)))
        strict = value.rlike(_STRICT[kind]) if kind in _STRICT else F.lit(True)
        known = value.rlike(_KNOWN[kind])
        side = lambda at: F.when(at.rlike(r"^\s?$"), "space").when(at.rlike("^[A-Za-z0-9]$"), "word").otherwise("mark")
        return F.struct(
            hit["start"].alias("start"), hit["end"].alias("end"), F.lit(kind).alias("kind"),
            _vote(strict, ~strict).alias("format"), _vote(known, ~known).alias("known"),
            _vote(words.rlike(_PERSONAL_WORDS), words.rlike(_OTHER_WORDS)).alias("context"),
            F.least(F.floor(F.length(value) / 4), F.lit(8)).cast("string").alias("length"),
            side(F.when(hit["start"] > 0, _part(blocks, hit["start"] - 1, F.lit(1))).otherwise("")).alias("before"),
            side(_part(blocks, hit["end"], F.lit(1))).alias("after"),
        )

    return F.transform(hits, describe)


def _valid_matches(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, BASE[kind]), lambda hit: _is_valid(kind, hit["value"]))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _propose(documents: DataFrame) -> DataFrame:
    """(row, spans) for each row of ``documents``: the row itself, and the spans that patterns propose in its text.

    Spans are ordered by start and then kind, each with its votes and look.
    Only texts with a digit or an @ are searched. Columns build on each other
    in steps, so that no search runs twice.
    """
    text = F.when(F.col("row.text").rlike("[0-9@]|[\\[(]at[\\])]"), F.col("row.text"))
    rows = documents.select(F.struct("*").alias("row")).withColumn("text", text)
    rows = rows.withColumn("blocks", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)))
    base = rows.withColumn("base", F.concat(*[_described(F.col("blocks"), kind, _valid_matches(F.col("text"), kind)) for kind in BASE]))
    more = base.withColumn("more", F.concat(*[_described(F.col("blocks"), kind, _matches(F.col("text"), p)) for kind, p in PROPOSED.items()]))
    # neighbours share a run, so most runs are passed over as a whole
    reach = lambda run: F.struct(F.array_min(run["start"]).alias("start"), F.array_max(run["end"]).alias("end"), run.alias("spans"))
    more = more.withColumn("runs", F.when(F.size("more") > 0, F.transform(_runs(F.col("base")), reach)))
    among = lambda span, run: _overlap(span, run) & F.exists(run["spans"], lambda other: _overlap(span, other))
    apart = F.filter("more", lambda span: ~F.exists("runs", lambda run: F.coalesce(among(span, run), F.lit(False))))
    order = F.array(*map(F.lit, [*BASE, *PROPOSED]))

    def earlier(a: Column, b: Column) -> Column:
        key = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]))
        return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)

    return more.select("row", F.coalesce(F.array_sort(F.concat("base", apart), earlier), F.array()).alias("spans"))


def _agreed_chances(votes: np.ndarray, kinds: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The chance that each group of spans is personal data, by expectation-maximisation over the votes.

    Each labeler has its own rates of voting yes, no or nothing on personal
    data and on other spans, and each kind its own share of personal data.
    """
    chance = 1 / (1 + np.exp(-2.0 * votes.sum(1)))
    for _ in range(100):
        odds = np.zeros(len(votes))
        for kind in np.unique(kinds):
            of = kinds == kind
            yes = (n[of] * chance[of]).sum()
            odds[of] = np.log((yes + 1) / (n[of].sum() - yes + 1))
        for vote in votes.T:
            for value in (-1, 0, 1):
                of = vote == value
                rate = lambda p: ((n * p)[of].sum() + 1) / ((n * p).sum() + 3)
                odds[of] += np.log(rate(chance) / rate(1 - chance))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def learn_traits(proposed: DataFrame) -> list[str]:
    """The traits (votes, kind, length, sides) of spans that the trained classifier takes for personal data.

    Reads the spans of all rows, as counts for each combination of traits.
    There are at most a few thousand combinations, whatever the size of the
    corpus.
    """
    spans = proposed.select(F.explode("spans").alias("span")).select("span.*")
    rows = spans.groupBy(*_TRAITS).count().orderBy(*_TRAITS).collect()
    if not rows:
        return []
    n = np.array([r["count"] for r in rows], float)
    chance = _agreed_chances(np.array([[r[v] for v in _VOTES] for r in rows]), np.array([r.kind for r in rows]), n)
    names = sorted({(trait, r[trait]) for r in rows for trait in _TRAITS})
    x = np.array([[1.0, *(r[trait] == value for trait, value in names)] for r in rows])
    accepted = x @ fit_logistic(x, chance, n, penalty=1.0) > 0
    return sorted({" ".join(str(r[trait]) for trait in _TRAITS) for r, yes in zip(rows, accepted) if yes})


def _settled(traits: list[str]) -> Column:
    """The spans that stay: all of the base kinds, and others whose traits are among ``traits``."""
    of = lambda s: F.concat_ws(" ", *[s[name].cast("string") for name in _TRAITS])
    return F.filter("spans", lambda s: s["kind"].isin(*BASE) | of(s).isin(*traits))


def find_private_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``.

    ``spans`` holds (start, end, kind, ...) in code points with an exclusive
    end, ordered by start and then kind; empty for null and empty texts.
    Spans of the base kinds are always reported, those of the proposed kinds
    if the classifier accepts them.
    """
    proposed = cut_lineage(_propose(documents.select("doc_id", "text")).select("row.doc_id", "spans"))
    return proposed.select("doc_id", _settled(learn_traits(proposed)).alias("spans"))


def redact_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind, such as <EMAIL>.

    All rows stay. Overlapping spans become one, named for the first.
    """
    proposed = _propose(documents)
    settled = proposed.select("row", _settled(learn_traits(proposed)).alias("spans"))
    text = F.col("row.text")

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        name = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        apart = F.concat(done["text"], F.array(kept, name))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], apart).otherwise(done["text"]).alias("text"),
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("text"))
    rest = lambda done: F.concat(F.array_join(done["text"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    redacted = F.when(F.size("spans") > 0, F.aggregate("spans", first, step, rest)).otherwise(text)
    return settled.withColumn("redacted", redacted).select(
        *[F.col("redacted" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns]
    )


def run_private_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data found in every document, as counts and spans."""
    return digest_spans(find_private_data(spark.read.parquet(f"{location}/documents.parquet")), tuple(BASE))
