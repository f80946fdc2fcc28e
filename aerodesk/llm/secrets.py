"""Finding credentials in texts by pattern and by the entropy of their characters.

Known shapes (assigned passwords, access keys, hexadecimal keys) are found
by pattern. Other keys look random: a window slides over every long run of
key characters, and its Shannon entropy is kept up to date as one character
enters and one leaves. Windows too varied for words or numbers make a span,
unless an allow-list knows the string, or its part of a path, as harmless.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from aerodesk.llm.spans import digest_spans
from aerodesk.llm.text import map_rows, texts

Span = tuple[int, int, str]

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
_LONG_HEX = re.compile("[0-9a-f]{16}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 24
SHORTEST = 16
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16}[A-Za-z0-9+/_=-]*")
_PART = re.compile(r"[^/=]{16}[^/=]*")
# Least entropy in bits of a window, by its characters (hexadecimal, letters and digits of one case, of both cases)
# and its length from 16 to 24. Below 24, about nineteen of twenty random strings reach it.
_LIMITS = {
    "hex": (2.85, 2.91, 2.97, 3.01, 3.04, 3.08, 3.12, 3.15, 3.2),
    "one_case": (3.33, 3.34, 3.42, 3.47, 3.55, 3.59, 3.66, 3.68, 3.8),
    "mixed": (3.5, 3.57, 3.64, 3.72, 3.78, 3.82, 3.88, 3.89, 3.9),
}
# Long strings that are no secrets: placeholders, identifiers in UUID form, paths and hyphenated names.
# Possessive quantifiers (*+) never give characters back, so each pattern reads a string once.
ALLOWED = (
    r"(?=[^/=]*?(?:example|sample|placeholder|changeme|xxxx|your[-_]?(?:key|token|secret)))[^/=]*+=*+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"/?(?:[A-Za-z_-]++/)++[A-Za-z_-]*+",
    r"(?:[A-Za-z]++|[0-9]++)(?:[-_=]++(?:[A-Za-z]++|[0-9]++))*+[-_=]*+",
)


def _limit(window: str) -> float:
    """The entropy that a window of these characters must reach; infinite without both letters and digits."""
    has_digit = any("0" <= c <= "9" for c in window)
    letters = [c for c in window if c.isalpha()]
    if not (has_digit and letters):
        return math.inf
    if all(c in "0123456789abcdef" for c in window) or all(c in "0123456789ABCDEF" for c in window):
        return _LIMITS["hex"][len(window) - SHORTEST]
    one_case = "".join(letters).islower() or "".join(letters).isupper()
    return _LIMITS["one_case" if one_case else "mixed"][len(window) - SHORTEST]


def varied_spans(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each joined stretch of windows in ``text`` whose entropy reaches the limit of its characters.

    A text shorter than ``WINDOW`` is one window.
    """
    size = min(WINDOW, len(text))
    if size < SHORTEST:
        return
    least = _LIMITS["hex"][size - SHORTEST]
    # entropy of a window = log2(size) - sum(n * log2(n)) / size
    part = [n * math.log2(n) if n else 0.0 for n in range(size + 1)]
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for at, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new], total = n + 1, total + part[n + 1] - part[n]
        if at >= size:
            old = text[at - size]
            n = counts[old]
            counts[old], total = n - 1, total + part[n - 1] - part[n]
        if at < size - 1 or math.log2(size) - total / size < least:
            continue
        first = at - size + 1
        if math.log2(size) - total / size >= _limit(text[first : at + 1]):
            if end >= first:
                end = at + 1
            else:
                if end > 0:
                    yield start, end
                start, end = first, at + 1
    if end > 0:
        yield start, end


def base_spans(text: str) -> list[Span]:
    """Matches of the known shapes, ordered by start and then kind."""
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if _LONG_HEX.search(text):
        found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text) if len(m[0]) >= 16]
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def _joined(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that ``spans``, ordered by start, cover together."""
    out: list[tuple[int, int]] = []
    for start, end, _ in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(start: int, end: int, holes: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of start to end outside ``holes``, which are in order, if long enough for a key."""
    for s, e in [*holes, (end, end)]:
        if min(s, end) - start >= SHORTEST:
            yield start, min(s, end)
        start = max(start, e)


def secret_spans(text: str, allowed: re.Pattern) -> list[Span]:
    """All spans of one text: the known shapes, and varied strings outside them that ``allowed`` does not match."""
    found = base_spans(text)
    known = _joined(found)
    first_known = 0
    for m in _CANDIDATE.finditer(text):
        while first_known < len(known) and known[first_known][1] <= m.start():
            first_known += 1
        last_known = first_known
        while last_known < len(known) and known[last_known][0] < m.end():
            last_known += 1
        for start, end in _without(*m.span(), known[first_known:last_known]):
            if allowed.fullmatch(text, start, end):
                continue
            harmless = [p.span() for p in _PART.finditer(text, start, end) if allowed.fullmatch(p[0])]
            for first, last in _without(start, end, harmless):
                spans = ((first + s, first + e) for s, e in varied_spans(text[first:last]))
                found += [(s, e, "entropy") for s, e in spans if not allowed.fullmatch(text, s, e)]
    return sorted(found, key=_place)


def find_secrets(documents: DataFrame, allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``.

    ``spans`` is an array of (start, end, kind), in code points with an
    exclusive end, ordered by start and then kind; empty for null and empty
    texts. ``allow`` holds patterns of whole strings, in either case, that are
    never reported for their entropy; known shapes are always reported.
    """

    def make():
        allowed = re.compile("|".join(f"(?:{p})" for p in allow) or "(?!)", re.IGNORECASE)
        return lambda doc_id, text: (doc_id, [{"start": s, "end": e, "kind": k} for s, e, k in secret_spans(text, allowed)])

    return map_rows(texts(documents), make, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def run_secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Secrets found in every document, as counts and spans."""
    return digest_spans(find_secrets(spark.read.parquet(f"{location}/documents.parquet")), KINDS[:3])
