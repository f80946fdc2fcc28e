"""Writing spans of texts, arrays of (start, end, kind), in a compact form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest_spans(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Count the spans of each base kind and write spans as text, kind:start:end joined by commas.

    ``base_sha256`` is the SHA-256 of that text for the base kinds alone.
    """
    write = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(write(of(base)).cast("binary"), 256).alias("base_sha256"), write(F.col("spans")).alias("spans"))
