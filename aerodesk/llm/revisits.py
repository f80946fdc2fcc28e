"""Resolving "not modified" captures of a web archive to the response they stand for.

A crawler that gets a 304 answer stores a revisit record without a body. The
page it saw is that of the latest earlier full response from the same
address, if the validators of both agree. The search is an as-of join:
captures are dealt out by (address, time), so that an address with a large
share of all captures is spread over many tasks, and one row for each task
carries the last response over to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.session import cut_lineage

# Headers that a 304 answer may update; the others describe the stored body and stay.
PERMITTED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_TRACKING = r"[?&](?:utm_[a-z]+|fbclid|gclid)=[^&#]*"


def canonical_url(url: Column) -> Column:
    """The address without what does not change the page.

    Drops white space around it, the scheme, a www prefix, default ports,
    the fragment, tracking parameters and slashes that end the path, and lowers the
    host. Parameters keep their order.
    """
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www[0-9]*\.", ""), r":(?:80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*(.*)$", 1), _TRACKING, "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, "^([^?]*?)&", "$1?"), r"^([^?]*?)/+(\?|$)", "$1$2"))


def _header(headers: Column, name: str) -> Column:
    return F.regexp_replace(F.trim(headers[name]), "^W/", "")


def _latest_earlier(captures: DataFrame) -> DataFrame:
    """Add ``found``, the ``response`` of the last row of the same address that has one, up to each row."""
    order = ["at", "is_revisit", "record_id"]
    slices = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(captures.repartitionByRange(slices, "address", *order).withColumn("slice", F.spark_partition_id()))
    so_far = Window.partitionBy("slice", "address").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = dealt.withColumn("found", F.last("response", ignorenulls=True).over(so_far))

    # only the first address of a slice can have rows in earlier slices
    firsts = dealt.groupBy("slice").agg(F.min("address").alias("address"))
    lasts = dealt.where("response is not null").groupBy("slice", "address").agg(F.max_by("response", F.struct(*order)).alias("response"))
    earlier = lasts.withColumnRenamed("slice", "from_slice").join(F.broadcast(firsts), "address").where("from_slice < slice")
    carried = earlier.groupBy("slice", "address").agg(F.max_by("response", "from_slice").alias("carried"))
    return inside.join(F.broadcast(carried), ["slice", "address"], "left").withColumn("found", F.coalesce("found", "carried"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each revisit record of ``captures``, with the response it stands for.

    Reads record_id, type (response or revisit), url, captured_at, status,
    headers (map with lower-case names) and payload_digest. A full response
    is one with status 200. Returns record_id, refers_to, resolution,
    payload_digest and headers. ``resolution`` is

    - ``resolved``: entity tags agree, or modification times where one side
      has no tag; a revisit without validators agrees with any response;
    - ``changed``: the latest earlier response has other validators;
    - ``missing``: there is no earlier response, or the revisit has no url
      or time.

    Only resolved revisits have refers_to, payload_digest and headers: those
    of the response, updated by the revisit's where HTTP permits it. Of
    captures at the same time, responses come first and then the lower
    record_id. Repeated revisit rows come back repeated.
    """
    is_revisit = F.col("type") == "revisit"
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(~is_revisit, F.struct("record_id", "headers", "payload_digest"))
    told = captures.where((is_revisit | ((F.col("type") == "response") & (F.col("status") == 200) & usable))).select(
        # a capture that cannot be placed gets an address of its own, which also spreads such rows
        F.when(usable, canonical_url(F.col("url"))).otherwise(F.concat(F.lit(" "), F.coalesce("record_id", F.lit(0)))).alias("address"),
        F.col("captured_at").alias("at"), is_revisit.alias("is_revisit"), "record_id",
        F.when(is_revisit, F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"), response.alias("response"),
    )
    both = _latest_earlier(told).where("is_revisit")
    stored = F.coalesce("found.headers", F.create_map().cast("map<string,string>"))
    tags = _header(F.col("headers"), "etag") == _header(stored, "etag")
    times = _header(F.col("headers"), "last-modified") == _header(stored, "last-modified")
    agrees = F.coalesce(tags, times, F.lit(True))
    resolution = F.when(F.col("found").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    update = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name)), update)
    resolved = lambda value: F.when(F.col("resolution") == "resolved", value)
    return both.withColumn("resolution", resolution).select(
        "record_id", resolved(F.col("found.record_id")).alias("refers_to"), "resolution",
        resolved(F.col("found.payload_digest")).alias("payload_digest"), resolved(merged).alias("headers"),
    )
