"""Admin schedule edits applied from the request log: create, update, delete.

Handling requests one at a time couples flights through flight numbers: a
rename frees a number for a later creation, a deletion frees one too, and
an update may target a flight created earlier in the same log. The job
finds the serial result as a fixed point instead of looping over requests:

1. assume every request that passes its own static checks is accepted;
2. from the accepted set, build who holds which number over which span of
   the request order, and which flight ids exist when (created ids are
   numbered in request order);
3. re-decide every request against those spans with range joins;
4. repeat until no verdict changes.

Every verdict depends only on earlier requests, so after round k the first
k requests are final and the iteration always ends at the serial result;
in practice it ends after two or three rounds, because conflicts are rare.
Each round is a handful of joins and one window per flight id, and its
result is checkpointed so lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.sequence import with_sequence
from aerodesk.session import cut_lineage
from aerodesk.sources import schemas
from aerodesk.sources.loading import DEFAULT_AIRLINE, dedupe
from aerodesk.sources.tables import Tables

_UPDATED = [
    "flight_number", "origin_code", "destination_code", "departure_time", "arrival_time",
    "economy_price", "business_price", "status",
]


@dataclass(frozen=True)
class ScheduleResult:
    verdicts: DataFrame
    tables: Tables
    decided: DataFrame


def _too_long(c: str, n: int) -> Column:
    return F.coalesce(F.length(c) > n, F.lit(False))


def _static_checks(reqs: DataFrame, airports: DataFrame) -> DataFrame:
    codes = airports.select("code").distinct()
    with_codes = reqs.join(
        codes.select(F.col("code").alias("origin_code"), F.lit(True).alias("_o_ok")), "origin_code", "left"
    ).join(codes.select(F.col("code").alias("destination_code"), F.lit(True).alias("_d_ok")), "destination_code", "left")
    o_ok = F.coalesce(F.col("_o_ok"), F.lit(False))
    d_ok = F.coalesce(F.col("_d_ok"), F.lit(False))
    lengths_bad = _too_long("flight_number", 20) | _too_long("origin_code", 4) | _too_long("destination_code", 4)
    create_missing = (
        text.blank("flight_number") | text.blank("origin_code") | text.blank("destination_code")
        | F.col("departure_time").isNull() | F.col("arrival_time").isNull()
    )
    create_same = F.col("origin_code") == F.col("destination_code")
    create_invalid = F.col("economy_price").isNull() | F.col("business_price").isNull() | lengths_bad
    update_invalid = (
        F.col("flight_number").isNull() | F.col("departure_time").isNull() | F.col("arrival_time").isNull()
        | F.col("economy_price").isNull() | F.col("business_price").isNull() | lengths_bad
        | _too_long("status", 20)
        | (F.col("origin_code").isNotNull() & ~o_ok) | (F.col("destination_code").isNotNull() & ~d_ok)
    )
    create_static = (
        F.when(create_missing, "missing_fields").when(create_same, "same_airport").when(create_invalid, "invalid")
    )
    return with_codes.select(
        *reqs.columns,
        create_static.alias("_create_static"),
        (o_ok & d_ok).alias("_airports_ok"),
        update_invalid.alias("_update_invalid"),
    )


def apply_schedule(tables: Tables, requests: DataFrame) -> ScheduleResult:
    """Apply schedule requests as if one at a time in (requested_at, request_id) order."""
    flights = tables.flights
    reqs = with_sequence(dedupe(requests), ["requested_at", "request_id"], "seq")
    reqs = cut_lineage(_static_checks(reqs, tables.airports))
    top = flights.agg(F.greatest(F.max("id"), F.lit(tables.highest_ids.get("flights", 0)))).first()[0]
    # Only flights the log targets by id, or whose number it asks for, can change a verdict;
    # every round works on those alone rather than on the whole schedule.
    targeted = reqs.select(F.col("flight_id").alias("id")).where(F.col("id").isNotNull())
    asked = reqs.select("flight_number").where(F.col("flight_number").isNotNull())
    relevant = flights.join(targeted, "id", "left_semi").unionByName(
        flights.join(asked, "flight_number", "left_semi")
    ).select("id", "flight_number").distinct()
    origins = cut_lineage(
        relevant.select("id", F.lit(0).cast("long").alias("seq"), "flight_number", F.lit(False).alias("_delete"))
    )

    action = F.col("action")
    accepted = reqs.select(
        "request_id",
        (
            ((action == "create") & F.col("_create_static").isNull() & F.col("_airports_ok"))
            | ((action == "update") & F.col("flight_id").isNotNull() & ~F.col("_update_invalid"))
            | ((action == "delete") & F.col("flight_id").isNotNull())
        ).alias("ok"),
    )
    accepted = cut_lineage(accepted)
    while True:
        decided = _decide(reqs, accepted, origins, top)
        decided = cut_lineage(decided)
        fresh = decided.select("request_id", (F.col("verdict") == "accepted").alias("ok"))
        changed = fresh.join(accepted.withColumnRenamed("ok", "_was"), "request_id").where(
            F.col("ok") != F.col("_was")
        ).limit(1).count()
        accepted = fresh
        if changed == 0:
            break
    return _finish(tables, decided)


def _created_ids(reqs: DataFrame, accepted: DataFrame, top: int) -> DataFrame:
    creates = reqs.where(F.col("action") == "create").join(accepted.where("ok"), "request_id", "left_semi")
    return with_sequence(creates.select("request_id", "seq"), ["seq"], "new_id", start=top + 1)


def _decide(reqs: DataFrame, accepted: DataFrame, origins: DataFrame, top: int) -> DataFrame:
    created = _created_ids(reqs, accepted, top)
    ok = reqs.join(accepted.where("ok"), "request_id", "left_semi").join(created, ["request_id", "seq"], "left")
    target = F.when(F.col("action") == "create", F.col("new_id")).otherwise(F.col("flight_id"))
    events = origins.unionByName(
        ok.select(target.alias("id"), "seq", "flight_number", (F.col("action") == "delete").alias("_delete"))
    )
    after = Window.partitionBy("id").orderBy("seq")
    spans = events.withColumn("_end", F.lead("seq").over(after))
    holdings = spans.where(~F.col("_delete")).select(
        F.col("id").alias("_holder"), F.col("flight_number").alias("_held"), F.col("seq").alias("_from"),
        F.col("_end").alias("_until"),
    )
    life = events.groupBy("id").agg(
        F.min(F.when(~F.col("_delete"), F.col("seq"))).alias("_born"),
        F.min(F.when(F.col("_delete"), F.col("seq"))).alias("_died"),
    )

    base = reqs.join(created, ["request_id", "seq"], "left")
    held_cond = (
        (base["flight_number"] == holdings["_held"])
        & (holdings["_from"] < base["seq"])
        & (holdings["_until"].isNull() | (holdings["_until"] > base["seq"]))
        & ((base["action"] == "create") | (holdings["_holder"] != base["flight_id"]))
    )
    held = base.join(holdings, held_cond, "left_semi").select("request_id").withColumn("_held_now", F.lit(True))
    checked = (
        base.join(held, "request_id", "left")
        .join(life.withColumnRenamed("id", "flight_id"), "flight_id", "left")
    )
    exists = (
        F.col("flight_id").isNotNull() & F.col("_born").isNotNull() & (F.col("_born") < F.col("seq"))
        & (F.col("_died").isNull() | (F.col("_died") >= F.col("seq")))
    )
    held_now = F.coalesce(F.col("_held_now"), F.lit(False))
    action = F.col("action")
    verdict = (
        F.when(action == "create",
               F.coalesce(F.col("_create_static"),
                          F.when(held_now, "duplicate_number").when(~F.col("_airports_ok"), "invalid")
                          .otherwise("accepted")))
        .when(action == "update",
              F.when(~exists, "flight_not_found").when(F.col("_update_invalid") | held_now, "invalid")
              .otherwise("accepted"))
        .when(action == "delete", F.when(~exists, "flight_not_found").otherwise("accepted"))
        .otherwise("unknown_action")
    )
    return checked.withColumn("verdict", verdict).withColumn(
        "new_id", F.when(F.col("verdict") == "accepted", F.col("new_id"))
    )


def _finish(tables: Tables, decided: DataFrame) -> ScheduleResult:
    flights, bookings = tables.flights, tables.bookings
    ok = decided.where(F.col("verdict") == "accepted")
    deleted = ok.where(F.col("action") == "delete").select(F.col("flight_id").alias("id")).distinct()
    last_update = (
        ok.where(F.col("action") == "update")
        .groupBy(F.col("flight_id").alias("id"))
        .agg(F.max_by(F.struct(*_UPDATED), F.col("seq")).alias("_u"))
    )
    created = ok.where(F.col("action") == "create").select(
        F.col("new_id").alias("id"), "flight_number", F.lit(DEFAULT_AIRLINE).alias("airline_name"),
        "origin_code", "destination_code", "departure_time", "arrival_time", "economy_price", "business_price",
        seats_or_default("economy_seats", schemas.DEFAULT_ECONOMY_SEATS).alias("economy_seats"),
        seats_or_default("business_seats", schemas.DEFAULT_BUSINESS_SEATS).alias("business_seats"),
        seats_or_default("economy_seats", schemas.DEFAULT_ECONOMY_SEATS).alias("economy_available"),
        seats_or_default("business_seats", schemas.DEFAULT_BUSINESS_SEATS).alias("business_available"),
        F.lit("scheduled").alias("status"), F.col("requested_at").alias("created_at"),
    )
    everything = flights.unionByName(created).join(deleted, "id", "left_anti").join(last_update, "id", "left")
    updated_cols = []
    for c in flights.columns:
        if c in _UPDATED:
            new = F.col(f"_u.{c}")
            if c == "status":
                new = F.when(text.blank(new), F.lit("scheduled")).otherwise(new)
            updated_cols.append(F.when(F.col("_u").isNotNull(), new).otherwise(F.col(c)).alias(c))
        else:
            updated_cols.append(F.col(c))
    new_flights = everything.select(*updated_cols)

    removed = bookings.join(deleted.withColumnRenamed("id", "flight_id"), "flight_id", "left_semi")
    counts = removed.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_removed"))
    new_bookings = bookings.join(deleted.withColumnRenamed("id", "flight_id"), "flight_id", "left_anti")
    verdicts = decided.join(counts, "flight_id", "left").select(
        "request_id", "action", "verdict",
        F.when(F.col("action") == "create", F.col("new_id")).otherwise(F.col("flight_id")).alias("flight_id"),
        F.when((F.col("action") == "delete") & (F.col("verdict") == "accepted"), F.coalesce("_removed", F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("bookings_removed"),
    )
    return ScheduleResult(verdicts, tables.replace(flights=new_flights, bookings=new_bookings), decided)


def seats_or_default(c: str, default: int) -> Column:
    """Seat count of a new flight: null or 0 becomes the default."""
    return F.when(F.col(c).isNull() | (F.col(c) == 0), F.lit(default)).otherwise(F.col(c)).cast("int")


def create_flights(tables: Tables, requests: DataFrame) -> ScheduleResult:
    return apply_schedule(tables, requests.where(F.col("action") == "create"))


def update_flights(tables: Tables, requests: DataFrame) -> ScheduleResult:
    return apply_schedule(tables, requests.where(F.col("action") == "update"))


def delete_flights(tables: Tables, requests: DataFrame) -> ScheduleResult:
    return apply_schedule(tables, requests.where(F.col("action") == "delete"))


DELETE_FLIGHTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, flight_id FROM schedule_requests WHERE action = 'delete'),
f AS (SELECT flight_id, min((requested_at, request_id)) AS first FROM r GROUP BY flight_id),
n AS (SELECT flight_id, count(*) AS n FROM bookings GROUP BY flight_id)
SELECT r.request_id, r.flight_id,
       CASE WHEN x.id IS NOT NULL AND f.first = (r.requested_at, r.request_id) THEN 'accepted'
            ELSE 'flight_not_found' END AS verdict,
       CASE WHEN x.id IS NOT NULL AND f.first = (r.requested_at, r.request_id) THEN coalesce(n.n, 0) ELSE 0 END
         AS bookings_removed
FROM r LEFT JOIN flights x ON x.id = r.flight_id LEFT JOIN f ON f.flight_id = r.flight_id
LEFT JOIN n ON n.flight_id = r.flight_id
"""
