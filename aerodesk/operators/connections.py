"""One-stop connections between searchable flights.

A connection joins two flights at an airport on a range of times. Instead of
comparing all flights of an airport, departures are put into buckets of a few
hours, and each arrival looks only into the buckets that its waiting time
reaches. Matches are counted per first origin, final destination and day
before they are rolled up for open searches, so a busy hub gives few rows.
What decides between two matches is packed into one number: Spark keeps the
least number of a group in a hash table, but sorts all matches for the least
struct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.sequence import with_sequence
from aerodesk.operators.listings import searchable

MIN_WAIT = dt.timedelta(hours=1)
MAX_WAIT = dt.timedelta(hours=12)
_PLACES = 2**34  # more flights than any table has; a time in microseconds and two places fit into 38 digits
_BUCKETS = 4  # that a waiting time usually reaches; more buckets mean more copies but fewer vain comparisons


def _bucket(time: Column, hours: int) -> Column:
    return F.floor((F.unix_date(F.to_date(time)) * 24 + F.hour(time)) / hours)


def _micros(time: Column) -> Column:
    minutes = (F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _matches(usable: DataFrame, min_wait: dt.timedelta, max_wait: dt.timedelta, first_columns: list[Column], second_columns: list[Column]) -> DataFrame:
    """Every pair of ``usable`` flights with a fitting stop: origin_code, destination_code, day and the given columns of both."""
    hours = max(1, round((max_wait - min_wait).total_seconds() / 3600 / _BUCKETS))
    earliest, latest = F.col("arrival_time") + F.lit(min_wait), F.col("arrival_time") + F.lit(max_wait)
    first = usable.select(
        F.col("destination_code").alias("stop"), "origin_code", F.to_date("departure_time").alias("day"), *first_columns,
        earliest.alias("earliest"), latest.alias("latest"),
        F.explode(F.sequence(_bucket(earliest, hours), F.greatest(_bucket(earliest, hours), _bucket(latest, hours)))).alias("bucket"),
    )
    second = usable.select(
        F.col("origin_code").alias("stop"), "destination_code", "departure_time", *second_columns,
        _bucket(F.col("departure_time"), hours).alias("bucket"),
    )
    return first.join(second, ["stop", "bucket"]).where(F.col("departure_time").between(F.col("earliest"), F.col("latest"))).drop(
        "stop", "bucket", "earliest", "latest", "departure_time")


def _usable(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return searchable(flights, airports).where("origin_code <> destination_code")


def connections(flights: DataFrame, airports: DataFrame, min_wait: dt.timedelta = MIN_WAIT, max_wait: dt.timedelta = MAX_WAIT) -> DataFrame:
    """Every pair of searchable flights with a stop of ``min_wait`` to ``max_wait``, both included.

    Returns origin_code, destination_code, day (of the first departure),
    arrival_time, first_flight_id and second_flight_id. The stop differs from
    both ends; the ends may be the same airport.
    """
    pairs = _matches(_usable(flights, airports), min_wait, max_wait, [F.col("id").alias("first_flight_id")],
                     [F.col("arrival_time"), F.col("id").alias("second_flight_id")])
    return pairs.select("origin_code", "destination_code", "day", "arrival_time", "first_flight_id", "second_flight_id")


def connecting_flights(
    flights: DataFrame, airports: DataFrame, searches: DataFrame, min_wait: dt.timedelta = MIN_WAIT, max_wait: dt.timedelta = MAX_WAIT,
) -> DataFrame:
    """For each search, the number of connections and the one that arrives first (ties: smallest flight ids).

    A missing or empty filter matches everything; others must match exactly.
    The date is that of the first departure.
    """
    ends = ["origin_code", "destination_code", "day"]
    placed = with_sequence(_usable(flights, airports).select("id", "origin_code", "destination_code", "departure_time", "arrival_time"), ["id"], "place")
    place = F.col("place").cast("decimal(11,0)")
    pairs = _matches(
        placed, min_wait, max_wait, [(place * F.lit(_PLACES).cast("decimal(11,0)")).alias("_first")],
        [(_micros(F.col("arrival_time")).cast("decimal(18,0)") * F.lit(str(_PLACES**2)).cast("decimal(21,0)") + place).cast("decimal(38,0)").alias("_second")])
    daily = pairs.groupBy(*ends).agg(F.count("*").alias("n"), F.min((F.col("_first") + F.col("_second")).cast("decimal(38,0)")).alias("best"))
    # a null in a key stands for "any", as in the searches
    answers = daily.cube(*ends).agg(F.sum("n").alias("n"), F.min("best").alias("best"))
    wanted = searches.dropDuplicates(["request_id"]).select(
        "request_id", *[F.when(~text.blank(c), F.col(c)).alias(c) for c in ("origin", "destination")], "travel_date")
    same = (
        wanted["origin"].eqNullSafe(answers["origin_code"]) & wanted["destination"].eqNullSafe(answers["destination_code"])
        & wanted["travel_date"].eqNullSafe(answers["day"])
    )
    places = F.pmod("best", F.lit(str(_PLACES**2)).cast("decimal(21,0)"))
    found = wanted.join(answers, same, "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("long").alias("connections"), places.alias("_places")).select(
        "request_id", "connections", F.expr(f"_places div {_PLACES}").alias("_f"), F.expr(f"_places % {_PLACES}").cast("long").alias("_s"))
    ids = lambda key, name: placed.select(F.col("place").alias(key), F.col("id").alias(name))
    return found.join(ids("_f", "first_flight_id"), "_f", "left").join(ids("_s", "second_flight_id"), "_s", "left").select(
        "request_id", "connections", "first_flight_id", "second_flight_id")


CONNECTING_FLIGHTS_SQL = """
WITH f AS (
  SELECT * FROM flights
  WHERE status <> 'cancelled' AND origin_code IN (SELECT code FROM airports) AND destination_code IN (SELECT code FROM airports)
),
c AS (
  SELECT a.origin_code AS o, b.destination_code AS d, CAST(a.departure_time AS DATE) AS t,
         (b.arrival_time, a.id, b.id) AS best, a.id AS first_id, b.id AS second_id
  FROM f a JOIN f b ON b.origin_code = a.destination_code
   AND b.departure_time BETWEEN a.arrival_time + INTERVAL 1 HOUR AND a.arrival_time + INTERVAL 12 HOUR
  WHERE a.origin_code <> a.destination_code AND b.origin_code <> b.destination_code
),
s AS (SELECT DISTINCT request_id, nullif(origin, '') AS o, nullif(destination, '') AS d, travel_date AS t FROM flight_searches)
SELECT s.request_id, count(c.first_id) AS connections,
       arg_min(c.first_id, c.best) AS first_flight_id, arg_min(c.second_id, c.best) AS second_flight_id
FROM s LEFT JOIN c ON (s.o IS NULL OR s.o = c.o) AND (s.d IS NULL OR s.d = c.d) AND (s.t IS NULL OR s.t = c.t)
GROUP BY s.request_id
"""
