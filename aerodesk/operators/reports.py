"""Dashboard reports: headline figures, daily trend, routes, classes, occupancy.

Every report aggregates before it joins, so shuffles carry partial
aggregates rather than booking rows, and a flight or traveler holding a
large share of bookings collapses to one row per map task before the
shuffle. Top-k reports use ``orderBy().limit(k)``, which Spark runs as a
per-task top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodesk.operators.listings import searchable
from aerodesk.sources.schemas import MONEY_SUM


def _confirmed() -> F.Column:
    return F.col("status") == "confirmed"


def _paid() -> F.Column:
    return F.col("payment_status") == "paid"


DEFAULT_TREND_AS_OF = dt.datetime(2026, 9, 30)


def overview(flights: DataFrame, users: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row: all flights, all users, confirmed bookings and confirmed paid revenue.

    Bookings are read once for both the count and the revenue.
    """
    f = flights.agg(F.count(F.lit(1)).alias("flights"))
    u = users.agg(F.count(F.lit(1)).alias("users"))
    b = bookings.agg(
        F.count_if(_confirmed()).alias("bookings"),
        F.coalesce(F.sum(F.when(_confirmed() & _paid(), F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    return f.crossJoin(u).crossJoin(b)


OVERVIEW_SQL = """
SELECT (SELECT count(*) FROM flights) AS flights,
       (SELECT count(*) FROM users) AS users,
       (SELECT count(*) FILTER (WHERE status = 'confirmed') FROM bookings) AS bookings,
       (SELECT CAST(coalesce(sum(amount) FILTER (WHERE status = 'confirmed' AND payment_status = 'paid'), 0)
               AS DECIMAL(20,2)) FROM bookings) AS revenue
"""


def _trend_bounds(as_of: dt.datetime, start: dt.date | None) -> tuple[dt.date, dt.date]:
    end = as_of.date()
    return (start or dt.date(end.year, 7, 1)), end


def trend_days(as_of: dt.datetime = DEFAULT_TREND_AS_OF, start: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """First and last day of the daily trend: 1 July of the reporting year (or ``start``) to ``as_of``."""
    return _trend_bounds(as_of, start)


def daily_trend(bookings: DataFrame, as_of: dt.datetime = DEFAULT_TREND_AS_OF, start: dt.date | None = None) -> DataFrame:
    """Confirmed bookings and paid revenue per booking day, gaps filled with zero.

    Days run from ``start`` (1 July of the reporting year by default) to
    the reporting day; there are no rows when ``start`` is later. The
    booking-time range becomes a Parquet filter, and the calendar holds one
    row per reported day.
    """
    first, last = _trend_bounds(as_of, start)
    if first > last:
        calendar = bookings.sparkSession.createDataFrame([], "day date")
    else:
        calendar = bookings.sparkSession.range(1).select(
            F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
        )
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    per_day = (
        bookings.where(_confirmed())
        .where((F.col("booked_at") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("booked_at") < F.lit(hi).cast("timestamp_ntz")))
        .groupBy(F.to_date("booked_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum(F.when(_paid(), F.col("amount"))).alias("revenue"))
    )
    return calendar.join(per_day, "day", "left").select(
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


DAILY_TREND_SQL = """
WITH cal AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(DATE '2026-07-01', DATE '2026-09-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT strftime(cal.day, '%Y-%m-%d') AS day,
       count(b.id) AS bookings,
       CAST(coalesce(sum(b.amount) FILTER (WHERE b.payment_status = 'paid'), 0) AS DECIMAL(20,2)) AS revenue
FROM cal LEFT JOIN bookings b ON b.status = 'confirmed' AND CAST(b.booked_at AS DATE) = cal.day
GROUP BY cal.day
"""


def top_routes(flights: DataFrame, bookings: DataFrame, k: int = 6) -> DataFrame:
    """The k directed routes with the most confirmed bookings.

    Bookings are counted per flight before meeting the flight table, so the
    join sees one row per booked flight. A null airport code is its own
    route; airports are not consulted.
    """
    per_flight = bookings.where(_confirmed()).groupBy("flight_id").agg(F.count(F.lit(1)).alias("n"))
    routes = flights.select(F.col("id").alias("flight_id"), "origin_code", "destination_code")
    per_route = per_flight.join(routes, "flight_id").groupBy("origin_code", "destination_code").agg(
        F.sum("n").cast("long").alias("bookings")
    )
    return per_route.orderBy(
        F.col("bookings").desc(), F.col("origin_code").asc_nulls_last(), F.col("destination_code").asc_nulls_last()
    ).limit(k)


TOP_ROUTES_SQL = """
SELECT f.origin_code, f.destination_code, count(*) AS bookings
FROM bookings b JOIN flights f ON b.flight_id = f.id
WHERE b.status = 'confirmed'
GROUP BY f.origin_code, f.destination_code
ORDER BY bookings DESC, f.origin_code ASC NULLS LAST, f.destination_code ASC NULLS LAST
LIMIT 6
"""


def class_split(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per class value exactly as stored."""
    return bookings.where(_confirmed()).groupBy("class").agg(F.count(F.lit(1)).alias("bookings"))


CLASS_SPLIT_SQL = """
SELECT class, count(*) AS bookings FROM bookings WHERE status = 'confirmed' GROUP BY class
"""


def occupancy(flights: DataFrame, k: int = 8) -> DataFrame:
    """Seats, booked and remaining from the stored counters of the k earliest live flights."""
    total = F.col("economy_seats") + F.col("business_seats")
    remaining = F.col("economy_available") + F.col("business_available")
    return (
        flights.where(F.col("status") != "cancelled")
        .orderBy("departure_time", "id")
        .limit(k)
        .select("id", "flight_number", total.alias("total_seats"), (total - remaining).alias("booked_seats"),
                remaining.alias("remaining"))
    )


OCCUPANCY_SQL = """
SELECT id, flight_number, economy_seats + business_seats AS total_seats,
       (economy_seats + business_seats) - (economy_available + business_available) AS booked_seats,
       economy_available + business_available AS remaining
FROM flights WHERE status <> 'cancelled'
ORDER BY departure_time, id LIMIT 8
"""


def network_summary(airports: DataFrame, flights: DataFrame) -> DataFrame:
    """Number of airports and of searchable flights."""
    a = airports.agg(F.count(F.lit(1)).alias("airports"))
    f = searchable(flights, airports).agg(F.count(F.lit(1)).alias("flights"))
    return a.crossJoin(f)


NETWORK_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM airports) AS airports,
       (SELECT count(*) FROM flights f JOIN airports o ON f.origin_code = o.code
          JOIN airports d ON f.destination_code = d.code WHERE f.status <> 'cancelled') AS flights
"""


def route_preview(flights: DataFrame, airports: DataFrame, k: int = 6) -> DataFrame:
    """Earliest searchable flight of each route, then the k earliest of those.

    The earliest flight per route is a ``min`` over (departure_time, id),
    which Spark combines inside each task before the shuffle.
    """
    firsts = (
        searchable(flights, airports)
        .groupBy("origin_code", "destination_code")
        .agg(F.min(F.struct("departure_time", "id", "economy_price")).alias("f"))
        .select("origin_code", "destination_code", F.col("f.id").alias("flight_id"),
                F.col("f.departure_time").alias("departure_time"), F.col("f.economy_price").alias("economy_price"))
    )
    return firsts.orderBy("departure_time", "flight_id").limit(k)


ROUTE_PREVIEW_SQL = """
WITH s AS (
  SELECT f.* FROM flights f JOIN airports o ON f.origin_code = o.code
  JOIN airports d ON f.destination_code = d.code WHERE f.status <> 'cancelled'
), r AS (
  SELECT origin_code, destination_code, id AS flight_id, departure_time, economy_price,
         row_number() OVER (PARTITION BY origin_code, destination_code ORDER BY departure_time, id) AS rn
  FROM s
)
SELECT origin_code, destination_code, flight_id, departure_time, economy_price
FROM r WHERE rn = 1 ORDER BY departure_time, flight_id LIMIT 6
"""


def approx_daily_travelers(bookings: DataFrame) -> DataFrame:
    """Distinct travelers with confirmed bookings per booking day, estimated.

    Each task sends one sketch per day. A sketch keeps up to 2^14 hashed
    travelers, so smaller days are exact; beyond, the standard error is
    below 1%.
    """
    rows = bookings.where(_confirmed() & F.col("user_id").isNotNull() & F.col("booked_at").isNotNull())
    sketches = rows.groupBy(F.to_date("booked_at").alias("day")).agg(F.theta_sketch_agg("user_id", 14).alias("travelers"))
    return sketches.select("day", F.theta_sketch_estimate("travelers").cast("double").alias("travelers"))


def approx_fare_quantiles(bookings: DataFrame, flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th-percentile fare per directed route.

    ``percentile_approx`` keeps a mergeable sketch per task, so a popular
    route is summarised before the shuffle; its rank error is at most
    1/``accuracy`` of the route's bookings.
    """
    routes = flights.select(F.col("id").alias("flight_id"), "origin_code", "destination_code")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        bookings.where(_confirmed())
        .select("flight_id", "amount")
        .join(routes, "flight_id")
        .groupBy("origin_code", "destination_code")
        .agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
        .select("origin_code", "destination_code", "bookings",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def route_revenue_monthly(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Confirmed bookings, cancellations and paid revenue per directed route and booking month.

    Bookings are first aggregated per (flight, month) so the join with
    flights meets one row per booked flight and month; a null airport code
    is its own route and a null booking time its own month.
    """
    month = F.date_format("booked_at", "yyyy-MM")
    per_flight = bookings.groupBy("flight_id", month.alias("month")).agg(
        F.count_if(_confirmed()).alias("_b"),
        F.count_if(F.col("status") == "cancelled").alias("_c"),
        F.sum(F.when(_confirmed() & _paid(), F.col("amount"))).alias("_r"),
    )
    routes = flights.select(F.col("id").alias("flight_id"), "origin_code", "destination_code")
    return per_flight.join(routes, "flight_id").groupBy("origin_code", "destination_code", "month").agg(
        F.sum("_b").cast("long").alias("bookings"),
        F.sum("_c").cast("long").alias("cancelled"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


ROUTE_REVENUE_MONTHLY_SQL = """
SELECT f.origin_code, f.destination_code, strftime(b.booked_at, '%Y-%m') AS month,
       count(*) FILTER (WHERE b.status = 'confirmed') AS bookings,
       count(*) FILTER (WHERE b.status = 'cancelled') AS cancelled,
       CAST(coalesce(sum(b.amount) FILTER (WHERE b.status = 'confirmed' AND b.payment_status = 'paid'), 0)
            AS DECIMAL(20,2)) AS revenue
FROM bookings b JOIN flights f ON b.flight_id = f.id
GROUP BY 1, 2, 3
"""
