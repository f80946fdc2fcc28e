"""Runnable streaming jobs over the tables in ``location``.

Each job runs its stream until the files present have been consumed
(``availableNow``), then returns the final result read from what the
stream wrote. Started with ``available_now=False`` the same streams keep
running and pick up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerodesk.session import new_folder
from aerodesk.sources.tables import read_table
from aerodesk.streaming import booking_streams as bs
from aerodesk.streaming.request_stream import RequestStateStore, start_request_stream


def _run(spark: SparkSession, location: str, totals_fn, empty_schema: str) -> str:
    folder = new_folder(spark, "stream")
    out = f"{folder}/out"
    spark.createDataFrame([], empty_schema).write.parquet(f"{out}/batch=-1")
    stream = bs.booking_stream(spark, location)
    query = bs.start_updates(totals_fn(stream), out, f"{folder}/checkpoint")
    query.awaitTermination()
    return out


def run_stream_daily_trend(spark: SparkSession, location: str) -> DataFrame:
    out = _run(spark, location, bs.daily_totals, "day date, bookings long, revenue decimal(20,2)")
    return bs.daily_trend_view(spark, out)


def run_stream_overview(spark: SparkSession, location: str) -> DataFrame:
    out = _run(spark, location, bs.headline_totals, "key int, bookings long, revenue decimal(20,2)")
    return bs.overview_view(spark, out, read_table(spark, location, "flights"), read_table(spark, location, "users"))


def run_stream_top_routes(spark: SparkSession, location: str) -> DataFrame:
    flights = read_table(spark, location, "flights")
    out = _run(spark, location, lambda s: bs.route_totals(s, flights),
               "origin_code string, destination_code string, bookings long")
    return bs.top_routes_view(spark, out)


def run_stream_seat_inventory(spark: SparkSession, location: str) -> DataFrame:
    out = _run(spark, location, bs.cabin_totals, "flight_id long, cabin string, confirmed long")
    return bs.seat_inventory_view(spark, out, read_table(spark, location, "flights"))


def run_stream_requests(spark: SparkSession, location: str) -> DataFrame:
    """Apply the top-up, booking and action logs as a stream; return every verdict with its batch."""
    folder = new_folder(spark, "request-stream")
    store = RequestStateStore(spark, f"{folder}/state", location)
    query = start_request_stream(spark, location, store, f"{folder}/checkpoint")
    query.awaitTermination()
    return store.verdicts().select("log", "request_id", "verdict", "batch")


STREAM_DAILY_TREND_SQL = """
SELECT CAST(booked_at AS DATE) AS day, count(*) FILTER (WHERE status = 'confirmed') AS bookings,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'confirmed' AND payment_status = 'paid'), 0) AS DECIMAL(20,2))
         AS revenue
FROM bookings WHERE booked_at IS NOT NULL GROUP BY 1
"""

STREAM_SEAT_INVENTORY_SQL = """
WITH c AS (
  SELECT flight_id, CASE WHEN class = 'business' THEN 'business' ELSE 'economy' END AS cabin, count(*) AS n
  FROM bookings WHERE status = 'confirmed' AND flight_id IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT id AS flight_id, 'economy' AS cabin, economy_seats AS seats FROM flights
  UNION ALL SELECT id, 'business', business_seats FROM flights
)
SELECT k.flight_id, k.cabin, k.seats, coalesce(c.n, 0) AS confirmed, k.seats - coalesce(c.n, 0) AS seats_left
FROM k LEFT JOIN c ON c.flight_id = k.flight_id AND c.cabin = k.cabin
"""

