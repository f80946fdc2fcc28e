"""Runnable read-only jobs: each reads the tables in ``location`` and returns a result.

These are the entry points a scheduler or notebook calls. Every job takes
the session and the folder holding the tables, reads only the tables it
needs with their declared schemas, and returns a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerodesk.operators import connections, listings, repairs, reports, seats, travelers
from aerodesk.sources.tables import read_requests, read_table


def _t(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def run_airport_directory(spark: SparkSession, location: str) -> DataFrame:
    return listings.airport_directory(*_t(spark, location, "airports"))


def run_traveler_directory(spark: SparkSession, location: str) -> DataFrame:
    return listings.traveler_directory(*_t(spark, location, "users"))


def run_flight_board(spark: SparkSession, location: str) -> DataFrame:
    return listings.flight_board(*_t(spark, location, "flights", "airports"))


def run_search_flights(spark: SparkSession, location: str) -> DataFrame:
    return listings.search_flights(*_t(spark, location, "flights", "airports"))


def run_flight_detail(spark: SparkSession, location: str) -> DataFrame:
    flights, airports, bookings = _t(spark, location, "flights", "airports", "bookings")
    ids = read_requests(spark, location, "booking_requests")
    return listings.flight_detail(flights, airports, bookings, ids)


def run_booking_details(spark: SparkSession, location: str) -> DataFrame:
    return listings.booking_details(*_t(spark, location, "bookings", "flights", "airports"))


def run_traveler_bookings(spark: SparkSession, location: str) -> DataFrame:
    return listings.traveler_bookings(*_t(spark, location, "bookings", "flights", "airports"))


def run_booking_lookup(spark: SparkSession, location: str) -> DataFrame:
    bookings, flights, airports = _t(spark, location, "bookings", "flights", "airports")
    return listings.booking_lookup(bookings, flights, airports, read_requests(spark, location, "booking_actions"))


def run_payment_worklist(spark: SparkSession, location: str) -> DataFrame:
    return listings.payment_worklist(*_t(spark, location, "bookings", "flights", "airports"))


def run_match_searches(spark: SparkSession, location: str) -> DataFrame:
    flights, airports = _t(spark, location, "flights", "airports")
    return listings.match_searches(flights, airports, read_requests(spark, location, "flight_searches"))


def run_quote_fares(spark: SparkSession, location: str) -> DataFrame:
    flights, users = _t(spark, location, "flights", "users")
    return listings.quote_fares(flights, users, read_requests(spark, location, "booking_requests"))


def run_overview(spark: SparkSession, location: str) -> DataFrame:
    return reports.overview(*_t(spark, location, "flights", "users", "bookings"))


def run_daily_trend(spark: SparkSession, location: str) -> DataFrame:
    return reports.daily_trend(*_t(spark, location, "bookings"))


def run_top_routes(spark: SparkSession, location: str) -> DataFrame:
    return reports.top_routes(*_t(spark, location, "flights", "bookings"))


def run_class_split(spark: SparkSession, location: str) -> DataFrame:
    return reports.class_split(*_t(spark, location, "bookings"))


def run_occupancy(spark: SparkSession, location: str) -> DataFrame:
    return reports.occupancy(*_t(spark, location, "flights"))


def run_network_summary(spark: SparkSession, location: str) -> DataFrame:
    return reports.network_summary(*_t(spark, location, "airports", "flights"))


def run_route_preview(spark: SparkSession, location: str) -> DataFrame:
    return reports.route_preview(*_t(spark, location, "flights", "airports"))


def run_approx_daily_travelers(spark: SparkSession, location: str) -> DataFrame:
    return reports.approx_daily_travelers(*_t(spark, location, "bookings"))


def run_approx_fare_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return reports.approx_fare_quantiles(*_t(spark, location, "bookings", "flights"))


def run_traveler_summary(spark: SparkSession, location: str) -> DataFrame:
    return travelers.traveler_summary(*_t(spark, location, "users", "bookings", "flights", "airports"))


def run_next_trip(spark: SparkSession, location: str) -> DataFrame:
    return travelers.next_trip(*_t(spark, location, "bookings", "flights", "airports"))


def run_traveler_overview(spark: SparkSession, location: str) -> DataFrame:
    return travelers.traveler_overview(
        *_t(spark, location, "users", "bookings", "flights", "airports", "wallet_transactions")
    )


def run_wallet_history(spark: SparkSession, location: str) -> DataFrame:
    return travelers.wallet_history(*_t(spark, location, "users", "wallet_transactions"))


def run_running_balance(spark: SparkSession, location: str) -> DataFrame:
    return travelers.running_balance(*_t(spark, location, "wallet_transactions"))


def run_reconcile_wallets(spark: SparkSession, location: str) -> DataFrame:
    return travelers.reconcile_wallets(*_t(spark, location, "users", "wallet_transactions"))


def run_seat_map(spark: SparkSession, location: str) -> DataFrame:
    return seats.seat_map(*_t(spark, location, "flights"))


def run_seat_availability(spark: SparkSession, location: str) -> DataFrame:
    return seats.seat_availability(*_t(spark, location, "flights", "bookings"))


def run_reconcile_seats(spark: SparkSession, location: str) -> DataFrame:
    return seats.reconcile_seats(*_t(spark, location, "flights", "bookings"))


def run_route_revenue_monthly(spark: SparkSession, location: str) -> DataFrame:
    return reports.route_revenue_monthly(*_t(spark, location, "flights", "bookings"))


def run_wallet_monthly_statement(spark: SparkSession, location: str) -> DataFrame:
    return travelers.wallet_monthly_statement(*_t(spark, location, "wallet_transactions"))


def run_flight_load_factor(spark: SparkSession, location: str) -> DataFrame:
    return seats.flight_load_factor(*_t(spark, location, "flights", "bookings"))


def run_connecting_flights(spark: SparkSession, location: str) -> DataFrame:
    flights, airports = _t(spark, location, "flights", "airports")
    return connections.connecting_flights(flights, airports, read_requests(spark, location, "flight_searches"))


def run_reconcile_payments(spark: SparkSession, location: str) -> DataFrame:
    return repairs.reconcile_payments(*_t(spark, location, "bookings", "wallet_transactions"))
