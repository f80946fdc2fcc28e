"""Every query with SQL stated beside it gives the same rows as DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from aerodesk.operators import (
    accounts, booking_actions, connections, documents, listings, quality, repairs, reports, schedule, seats, travelers,
)
from aerodesk.plans import changes, maintenance, read_only, streams
from aerodesk.sources import loading
from compare import assert_same, duck

CASES = {
    "airport_directory": (read_only.run_airport_directory, listings.AIRPORT_DIRECTORY_SQL),
    "traveler_directory": (read_only.run_traveler_directory, listings.TRAVELER_DIRECTORY_SQL),
    "flight_board": (read_only.run_flight_board, listings.FLIGHT_BOARD_SQL),
    "search_flights": (read_only.run_search_flights, listings.SEARCH_FLIGHTS_SQL),
    "match_searches": (read_only.run_match_searches, listings.MATCH_SEARCHES_SQL),
    "connecting_flights": (read_only.run_connecting_flights, connections.CONNECTING_FLIGHTS_SQL),
    "reconcile_payments": (read_only.run_reconcile_payments, repairs.RECONCILE_PAYMENTS_SQL),
    "repair_totals": (changes.run_repair_totals, repairs.REPAIR_TOTALS_SQL),
    "quote_fares": (read_only.run_quote_fares, listings.QUOTE_FARES_SQL),
    "overview": (read_only.run_overview, reports.OVERVIEW_SQL),
    "daily_trend": (read_only.run_daily_trend, reports.DAILY_TREND_SQL),
    "top_routes": (read_only.run_top_routes, reports.TOP_ROUTES_SQL),
    "class_split": (read_only.run_class_split, reports.CLASS_SPLIT_SQL),
    "occupancy": (read_only.run_occupancy, reports.OCCUPANCY_SQL),
    "network_summary": (read_only.run_network_summary, reports.NETWORK_SUMMARY_SQL),
    "route_preview": (read_only.run_route_preview, reports.ROUTE_PREVIEW_SQL),
    "route_revenue_monthly": (read_only.run_route_revenue_monthly, reports.ROUTE_REVENUE_MONTHLY_SQL),
    "wallet_monthly_statement": (read_only.run_wallet_monthly_statement, travelers.WALLET_MONTHLY_STATEMENT_SQL),
    "wallet_history": (read_only.run_wallet_history, travelers.WALLET_HISTORY_SQL),
    "running_balance": (read_only.run_running_balance, travelers.RUNNING_BALANCE_SQL),
    "reconcile_wallets": (read_only.run_reconcile_wallets, travelers.RECONCILE_WALLETS_SQL),
    "seat_map": (read_only.run_seat_map, seats.SEAT_MAP_SQL),
    "seat_availability": (read_only.run_seat_availability, seats.SEAT_AVAILABILITY_SQL),
    "reconcile_seats": (read_only.run_reconcile_seats, seats.RECONCILE_SEATS_SQL),
    "flight_load_factor": (read_only.run_flight_load_factor, seats.FLIGHT_LOAD_FACTOR_SQL),
    "timetable": (maintenance.run_timetable, documents.TIMETABLE_SQL),
    "screen_checkouts": (maintenance.run_screen_checkouts, quality.SCREEN_CHECKOUTS_SQL),
    "check_constraints": (maintenance.run_check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "expand_schedule": (maintenance.run_expand_schedule, loading.EXPAND_SCHEDULE_SQL),
    "opening_balances": (maintenance.run_opening_balances, loading.OPENING_BALANCES_SQL),
    "dedupe_requests": (maintenance.run_dedupe_requests, loading.DEDUPE_REQUESTS_SQL),
    "register_travelers": (changes.run_register_travelers, accounts.REGISTER_TRAVELERS_SQL),
    "cancel_bookings": (changes.run_cancel_bookings, booking_actions.CANCEL_BOOKINGS_SQL),
    "mark_paid": (changes.run_mark_paid, booking_actions.MARK_PAID_SQL),
    "apply_booking_actions": (changes.run_apply_booking_actions, booking_actions.APPLY_BOOKING_ACTIONS_SQL),
    "delete_flights": (changes.run_delete_flights, schedule.DELETE_FLIGHTS_SQL),
    "stream_daily_trend": (streams.run_stream_daily_trend, streams.STREAM_DAILY_TREND_SQL),
    "stream_overview": (streams.run_stream_overview, reports.OVERVIEW_SQL),
    "stream_top_routes": (streams.run_stream_top_routes, reports.TOP_ROUTES_SQL),
    "stream_seat_inventory": (streams.run_stream_seat_inventory, streams.STREAM_SEAT_INVENTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    run, sql = CASES[name]
    assert_same(run(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    run, sql = CASES[name]
    assert_same(run(spark, odd_dir), duck(odd_dir), sql)
