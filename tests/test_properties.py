"""Property checks: admission equals one-at-a-time handling on generated inputs, for any partitioning."""

from __future__ import annotations

import datetime as dt
import decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import serial_model
from aerodesk.operators import admission
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables

START = dt.datetime(2026, 2, 1, 8, 0)
SEATS = ["1A", "1B", "2A", "2B", "3A", "9Z"]

request = st.tuples(
    st.integers(0, 3),                      # user id (0 counts as missing, 3 is unknown)
    st.integers(1, 3),                      # flight id (3 is unknown)
    st.sampled_from(["economy", "business", "premium", ""]),
    st.sampled_from(SEATS),
    st.sampled_from(["wallet", "card", "cash", "voucher"]),
    st.integers(0, 40),                     # minutes after the start; repeats make ties on time
)


def _frames(requests, balances, capacity, existing):
    # Made-up tables: two flights, two travelers, a few existing bookings.
    flights = pd.DataFrame({
        "id": pd.Series([1, 2], dtype="int64"), "flight_number": ["HX-1", "HX-2"], "airline_name": ["A", "A"],
        "origin_code": ["AAA", "AAA"], "destination_code": ["BBB", "BBB"],
        "departure_time": [START, START], "arrival_time": [START, START],
        "economy_price": [decimal.Decimal("100.00")] * 2, "business_price": [decimal.Decimal("250.00")] * 2,
        "economy_seats": pd.Series([capacity[0], capacity[2]], dtype="int32"),
        "business_seats": pd.Series([capacity[1], capacity[3]], dtype="int32"),
        "economy_available": pd.Series([capacity[0], capacity[2]], dtype="int32"),
        "business_available": pd.Series([capacity[1], capacity[3]], dtype="int32"),
        "status": ["scheduled"] * 2, "created_at": [START] * 2,
    })
    users = pd.DataFrame({
        "id": pd.Series([1, 2], dtype="int64"), "name": ["Ada", "Bo"], "email": ["a@x.test", "b@x.test"],
        "phone": [None, None], "wallet_balance": [decimal.Decimal(b) for b in balances], "created_at": [START] * 2,
    })
    bookings = pd.DataFrame({
        "id": pd.Series(range(1, len(existing) + 1), dtype="int64"),
        "booking_ref": [f"SA-EX{i:04d}" for i in range(len(existing))],
        "user_id": pd.Series([1] * len(existing), dtype="int64"),
        "flight_id": pd.Series([f for f, _ in existing], dtype="int64"),
        "passenger_name": ["P"] * len(existing), "passenger_age": pd.Series([30] * len(existing), dtype="int32"),
        "passenger_gender": [None] * len(existing), "passenger_email": [None] * len(existing),
        "class": ["economy"] * len(existing), "seat_number": [s for _, s in existing],
        "amount": [decimal.Decimal("100.00")] * len(existing), "payment_method": ["cash"] * len(existing),
        "card_last4": [None] * len(existing), "payment_status": ["pending"] * len(existing),
        "status": ["confirmed"] * len(existing), "booked_at": [START] * len(existing),
    })
    reqs = pd.DataFrame({
        "request_id": pd.Series(range(1, len(requests) + 1), dtype="int64"),
        "requested_at": [START + dt.timedelta(minutes=m) for *_, m in requests],
        "user_id": pd.Series([u for u, *_ in requests], dtype="int64"),
        "flight_id": pd.Series([f for _, f, *_ in requests], dtype="int64"),
        "passenger_name": ["Pax"] * len(requests), "passenger_age": pd.Series([30] * len(requests), dtype="int32"),
        "passenger_gender": [None] * len(requests), "passenger_email": [None] * len(requests),
        "class": [c for _, _, c, *_ in requests], "seat_number": [s for _, _, _, s, *_ in requests],
        "payment_method": [m for _, _, _, _, m, _ in requests], "card_last4": [None] * len(requests),
        "card_name": [None] * len(requests), "card_number": [None] * len(requests),
        "card_expiry": [None] * len(requests), "card_cvv": [None] * len(requests),
    })
    return {"flights": flights, "users": users, "bookings": bookings, "booking_requests": reqs}


def _spark_tables(spark, frames):
    def df(name, schema):
        return spark.createDataFrame(frames[name].astype(object).where(frames[name].notna(), None), schema)

    empty_airports = spark.createDataFrame([], schemas.AIRPORTS)
    return Tables(
        airports=empty_airports, flights=df("flights", schemas.FLIGHTS), users=df("users", schemas.USERS),
        bookings=df("bookings", schemas.BOOKINGS),
        wallet_transactions=spark.createDataFrame([], schemas.WALLET_TRANSACTIONS),
    ), df("booking_requests", schemas.BOOKING_REQUESTS)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    requests=st.lists(request, min_size=1, max_size=14),
    balances=st.tuples(st.sampled_from(["0.00", "100.00", "250.00", "350.00"]), st.sampled_from(["0.00", "200.00"])),
    capacity=st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 3), st.integers(0, 2)),
    existing=st.lists(st.tuples(st.integers(1, 2), st.sampled_from(SEATS)), max_size=3),
)
def test_admission_equals_serial_handling(spark, requests, balances, capacity, existing):
    frames = _frames(requests, balances, capacity, existing)
    expected = {k: v[0] for k, v in serial_model.admit(frames).items()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            tables, reqs = _spark_tables(spark, frames)
            got = {r.request_id: r.verdict for r in admission.admit_bookings(tables, reqs).verdicts.collect()}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _log_frames(bookings_req, actions, topups, signups, edits, capacity):
    frames = _frames(bookings_req, ("100.00", "0.00"), capacity, [(1, "1A")])
    n = len
    frames["airports"] = pd.DataFrame({"code": ["AAA", "BBB"], "city": ["A", "B"], "name": ["A", "B"],
                                       "country": ["X", "X"]})
    frames["wallet_transactions"] = pd.DataFrame({
        "id": pd.Series([], dtype="int64"), "user_id": pd.Series([], dtype="int64"), "type": [], "amount": [],
        "balance_after": [], "description": [], "card_last4": [], "created_at": [],
    })
    frames["booking_actions"] = pd.DataFrame({
        "request_id": pd.Series(range(1, n(actions) + 1), dtype="int64"),
        "requested_at": [START + dt.timedelta(minutes=m) for *_, m in actions],
        "action": [a for a, _, _ in actions], "booking_id": pd.Series([b for _, b, _ in actions], dtype="int64"),
    })
    frames["topup_requests"] = pd.DataFrame({
        "request_id": pd.Series(range(1, n(topups) + 1), dtype="int64"),
        "requested_at": [START + dt.timedelta(minutes=m) for *_, m in topups],
        "user_id": pd.Series([u for u, _, _ in topups], dtype="int64"), "amount": [a for _, a, _ in topups],
        "card_last4": [None] * n(topups),
    })
    frames["signup_requests"] = pd.DataFrame({
        "request_id": pd.Series(range(1, n(signups) + 1), dtype="int64"),
        "requested_at": [START + dt.timedelta(minutes=m) for *_, m in signups],
        "name": ["N"] * n(signups), "email": [e for e, _ in signups], "phone": [None] * n(signups),
    })
    frames["schedule_requests"] = pd.DataFrame({
        "request_id": pd.Series(range(1, n(edits) + 1), dtype="int64"),
        "requested_at": [START + dt.timedelta(minutes=m) for *_, m in edits],
        "action": [a for a, *_ in edits], "flight_id": pd.Series([f for _, f, *_ in edits], dtype="int64"),
        "flight_number": [num for _, _, num, _ in edits], "origin_code": ["AAA"] * n(edits),
        "destination_code": ["BBB"] * n(edits), "departure_time": [START] * n(edits),
        "arrival_time": [START] * n(edits), "economy_price": [decimal.Decimal("120.00")] * n(edits),
        "business_price": [decimal.Decimal("300.00")] * n(edits),
        "economy_seats": pd.Series([2] * n(edits), dtype="int32"),
        "business_seats": pd.Series([0] * n(edits), dtype="int32"), "status": [None] * n(edits),
    })
    return frames


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    bookings_req=st.lists(request, min_size=1, max_size=10),
    actions=st.lists(st.tuples(st.sampled_from(["cancel", "mark_paid", "refund"]), st.integers(1, 6),
                               st.integers(0, 40)), max_size=6),
    topups=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["150", "abc", "1000001", "99.995"]),
                              st.integers(0, 40)), max_size=4),
    signups=st.lists(st.tuples(st.sampled_from(["c@x.test", "a@x.test", "C@x.test"]), st.integers(0, 40)),
                     max_size=3),
    edits=st.lists(st.tuples(st.sampled_from(["create", "update", "delete"]), st.integers(1, 4),
                             st.sampled_from(["HX-1", "HX-2", "HX-3"]), st.integers(0, 40)), max_size=5),
    capacity=st.tuples(st.integers(0, 2), st.integers(0, 1), st.integers(0, 2), st.integers(0, 1)),
)
def test_request_log_equals_serial_handling(spark, bookings_req, actions, topups, signups, edits, capacity):
    from aerodesk.operators import request_log

    frames = _log_frames(bookings_req, actions, topups, signups, edits, capacity)
    expected = serial_model.request_log(frames)

    def df(name, schema):
        return spark.createDataFrame(frames[name].astype(object).where(frames[name].notna(), None), schema)

    tables = Tables(**{name: df(name, schema) for name, schema in schemas.STATE_SCHEMAS.items()})
    logs = {name: df(name, schemas.REQUEST_SCHEMAS[name]) for name in request_log.LOGS}
    got = {(r.log, r.request_id): r.verdict for r in request_log.apply_request_log(tables, logs).verdicts.collect()}
    assert got == expected
