"""Cutting the request logs into periods changes neither the last tables nor the ids given."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from aerodesk.plans import changes
from aerodesk.plans.periods import close_periods
from aerodesk.session import new_folder
from aerodesk.sources import schemas
from aerodesk.sources.tables import read_version


def _rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_cuts_do_not_change_the_last_tables(spark, sf_small):
    whole = changes.apply_pending_requests(spark, sf_small, sf_small)
    times = pq.read_table(os.path.join(sf_small, "booking_requests.parquet"))["requested_at"].to_pylist()
    cuts = (sorted(times)[len(times) // 3], sorted(times)[len(times) // 2])
    figures, last = close_periods(spark, sf_small, sf_small, cuts)
    for name in schemas.STATE_SCHEMAS:
        assert _rows(read_version(spark, whole, name)) == _rows(read_version(spark, last, name)), name
    rows = figures.orderBy("run").collect()
    handled = read_version(spark, whole, "handled")
    assert [r.run for r in rows] == [1, 2, 3]
    assert sum(r.handled for r in rows) == rows[-1].received == handled.count()
    assert sum(r.accepted for r in rows) == handled.where("verdict = 'accepted'").count()
    assert rows[-1].ledger_rows == read_version(spark, last, "wallet_transactions").count()
    booked = [b for b in read_version(spark, last, "bookings").collect() if b.status == "confirmed" and b.booked_at]
    late = [b for b in booked if b.booked_at >= cuts[1]]
    assert rows[-1].bookings == len(late) and rows[-1].revenue == sum(b.amount for b in late if b.payment_status == "paid")
    # files are split by month, and a further run changes nothing
    assert "month" in spark.read.parquet(f"{last}/bookings.parquet").columns
    again = changes.apply_pending_requests(spark, last, sf_small)
    for name in [*schemas.STATE_SCHEMAS, "highest_ids"]:
        assert _rows(read_version(spark, last, name)) == _rows(read_version(spark, again, name)), name


def test_ids_of_deleted_flights_and_bookings_do_not_return(spark, sf_small):
    """Made-up log: a new flight gets a booking, is deleted, and another flight and booking follow."""
    at = lambda day: dt.datetime(2026, 1, day)
    top = max(pq.read_table(os.path.join(sf_small, "flights.parquet"))["id"].to_pylist())
    codes = [r.code for r in spark.read.parquet(os.path.join(sf_small, "airports.parquet")).limit(2).collect()]
    user = spark.read.parquet(os.path.join(sf_small, "users.parquet")).first().id
    flight = {"origin_code": codes[0], "destination_code": codes[1], "departure_time": at(9), "arrival_time": at(10), "economy_price": 5, "business_price": 6}
    booking = {"user_id": user, "passenger_name": "N", "class": "economy", "seat_number": "9A", "payment_method": "cash"}
    logs = {
        "schedule_requests": [
            {"request_id": 1, "requested_at": at(1), "action": "create", "flight_number": "NEW-1", **flight},
            {"request_id": 2, "requested_at": at(2), "action": "delete", "flight_id": top + 1},
            {"request_id": 3, "requested_at": at(4), "action": "create", "flight_number": "NEW-2", **flight}],
        "booking_requests": [
            {"request_id": 1, "requested_at": dt.datetime(2026, 1, 1, 1), "flight_id": top + 1, **booking},
            {"request_id": 2, "requested_at": at(5), "flight_id": top + 2, **booking}],
    }
    folder = new_folder(spark, "made-up-logs")
    for name in ("schedule_requests", "booking_requests", "booking_actions", "topup_requests", "signup_requests"):
        schema = schemas.ALL_SCHEMAS[name]
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        plain = ", ".join(f"`{n}` {'double' if t.startswith('decimal') else t}" for n, t in types.items())
        rows = [tuple(float(v) if types[n].startswith("decimal") and v is not None else v for n in types for v in [r.get(n)]) for r in logs.get(name, [])]
        frame = spark.createDataFrame(rows, plain)
        frame.select(*[frame[n].cast(t).alias(n) for n, t in types.items()]).write.parquet(f"{folder}/{name}.parquet")
    figures, last = close_periods(spark, sf_small, folder, (at(3),))
    assert sum(r.accepted for r in figures.collect()) == 5
    assert {r.flight_number: r.id for r in read_version(spark, last, "flights").where(f"id > {top}").collect()} == {"NEW-2": top + 2}
    old = max(pq.read_table(os.path.join(sf_small, "bookings.parquet"))["id"].to_pylist())
    assert [r.id for r in read_version(spark, last, "bookings").where(f"id > {old}").collect()] == [old + 2]
