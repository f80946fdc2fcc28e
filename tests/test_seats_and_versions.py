"""Reseating against a plain loop; comparing versions against comparing dictionaries."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from aerodesk.operators.reseating import reseat_passengers
from aerodesk.operators.seats import seat_map
from aerodesk.operators.versions import compare_versions
from aerodesk.sources.tables import read_tables

AS_OF = dt.datetime(2026, 3, 1)


@pytest.mark.parametrize("small_cabins", [False, True])
def test_reseating(spark, sf_small, odd_dir, small_cabins):
    tables = read_tables(spark, sf_small if small_cabins else odd_dir)
    flights = tables.flights
    if small_cabins:  # made-up shortage, so that some passengers get no seat
        flights = flights.withColumn("economy_seats", F.lit(4)).withColumn("business_seats", (F.col("id") % 3).cast("int"))
    seats, wishes, want = {}, {}, {}
    for s in sorted(seat_map(flights).collect(), key=lambda s: s.seat_index):
        seats.setdefault((s.flight_id, s.cabin), []).append(s.seat_number)
    ahead = {f.id for f in flights.collect() if f.departure_time > AS_OF and f.status != "cancelled"}
    for b in sorted(tables.bookings.collect(), key=lambda b: b.id):
        if b.status == "confirmed" and b.flight_id in ahead:
            wishes.setdefault((b.flight_id, "business" if b["class"] == "business" else "economy"), []).append(b)
    for place, bookings in wishes.items():
        taken, rest = {}, []
        for b in bookings:
            label = b.seat_number.strip().upper()
            if label in seats.get(place, []) and label not in taken:
                taken[label] = b
            else:
                rest.append(b)
        free = [s for s in seats.get(place, []) if s not in taken]
        new = [(b, label) for label, b in taken.items()] + [(b, free[i] if i < len(free) else None) for i, b in enumerate(rest)]
        want.update({b.id: (*place, b.seat_number, s) for b, s in new if s != b.seat_number})
    got = reseat_passengers(flights, tables.bookings, AS_OF)
    assert {r.booking_id: tuple(r)[1:] for r in got.changes.collect()} == want and want
    again = reseat_passengers(flights, got.bookings, AS_OF)
    assert {r.booking_id for r in again.changes.collect()} == {b for b, w in want.items() if w[3] is None}


def test_versions(spark, sf_small):
    old = read_tables(spark, sf_small)
    late = F.when(F.col("id") % 10 == 0, F.col("departure_time") + F.expr("INTERVAL 1 MICROSECOND")).otherwise(F.col("departure_time"))
    new = old.replace(
        flights=old.flights.withColumn("departure_time", late).where("id % 7 <> 0"), users=old.users.withColumn("phone", F.lit(None).cast("string")),
        airports=old.airports.where("code <> 'none'").repartition(5), bookings=old.bookings.withColumn("amount", F.col("amount").cast("decimal(10,2)")))
    got = {tuple(r) for r in compare_versions(old, new).collect()}
    want = set()
    for f in old.flights.collect():
        text = lambda t: f"{t:%Y-%m-%d %H:%M:%S.%f}"
        if f.id % 7 == 0:
            want.add(("flights", str(f.id), "removed", None, None, None))
        elif f.id % 10 == 0:
            want.add(("flights", str(f.id), "changed", "departure_time", text(f.departure_time), text(f.departure_time + dt.timedelta(microseconds=1))))
    want |= {("users", str(u.id), "changed", "phone", u.phone, None) for u in old.users.collect() if u.phone is not None}
    assert got == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in compare_versions(new, old).collect()} == {(t, k, swap[c], n, b, a) for t, k, c, n, a, b in want}
    assert compare_versions(old, old).count() == 0


def test_equal_rows_are_dropped_before_their_values_are_laid_out(spark, sf_small):
    tables = read_tables(spark, sf_small)
    plan = compare_versions(tables, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"NOT \(row#\d+ <=> row#\d+\)", plan)) == plan.count("Generate") == 5
