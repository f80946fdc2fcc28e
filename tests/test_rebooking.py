"""Rebooking against serving one passenger after another."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerodesk.operators.rebooking import rebook_cancelled_flights
from aerodesk.operators.seats import seat_map
from aerodesk.sources.tables import Tables, read_tables

AS_OF = dt.datetime(2026, 3, 1)


def _one_at_a_time(tables: Tables):
    """Outcomes, flights, bookings and balances after serving the passengers in a plain loop."""
    flights = {f.id: f.asDict() for f in tables.flights.collect()}
    bookings = {b.id: b.asDict() for b in tables.bookings.collect()}
    wallets = {u.id: u.wallet_balance for u in tables.users.collect()}
    seats, held, outcomes = {}, {}, {}
    for s in sorted(seat_map(tables.flights).collect(), key=lambda s: s.seat_index):
        seats.setdefault((s.flight_id, s.cabin), []).append(s.seat_number)
    for b in bookings.values():
        if b["status"] == "confirmed":
            held.setdefault(b["flight_id"], []).append(b["seat_number"])
    for b in sorted(bookings.values(), key=lambda b: b["id"]):
        old = flights.get(b["flight_id"])
        if b["status"] != "confirmed" or not old or old["status"] != "cancelled" or old["departure_time"] <= AS_OF:
            continue
        cabin = "business" if b["class"] == "business" else "economy"
        choice = None
        for f in sorted(flights.values(), key=lambda f: (f["departure_time"], f["id"])):
            same = old["origin_code"] and old["destination_code"] and (f["origin_code"], f["destination_code"]) == (old["origin_code"], old["destination_code"])
            if same and f["status"] in ("scheduled", "delayed") and f["departure_time"] >= old["departure_time"] and f[f"{cabin}_available"] > 0:
                free = [s for s in seats.get((f["id"], cabin), []) if s not in held.get(f["id"], [])]
                if free:
                    choice = (f, free[0])
                    break
        old[f"{cabin}_available"] += 1
        refund = Decimal("0.00")
        if choice:
            f, seat = choice
            f[f"{cabin}_available"] -= 1
            held.setdefault(f["id"], []).append(seat)
            b["flight_id"], b["seat_number"] = f["id"], seat
            outcomes[b["id"]] = ("rebooked", f["id"], seat, refund)
        else:
            if b["payment_method"] == "wallet" and b["payment_status"] == "paid" and b["user_id"] in wallets:
                refund = b["amount"]
                wallets[b["user_id"]] += refund
            b["status"] = "cancelled"
            outcomes[b["id"]] = ("cancelled", None, None, refund)
    return outcomes, flights, bookings, wallets


def _crowded(tables: Tables) -> Tables:
    """Made-up shortage: two routes in all, every third flight cancelled, few seats left on the others."""
    one = F.col("id") % 2 == 0
    flights = tables.flights.select(*[{
        "origin_code": F.when(one, "AAA").when(F.col("id") % 11 == 0, None).otherwise("BBB"), "destination_code": F.lit("CCC"),
        "status": F.when(F.col("id") % 3 == 0, "cancelled").otherwise(F.col("status")),
        "economy_available": (F.col("id") % 9 - 1).cast("int"), "business_available": (F.col("id") % 4 - 1).cast("int"),
        "departure_time": F.col("departure_time") + F.expr("INTERVAL 200 DAYS"),
    }.get(c, F.col(c)).alias(c) for c in tables.flights.columns])
    return tables.replace(flights=flights)


@pytest.mark.parametrize("crowded", [False, True])
def test_matches_one_at_a_time(spark, sf_small, odd_dir, crowded):
    tables = read_tables(spark, sf_small if crowded else odd_dir)
    tables = _crowded(tables) if crowded else tables
    outcomes, flights, bookings, wallets = _one_at_a_time(tables)
    got = rebook_cancelled_flights(tables, AS_OF)
    assert {r.booking_id: tuple(r)[1:] for r in got.outcomes.collect()} == outcomes
    assert {r.id: r.asDict() for r in got.tables.flights.collect()} == flights
    assert {r.id: r.asDict() for r in got.tables.bookings.collect()} == bookings
    assert {r.id: r.wallet_balance for r in got.tables.users.collect()} == wallets
    new = got.tables.wallet_transactions.count() - tables.wallet_transactions.count()
    assert new == sum(o[3] > 0 for o in outcomes.values())
    assert {o[0] for o in outcomes.values()} == {"rebooked", "cancelled"}
