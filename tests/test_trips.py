"""Lists, documents and traveler figures built on routed bookings, against plain lookups in the tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from aerodesk.plans import maintenance, read_only

AS_OF = dt.datetime(2026, 3, 1)


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, odd_dir):
    return {"small": sf_small, "odd": odd_dir}[request.param]


@pytest.fixture
def tables(folder):
    names = ("airports", "flights", "users", "bookings", "wallet_transactions", "booking_actions")
    return {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in names}


@pytest.fixture
def trips(tables):
    """Bookings with their flight, where both of its airports are known."""
    cities = {a["code"]: a["city"] for a in tables["airports"]}
    flights = {f["id"]: f for f in tables["flights"] if f["origin_code"] in cities and f["destination_code"] in cities}
    found = []
    for b in tables["bookings"]:
        if f := flights.get(b["flight_id"]):
            ends = {"origin_city": cities[f["origin_code"]], "destination_city": cities[f["destination_code"]]}
            found.append({**{k: f[k] for k in ("flight_number", "departure_time", "arrival_time", "origin_code", "destination_code")}, **ends, **b})
    return found


def _same(df, key: str, expected: dict) -> None:
    got = {r[key]: r.asDict() for r in df.collect()}
    assert got.keys() == expected.keys() and got
    for k, row in expected.items():
        assert {c: got[k][c] for c in row} == row


def _newest_first(b: dict) -> tuple:
    return (b["booked_at"] is not None, -(b["booked_at"] - AS_OF).total_seconds() if b["booked_at"] else 0, -b["id"])


def _money(amount) -> str:
    return "PKR " + f"{amount:,.2f}".rstrip("0").rstrip(".")


def _paid_by(b: dict, missing: str, wallet: str = "Halcyra Wallet", cash: str = "Cash at counter") -> str:
    return {"card": f"Card •••• {b['card_last4'] or missing}", "wallet": wallet}.get(b["payment_method"], cash)


def test_booking_lists(spark, folder, tables, trips):
    ordered = sorted(trips, key=_newest_first)
    _same(read_only.run_booking_details(spark, folder), "id", {
        b["id"]: {"position": i, **{c: b[c] for c in ("flight_number", "origin_city", "destination_code", "arrival_time", "amount", "status")}}
        for i, b in enumerate(ordered, 1)})
    own, places = {}, defaultdict(int)
    for b in ordered:
        if b["user_id"] is not None:
            places[b["user_id"]] += 1
            own[b["id"]] = {"position": places[b["user_id"]], "user_id": b["user_id"], "destination_city": b["destination_city"]}
    _same(read_only.run_traveler_bookings(spark, folder), "id", own)
    by_id = {b["id"]: b for b in trips}
    asked = {a["booking_id"] for a in tables["booking_actions"]} - {None}
    _same(read_only.run_booking_lookup(spark, folder), "id", {
        i: {"found": i in by_id, **{c: by_id.get(i, {}).get(c) for c in ("booking_ref", "payment_status", "origin_city")}} for i in asked})
    _same(read_only.run_payment_worklist(spark, folder), "id", {
        b["id"]: {"label": _paid_by(b, "", "Wallet", "Cash"), "collectable": b["payment_status"] == "pending" and b["status"] == "confirmed"}
        for b in trips})


def test_printed_documents(spark, folder, trips):
    def seed(ref: str) -> int:
        h = 7
        for c in ref:
            h = (31 * h + ord(c)) % 97
        return h or 3

    _same(maintenance.run_boarding_passes(spark, folder), "booking_id", {
        b["id"]: {"departs": f"{b['departure_time']:%d %b, %H:%M}", "paid_via": _paid_by(b, "----"), "fare": _money(b["amount"]),
                  "class": b["class"].upper(), "gate": "TBA", "barcode_seed": seed(b["booking_ref"])} for b in trips})
    long = lambda t: t and f"{t.day} {t:%b %Y, %H:%M}"
    _same(maintenance.run_receipts(spark, folder), "booking_id", {
        b["id"]: {"route": f"{b['origin_city']} ({b['origin_code']}) → {b['destination_city']} ({b['destination_code']})",
                  "departure": long(b["departure_time"]), "booked": long(b["booked_at"]), "class": b["class"][:1].upper() + b["class"][1:].lower(),
                  "method": _paid_by(b, ""), "total": _money(b["amount"])} for b in trips})


def test_traveler_figures(spark, folder, tables, trips):
    own = defaultdict(list)
    for b in trips:
        own[b["user_id"]].append(b)
    ledger_rows = defaultdict(int)
    for t in tables["wallet_transactions"]:
        ledger_rows[t["user_id"]] += 1
    summary, overview, upcoming = {}, {}, {}
    for u in tables["users"]:
        confirmed = [b for b in own[u["id"]] if b["status"] == "confirmed"]
        ahead = sorted((b for b in confirmed if b["departure_time"] > AS_OF), key=lambda b: (b["departure_time"], -b["id"]))
        counts = {"total": len(own[u["id"]]), "cancelled": sum(b["status"] == "cancelled" for b in own[u["id"]]), "upcoming": len(ahead),
                  "spent": sum(b["amount"] for b in confirmed)}
        names = u["name"].split(" ")
        summary[u["id"]] = {**counts, "first_name": names[0], "initials": "".join(n[:1] for n in names[:2]).upper()}
        overview[u["id"]] = {**counts, "next_booking_ref": ahead[0]["booking_ref"] if ahead else None, "balance": u["wallet_balance"], "ledger_rows": ledger_rows[u["id"]]}
    for user_id, bookings in own.items():
        ahead = [b for b in bookings if b["status"] == "confirmed" and b["departure_time"] > AS_OF]
        if user_id is not None and ahead:
            b = min(ahead, key=lambda b: (b["departure_time"], -b["id"]))
            upcoming[user_id] = {"booking_id": b["id"], "flight_number": b["flight_number"], "origin_city": b["origin_city"]}
    _same(read_only.run_traveler_summary(spark, folder), "user_id", summary)
    _same(read_only.run_traveler_overview(spark, folder), "user_id", overview)
    _same(read_only.run_next_trip(spark, folder), "user_id", upcoming)
