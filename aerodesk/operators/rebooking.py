"""Moving passengers of cancelled flights to later flights with room.

Passengers are served one at a time, each taking the next flight of the same
route and cabin that has a seat left. Who gets which seat depends on their
order, but how many still look for a seat at any time does not: that is the
number of displaced passengers so far less the seats passed, never below
zero. Wherever nobody is left looking, the route's timetable falls apart into
stretches that cannot influence each other. Running sums and minima find these
stretches without gathering a route in one task; only the passengers and
flights of one stretch are then matched in order.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodesk.functions.folds import ordered_fold
from aerodesk.functions.sequence import running_min, running_sum
from aerodesk.functions.timefmt import micros
from aerodesk.operators.booking_actions import credit_refunds
from aerodesk.operators.seats import cabin_of, seat_map
from aerodesk.session import cut_lineage
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2026, 3, 1)
_ROUTE = ["origin_code", "destination_code", "cabin"]


@dataclass(frozen=True)
class Rebooking:
    outcomes: DataFrame
    tables: Tables


class _Flights:
    """The flights of one stretch, earliest first, and for each the next one that may have room."""

    def __init__(self):
        self.ids: list[int] = []
        self.departures: list[int] = []
        self.room: list[int] = []
        self.used: list[int] = []
        self.next: list[int] = []

    def add(self, flight_id: int, departure: int, room: int) -> None:
        self.next.append(len(self.ids))
        for held, value in ((self.ids, flight_id), (self.departures, departure), (self.room, room), (self.used, 0)):
            held.append(value)

    def take(self, departure: int) -> tuple[int, int] | None:
        """The first flight with room that departs no earlier, and which of its free seats comes next."""
        at, passed = bisect_left(self.departures, departure), []
        while at < len(self.ids) and self.next[at] != at:
            passed.append(at)
            at = self.next[at]
        for i in passed:
            self.next[i] = at
        if at == len(self.ids):
            return None
        self.used[at] += 1
        if self.used[at] == self.room[at]:
            self.next[at] = at + 1
        return self.ids[at], self.used[at] - 1


def _step(flights: _Flights, row) -> tuple | None:
    if row.kind == 0:
        flights.add(int(row.id), int(row.departure), -int(row.change))
        return None
    found = flights.take(int(row.departure))
    return found and (int(row.id), *found)


def _free_seats(tables: Tables, routes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Free seats, in seat order, of each later flight and cabin of ``routes`` that takes passengers."""
    running = tables.flights.where(F.col("status").isin("scheduled", "delayed") & (F.col("departure_time") > F.lit(as_of)))
    flights = running.join(routes.select("origin_code", "destination_code").distinct(), ["origin_code", "destination_code"], "left_semi")
    held = tables.bookings.where("status = 'confirmed' and flight_id is not null").select("flight_id", "seat_number")
    free = seat_map(flights).join(held, ["flight_id", "seat_number"], "left_anti").groupBy("flight_id", "cabin").agg(
        F.sort_array(F.collect_list(F.struct("seat_index", "seat_number"))).alias("seats"))
    available = F.when(F.col("cabin") == "business", F.col("business_available")).otherwise(F.col("economy_available"))
    return flights.withColumnRenamed("id", "flight_id").join(free, "flight_id").where(available > 0).select(
        "flight_id", *_ROUTE, micros("departure_time").alias("departure"), F.slice("seats", F.lit(1), available).alias("seats"))


def _place(displaced: DataFrame, free: DataFrame) -> DataFrame:
    """(booking_id, new_flight_id, new_seat) of the passengers who find a seat, served by booking id."""
    asks = displaced.where("origin_code is not null and destination_code is not null").select(
        *_ROUTE, "departure", F.lit(0).alias("is_flight"), F.col("booking_id").alias("id"), F.lit(1).alias("change"))
    offers = free.select(*_ROUTE, "departure", F.lit(1).alias("is_flight"), F.col("flight_id").alias("id"), (-F.size("seats")).alias("change"))
    order = ["departure", "is_flight", "id"]
    summed = running_sum(asks.unionByName(offers), _ROUTE, order, F.col("change").cast("long"), "looking")
    # seats passed while nobody looked for one lower this minimum, and so part the stretches
    parted = running_min(summed, _ROUTE, order, F.col("looking") - F.col("change"), "unused")
    events = parted.select(
        F.concat_ws("|", *_ROUTE, "unused").alias("stretch"), (1 - F.col("is_flight")).alias("kind"),
        F.when(F.col("is_flight") == 1, F.col("departure")).otherwise(0).alias("at"), "id", "departure", "change")
    found = ordered_fold(events, "stretch", ["kind", "at", "id"], lambda row: _Flights(), _step, "booking_id long, flight_id long, place long")
    cabins = displaced.select("booking_id", "cabin")
    return found.join(cabins, "booking_id").join(free.select("flight_id", "cabin", "seats"), ["flight_id", "cabin"]).select(
        "booking_id", F.col("flight_id").alias("new_flight_id"), F.get("seats", F.col("place").cast("int"))["seat_number"].alias("new_seat"))


def rebook_cancelled_flights(tables: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> Rebooking:
    """Give each confirmed passenger of a cancelled flight after ``as_of`` the next free seat on the same route.

    Passengers are served in the order of their booking ids and keep cabin,
    amount and payment. The new flight is scheduled or delayed, departs no
    earlier than the old one and has both a free counter and a free seat on
    the map. Who finds none is cancelled and refunded as for a cancellation at
    ``as_of``. ``outcomes`` has one row for each such booking.
    """
    gone = tables.flights.where((F.col("status") == "cancelled") & (F.col("departure_time") > F.lit(as_of))).select(
        F.col("id").alias("flight_id"), "origin_code", "destination_code", micros("departure_time").alias("departure"))
    displaced = cut_lineage(tables.bookings.where("status = 'confirmed'").join(gone, "flight_id").select(
        F.col("id").alias("booking_id"), "flight_id", "user_id", "booking_ref", cabin_of().alias("cabin"), "origin_code", "destination_code",
        "departure", "amount", ((F.col("payment_method") == "wallet") & (F.col("payment_status") == "paid")).alias("refundable")))
    free = cut_lineage(_free_seats(tables, displaced, as_of))
    known = tables.users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    refund = F.when(F.col("new_flight_id").isNull() & F.col("refundable") & F.col("known"), F.col("amount").cast(schemas.MONEY_WALLET))
    decided = cut_lineage(displaced.join(_place(displaced, free), "booking_id", "left").join(known, "user_id", "left").withColumn("refund", refund))

    refunds = decided.where("refund is not null").select(
        F.col("booking_id").alias("request_id"), F.lit(as_of).alias("requested_at"), "user_id", "refund", "booking_ref")
    ledger, users = credit_refunds(tables, refunds)
    moved = decided.select(F.col("booking_id").alias("id"), "new_flight_id", "new_seat", F.lit(True).alias("_touched"))
    changes = {
        "flight_id": F.coalesce("new_flight_id", "flight_id"), "seat_number": F.coalesce("new_seat", "seat_number"),
        "status": F.when(F.col("_touched") & F.col("new_flight_id").isNull(), "cancelled").otherwise(F.col("status")),
    }
    bookings = tables.bookings.join(moved, "id", "left").select(*[changes.get(c, F.col(c)).alias(c) for c in tables.bookings.columns])
    seats = decided.select(F.col("flight_id").alias("id"), "cabin", F.lit(1).alias("n")).unionByName(
        decided.where("new_flight_id is not null").select(F.col("new_flight_id").alias("id"), "cabin", F.lit(-1).alias("n")))
    sums = seats.groupBy("id").agg(*[
        F.sum(F.when(F.col("cabin") == cabin, F.col("n")).otherwise(0)).alias(f"_{cabin}_available") for cabin in ("economy", "business")])
    flights = tables.flights.join(sums, "id", "left").select(*[
        (F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0))).cast("int").alias(c) if c in ("economy_available", "business_available") else F.col(c)
        for c in tables.flights.columns])
    outcomes = decided.select(
        "booking_id", F.when(F.col("new_flight_id").isNull(), "cancelled").otherwise("rebooked").alias("outcome"), "new_flight_id", "new_seat",
        F.coalesce("refund", F.lit(0)).cast(schemas.MONEY_WALLET).alias("refund"))
    return Rebooking(outcomes, tables.replace(bookings=bookings, flights=flights, users=users, wallet_transactions=ledger))
