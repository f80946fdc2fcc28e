"""Giving every passenger a seat of their own before departure."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.functions.sequence import rank_within
from aerodesk.operators.seats import cabin_of, on_map, seat_map
from aerodesk.session import cut_lineage

DEFAULT_AS_OF = dt.datetime(2026, 3, 1)
_CABIN = ["flight_id", "cabin"]


@dataclass(frozen=True)
class Reseating:
    changes: DataFrame
    bookings: DataFrame


def reseat_passengers(flights: DataFrame, bookings: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> Reseating:
    """Resolve double-sold and off-map seats on flights after ``as_of`` that are not cancelled.

    Seat labels are read without white space around them and in upper case. The first
    booking of each seat keeps it; all others get the cabin's remaining seats
    in seat order, smallest booking id first. ``changes`` has one row for each
    booking whose stored label changes or that gets no seat (``new_seat`` is
    null, and the booking stays as it is).
    """
    ahead = flights.where((F.col("departure_time") > F.lit(as_of)) & (F.col("status") != "cancelled"))
    layout = ahead.select(F.col("id").alias("flight_id"), "business_seats", "economy_seats")
    label = F.upper(F.regexp_replace("seat_number", r"^\s+|\s+$", ""))
    wishes = bookings.where("status = 'confirmed'").join(layout, "flight_id").select(
        F.col("id").alias("booking_id"), *["flight_id", cabin_of().alias("cabin")], F.col("seat_number").alias("old_seat"), label.alias("label"),
        on_map(label, cabin_of(), F.col("business_seats"), F.col("economy_seats")).alias("real"))
    first = wishes.where("real").groupBy(*_CABIN, "label").agg(F.min("booking_id").alias("booking_id"))
    kept = cut_lineage(first)
    keeping = wishes.join(kept, [*_CABIN, "label", "booking_id"]).where("old_seat <> label").select(
        "booking_id", *_CABIN, "old_seat", F.col("label").alias("new_seat"))

    homeless = rank_within(wishes.join(kept.select("booking_id"), "booking_id", "left_anti"), _CABIN, ["booking_id"], "place")
    free = seat_map(ahead).withColumnRenamed("seat_number", "label").join(kept, [*_CABIN, "label"], "left_anti")
    # a cabin's seats are few, so numbering them needs no scan over slices
    free = free.withColumn("place", F.row_number().over(Window.partitionBy(*_CABIN).orderBy("seat_index")).cast("long"))
    moved = homeless.join(free.select(*_CABIN, "place", F.col("label").alias("new_seat")), [*_CABIN, "place"], "left").where(
        "new_seat is null or not (old_seat <=> new_seat)").select("booking_id", *_CABIN, "old_seat", "new_seat")
    changes = cut_lineage(keeping.unionByName(moved))
    seated = changes.where("new_seat is not null").select(F.col("booking_id").alias("id"), "new_seat")
    after = bookings.join(seated, "id", "left").withColumn("seat_number", F.coalesce("new_seat", "seat_number"))
    return Reseating(changes, after.select(*bookings.columns))
