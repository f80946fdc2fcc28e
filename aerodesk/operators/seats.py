"""Seat maps, seat availability and the seat-counter reconciliation.

Cabins are laid out row by row: business rows have seats A-D, economy rows
A-F and start after the last business row. The seat map is generated from
each flight's seat counts with ``explode(sequence(...))``; whether a label
is on the map is decided arithmetically from the label, so checking
bookings against the map needs no join with the generated map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSINESS_LETTERS = "ABCD"
ECONOMY_LETTERS = "ABCDEF"


def cabin_of(class_col: str | Column = "class") -> Column:
    """Cabin a class value is seated and counted in: only 'business' is business."""
    c = F.col(class_col) if isinstance(class_col, str) else class_col
    return F.when(c == "business", F.lit("business")).otherwise(F.lit("economy"))


def business_rows(business_seats: Column) -> Column:
    return F.ceil(F.greatest(business_seats, F.lit(0)) / F.lit(4)).cast("int")


def _indexes(cabin: str) -> Column:
    """0, 1, ... for the seats of a flight's cabin."""
    n = F.col(f"{cabin}_seats")
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _first_row(cabin: str) -> Column:
    return F.lit(1) if cabin == "business" else business_rows(F.col("business_seats")) + 1


def _row_and_label(cabin: str, first_row: Column, index: Column) -> tuple[Column, Column]:
    letters = BUSINESS_LETTERS if cabin == "business" else ECONOMY_LETTERS
    row = (first_row + F.floor(index / len(letters))).cast("int")
    letter = F.substring(F.lit(letters), (index % len(letters) + 1).cast("int"), 1)
    return row, F.concat(row.cast("string"), letter)


def cabin_map(cabin: str) -> Column:
    """The cabin's labels of :func:`seat_map` in seat order, from the seat counts in a flight's row."""
    return F.transform(_indexes(cabin), lambda i: _row_and_label(cabin, _first_row(cabin), i)[1])


def _cabin_seats(flights: DataFrame, cabin: str) -> DataFrame:
    seats = flights.select(F.col("id").alias("flight_id"), _first_row(cabin).alias("_first"), F.explode(_indexes(cabin)).alias("seat_index"))
    row, label = _row_and_label(cabin, F.col("_first"), F.col("seat_index"))
    return seats.select(
        "flight_id", F.lit(cabin).alias("cabin"), F.col("seat_index").cast("int").alias("seat_index"),
        row.alias("seat_row"), label.alias("seat_number"),
    )


def seat_map(flights: DataFrame) -> DataFrame:
    """One row per seat of every flight, any status; empty cabins give no rows."""
    return _cabin_seats(flights, "business").unionByName(_cabin_seats(flights, "economy"))


SEAT_MAP_SQL = """
SELECT f.id AS flight_id, 'business' AS cabin, CAST(k AS INTEGER) AS seat_index,
       CAST(k // 4 + 1 AS INTEGER) AS seat_row,
       CAST(k // 4 + 1 AS VARCHAR) || substr('ABCD', CAST(k % 4 + 1 AS INTEGER), 1) AS seat_number
FROM flights f, range(0, greatest(f.business_seats, 0)) t(k)
UNION ALL
SELECT f.id, 'economy', CAST(k AS INTEGER),
       CAST(ceil(greatest(f.business_seats, 0) / 4) + k // 6 + 1 AS INTEGER),
       CAST(CAST(ceil(greatest(f.business_seats, 0) / 4) + k // 6 + 1 AS BIGINT) AS VARCHAR)
         || substr('ABCDEF', CAST(k % 6 + 1 AS INTEGER), 1)
FROM flights f, range(0, greatest(f.economy_seats, 0)) t(k)
"""


def on_map(seat_number: Column, cabin: Column, business_seats: Column, economy_seats: Column) -> Column:
    """True when ``seat_number`` is exactly a label of that flight's cabin map."""
    parts = F.regexp_extract(seat_number, r"^([1-9][0-9]{0,8})([A-F])$", 1)
    letter = F.regexp_extract(seat_number, r"^([1-9][0-9]{0,8})([A-F])$", 2)
    row = F.when(parts != "", parts.cast("long"))
    pos = F.instr(F.lit(ECONOMY_LETTERS), letter) - 1
    b_rows = business_rows(business_seats).cast("long")
    business_k = (row - 1) * 4 + pos
    economy_k = (row - b_rows - 1) * 6 + pos
    in_business = (pos < 4) & (business_k < business_seats)
    in_economy = (row > b_rows) & (economy_k < economy_seats)
    ok = F.when(cabin == "business", in_business).otherwise(in_economy)
    return F.coalesce(row.isNotNull() & ok, F.lit(False))


def seat_availability(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """The seat map with each seat marked taken by a confirmed booking, and aisle marks.

    A seat is taken when a confirmed booking on the flight has exactly that
    label, whatever its class.
    """
    taken = (
        bookings.where(F.col("status") == "confirmed")
        .select("flight_id", "seat_number")
        .distinct()
        .withColumn("taken", F.lit(True))
    )
    seats = seat_map(flights)
    aisle = F.when(F.col("cabin") == "business", F.col("seat_index") % 4 == 2).otherwise(F.col("seat_index") % 6 == 3)
    return seats.join(taken, ["flight_id", "seat_number"], "left").select(
        "flight_id", "cabin", "seat_index", "seat_number",
        F.coalesce("taken", F.lit(False)).alias("taken"), aisle.alias("aisle_before"),
    )


SEAT_AVAILABILITY_SQL = f"""
WITH m AS ({SEAT_MAP_SQL}),
t AS (SELECT DISTINCT flight_id, seat_number FROM bookings WHERE status = 'confirmed')
SELECT m.flight_id, m.cabin, m.seat_index, m.seat_number, t.flight_id IS NOT NULL AS taken,
       CASE WHEN m.cabin = 'business' THEN m.seat_index % 4 = 2 ELSE m.seat_index % 6 = 3 END AS aisle_before
FROM m LEFT JOIN t ON t.flight_id = m.flight_id AND t.seat_number = m.seat_number
"""


def reconcile_seats(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Stored seat counters against confirmed bookings, per flight and cabin.

    Counts per (flight, cabin, seat) are combined inside each task before
    the shuffle; double-sold seats and off-map bookings are then summed per
    (flight, cabin).
    """
    layout = flights.select(F.col("id").alias("flight_id"), "business_seats", "economy_seats")
    per_seat = (
        bookings.where(F.col("status") == "confirmed")
        .where(F.col("flight_id").isNotNull())
        .select("flight_id", cabin_of().alias("cabin"), "seat_number")
        .groupBy("flight_id", "cabin", "seat_number")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(layout, "flight_id")
    )
    mapped = on_map(F.col("seat_number"), F.col("cabin"), F.col("business_seats"), F.col("economy_seats"))
    per_cabin = per_seat.groupBy("flight_id", "cabin").agg(
        F.sum("n").alias("confirmed"),
        F.count_if(F.col("n") > 1).alias("double_sold"),
        F.sum(F.when(~mapped, F.col("n")).otherwise(F.lit(0))).alias("off_map"),
    )
    cabins = flights.select(
        F.col("id").alias("flight_id"),
        F.explode(F.array(
            F.struct(F.lit("economy").alias("cabin"), F.col("economy_seats").alias("seats"),
                     F.col("economy_available").alias("stored_available")),
            F.struct(F.lit("business").alias("cabin"), F.col("business_seats").alias("seats"),
                     F.col("business_available").alias("stored_available")),
        )).alias("c"),
    ).select("flight_id", "c.cabin", "c.seats", "c.stored_available")
    confirmed = F.coalesce(F.col("confirmed"), F.lit(0)).cast("long")
    expected = (F.col("seats").cast("long") - confirmed)
    return cabins.join(per_cabin, ["flight_id", "cabin"], "left").select(
        "flight_id", "cabin", "seats", "stored_available", confirmed.alias("confirmed"),
        expected.alias("expected_available"),
        ((F.col("stored_available") == expected) & (expected >= 0)).alias("counter_ok"),
        F.coalesce(F.col("double_sold"), F.lit(0)).cast("long").alias("double_sold"),
        F.coalesce(F.col("off_map"), F.lit(0)).cast("long").alias("off_map"),
    )


RECONCILE_SEATS_SQL = f"""
WITH m AS ({SEAT_MAP_SQL}),
b AS (
  SELECT flight_id, CASE WHEN class = 'business' THEN 'business' ELSE 'economy' END AS cabin, seat_number
  FROM bookings WHERE status = 'confirmed' AND flight_id IS NOT NULL
),
s AS (SELECT flight_id, cabin, seat_number, count(*) AS n FROM b GROUP BY ALL),
c AS (
  SELECT s.flight_id, s.cabin, sum(s.n) AS confirmed, count(*) FILTER (WHERE s.n > 1) AS double_sold,
         sum(CASE WHEN m.seat_number IS NULL THEN s.n ELSE 0 END) AS off_map
  FROM s LEFT JOIN m ON m.flight_id = s.flight_id AND m.cabin = s.cabin AND m.seat_number = s.seat_number
  GROUP BY s.flight_id, s.cabin
),
k AS (
  SELECT id AS flight_id, 'economy' AS cabin, economy_seats AS seats, economy_available AS stored_available FROM flights
  UNION ALL
  SELECT id, 'business', business_seats, business_available FROM flights
)
SELECT k.flight_id, k.cabin, k.seats, k.stored_available, coalesce(c.confirmed, 0)::BIGINT AS confirmed,
       (k.seats - coalesce(c.confirmed, 0))::BIGINT AS expected_available,
       (k.stored_available = k.seats - coalesce(c.confirmed, 0) AND k.seats - coalesce(c.confirmed, 0) >= 0) AS counter_ok,
       coalesce(c.double_sold, 0)::BIGINT AS double_sold, coalesce(c.off_map, 0)::BIGINT AS off_map
FROM k LEFT JOIN c ON c.flight_id = k.flight_id AND c.cabin = k.cabin
"""


def flight_load_factor(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per flight and cabin: seats, confirmed bookings and the share of seats sold.

    Counts come from bookings (combined per flight and cabin inside each
    task before the shuffle), not from the stored counters; the share is
    null for a cabin without seats.
    """
    counts = (
        bookings.where((F.col("status") == "confirmed") & F.col("flight_id").isNotNull())
        .groupBy("flight_id", cabin_of().alias("cabin")).agg(F.count(F.lit(1)).alias("confirmed"))
    )
    cabins = flights.select(
        F.col("id").alias("flight_id"),
        F.explode(F.array(
            F.struct(F.lit("economy").alias("cabin"), F.col("economy_seats").alias("seats")),
            F.struct(F.lit("business").alias("cabin"), F.col("business_seats").alias("seats")),
        )).alias("c"),
    ).select("flight_id", "c.cabin", "c.seats")
    confirmed = F.coalesce(F.col("confirmed"), F.lit(0)).cast("long")
    return cabins.join(counts, ["flight_id", "cabin"], "left").select(
        "flight_id", "cabin", "seats", confirmed.alias("confirmed"),
        F.when(F.col("seats") > 0, confirmed / F.col("seats")).alias("load_factor"),
    )


FLIGHT_LOAD_FACTOR_SQL = """
WITH c AS (
  SELECT flight_id, CASE WHEN class = 'business' THEN 'business' ELSE 'economy' END AS cabin, count(*) AS n
  FROM bookings WHERE status = 'confirmed' AND flight_id IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT id AS flight_id, 'economy' AS cabin, economy_seats AS seats FROM flights
  UNION ALL SELECT id, 'business', business_seats FROM flights
)
SELECT k.flight_id, k.cabin, k.seats, coalesce(c.n, 0) AS confirmed,
       CASE WHEN k.seats > 0 THEN coalesce(c.n, 0) / k.seats END AS load_factor
FROM k LEFT JOIN c ON c.flight_id = k.flight_id AND c.cabin = k.cabin
"""
