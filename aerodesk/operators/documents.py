"""Content of printed documents: boarding passes, receipts and the timetable.

Each document is a projection over a listing join, so producing every
document is one scan of bookings joined to routed flights; only the text
fields are computed, drawing is left to whatever renders them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodesk.functions import text, timefmt
from aerodesk.operators.listings import joined_bookings, routed_flights


def boarding_passes(bookings: DataFrame, flights: DataFrame, airports: DataFrame, brand: str = text.DEFAULT_BRAND) -> DataFrame:
    """Pass content for every routed booking, cancelled ones included."""
    return joined_bookings(bookings, flights, airports).select(
        F.col("id").alias("booking_id"), "booking_ref", F.upper("status").alias("status"),
        "origin_code", "destination_code", "passenger_name", "flight_number",
        F.upper("class").alias("class"), "seat_number",
        timefmt.fmt("departure_time", timefmt.PASS_PATTERN).alias("departs"),
        timefmt.fmt("arrival_time", timefmt.PASS_PATTERN).alias("arrives"),
        F.lit("TBA").alias("gate"),
        text.long_payment_label("payment_method", "card_last4", brand, "----").alias("paid_via"),
        F.upper("payment_status").alias("payment_status"),
        text.money_text("amount").alias("fare"),
        text.barcode_seed("booking_ref").alias("barcode_seed"),
    )


def _money(x: str) -> str:
    """DuckDB form of the money text: two decimals, thousands commas, zeros trimmed."""
    return "'PKR ' || regexp_replace(format('{:,.2f}', " + x + "), '\\.?0+$', '')"


def receipts(bookings: DataFrame, flights: DataFrame, airports: DataFrame, brand: str = text.DEFAULT_BRAND) -> DataFrame:
    """Receipt content for every routed booking, cancelled ones included."""
    route = F.concat(
        F.col("origin_city"), F.lit(" ("), F.col("origin_code"), F.lit(") → "),
        F.col("destination_city"), F.lit(" ("), F.col("destination_code"), F.lit(")"),
    )
    return joined_bookings(bookings, flights, airports).select(
        F.col("id").alias("booking_id"), "booking_ref", "status", "payment_status", "passenger_name",
        "flight_number", route.alias("route"),
        timefmt.fmt("departure_time", timefmt.RECEIPT_PATTERN).alias("departure"),
        text.capitalised("class").alias("class"), "seat_number",
        text.long_payment_label("payment_method", "card_last4", brand, "").alias("method"),
        timefmt.fmt("booked_at", timefmt.RECEIPT_PATTERN).alias("booked"),
        text.money_text("amount").alias("total"),
    )


def timetable(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Printed timetable row for every flight on the board."""
    return routed_flights(flights, airports).select(
        F.col("id").alias("flight_id"), "flight_number",
        timefmt.fmt("departure_time", timefmt.DATE_PATTERN).alias("date"),
        timefmt.fmt("departure_time", timefmt.TIME_PATTERN).alias("departs"),
        timefmt.fmt("arrival_time", timefmt.TIME_PATTERN).alias("arrives"),
        timefmt.duration_text("departure_time", "arrival_time").alias("duration"),
        text.money_text("economy_price").alias("economy_fare"),
        text.money_text("business_price").alias("business_fare"),
        "economy_available", "business_available", "status",
    )


TIMETABLE_SQL = f"""
SELECT id AS flight_id, flight_number, strftime(departure_time, '%-d %b %Y') AS date,
       strftime(departure_time, '%H:%M') AS departs, strftime(arrival_time, '%H:%M') AS arrives,
       CAST(floor(ms / 3600000) AS BIGINT) || 'h ' || CAST(floor((ms % 3600000 + 30000) / 60000) AS BIGINT) || 'm'
         AS duration,
       {_money('economy_price')} AS economy_fare, {_money('business_price')} AS business_fare,
       economy_available, business_available, status
FROM (SELECT f.*, epoch_ms(f.arrival_time) - epoch_ms(f.departure_time) AS ms
      FROM flights f JOIN airports o ON f.origin_code = o.code JOIN airports d ON f.destination_code = d.code) j
"""
