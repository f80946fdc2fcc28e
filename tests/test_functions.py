"""Hand-computed cases for the column expressions and seat layout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerodesk.functions import text, timefmt
from aerodesk.operators import seats


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_money_text_on_decimals(spark):
    values = [("45000.00",), ("1234.50",), ("0.05",), ("1000000.00",)]
    df = spark.createDataFrame(values, "x string").select(F.col("x").cast("decimal(10,2)").alias("x"))
    got = [r[0] for r in df.select(text.money_text("x")).collect()]
    assert got == ["PKR 45,000", "PKR 1,234.5", "PKR 0.05", "PKR 1,000,000"]


def test_barcode_seed(spark):
    got = _one(spark, text.barcode_seed("r"), [("SA-ABC234",), ("SA-AAAAAA",)], "r string")
    assert got == [12, 25]


def test_initials_and_first_name(spark):
    rows = spark.createDataFrame([("ada b c",), ("ada  b",), ("",), ("ada",)], "n string").select(
        text.initials("n"), text.first_name("n")
    ).collect()
    assert [tuple(r) for r in rows] == [("AB", "ada"), ("A", "ada"), ("", ""), ("A", "ada")]


def test_last_four_keeps_short_text(spark):
    # The card number is made up for the test.
    assert _one(spark, text.last_four("c"), [("5528925457027447",), ("12",)], "c string") == ["7447", "12"]


def test_booking_ref_is_unique_over_a_range_of_ids(spark):
    refs = spark.range(1, 200001).select(text.booking_ref("id").alias("r"))
    assert refs.distinct().count() == 200000
    assert refs.where(~F.col("r").rlike("^SA-[A-HJ-NP-Z2-9]{6}$")).count() == 0


def test_booking_ref_digits(spark):
    # id 1 maps to 3^18 = 387420489, whose base-32 digits are 11 17 15 4 10 9.
    ref = _one(spark, text.booking_ref("id"), [(1,)], "id long")[0]
    alphabet = text.REF_ALPHABET
    assert ref == "SA-" + "".join(alphabet[d] for d in [11, 17, 15, 4, 10, 9])


def test_duration_edges(spark):
    base = dt.datetime(2026, 3, 5, 10, 0, 0)
    data = [
        (base, base + dt.timedelta(minutes=59, seconds=45)),
        (base, base - dt.timedelta(minutes=30)),
        (base, base + dt.timedelta(hours=2, minutes=30)),
    ]
    df = spark.createDataFrame(data, "d timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(timefmt.duration_text("d", "a")).collect()]
    assert got == ["0h 60m", "-1h -30m", "2h 30m"]


def test_display_patterns(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 9, 5, 14, 30),)], "t timestamp_ntz")
    row = df.select(
        timefmt.fmt("t", timefmt.DATE_PATTERN), timefmt.fmt("t", timefmt.PASS_PATTERN),
        timefmt.fmt("t", timefmt.RECEIPT_PATTERN),
    ).first()
    assert tuple(row) == ("5 Sep 2026", "05 Sep, 14:30", "5 Sep 2026, 14:30")


def _map(spark, business, economy):
    flights = spark.createDataFrame([(1, business, economy)], "id long, business_seats int, economy_seats int")
    rows = seats.seat_map(flights).orderBy("cabin", "seat_index").collect()
    return (
        [r.seat_number for r in rows if r.cabin == "business"],
        [r.seat_number for r in rows if r.cabin == "economy"],
    )


def test_default_seat_map(spark):
    business, economy = _map(spark, 8, 24)
    assert business == ["1A", "1B", "1C", "1D", "2A", "2B", "2C", "2D"]
    assert economy[0] == "3A" and economy[-1] == "6F" and len(economy) == 24


def test_partial_rows(spark):
    assert _map(spark, 5, 7) == (["1A", "1B", "1C", "1D", "2A"], ["3A", "3B", "3C", "3D", "3E", "3F", "4A"])


def test_empty_cabin(spark):
    assert _map(spark, 0, 2) == ([], ["1A", "1B"])
    assert _map(spark, -3, 0) == ([], [])


def test_on_map_matches_generated_map(spark):
    flights = spark.createDataFrame(
        [(1, 5, 7), (2, 0, 2), (3, 8, 24)], "id long, business_seats int, economy_seats int"
    )
    labels = ["1A", "1D", "2A", "2B", "3A", "3F", "4A", "4B", "1B", "12C", "03A", " 3A", "3a", "6F", "7A", "0A", ""]
    probes = flights.crossJoin(spark.createDataFrame([(s,) for s in labels], "seat_number string")).crossJoin(
        spark.createDataFrame([("business",), ("economy",)], "cabin string")
    )
    mapped = probes.select(
        F.col("id").alias("flight_id"), "cabin", "seat_number",
        seats.on_map(F.col("seat_number"), F.col("cabin"), F.col("business_seats"), F.col("economy_seats")).alias("ok"),
    )
    truth = seats.seat_map(flights).select("flight_id", "cabin", "seat_number").withColumn("t", F.lit(True))
    joined = mapped.join(truth, ["flight_id", "cabin", "seat_number"], "left")
    bad = joined.where(F.col("ok") != F.coalesce(F.col("t"), F.lit(False))).collect()
    assert bad == []
