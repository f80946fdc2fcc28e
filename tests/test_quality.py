"""Constraint checks find planted faults, and checkout screening applies each form rule."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

from pyspark.sql import functions as F

from aerodesk.operators import quality
from aerodesk.plans import maintenance
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables


# Made-up tables with planted faults.
def _faulty(spark) -> Tables:
    when = dt.datetime(2026, 1, 1)
    airports = spark.createDataFrame(
        [("AAA", "Alpha", "Alpha Airport", "Here"), ("BBB", "Beta", "Beta Airport", "There"),
         ("TOOLONG", "Gamma", "Gamma Airport", "There")], schemas.AIRPORTS)
    flights = spark.createDataFrame(
        [(1, "HX-1", "Halcyra Air", "AAA", "BBB", when, when, decimal.Decimal("1.00"), decimal.Decimal("2.00"),
          24, 8, 24, 8, "scheduled", when),
         (2, "HX-1", "Halcyra Air", "AAA", "ZZZ", when, when, decimal.Decimal("1.00"), decimal.Decimal("2.00"),
          24, 8, 24, 8, "boarding", when)], schemas.FLIGHTS)
    users = spark.createDataFrame(
        [(1, None, "a@example.test", None, decimal.Decimal("0.00"), when),
         (2, "Bo", "a@example.test", "0" * 31, decimal.Decimal("0.00"), when)], schemas.USERS)
    bookings = spark.createDataFrame(
        [(1, "SA-AAAAAA", 1, 9, "P", 30, None, None, "premium", "1234567", decimal.Decimal("1.00"), "cash", None,
          "pending", "confirmed", when)], schemas.BOOKINGS)
    ledger = spark.createDataFrame(
        [(1, 7, "topup", decimal.Decimal("1.00"), decimal.Decimal("1.00"), None, None, when)],
        schemas.WALLET_TRANSACTIONS)
    return Tables(airports=airports, flights=flights, users=users, bookings=bookings, wallet_transactions=ledger)


def test_planted_faults_are_listed(spark):
    got = {tuple(r) for r in quality.check_constraints(_faulty(spark)).collect()}
    assert got == {
        ("airports", "TOOLONG", "code", "too_long", "error"),
        ("flights", "HX-1", "flight_number", "duplicate", "error"),
        ("flights", "2", "destination_code", "missing_reference", "error"),
        ("flights", "2", "status", "off_domain", "warning"),
        ("users", "1", "name", "not_null", "error"),
        ("users", "a@example.test", "email", "duplicate", "error"),
        ("users", "2", "phone", "too_long", "error"),
        ("bookings", "1", "seat_number", "too_long", "error"),
        ("bookings", "1", "flight_id", "missing_reference", "error"),
        ("bookings", "1", "class", "off_domain", "warning"),
        ("wallet_transactions", "1", "user_id", "missing_reference", "error"),
    }


def test_error_rows_count_each_row_once(spark):
    got = {r.table_name: (r.row_count, r.error_rows) for r in quality.error_row_counts(_faulty(spark)).collect()}
    assert got == {
        "airports": (3, 1), "flights": (2, 2), "users": (2, 2), "bookings": (1, 1), "wallet_transactions": (1, 1),
    }


def test_loading_keeps_no_intermediate_copy_of_the_rows(spark, tmp_path):
    for name, df in _faulty(spark).as_dict().items():
        if name == "bookings":  # 5 MB of made-up names
            digits = F.transform(F.sequence(F.lit(1), F.lit(150)), lambda i: F.sha2(F.concat_ws("-", "copy", i), 256))
            df = df.crossJoin(spark.range(500).toDF("copy")).withColumn("passenger_name", F.array_join(digits, "")).select(*df.columns)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = {*kept.rglob("part-*")}
    got = {r.table_name: (r.row_count, r.error_rows) for r in maintenance.run_load_tables(spark, str(tmp_path)).collect()}
    assert got["bookings"] == (500, 500) and got["users"] == (2, 2)
    fresh = {*kept.rglob("part-*")} - before
    assert fresh and sum(f.stat().st_size for f in fresh) < 1_000_000


def test_checkout_rules(spark):
    when = dt.datetime(2026, 1, 1)
    # Card numbers and names are made up for the test.
    rows = [
        (1, when, 1, 1, "  Ada ", 30, "Female", "a@x.test", "economy", "3A", "card", None,
         "Ada One", "4242 4242 4242 4242 99", "12/29", "123"),
        (2, when, 1, 1, " ", 130, "male", "", "economy", "3A", " card ", None, "", "4242-42", "1229", "12"),
        (3, when, 1, 1, "Bo", None, None, None, "economy", "3A", "cash", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.BOOKING_REQUESTS)
    got = {r.request_id: (r.failed, r.ok, r.card_digits) for r in quality.screen_checkouts(df).collect()}
    assert got == {
        1: ([], True, "4242"),
        2: (["age", "cvv", "email", "expiry", "gender", "holder", "name", "number"], False, "4242"),
        3: (["email"], False, None),
    }
