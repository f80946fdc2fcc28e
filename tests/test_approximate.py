"""Approximate reports stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerodesk.operators import reports
from aerodesk.sources.tables import read_table


@pytest.fixture(params=["small", "mid", "odd"])
def folder(request, sf_small, sf_mid, odd_dir):
    return {"small": sf_small, "mid": sf_mid, "odd": odd_dir}[request.param]


def test_daily_travelers_within_tolerance(spark, folder):
    bookings = read_table(spark, folder, "bookings")
    exact = {
        r.day: r.n
        for r in bookings.where((F.col("status") == "confirmed") & F.col("user_id").isNotNull()
                                & F.col("booked_at").isNotNull())
        .groupBy(F.to_date("booked_at").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.day: r.travelers for r in reports.approx_daily_travelers(bookings).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_fare_quantile_ranks_within_tolerance(spark, folder):
    bookings, flights = read_table(spark, folder, "bookings"), read_table(spark, folder, "flights")
    amounts: dict[tuple, list] = {}
    routes = {r.id: (r.origin_code, r.destination_code) for r in flights.collect()}
    for r in bookings.where(F.col("status") == "confirmed").select("flight_id", "amount").collect():
        if r.flight_id in routes:
            amounts.setdefault(routes[r.flight_id], []).append(r.amount)
    got = {(r.origin_code, r.destination_code): r for r in reports.approx_fare_quantiles(bookings, flights).collect()}
    assert got.keys() == amounts.keys()
    for key, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.bookings == n
        slack = max(1.0, 0.01 * n)
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "quantile must be an existing amount"
            assert min(abs(rank - p * n) for rank in ranks) <= slack + 1e-9
