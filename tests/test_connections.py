"""Connections against a search through all pairs of flights, with one busy hub and open searches."""

from __future__ import annotations

import datetime as dt
import random

from aerodesk.operators.connections import connecting_flights
from aerodesk.sources import schemas


def test_busy_hub_matches_all_pairs(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 1, 1)
    flights = []
    for i in range(1, 400):
        a, b = ("HUB", rng.choice("ABCDE")) if i % 2 else (rng.choice("ABCDE"), "HUB")
        departure = start + dt.timedelta(seconds=rng.randrange(4 * 86400))
        arrival = departure + dt.timedelta(minutes=rng.choice([-30, 45, 90, 180]), microseconds=rng.choice([0, 1]))
        if i % 50 == 0:
            a = b
        flights.append((i, f"F{i}", a if i % 40 else None, b, departure, arrival, "cancelled" if i % 30 == 0 else "scheduled"))
    # exactly at both ends of the waiting time, and just outside them
    for i, wait in enumerate([60, 720], 1000):
        flights += [(i, f"F{i}", "X", "Y", start, start, "scheduled"), (i + 100, f"F{i + 100}", "Y", "Z", start + dt.timedelta(minutes=wait), start, "scheduled"),
                    (i + 200, f"F{i + 200}", "Y", "Z", start + dt.timedelta(minutes=wait, microseconds=1 if wait > 60 else -1), start, "scheduled")]
    codes = ["HUB", *"ABCDEXYZ"]
    searches = [(i, start, rng.choice([None, "", *codes]), rng.choice([None, "", *codes]), rng.choice([None, (start + dt.timedelta(days=i % 4)).date()])) for i in range(200)]
    searches += [(900, start, None, None, None), (900, start, None, None, None), (901, start, "hub", None, None), (902, start, "X", "Z", None)]

    names = ["id", "flight_number", "origin_code", "destination_code", "departure_time", "arrival_time", "status"]
    table = spark.createDataFrame([{**dict.fromkeys(schemas.FLIGHTS.fieldNames()), **dict(zip(names, f))} for f in flights], _nullable(schemas.FLIGHTS))
    airports = spark.createDataFrame([(c, c, c, c) for c in codes], "code string, city string, name string, country string")
    log = spark.createDataFrame([dict(zip(["request_id", "requested_at", "origin", "destination", "travel_date"], s)) for s in searches], schemas.ALL_SCHEMAS["flight_searches"])
    result = connecting_flights(table, airports, log)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "SortAggregate(key=[origin_code" not in plan  # matches are reduced in hash tables, not sorted

    good = [f for f in flights if f[6] != "cancelled" and f[2] and f[2] != f[3]]
    hour = dt.timedelta(hours=1)
    pairs = [(a, b) for a in good for b in good if b[2] == a[3] and a[5] + hour <= b[4] <= a[5] + 12 * hour]
    for r in result.collect():
        _, _, o, d, day = next(s for s in searches if s[0] == r.request_id)
        match = [(b[5], a[0], b[0]) for a, b in pairs if (not o or a[2] == o) and (not d or b[3] == d) and (not day or a[4].date() == day)]
        assert r.connections == len(match)
        assert (r.first_flight_id, r.second_flight_id) == (min(match)[1:] if match else (None, None))
    assert result.count() == 203


def _nullable(schema):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
