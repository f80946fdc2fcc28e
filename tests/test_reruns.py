"""Work is applied once, tables may lie in many files, and long chains of requests settle."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from aerodesk.operators import admission, schedule
from aerodesk.operators.accounts import readable_amount
from aerodesk.plans import changes, streams
from aerodesk.session import new_folder
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables, read_tables, read_version


def _rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_second_run_of_the_request_log_changes_nothing(spark, sf_small):
    first = changes.apply_pending_requests(spark, sf_small, sf_small)
    second = changes.apply_pending_requests(spark, first, sf_small)
    for name in [*schemas.STATE_SCHEMAS, "handled"]:
        assert _rows(read_version(spark, first, name)) == _rows(read_version(spark, second, name)), name
    assert read_tables(spark, sf_small).bookings.count() < read_version(spark, first, "bookings").count()


@pytest.mark.parametrize("job", [streams.run_stream_overview, streams.run_stream_daily_trend])
def test_streams_read_tables_of_many_files(spark, sf_small, job):
    many = new_folder(spark, "many-files")
    for name in ("bookings", "flights", "users"):
        spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).repartition(3).write.parquet(f"{many}/{name}.parquet")
    assert _rows(job(spark, many)) == _rows(job(spark, sf_small))


def test_chain_of_refused_renames_settles(spark):
    when, fare = dt.datetime(2026, 1, 1), decimal.Decimal("1.00")
    airports = spark.createDataFrame([("AAA", "A", "A", "X"), ("BBB", "B", "B", "X")], schemas.AIRPORTS)
    flights = spark.createDataFrame(
        [(i, f"HX-{i}", "Air", "AAA", "BBB", when, when, fare, fare, 24, 8, 24, 8, "scheduled", when) for i in range(1, 14)],
        schemas.FLIGHTS)
    empty = {n: spark.createDataFrame([], s) for n, s in schemas.STATE_SCHEMAS.items() if n not in ("airports", "flights")}
    # Each flight asks for the number of the one before it; flight 2 cannot have it, so none can.
    fields = schemas.SCHEDULE_REQUESTS.fieldNames()
    asked = [{
        "request_id": i, "requested_at": when + dt.timedelta(minutes=i), "action": "update", "flight_id": i,
        "flight_number": f"HX-{i - 1}", "origin_code": "AAA", "destination_code": "BBB", "departure_time": when,
        "arrival_time": when, "economy_price": fare, "business_price": fare, "economy_seats": 24, "business_seats": 8,
        "status": "scheduled",
    } for i in range(2, 14)]
    requests = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in asked], schemas.SCHEDULE_REQUESTS)
    result = schedule.apply_schedule(Tables(airports=airports, flights=flights, **empty), requests)
    assert {r.verdict for r in result.verdicts.collect()} == {"invalid"}
    assert {(r.id, r.flight_number) for r in result.tables.flights.collect()} == {(i, f"HX-{i}") for i in range(1, 14)}


def test_clashing_references_move_to_free_ones(spark):
    new = spark.createDataFrame([(i, dt.datetime(2026, 1, 1)) for i in range(1, 6)], "request_id long, requested_at timestamp_ntz")
    none = spark.createDataFrame([], schemas.BOOKINGS)
    free = [r.booking_ref for r in admission.assign_booking_refs(none, new).orderBy("id").collect()]
    # a booking without an id above 0 leaves the numbering as it is but holds the references that would come first
    taken = none.select("id", "booking_ref").unionByName(
        spark.createDataFrame([(0, ref) for ref in free[:3]], "id long, booking_ref string"))
    got = admission.assign_booking_refs(taken, new).orderBy("id").collect()
    assert [r.id for r in got] == [1, 2, 3, 4, 5]
    refs = [r.booking_ref for r in got]
    assert len(set(refs)) == 5 and not set(refs) & set(free[:3]) and refs[3:] == free[3:]


def test_amounts_are_read_exactly(spark):
    typed = {
        "1000000.0000000000000000001": (True, True, None), "0.0000000000000000001": (True, False, "0.00"),
        "0.0049999999999999999999": (True, False, "0.00"), "0.005": (True, False, "0.01"), "1e6": (True, False, "1000000.00"),
        "1e-99999999999": (True, False, "0.00"), "1e99999999999": (True, True, None), "-0.01": (False, False, "0.01"),
    }
    _, positive, over, value = readable_amount(F.col("a"))
    rows = spark.createDataFrame([(a,) for a in typed], "a string").select("a", positive, over, value.cast("string")).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == typed


def test_a_typed_amount_is_taken_apart_once(spark, capsys):
    *_, value = readable_amount(F.col("a"))
    spark.range(1).select(F.col("id").cast("string").alias("a")).select(value.alias("value")).explain()
    assert capsys.readouterr().out.count("regexp_extract(") == 4  # sign, whole part, decimals and exponent
