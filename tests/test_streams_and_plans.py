"""Streams survive restarts without double counting; plans push filters and avoid nested loops."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerodesk.operators import listings, reports, travelers
from aerodesk.session import new_folder
from aerodesk.sources.tables import read_requests, read_table
from aerodesk.streaming import booking_streams as bs


def _daily(spark, bookings_folder, out, checkpoint):
    query = bs.start_updates(bs.daily_totals(bs.booking_stream(spark, bookings_folder, None)), out, checkpoint)
    query.awaitTermination()
    return {r.day: (r.bookings, r.revenue) for r in bs.daily_trend_view(spark, out).collect()}


def test_daily_stream_restarts_without_loss_or_double_counting(spark, sf_small):
    bookings = read_table(spark, sf_small, "bookings")
    folder = new_folder(spark, "stream-test")
    arrivals, out, checkpoint = f"{folder}/arrivals", f"{folder}/out", f"{folder}/checkpoint"
    spark.createDataFrame([], "day date, bookings long, revenue decimal(20,2)").write.parquet(f"{out}/batch=-1")
    # Late rows: the second arrival holds the bookings made before the median booking time.
    middle = bookings.agg(F.percentile_approx("booked_at", 0.5)).first()[0]
    older = bookings.where(F.col("booked_at") < F.lit(middle))
    newer = bookings.where(~(F.col("booked_at") < F.lit(middle)) | F.col("booked_at").isNull())
    newer.write.parquet(arrivals)
    first = _daily(spark, arrivals, out, checkpoint)
    older.write.mode("append").parquet(arrivals)
    second = _daily(spark, arrivals, out, checkpoint)
    again = _daily(spark, arrivals, out, checkpoint)
    expected = {
        r.day: (r.bookings, r.revenue)
        for r in bookings.where(F.col("booked_at").isNotNull()).groupBy(F.to_date("booked_at").alias("day")).agg(
            F.count_if(F.col("status") == "confirmed").alias("bookings"),
            F.coalesce(F.sum(F.when((F.col("status") == "confirmed") & (F.col("payment_status") == "paid"),
                                    F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        ).collect()
    }
    assert second == expected and again == expected
    assert sum(v[0] for v in first.values()) < sum(v[0] for v in expected.values())


def test_daily_stream_agrees_with_daily_trend(spark, sf_small):
    folder = new_folder(spark, "stream-trend")
    out = f"{folder}/out"
    spark.createDataFrame([], "day date, bookings long, revenue decimal(20,2)").write.parquet(f"{out}/batch=-1")
    query = bs.start_updates(bs.daily_totals(bs.booking_stream(spark, sf_small)), out, f"{folder}/checkpoint")
    query.awaitTermination()
    streamed = {r.day.isoformat(): (r.bookings, r.revenue) for r in bs.daily_trend_view(spark, out).collect()}
    import datetime as dt

    batch = reports.daily_trend(read_table(spark, sf_small, "bookings"), as_of=dt.datetime(2026, 9, 30),
                                start=dt.date(2000, 1, 1))
    for r in batch.collect():
        if r.day in streamed:
            assert streamed[r.day] == (r.bookings, r.revenue)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filters_reach_the_scan(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    flights, airports = read_table(spark, sf_small, "flights"), read_table(spark, sf_small, "airports")
    plan = _plan(listings.search_matches(flights, airports, origin="A01", date="2025-03-01").select("id"))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(origin_code,A01)" in pushed
    assert "GreaterThanOrEqual(departure_time" in pushed and "LessThan(departure_time" in pushed


def test_search_matching_has_no_nested_loop(spark, sf_small):
    flights, airports = read_table(spark, sf_small, "flights"), read_table(spark, sf_small, "airports")
    searches = read_requests(spark, sf_small, "flight_searches")
    plan = _plan(listings.match_searches(flights, airports, searches))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_ledger_top_k_is_limited_before_the_shuffle(spark, sf_small):
    users, ledger = read_table(spark, sf_small, "users"), read_table(spark, sf_small, "wallet_transactions")
    plan = _plan(travelers.wallet_history(users, ledger))
    assert plan.index("WindowGroupLimit") < plan.rindex("WindowGroupLimit")


def test_top_routes_aggregates_before_the_join(spark, sf_small):
    plan = _plan(reports.top_routes(read_table(spark, sf_small, "flights"), read_table(spark, sf_small, "bookings")))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("HashAggregate") >= 4


def test_request_stream_rerun_applies_nothing_twice(spark, sf_small):
    from aerodesk.streaming.request_stream import RequestStateStore, start_request_stream

    folder = new_folder(spark, "request-stream-test")
    store = RequestStateStore(spark, f"{folder}/state", sf_small)
    start_request_stream(spark, sf_small, store, f"{folder}/checkpoint").awaitTermination()
    versions = store.completed()
    verdicts = {(r.log, r.request_id): r.verdict for r in store.verdicts().collect()}
    start_request_stream(spark, sf_small, store, f"{folder}/checkpoint").awaitTermination()
    assert store.completed() == versions
    assert {(r.log, r.request_id): r.verdict for r in store.verdicts().collect()} == verdicts
    distinct = sum(read_requests(spark, sf_small, n).select("request_id").distinct().count()
                   for n in ["topup_requests", "booking_actions", "booking_requests"])
    assert len(verdicts) == distinct
    tables = store.tables()
    assert tables.bookings.select("id").distinct().count() == tables.bookings.count()


def test_schema_mismatch_fails_the_read(spark, sf_small):
    import pytest

    from aerodesk.sources.tables import SchemaMismatch

    folder = new_folder(spark, "mismatch-test")
    users = read_table(spark, sf_small, "users")
    users.withColumn("wallet_balance", F.col("wallet_balance").cast("double")).write.parquet(f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "users")


def test_request_stream_single_batch_is_serial(spark, sf_small):
    import serial_model
    from aerodesk.streaming.request_stream import STREAMED_LOGS, RequestStateStore, start_request_stream

    folder = new_folder(spark, "request-stream-serial")
    store = RequestStateStore(spark, f"{folder}/state", sf_small)
    start_request_stream(spark, sf_small, store, f"{folder}/checkpoint").awaitTermination()
    assert len(store.completed()) == 1
    got = {(r.log, r.request_id): r.verdict for r in store.verdicts().collect()}
    assert got == serial_model.request_log(sf_small, STREAMED_LOGS)

    def daily(bookings):
        confirmed = F.col("status") == "confirmed"
        return {
            r.day: (r.b, r.r)
            for r in bookings.where(F.col("booked_at").isNotNull()).groupBy(F.to_date("booked_at").alias("day")).agg(
                F.count_if(confirmed).alias("b"),
                F.coalesce(F.sum(F.when(confirmed & (F.col("payment_status") == "paid"), F.col("amount"))),
                           F.lit(0)).alias("r"),
            ).collect()
        }

    before, after = daily(read_table(spark, sf_small, "bookings")), daily(store.tables().bookings)
    for r in store.deltas().collect():
        b0, r0 = before.get(r.day, (0, 0))
        b1, r1 = after.get(r.day, (0, 0))
        assert (r.bookings, r.revenue) == (b1 - b0, r1 - r0)
