"""Streams store changes and snapshots: batches stay small, and reading does not depend on how many there were."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodesk.operators.request_log import apply_request_log
from aerodesk.session import cut_lineage, new_folder
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables, read_requests, read_table, read_tables, write_version
from aerodesk.streaming import booking_streams as bs
from aerodesk.streaming.request_stream import CHANGING, STREAMED_LOGS, RequestStateStore, _touched, envelope


def _rows(df) -> list:
    return sorted(map(repr, df.collect()))


def test_batches_write_only_changes_and_add_up(spark, sf_small):
    folder = new_folder(spark, "stream-state")
    store = RequestStateStore(spark, folder, sf_small, snapshot_every=2)
    logs = {name: read_requests(spark, sf_small, name) for name in STREAMED_LOGS}
    envelopes = cut_lineage(reduce(DataFrame.unionByName, [envelope(df, name) for name, df in logs.items()]))

    state = read_tables(spark, sf_small)
    # three batches, the last of only a few requests; each again a little later, as after a restart
    parts = ["request_id % 2 = 0", "request_id % 2 = 1 and request_id % 40 <> 1", "request_id % 40 = 1"]
    for batch_id, part in enumerate(parts):
        for _ in range(2):
            store.apply(envelopes.where(part), batch_id)
        whole = {**{n: df.where(part) for n, df in logs.items()},
                 "schedule_requests": spark.createDataFrame([], schemas.SCHEDULE_REQUESTS), "signup_requests": spark.createDataFrame([], schemas.SIGNUP_REQUESTS)}
        applied = apply_request_log(state, whole).tables
        state = read_tables(spark, write_version(spark, new_folder(spark, "one-by-one"), applied.as_dict()))
    assert list(store.completed()) == [0, 1, 2] and list(store._stored("snapshots")) == [1]
    got = store.tables()
    for name in schemas.STATE_SCHEMAS:
        assert _rows(got.as_dict()[name]) == _rows(state.as_dict()[name]), name
    assert store.verdicts().count() == envelopes.select("log", "request_id").distinct().count()

    requests = envelopes.where(parts[2]).count()
    small = store.completed()[2]
    for name in CHANGING:
        written = spark.read.parquet(f"{small}/{name}.parquet").count()
        assert written <= requests < state.as_dict()[name].count(), name


def test_a_batch_carries_only_bookings_that_it_names(spark):
    """Bookings that merely sit on a requested flight are many and never change."""
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.ALL_SCHEMAS.items()}
    booking = {f.name: None for f in schemas.BOOKINGS.fields}
    rows = [booking | {"id": i, "flight_id": 7, "seat_number": f"{i}A", "status": "confirmed"} for i in range(1, 6)]
    state = Tables(**{name: empty[name] for name in schemas.STATE_SCHEMAS}).replace(
        bookings=spark.createDataFrame([tuple(r.values()) for r in rows], T.StructType([T.StructField(f.name, f.dataType) for f in schemas.BOOKINGS.fields])))
    logs = {name: empty[name] for name in STREAMED_LOGS}
    logs["booking_requests"] = spark.createDataFrame([(1, 7)], "request_id long, flight_id long").withColumn("user_id", F.lit(1).cast("long"))
    logs["booking_actions"] = spark.createDataFrame([(2, 3)], "request_id long, booking_id long")
    assert [r.id for r in _touched(state, logs).bookings.collect()] == [3]


def test_views_read_snapshots_and_later_batches(spark, sf_small):
    bookings = read_table(spark, sf_small, "bookings")
    folder = new_folder(spark, "stream-views")
    arrivals, out = f"{folder}/arrivals", f"{folder}/out"
    for part in range(5):
        bookings.where(F.col("id") % 5 == part).coalesce(1).write.mode("append").parquet(arrivals)
        totals = bs.daily_totals(bs.booking_stream(spark, arrivals, None))
        bs.start_updates(totals, out, f"{folder}/checkpoint", snapshot_every=2).awaitTermination()
    assert sorted(bs._written(spark, f"{out}-snapshots")) == [1, 3]
    got = bs.daily_trend_view(spark, out)
    want = bs.daily_totals(bookings).select("day", "bookings", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    assert {(r.day, r.bookings, r.revenue) for r in got.collect()} == {tuple(r) for r in want.collect()}
    # batches already merged are not read again
    read = {f.split("/out/")[1].split("/")[0] for f in got.inputFiles() if "/out/" in f}
    assert read == {"batch=4"}
