"""Keep the state tables current from live request logs.

Top-ups, booking requests and booking actions arrive as files. One stream
unions the three logs into envelopes (log, request_id, requested_at and the
request in its log's column). Each micro-batch is applied to the current state by the
all-log engine, in exact (requested_at, request_id, log) order within the
batch; a request that arrives in a later batch is applied when it arrives.

A batch reads the flights, travelers and bookings its requests can touch and
writes only the rows it changed, with its verdicts and per-day booking
deltas, marked complete last. Every so many batches, the changes are merged
into a snapshot of the whole tables, so reading the state never needs more
than a snapshot and a few batches. A replayed batch that is already complete
is skipped, and requests handled before are dropped, so a restart after a
failure neither loses nor applies anything twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerodesk.operators import request_log
from aerodesk.session import cut_lineage, measured_steps
from aerodesk.sources import schemas
from aerodesk.sources.loading import CARD_FORM, without_card_data
from aerodesk.sources.tables import COMPLETE_MARKER, Tables, read_tables, write_version
from aerodesk.streaming.booking_streams import table_path

STREAMED_LOGS = ["topup_requests", "booking_actions", "booking_requests"]
DELTA_SCHEMA = "day date, bookings long, revenue decimal(20,2)"


def _fields(log: str) -> list[T.StructField]:
    return [f for f in schemas.REQUEST_SCHEMAS[log].fields if f.name not in CARD_FORM]


def envelope(requests: DataFrame, log: str) -> DataFrame:
    """Requests of one log as (log, request_id, requested_at) and a column for each log, of which theirs has the request, without card data."""
    if "card_last4" in requests.columns:
        requests = without_card_data(requests)
    bodies = [
        (F.struct(*requests.columns) if name == log else F.lit(None).cast(T.StructType(_fields(name)))).alias(name) for name in STREAMED_LOGS
    ]
    return requests.select(F.lit(log).alias("log"), "request_id", "requested_at", *bodies)


def request_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The three logs in ``folder`` as one stream of envelopes."""
    streams = {log: spark.readStream.schema(schemas.REQUEST_SCHEMAS[log]).parquet(table_path(folder, f"{log}.parquet")) for log in STREAMED_LOGS}
    return reduce(DataFrame.unionByName, [envelope(stream, log) for log, stream in streams.items()])


def _unpack(batch: DataFrame, log: str) -> DataFrame:
    return batch.where(F.col("log") == log).select(f"{log}.*")


CHANGING = ["flights", "users", "bookings", "wallet_transactions"]
SNAPSHOT_EVERY = 20


class RequestStateStore:
    """The state tables under one root folder: snapshots, and the rows changed by each batch since."""

    def __init__(self, spark: SparkSession, root: str, initial: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.snapshot_every = snapshot_every

    def _attempt(self, kind: str, batch_id: int) -> str:
        """A fresh folder for one attempt; a failed attempt is never reused."""
        return f"{self.root}/{kind}/{batch_id:012d}-{uuid.uuid4().hex}"

    def _stored(self, kind: str, after: int = -1, newest: bool = False) -> dict[int, str]:
        """Completed batches or snapshots after one batch id, in order: batch id -> folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = path(f"{self.root}/{kind}")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        folders = sorted((s.getPath().toString() for s in fs.listStatus(root)), reverse=True)
        done = {}
        for folder in folders:
            batch_id = int(folder.rsplit("/", 1)[1][:12])
            if batch_id <= after or (newest and done):
                break
            if fs.exists(path(folder, COMPLETE_MARKER)):
                done[batch_id] = folder
        return dict(sorted(done.items()))

    def completed(self) -> dict[int, str]:
        """Every completed batch: batch id -> folder."""
        return self._stored("batches")

    def _current(self) -> tuple[int, str | None, dict[int, str]]:
        """The newest snapshot (its last batch id and folder) and the completed batches after it."""
        last, folder = next(iter(self._stored("snapshots", newest=True).items()), (-1, None))
        return last, folder, self._stored("batches", after=last)

    def _changed(self, folders: list[str], name: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{folder}/{name}.parquet" for folder in folders])

    def tables(self) -> Tables:
        """The state after all completed batches."""
        _, snapshot, batches = self._current()
        state = read_tables(self.spark, snapshot or self.initial)
        if not batches:
            return state
        merged = {}
        for name in CHANGING:
            table = state.as_dict()[name]
            rows = self._changed(list(batches.values()), name)
            newest = rows.groupBy("id").agg(F.max_by(F.struct(*table.columns), "batch").alias("row")).select("row.*")
            merged[name] = table.join(newest.select("id"), "id", "left_anti").unionByName(newest)
        highest = self._changed([list(batches.values())[-1]], "highest_ids").collect()
        return state.replace(**merged, highest_ids={r.table_name: r.id for r in highest})

    def _since_start(self, name: str, schema: str) -> DataFrame:
        """Rows of ``name`` from the snapshot and all later batches."""
        _, snapshot, batches = self._current()
        folders = [*([snapshot] if snapshot else []), *batches.values()]
        return self._changed(folders, name) if folders else self.spark.createDataFrame([], schema)

    def verdicts(self) -> DataFrame:
        return self._since_start("verdicts", "log string, request_id long, verdict string, batch long")

    def deltas(self) -> DataFrame:
        return self._since_start("deltas", f"{DELTA_SCHEMA}, batch long")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of envelopes, unless that was done before, and store what it changed."""
        last, _, batches = self._current()
        if batch_id <= last or batch_id in batches:
            return
        with measured_steps(self.spark):
            fresh = cut_lineage(batch)
            if last >= 0 or batches:
                seen = self.verdicts().join(fresh.select("log", "request_id"), ["log", "request_id"], "left_semi")
                fresh = cut_lineage(fresh.join(seen, ["log", "request_id"], "left_anti"))
            changed, verdicts, deltas = apply_batch(self.tables(), fresh)
            highest = self.spark.createDataFrame(sorted(changed.highest_ids.items()), "table_name string, id long")
            rows = {**{name: changed.as_dict()[name] for name in CHANGING}, "verdicts": verdicts, "deltas": deltas}
            frames = {name: df.withColumn("batch", F.lit(batch_id).cast("long")) for name, df in rows.items()}
            write_version(self.spark, self._attempt("batches", batch_id), {**frames, "highest_ids": highest})
        if len(batches) + 1 >= self.snapshot_every:
            self._write_snapshot(batch_id)

    def _write_snapshot(self, batch_id: int) -> None:
        """Merge the last snapshot and the batches since into a new one."""
        state = self.tables()
        highest = self.spark.createDataFrame(sorted(state.highest_ids.items()), "table_name string, id long")
        frames = {**state.as_dict(), "verdicts": self.verdicts(), "deltas": self.deltas(), "highest_ids": highest}
        write_version(self.spark, self._attempt("snapshots", batch_id), frames)


def _day_deltas(before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """Change in confirmed bookings and paid revenue per booking day, over the touched bookings."""

    def figures(df: DataFrame, suffix: str) -> DataFrame:
        confirmed = F.col("status") == "confirmed"
        return df.join(touched, "id", "left_semi").select(
            "id", F.col("booked_at").alias(f"at{suffix}"),
            F.when(confirmed, 1).otherwise(0).alias(f"c{suffix}"),
            F.when(confirmed & (F.col("payment_status") == "paid"), F.col("amount")).otherwise(0).alias(f"r{suffix}"),
        )

    joined = figures(after, "1").join(figures(before, "0"), "id", "full")
    return (
        joined.select(
            F.to_date(F.coalesce("at1", "at0")).alias("day"),
            (F.coalesce("c1", F.lit(0)) - F.coalesce("c0", F.lit(0))).alias("b"),
            (F.coalesce("r1", F.lit(0)) - F.coalesce("r0", F.lit(0))).alias("r"),
        )
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("b").cast("long").alias("bookings"), F.sum("r").cast("decimal(20,2)").alias("revenue"))
    )


def _ids(*columns: DataFrame) -> DataFrame:
    """Distinct non-null values of one-column tables, as ``id``."""
    return reduce(DataFrame.union, columns).toDF("id").where("id is not null").distinct()


def _touched(state: Tables, logs: dict[str, DataFrame]) -> Tables:
    """The rows of ``state`` that the requests name, and so can change."""
    requests, actions, topups = logs["booking_requests"], logs["booking_actions"], logs["topup_requests"]
    named = cut_lineage(state.bookings.join(_ids(actions.select("booking_id")), "id", "left_semi"))
    flights = _ids(requests.select("flight_id"), named.select("flight_id"))
    users = _ids(requests.select("user_id"), topups.select("user_id"), named.select("user_id"))
    highest = {name: state.highest_ids.get(name) or state.as_dict()[name].agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for name in CHANGING}
    return state.replace(
        flights=cut_lineage(state.flights.join(flights, "id", "left_semi")), users=cut_lineage(state.users.join(users, "id", "left_semi")),
        bookings=named, wallet_transactions=state.wallet_transactions.limit(0), highest_ids=highest,
    )


def _changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` whose id is new or has other values in ``before``."""
    was = before.select("id", F.struct(*after.columns).alias("_was"))
    now = F.struct(*[F.col(c) for c in after.columns])
    return after.join(was, "id", "left").where(~now.eqNullSafe(F.col("_was"))).select(*after.columns)


def apply_batch(state: Tables, batch: DataFrame) -> tuple[Tables, DataFrame, DataFrame]:
    """Apply one batch of envelopes in exact request order; return the changed rows, verdicts and day deltas.

    The batch goes through the all-log engine with no schedule or sign-up
    requests, so within a batch every request sees the effects of all
    earlier ones; a request arriving in a later batch is applied then.
    """
    spark = batch.sparkSession
    logs = {name: _unpack(batch, name) for name in STREAMED_LOGS}
    part = _touched(state, logs)
    logs["schedule_requests"] = spark.createDataFrame([], schemas.SCHEDULE_REQUESTS)
    logs["signup_requests"] = spark.createDataFrame([], schemas.SIGNUP_REQUESTS)
    result = request_log.apply_request_log(part, logs, state.bookings)
    before, after = part.as_dict(), result.tables.as_dict()
    changed = {name: cut_lineage(_changed_rows(before[name], after[name])) for name in CHANGING}
    ledger = changed["wallet_transactions"].agg(F.greatest(F.max("id"), F.lit(part.highest_ids["wallet_transactions"]))).first()[0]
    highest = {**part.highest_ids, **result.tables.highest_ids, "wallet_transactions": ledger}
    deltas = _day_deltas(part.bookings, changed["bookings"], changed["bookings"].select("id"))
    verdicts = result.verdicts.where(F.col("log").isin(STREAMED_LOGS))
    return state.replace(**changed, highest_ids=highest), verdicts, deltas


def start_request_stream(
    spark: SparkSession, source: str, store: RequestStateStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start applying the request logs found in ``source`` to ``store``."""
    writer = request_envelopes(spark, source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        store.apply
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
