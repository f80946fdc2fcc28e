"""Dashboard figures kept current from a stream of booking rows.

Each stream is a keyed aggregation in update mode: every micro-batch emits
the new totals of the keys it touched, and a ``foreachBatch`` sink writes
them under the batch id. Replaying a batch after a failure overwrites the
same batch folder, and the checkpoint keeps the aggregation state, so a
restart neither loses nor double counts rows. Every so many batches the
latest values are merged into a snapshot; readers take the latest value per
key from the newest snapshot and the batches after it.

No watermark is set: a late booking may change any old day or route, so
state is kept per key (one row per day, route, or flight cabin), which is
bounded by the number of keys rather than by the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerodesk.operators.seats import cabin_of
from aerodesk.sources import schemas
from aerodesk.sources.schemas import MONEY_SUM

ROUTE_LIMIT = 6


def table_path(folder: str, table_file: str) -> str:
    """A pattern for one table, whether it is a single file or a folder of part files.

    A file source refuses the path of a single file but lists what a pattern
    matches.
    """
    return f"{folder.rstrip('/')}/{table_file[:-1]}[{table_file[-1]}]"


def booking_stream(spark: SparkSession, folder: str, table_file: str | None = "bookings.parquet") -> DataFrame:
    """Booking rows arriving in ``folder``, read with the declared schema.

    ``table_file`` names one table of a folder that holds several; None
    reads every file of the folder.
    """
    return spark.readStream.schema(schemas.BOOKINGS).parquet(table_path(folder, table_file) if table_file else folder)


def _confirmed() -> F.Column:
    return F.col("status") == "confirmed"


def daily_totals(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings and paid revenue per booking day."""
    return (
        bookings.where(F.col("booked_at").isNotNull())
        .groupBy(F.to_date("booked_at").alias("day"))
        .agg(
            F.count_if(_confirmed()).alias("bookings"),
            F.sum(F.when(_confirmed() & (F.col("payment_status") == "paid"), F.col("amount"))).alias("revenue"),
        )
    )


def headline_totals(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings and paid revenue over all rows, as one keyed row."""
    return bookings.groupBy(F.lit(0).alias("key")).agg(
        F.count_if(_confirmed()).alias("bookings"),
        F.sum(F.when(_confirmed() & (F.col("payment_status") == "paid"), F.col("amount"))).alias("revenue"),
    )


def route_totals(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Confirmed bookings per directed route of their flight (a stream-static join)."""
    routes = flights.select(F.col("id").alias("flight_id"), "origin_code", "destination_code")
    return (
        bookings.where(_confirmed()).select("flight_id").join(routes, "flight_id")
        .groupBy("origin_code", "destination_code").agg(F.count(F.lit(1)).alias("bookings"))
    )


def cabin_totals(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings per flight and cabin."""
    return (
        bookings.where(_confirmed() & F.col("flight_id").isNotNull())
        .groupBy("flight_id", cabin_of().alias("cabin")).agg(F.count(F.lit(1)).alias("confirmed"))
    )


SNAPSHOT_EVERY = 50
_FIGURES = {"bookings", "revenue", "confirmed"}  # all other columns of the totals are keys


def start_updates(
    totals: DataFrame, out: str, checkpoint: str, available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Run ``totals`` in update mode, writing each batch's changed keys under its batch id."""
    keys = [c for c in totals.columns if c not in _FIGURES]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in totals.schema.fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            merged = latest(batch.sparkSession, out, keys, schema, upto=batch_id)
            merged.write.mode("overwrite").parquet(f"{_snapshots(out)}/batch={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _snapshots(out: str) -> str:
    return f"{out.rstrip('/')}-snapshots"


def _written(spark: SparkSession, folder: str) -> dict[int, str]:
    """Batches in ``folder``: batch id -> path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(path(folder))] if fs.exists(path(folder)) else []
    return {int(p.getName().split("=")[1]): p.toString() for p in found if p.getName().startswith("batch=")}


def latest(spark: SparkSession, out: str, keys: list[str], schema: str, upto: int | None = None) -> DataFrame:
    """Latest value per key over all written batches, or those up to one.

    Reads the newest snapshot and the batches after it, with a fixed schema;
    the pick is a ``max_by`` on the batch id, combined inside each task
    before the shuffle.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last, parts = -2, []
    for batch_id, folder in sorted(_written(spark, _snapshots(out)).items(), reverse=True):
        # a snapshot may be half written, or later than asked for
        if (upto is None or batch_id < upto) and fs.exists(fs_path(f"{folder}/_SUCCESS")):
            last = batch_id
            parts.append(spark.read.schema(schema).parquet(folder).withColumn("batch", F.lit(last).cast("long")))
            break
    folders = [p for batch_id, p in _written(spark, out).items() if batch_id > last and (upto is None or batch_id <= upto)]
    if folders:
        parts.append(spark.read.schema(f"{schema}, batch long").option("basePath", out).parquet(*folders))
    rows = reduce(DataFrame.unionByName, parts)
    values = [c for c in spark.createDataFrame([], schema).columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# ---------------------------------------------------------------- final views


def daily_trend_view(spark: SparkSession, out: str) -> DataFrame:
    rows = latest(spark, out, ["day"], "day date, bookings long, revenue decimal(20,2)")
    return rows.select(
        "day", F.col("bookings").cast("long").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def overview_view(spark: SparkSession, out: str, flights: DataFrame, users: DataFrame) -> DataFrame:
    rows = latest(spark, out, ["key"], "key int, bookings long, revenue decimal(20,2)")
    one = spark.range(1).select(F.lit(0).alias("key"))
    totals = one.join(rows, "key", "left").select(
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    f = flights.agg(F.count(F.lit(1)).alias("flights"))
    u = users.agg(F.count(F.lit(1)).alias("users"))
    return f.crossJoin(u).crossJoin(totals).select("flights", "users", "bookings", "revenue")


def top_routes_view(spark: SparkSession, out: str, k: int = ROUTE_LIMIT) -> DataFrame:
    rows = latest(spark, out, ["origin_code", "destination_code"],
                  "origin_code string, destination_code string, bookings long")
    return rows.orderBy(
        F.col("bookings").desc(), F.col("origin_code").asc_nulls_last(), F.col("destination_code").asc_nulls_last()
    ).limit(k)


def seat_inventory_view(spark: SparkSession, out: str, flights: DataFrame) -> DataFrame:
    rows = latest(spark, out, ["flight_id", "cabin"], "flight_id long, cabin string, confirmed long")
    cabins = flights.select(
        F.col("id").alias("flight_id"),
        F.explode(F.array(
            F.struct(F.lit("economy").alias("cabin"), F.col("economy_seats").alias("seats")),
            F.struct(F.lit("business").alias("cabin"), F.col("business_seats").alias("seats")),
        )).alias("c"),
    ).select("flight_id", "c.cabin", "c.seats")
    confirmed = F.coalesce(F.col("confirmed"), F.lit(0)).cast("long")
    return cabins.join(rows, ["flight_id", "cabin"], "left").select(
        "flight_id", "cabin", "seats", confirmed.alias("confirmed"),
        (F.col("seats").cast("long") - confirmed).alias("seats_left"),
    )
