"""Reading the state tables and request logs with their declared schemas.

Tables live in one folder, one Parquet dataset per table
(``<location>/<name>.parquet``); CSV and JSON folders with the same layout
are read the same way. A column of another type or a missing column fails
the read instead of being coerced, so every job downstream sees exactly the
declared types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.sources import schemas


# CSV options for both directions: a header row, microsecond timestamps, an
# explicit null marker (so an empty string stays an empty string) and no
# trimming of padded text, so a table written and read back as CSV keeps
# every value.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# JSON keeps microseconds with the same timestamp pattern.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "dateFormat": "yyyy-MM-dd"}
FORMAT_OPTIONS = {"csv": CSV_OPTIONS, "json": JSON_OPTIONS, "parquet": {}}


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def _path(location: str, name: str, fmt: str) -> str:
    return f"{location.rstrip('/')}/{name}.{fmt}"


def check_schema(df: DataFrame, name: str, declared) -> DataFrame:
    """Fail when ``df`` lacks a declared column or stores it as another type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    Parquet carries its own types, which are checked against the
    declaration. Text formats are read with the declared schema as the
    reader schema, so values that do not fit become a failed parse.
    """
    declared = schemas.ALL_SCHEMAS[name]
    path = _path(location, name, fmt)
    if fmt == "parquet":
        return check_schema(spark.read.parquet(path), name, declared)
    if fmt == "csv":
        return spark.read.schema(declared).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    if fmt == "json":
        return spark.read.schema(declared).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)
    raise ValueError(f"unsupported format {fmt}")


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict, partitions: int = 8) -> DataFrame:
    """Read a state table from a live database, split on ``id`` into ranges."""
    declared = schemas.ALL_SCHEMAS[name]
    if "id" not in declared.fieldNames():
        df = spark.read.jdbc(url, name, properties=properties)
    else:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b", properties=properties
        ).first()
        lo, hi = (bounds[0] or 0), (bounds[1] or 0)
        df = spark.read.jdbc(
            url, name, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=partitions, properties=properties,
        )
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass(frozen=True)
class Tables:
    """One consistent version of the five state tables.

    ``highest_ids`` has the highest id ever given in a table whose rows can be
    deleted, so that new rows never take the id of a deleted one.
    """

    airports: DataFrame
    flights: DataFrame
    users: DataFrame
    bookings: DataFrame
    wallet_transactions: DataFrame
    highest_ids: dict[str, int] = field(default_factory=dict)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "airports": self.airports,
            "flights": self.flights,
            "users": self.users,
            "bookings": self.bookings,
            "wallet_transactions": self.wallet_transactions,
        }

    def replace(self, **changes: DataFrame | dict[str, int]) -> "Tables":
        return Tables(**{**self.as_dict(), "highest_ids": self.highest_ids, **changes})


def read_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Tables:
    """Read the five state tables from one folder."""
    highest = _read_if_stored(spark, location, "highest_ids", "table_name string, id long")
    return Tables(
        **{name: read_table(spark, location, name, fmt) for name in schemas.STATE_SCHEMAS},
        highest_ids=dict(map(tuple, highest.collect())),
    )


def read_requests(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw request log with its declared schema."""
    return read_table(spark, location, name, fmt)


def _read_if_stored(spark: SparkSession, location: str, name: str, schema: str) -> DataFrame:
    """A table that only versions written by a job have; empty elsewhere."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_path(location, name, "parquet"))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.parquet(path.toString())
    return spark.createDataFrame([], schema)


def read_handled(spark: SparkSession, location: str) -> DataFrame:
    """(log, request_id, verdict) of every request that the tables in ``location`` already contain.

    Empty for tables that no request log was applied to.
    """
    return _read_if_stored(spark, location, "handled", "log string, request_id long, verdict string")


MONTH_COLUMN = {"flights": "departure_time", "bookings": "booked_at", "wallet_transactions": "created_at"}


def by_month(df: DataFrame, name: str) -> DataFrame:
    """Rows of table ``name`` with their ``month``, dealt out and sorted for files split by it.

    They are range-partitioned on (month, time, id), so a busy month is
    spread over several tasks instead of one.
    """
    order = ["month", MONTH_COLUMN[name], "id"]
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("month", F.date_format(MONTH_COLUMN[name], "yyyy-MM"))
    return keyed.repartitionByRange(slices, *order).sortWithinPartitions(*order)


COMPLETE_MARKER = "_VERSION_COMPLETE"


def write_version(spark: SparkSession, folder: str, frames: dict[str, DataFrame], months: bool = False) -> str:
    """Write several tables as one version: all tables first, then a completion marker.

    With ``months``, flights, bookings and the ledger are split by month.
    Readers use :func:`read_version`, which refuses a folder without the
    marker, so a version that failed half way is never read.
    """
    base = folder.rstrip("/")
    for name, df in frames.items():
        split = months and name in MONTH_COLUMN
        writer = by_month(df, name).write.partitionBy("month") if split else df.write
        writer.mode("errorifexists").parquet(f"{base}/{name}.parquet")
    spark.createDataFrame([(base,)], "version string").coalesce(1).write.mode("errorifexists").text(
        f"{base}/{COMPLETE_MARKER}"
    )
    return base


def read_version(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a completed version written by :func:`write_version`."""
    base = folder.rstrip("/")
    try:
        spark.read.text(f"{base}/{COMPLETE_MARKER}").limit(1).collect()
    except Exception as err:
        raise FileNotFoundError(f"{base} is not a completed version") from err
    if name in schemas.ALL_SCHEMAS:
        return read_table(spark, base, name)
    return spark.read.parquet(f"{base}/{name}.parquet")
