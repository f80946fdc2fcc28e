"""Bulk loading: schedule templates, idempotent seeding, migrations, writes.

Loads are set-based: candidates are filtered with anti joins against what
already exists, first-wins choices are ``min`` aggregates over the request
order, and new ids are numbered with the distributed sequence. Writes always
go to a new folder and never overwrite one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerodesk.functions import text, timefmt
from aerodesk.functions.sequence import with_sequence
from aerodesk.sources import schemas
from aerodesk.sources.tables import FORMAT_OPTIONS, MONTH_COLUMN, Tables, by_month

DEFAULT_SCHEDULE_DAY = dt.date(2026, 1, 1)
DEFAULT_AIRLINE = "Halcyra Air"
OPENING_DESCRIPTION = "Welcome bonus — starting wallet balance"

REQUEST_LOGS = ["booking_requests", "topup_requests", "booking_actions", "schedule_requests", "signup_requests"]


CARD_FORM = ["card_name", "card_number", "card_expiry", "card_cvv"]


def without_card_data(requests: DataFrame) -> DataFrame:
    """Requests without the card form's fields, and with at most four digits of a typed card number.

    Jobs keep intermediate rows on disk; full card numbers and security
    codes must not reach it.
    """
    last = F.when(~text.blank("card_last4"), text.last_four("card_last4"))
    return requests.drop(*CARD_FORM).withColumn("card_last4", last)


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per request id; redelivered copies are identical, so any copy serves."""
    return requests.dropDuplicates(["request_id"])


# ---------------------------------------------------------------- schedule


def expand_schedule(templates: DataFrame, as_of: dt.date = DEFAULT_SCHEDULE_DAY) -> DataFrame:
    """Concrete flights from recurring templates, placed relative to ``as_of``.

    Templates missing a required value or with an hour outside 0-23 or a
    minute outside 0-59 produce no flight. Arrival moves to the next day
    only when its hour is earlier than the departure hour.
    """
    t = dedupe(templates)
    minute = F.coalesce(F.col("arrival_minute"), F.lit(0))
    required = [
        "flight_number", "origin_code", "destination_code", "day_offset", "departure_hour", "arrival_hour",
        "economy_price", "business_price",
    ]
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    valid = (
        valid & F.col("departure_hour").between(0, 23) & F.col("arrival_hour").between(0, 23) & minute.between(0, 59)
    )
    day = F.date_add(F.lit(as_of), F.col("day_offset"))
    arrival_day = F.date_add(day, F.when(F.col("arrival_hour") < F.col("departure_hour"), 1).otherwise(0))
    return t.where(valid).select(
        "request_id", "flight_number", "origin_code", "destination_code",
        timefmt.at_hour(day, F.col("departure_hour")).alias("departure_time"),
        timefmt.at_hour(arrival_day, F.col("arrival_hour"), minute).alias("arrival_time"),
        "economy_price", "business_price",
        F.lit(schemas.DEFAULT_ECONOMY_SEATS).alias("economy_seats"),
        F.lit(schemas.DEFAULT_BUSINESS_SEATS).alias("business_seats"),
        F.lit(schemas.DEFAULT_ECONOMY_SEATS).alias("economy_available"),
        F.lit(schemas.DEFAULT_BUSINESS_SEATS).alias("business_available"),
    )


EXPAND_SCHEDULE_SQL = """
WITH t AS (SELECT DISTINCT * FROM schedule_templates)
SELECT request_id, flight_number, origin_code, destination_code,
       CAST(DATE '2026-01-01' + day_offset AS TIMESTAMP) + departure_hour * INTERVAL 1 HOUR AS departure_time,
       CAST(DATE '2026-01-01' + day_offset + CASE WHEN arrival_hour < departure_hour THEN 1 ELSE 0 END AS TIMESTAMP)
         + arrival_hour * INTERVAL 1 HOUR + coalesce(arrival_minute, 0) * INTERVAL 1 MINUTE AS arrival_time,
       economy_price, business_price, 24 AS economy_seats, 8 AS business_seats,
       24 AS economy_available, 8 AS business_available
FROM t
WHERE flight_number IS NOT NULL AND origin_code IS NOT NULL AND destination_code IS NOT NULL
  AND day_offset IS NOT NULL AND departure_hour BETWEEN 0 AND 23 AND arrival_hour BETWEEN 0 AND 23
  AND coalesce(arrival_minute, 0) BETWEEN 0 AND 59 AND economy_price IS NOT NULL AND business_price IS NOT NULL
"""


def absent_rows(target: DataFrame, rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows whose ``key`` is not in ``target``; among rows sharing a new key the first by ``order`` wins.

    The existing keys are removed with an anti join and the winner per key
    is a ``min`` over the order, combined inside each task before the
    shuffle, so a key repeated many times costs one partial row per task.
    Used for airports by code, flights by number and travelers by e-mail.
    """
    fresh = rows.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    winners = fresh.groupBy(key).agg(F.min(F.struct(*order)).alias("_w")).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in order]
    )
    return fresh.join(winners, [key, *order], "left_semi").select(*rows.columns)


def load_if_absent(flights: DataFrame, candidates: DataFrame) -> DataFrame:
    """The flights table plus candidate flights whose number is not yet taken.

    ``candidates`` are :func:`expand_schedule` rows with the template's
    ``requested_at``. Among candidates sharing a new number the first by
    (requested_at, request_id) wins; winners get ids after the current
    maximum in that order. Existing rows are kept unchanged, so running the
    load again on its own output adds nothing.
    """
    chosen = absent_rows(flights, candidates, "flight_number", ["requested_at", "request_id"])
    top = flights.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = with_sequence(chosen.crossJoin(top), ["requested_at", "request_id"], "_n", start=F.col("_top") + 1)
    inserted = numbered.select(
        F.col("_n").alias("id"), "flight_number", F.lit(DEFAULT_AIRLINE).alias("airline_name"),
        "origin_code", "destination_code", "departure_time", "arrival_time", "economy_price", "business_price",
        "economy_seats", "business_seats", F.col("economy_seats").alias("economy_available"),
        F.col("business_seats").alias("business_available"), F.lit("scheduled").alias("status"),
        F.col("requested_at").alias("created_at"),
    )
    return flights.unionByName(inserted)


def schedule_candidates(templates: DataFrame, as_of: dt.date = DEFAULT_SCHEDULE_DAY) -> DataFrame:
    """Expanded template flights with the template's request time."""
    times = dedupe(templates).select("request_id", "requested_at")
    return expand_schedule(templates, as_of).join(times, "request_id")


# ---------------------------------------------------------------- wallets


def opening_balances(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Opening top-up rows for travelers with a balance but no ledger row yet.

    Ids continue after the largest ledger id in ascending traveler id order.
    Appending the rows and running again yields nothing.
    """
    holders = users.where(F.col("wallet_balance") > 0).join(
        ledger.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()), "id", "left_anti"
    )
    top = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = with_sequence(holders.crossJoin(top), ["id"], "_n", start=F.col("_top") + 1)
    return numbered.select(
        F.col("_n").alias("id"), F.col("id").alias("user_id"), F.lit("topup").alias("type"),
        F.col("wallet_balance").alias("amount"), F.col("wallet_balance").alias("balance_after"),
        F.lit(OPENING_DESCRIPTION).alias("description"), F.lit(None).cast("string").alias("card_last4"),
        "created_at",
    )


OPENING_BALANCES_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM wallet_transactions) + row_number() OVER (ORDER BY u.id) AS id,
       u.id AS user_id, 'topup' AS type, u.wallet_balance AS amount, u.wallet_balance AS balance_after,
       'Welcome bonus — starting wallet balance' AS description, CAST(NULL AS VARCHAR) AS card_last4,
       u.created_at
FROM users u
WHERE u.wallet_balance > 0
  AND NOT EXISTS (SELECT 1 FROM wallet_transactions w WHERE w.user_id = u.id)
"""


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.WALLET_TRANSACTIONS)


def migrate_wallet(users: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bring legacy users and bookings up to the wallet schema.

    Adds ``wallet_balance`` = 0 to users and ``payment_status`` to bookings
    ('paid' for card, else 'pending') where the column is missing; where it
    exists, pending card bookings become paid. Returns (users, bookings,
    empty ledger). Running it on its own output changes nothing.
    """
    if "wallet_balance" not in users.columns:
        users = users.withColumn("wallet_balance", F.lit(0).cast(schemas.MONEY_WALLET))
    if "payment_status" not in bookings.columns:
        bookings = bookings.withColumn(
            "payment_status", F.when(F.col("payment_method") == "card", "paid").otherwise("pending")
        )
    else:
        bookings = bookings.withColumn(
            "payment_status",
            F.when((F.col("payment_method") == "card") & (F.col("payment_status") == "pending"), "paid")
            .otherwise(F.col("payment_status")),
        )
    users = users.select(*[f.name for f in schemas.USERS.fields])
    bookings = bookings.select(*[f.name for f in schemas.BOOKINGS.fields])
    return users, bookings, empty_ledger(users.sparkSession)


# ---------------------------------------------------------------- writes

def write_tables(tables: Tables, folder: str, fmt: str = "parquet") -> None:
    """Write every table once to ``folder``; fact tables are split by month.

    Flights go by departure month, bookings by booking month and the
    ledger by creation month (``month`` = 'yyyy-MM', null for a null time);
    airports and users are written whole. Files are sorted by time inside
    each month.
    """
    options = FORMAT_OPTIONS.get(fmt, {})
    for name, df in tables.as_dict().items():
        target = f"{folder.rstrip('/')}/{name}"
        if name in MONTH_COLUMN:
            by_month(df, name).write.mode("errorifexists").options(**options).partitionBy("month").format(fmt).save(target)
        else:
            df.write.mode("errorifexists").options(**options).format(fmt).save(target)


def _with_month(declared: T.StructType) -> T.StructType:
    return T.StructType(list(declared.fields) + [T.StructField("month", T.StringType(), True)])


def read_written(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """Read a folder made by :func:`write_tables` back into the declared schemas."""
    frames = {}
    for name, declared in schemas.STATE_SCHEMAS.items():
        reader = spark.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
        if name in MONTH_COLUMN:
            reader = reader.schema(_with_month(declared))
        else:
            reader = reader.schema(declared)
        frames[name] = reader.load(f"{folder.rstrip('/')}/{name}").select(*declared.fieldNames())
    return Tables(**frames)


def written_counts(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Rows per table and month as found in a written folder."""
    parts = []
    for name, declared in schemas.STATE_SCHEMAS.items():
        path = f"{folder.rstrip('/')}/{name}"
        if name in MONTH_COLUMN:
            df = spark.read.format(fmt).schema(_with_month(declared)).load(path)
            parts.append(df.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "month", "row_count"))
        else:
            df = spark.read.format(fmt).schema(declared).load(path)
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("month"),
                                 "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_requests(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per (log, request id) with copy count and position in application order.

    Copies are counted inside each task before the shuffle; the position
    across all logs is a distributed sequence over (requested_at,
    request_id, log).
    """
    parts = []
    for name, df in logs.items():
        parts.append(
            df.groupBy("request_id")
            .agg(F.min("requested_at").alias("requested_at"), F.count(F.lit(1)).alias("copies"))
            .select(F.lit(name).alias("log"), "request_id", "requested_at", "copies")
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return with_sequence(union, ["requested_at", "request_id", "log"], "seq")


DEDUPE_REQUESTS_SQL = """
WITH u AS (
  SELECT 'booking_requests' AS log, request_id, min(requested_at) AS requested_at, count(*) AS copies
    FROM booking_requests GROUP BY request_id
  UNION ALL SELECT 'topup_requests', request_id, min(requested_at), count(*) FROM topup_requests GROUP BY request_id
  UNION ALL SELECT 'booking_actions', request_id, min(requested_at), count(*) FROM booking_actions GROUP BY request_id
  UNION ALL SELECT 'schedule_requests', request_id, min(requested_at), count(*) FROM schedule_requests GROUP BY request_id
  UNION ALL SELECT 'signup_requests', request_id, min(requested_at), count(*) FROM signup_requests GROUP BY request_id
)
SELECT log, request_id, requested_at, copies, row_number() OVER (ORDER BY requested_at, request_id, log) AS seq
FROM u
"""
