"""Traveler pages for everyone at once: trip counts, next trip, wallet history.

All per-traveler figures are grouped aggregates, which Spark combines inside
each task before shuffling, so the travel-desk account with a large share of
all bookings costs one partial row per task rather than one hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.sequence import running_sum
from aerodesk.operators.listings import joined_bookings
from aerodesk.sources.schemas import MONEY_SUM


DEFAULT_AS_OF = dt.datetime(2026, 3, 1)


def _confirmed() -> F.Column:
    return F.col("status") == "confirmed"


def _signed_amount() -> F.Column:
    return F.when(F.col("type") == "payment", -F.col("amount")).otherwise(F.col("amount"))


def _trip_counts(bookings: DataFrame, flights: DataFrame, airports: DataFrame, as_of: dt.datetime) -> DataFrame:
    ts = F.lit(as_of).cast("timestamp_ntz")
    return (
        joined_bookings(bookings, flights, airports)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("status") == "cancelled").alias("cancelled"),
            F.count_if(_confirmed() & (F.col("departure_time") > ts)).alias("upcoming"),
            F.sum(F.when(_confirmed(), F.col("amount"))).alias("spent"),
        )
    )


def traveler_summary(
    users: DataFrame, bookings: DataFrame, flights: DataFrame, airports: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per traveler: bookings, cancellations, upcoming trips, spend, first name, initials."""
    counts = _trip_counts(bookings, flights, airports, as_of)
    return users.select(F.col("id").alias("user_id"), "name").join(counts, "user_id", "left").select(
        "user_id",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"),
        F.coalesce("upcoming", F.lit(0)).cast("long").alias("upcoming"),
        F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("spent"),
        text.first_name("name").alias("first_name"),
        text.initials("name").alias("initials"),
    )


def next_trip(
    bookings: DataFrame, flights: DataFrame, airports: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Each traveler's earliest confirmed routed trip departing after ``as_of``.

    Ties on departure go to the largest booking id. The pick is a ``min``
    over a struct, combined inside each task before the shuffle.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    pick = F.min(
        F.struct(
            F.col("departure_time"), (-F.col("id")).alias("neg_id"), F.col("id"), F.col("booking_ref"),
            F.col("flight_number"), F.col("origin_city"), F.col("destination_city"),
        )
    )
    return (
        joined_bookings(bookings, flights, airports)
        .where(F.col("user_id").isNotNull() & _confirmed() & (F.col("departure_time") > ts))
        .groupBy("user_id")
        .agg(pick.alias("t"))
        .select(
            "user_id", F.col("t.id").alias("booking_id"), F.col("t.booking_ref").alias("booking_ref"),
            F.col("t.flight_number").alias("flight_number"), F.col("t.departure_time").alias("departure_time"),
            F.col("t.origin_city").alias("origin_city"), F.col("t.destination_city").alias("destination_city"),
        )
    )


def traveler_overview(
    users: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    airports: DataFrame,
    ledger: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """My-trips figures for every traveler: counts, spend, next trip, balance, ledger size.

    Counts, spend and the next trip come from one grouped pass over the
    routed bookings; the next trip is a ``min`` over the qualifying rows.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    upcoming = _confirmed() & (F.col("departure_time") > ts)
    per_user = joined_bookings(bookings, flights, airports).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        F.count_if(upcoming).alias("upcoming"),
        F.sum(F.when(_confirmed(), F.col("amount"))).alias("spent"),
        F.min(F.when(upcoming, F.struct(
            F.col("departure_time"), (-F.col("id")).alias("neg_id"), F.col("booking_ref"),
        ))).alias("next"),
    )
    rows = ledger.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    return (
        users.select(F.col("id").alias("user_id"), F.col("wallet_balance").alias("balance"))
        .join(per_user, "user_id", "left")
        .join(rows, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"),
            F.coalesce("upcoming", F.lit(0)).cast("long").alias("upcoming"),
            F.coalesce("spent", F.lit(0)).cast(MONEY_SUM).alias("spent"),
            F.col("next.booking_ref").alias("next_booking_ref"),
            F.col("next.departure_time").alias("next_departure"),
            "balance",
            F.coalesce("ledger_rows", F.lit(0)).cast("long").alias("ledger_rows"),
        )
    )


# ---------------------------------------------------------------- wallet


def wallet_history(users: DataFrame, ledger: DataFrame, k: int = 50) -> DataFrame:
    """Balance and latest ``k`` ledger rows per traveler with signed amounts.

    ``row_number() <= k`` lets Spark keep only the top ``k`` rows per
    traveler inside each task before the shuffle, so a traveler with a huge
    ledger sends at most ``k`` rows per task. Travelers without ledger rows
    get one row with position 0.
    """
    newest = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc())
    latest = (
        ledger.where(F.col("user_id").isNotNull())
        .withColumn("position", F.row_number().over(newest))
        .where(F.col("position") <= k)
        .select(
            "user_id", F.col("position").cast("long").alias("position"), "id", "type",
            _signed_amount().alias("signed_amount"), "balance_after",
            F.when(text.blank("description"), F.col("type")).otherwise(F.col("description")).alias("description"),
            "created_at",
        )
    )
    return users.select(F.col("id").alias("user_id"), F.col("wallet_balance").alias("balance")).join(
        latest, "user_id", "left"
    ).select(
        "user_id", F.coalesce("position", F.lit(0)).cast("long").alias("position"), "balance", "id", "type",
        "signed_amount", "balance_after", "description", "created_at",
    )


WALLET_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
         id, type, CASE WHEN type = 'payment' THEN -amount ELSE amount END AS signed_amount, balance_after,
         CASE WHEN description IS NULL OR description = '' THEN type ELSE description END AS description,
         created_at
  FROM wallet_transactions WHERE user_id IS NOT NULL
)
SELECT u.id AS user_id, coalesce(r.position, 0) AS position, u.wallet_balance AS balance, r.id, r.type,
       r.signed_amount, r.balance_after, r.description, r.created_at
FROM users u LEFT JOIN r ON r.user_id = u.id AND r.position <= 50
"""


def running_balance(ledger: DataFrame) -> DataFrame:
    """Recomputed balance after every ledger row, compared with the stored one.

    Rows are ordered per traveler by ``created_at`` (nulls last), then id,
    and summed with a skew-safe scan, so a traveler holding a large share of
    the ledger is split across tasks.
    """
    keyed = ledger.where(F.col("user_id").isNotNull()).select(
        "id", "user_id", "balance_after", "created_at", _signed_amount().cast("decimal(22,2)").alias("signed")
    )
    summed = running_sum(
        keyed, ["user_id"], [F.col("created_at").asc_nulls_last(), F.col("id")], "signed", "recomputed"
    )
    orphans = ledger.where(F.col("user_id").isNull()).select(
        "id", "user_id", "balance_after", F.lit(None).cast("decimal(22,2)").alias("recomputed")
    )
    return (
        summed.select("id", "user_id", "balance_after", F.col("recomputed").cast("decimal(22,2)").alias("recomputed"))
        .unionByName(orphans)
        .withColumn("matches", F.col("recomputed") == F.col("balance_after"))
    )


RUNNING_BALANCE_SQL = """
SELECT id, user_id, balance_after,
       CASE WHEN user_id IS NULL THEN NULL ELSE CAST(sum(CASE WHEN type = 'payment' THEN -amount ELSE amount END)
         OVER (PARTITION BY user_id ORDER BY created_at ASC NULLS LAST, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) END AS recomputed,
       CASE WHEN user_id IS NULL THEN NULL ELSE
         sum(CASE WHEN type = 'payment' THEN -amount ELSE amount END)
         OVER (PARTITION BY user_id ORDER BY created_at ASC NULLS LAST, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = balance_after END AS matches
FROM wallet_transactions
"""


def ledger_sums(ledger: DataFrame) -> DataFrame:
    """Signed sum of the ledger rows of every traveler who has some."""
    return ledger.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum(_signed_amount()).alias("ledger_sum"))


def reconcile_wallets(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored balance against the signed ledger sum of every traveler."""
    joined = users.select(F.col("id").alias("user_id"), "wallet_balance").join(ledger_sums(ledger), "user_id", "left")
    ledger_sum = F.coalesce(F.col("ledger_sum"), F.lit(0)).cast("decimal(22,2)")
    return joined.select(
        "user_id", "wallet_balance", ledger_sum.alias("ledger_sum"),
        (F.col("wallet_balance") - ledger_sum).cast("decimal(23,2)").alias("difference"),
    ).withColumn("balance_ok", (F.col("difference") == 0) & (F.col("wallet_balance") >= 0))


RECONCILE_WALLETS_SQL = """
WITH s AS (
  SELECT user_id, sum(CASE WHEN type = 'payment' THEN -amount ELSE amount END) AS ledger_sum
  FROM wallet_transactions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.id AS user_id, u.wallet_balance, CAST(coalesce(s.ledger_sum, 0) AS DECIMAL(22,2)) AS ledger_sum,
       CAST(u.wallet_balance - coalesce(s.ledger_sum, 0) AS DECIMAL(23,2)) AS difference,
       (u.wallet_balance - coalesce(s.ledger_sum, 0) = 0 AND u.wallet_balance >= 0) AS balance_ok
FROM users u LEFT JOIN s ON s.user_id = u.id
"""


def wallet_monthly_statement(ledger: DataFrame) -> DataFrame:
    """Per traveler and ledger month: top-ups, payments, refunds, net change and closing balance.

    Months are summed inside each task before the shuffle; the closing
    balance is a running sum over the traveler's months (one row per month,
    so the window holds at most the calendar's months per traveler). A null
    creation time forms its own month, placed last.
    """
    month = F.date_format("created_at", "yyyy-MM")
    dec = "decimal(22,2)"
    per_month = ledger.where(F.col("user_id").isNotNull()).groupBy("user_id", month.alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("type") == "topup", F.col("amount"))), F.lit(0)).cast(dec).alias("topups"),
        F.coalesce(F.sum(F.when(F.col("type") == "payment", F.col("amount"))), F.lit(0)).cast(dec).alias("payments"),
        F.coalesce(F.sum(F.when(F.col("type") == "refund", F.col("amount"))), F.lit(0)).cast(dec).alias("refunds"),
        F.sum(_signed_amount()).cast(dec).alias("net"),
    )
    upto = Window.partitionBy("user_id").orderBy(F.col("month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_month.withColumn("closing", F.sum("net").over(upto).cast(dec))


WALLET_MONTHLY_STATEMENT_SQL = """
WITH m AS (
  SELECT user_id, strftime(created_at, '%Y-%m') AS month,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'topup'), 0) AS DECIMAL(22,2)) AS topups,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'payment'), 0) AS DECIMAL(22,2)) AS payments,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'refund'), 0) AS DECIMAL(22,2)) AS refunds,
         CAST(sum(CASE WHEN type = 'payment' THEN -amount ELSE amount END) AS DECIMAL(22,2)) AS net
  FROM wallet_transactions WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, month, topups, payments, refunds, net,
       CAST(sum(net) OVER (PARTITION BY user_id ORDER BY month ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS closing
FROM m
"""
