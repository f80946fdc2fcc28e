"""Cancellations and mark-paid requests applied from the action log in bulk.

A booking's fate depends only on its own requests: the first cancellation
of a confirmed booking is accepted and every later one finds it cancelled;
mark-paid always succeeds on a known booking. A cancellation refunds a
wallet booking when it is paid at that moment, which is known from the
first mark-paid and first cancellation times. So per-booking ``min``
aggregates decide everything, and the refunds then flow into the wallets
through a skew-safe running sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodesk.functions.sequence import running_sum, with_sequence
from aerodesk.operators.seats import cabin_of
from aerodesk.session import cut_lineage
from aerodesk.sources import schemas
from aerodesk.sources.loading import dedupe
from aerodesk.sources.tables import Tables

REFUND_PREFIX = "Refund for cancelled booking "


@dataclass(frozen=True)
class ActionResult:
    verdicts: DataFrame
    tables: Tables


def _order() -> Column:
    return F.struct("requested_at", "request_id")


def apply_booking_actions(tables: Tables, actions: DataFrame) -> ActionResult:
    """Apply cancellations and mark-paid requests as if one at a time in request order.

    Verdicts: ``booking_not_found``, ``already_cancelled`` or ``accepted``
    for cancellations; ``booking_not_found`` or ``accepted`` for mark-paid;
    ``unknown_action`` for anything else. Accepted cancellations return the
    seat to the flight's cabin counter and refund paid wallet bookings of
    known travelers with a ledger row.
    """
    reqs = dedupe(actions).select("request_id", "requested_at", "action", "booking_id")
    bookings = tables.bookings
    per_booking = reqs.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(
        F.min(F.when(F.col("action") == "cancel", _order())).alias("_first_cancel"),
        F.min(F.when(F.col("action") == "mark_paid", _order())).alias("_first_paid"),
    )
    # Only bookings that the log names can change; they are looked up once.
    named = bookings.select(
        F.col("id").alias("booking_id"), F.col("status").alias("_status"),
        F.col("payment_status").alias("_paid_status"), "payment_method", "amount", "user_id", "flight_id",
        "class", "booking_ref", F.lit(True).alias("_found"),
    ).join(per_booking, "booking_id")
    cancels_now = ~F.col("_status").eqNullSafe("cancelled") & F.col("_first_cancel").isNotNull()
    paid_at_cancel = (F.col("_paid_status") == "paid") | (
        F.col("_first_paid").isNotNull() & (F.col("_first_paid") < F.col("_first_cancel"))
    )
    users = tables.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user_known"))
    facts = cut_lineage(named.join(users, "user_id", "left").withColumn("_cancelled_here", cancels_now).withColumn(
        "_refund",
        F.when(
            cancels_now & (F.col("payment_method") == "wallet") & paid_at_cancel & F.col("_user_known").isNotNull(),
            F.col("amount").cast(schemas.MONEY_WALLET),
        ),
    ))

    checked = reqs.join(facts, "booking_id", "left")
    is_first_cancel = F.col("_cancelled_here") & (F.col("_first_cancel") == _order())
    verdict = (
        F.when(~F.col("action").isin("cancel", "mark_paid"), "unknown_action")
        .when(F.col("_found").isNull(), "booking_not_found")
        .when(F.col("action") == "mark_paid", "accepted")
        .when(is_first_cancel, "accepted")
        .otherwise("already_cancelled")
    )
    decided = checked.withColumn("verdict", verdict).withColumn(
        "refund",
        F.when((F.col("action") == "cancel") & (F.col("verdict") == "accepted"), F.col("_refund")),
    )

    refunds = decided.where(F.col("refund").isNotNull()).select(
        "request_id", "requested_at", "user_id", "refund", "booking_ref"
    )
    ledger, users_after = credit_refunds(tables, refunds)

    # Final state of every booking touched.
    final = facts.select(
        "booking_id",
        F.when(F.col("_cancelled_here"), F.lit("cancelled")).alias("_new_status"),
        F.when(F.col("_first_paid").isNotNull(), F.lit("paid")).alias("_new_paid"),
    )
    new_bookings = bookings.join(final.withColumnRenamed("booking_id", "id"), "id", "left").select(
        *[
            F.coalesce("_new_status", "status").alias("status") if c == "status"
            else F.coalesce("_new_paid", "payment_status").alias("payment_status") if c == "payment_status"
            else F.col(c)
            for c in bookings.columns
        ]
    )
    returned = (
        facts.where(F.col("_cancelled_here") & F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(
            F.count_if(cabin_of() == "business").alias("_b"),
            F.count_if(cabin_of() == "economy").alias("_e"),
        )
    )
    flights = tables.flights
    new_flights = flights.join(returned.withColumnRenamed("flight_id", "id"), "id", "left").select(
        *[
            (F.col(c) + F.coalesce("_b", F.lit(0))).cast("int").alias(c) if c == "business_available"
            else (F.col(c) + F.coalesce("_e", F.lit(0))).cast("int").alias(c) if c == "economy_available"
            else F.col(c)
            for c in flights.columns
        ]
    )
    verdicts = decided.select(
        "request_id", "booking_id", "action", "verdict",
        F.coalesce(F.col("refund"), F.lit(0)).cast(schemas.MONEY_WALLET).alias("refund"),
        F.when(F.col("verdict") != "booking_not_found",
               F.when(F.col("_first_paid").isNotNull(), F.lit("paid")).otherwise(F.col("_paid_status")))
        .alias("payment_status"),
    )
    new_tables = tables.replace(
        bookings=new_bookings, flights=new_flights, users=users_after, wallet_transactions=ledger
    )
    return ActionResult(verdicts, new_tables)


def credit_refunds(tables: Tables, refunds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append refund ledger rows in request order and credit the wallets."""
    opening = tables.users.select(F.col("id").alias("user_id"), F.col("wallet_balance").alias("_opening"))
    summed = running_sum(refunds.join(opening, "user_id"), ["user_id"], ["requested_at", "request_id"],
                         "refund", "_added")
    top = tables.wallet_transactions.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = with_sequence(summed.crossJoin(top), ["requested_at", "request_id"], "_id", start=F.col("_top") + 1)
    rows = numbered.select(
        F.col("_id").alias("id"), "user_id", F.lit("refund").alias("type"), F.col("refund").alias("amount"),
        (F.col("_opening") + F.col("_added")).cast(schemas.MONEY_WALLET).alias("balance_after"),
        F.concat(F.lit(REFUND_PREFIX), F.col("booking_ref")).alias("description"),
        F.lit(None).cast("string").alias("card_last4"), F.col("requested_at").alias("created_at"),
    )
    totals = refunds.groupBy("user_id").agg(F.sum("refund").alias("_credit"))
    users = tables.users
    new_users = users.join(totals.withColumnRenamed("user_id", "id"), "id", "left").select(
        *[
            (F.col(c) + F.coalesce("_credit", F.lit(0))).cast(schemas.MONEY_WALLET).alias(c)
            if c == "wallet_balance" else F.col(c)
            for c in users.columns
        ]
    )
    return tables.wallet_transactions.unionByName(rows), new_users


def cancel_bookings(tables: Tables, actions: DataFrame) -> ActionResult:
    """Only the cancellation rows of the action log."""
    return apply_booking_actions(tables, actions.where(F.col("action") == "cancel"))


def mark_paid(tables: Tables, actions: DataFrame) -> ActionResult:
    """Only the mark-paid rows of the action log; they never touch seats or wallets."""
    reqs = dedupe(actions.where(F.col("action") == "mark_paid")).select("request_id", "action", "booking_id")
    marked = reqs.select(F.col("booking_id").alias("id")).distinct()
    known = cut_lineage(tables.bookings.select("id").join(marked, "id")).withColumn("_paid", F.lit("paid"))
    verdicts = reqs.join(known.withColumnRenamed("id", "booking_id"), "booking_id", "left").select(
        "request_id", "booking_id", "action",
        F.when(F.col("_paid").isNull(), "booking_not_found").otherwise("accepted").alias("verdict"),
        F.lit(0).cast(schemas.MONEY_WALLET).alias("refund"), F.col("_paid").alias("payment_status"),
    )
    bookings = tables.bookings.join(known, "id", "left").withColumn("payment_status", F.coalesce("_paid", "payment_status"))
    return ActionResult(verdicts, tables.replace(bookings=bookings.select(*tables.bookings.columns)))


CANCEL_BOOKINGS_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, action, booking_id FROM booking_actions WHERE action = 'cancel'),
f AS (SELECT booking_id, min((requested_at, request_id)) AS first FROM r WHERE booking_id IS NOT NULL GROUP BY booking_id)
SELECT r.request_id, r.booking_id,
       CASE WHEN b.id IS NULL THEN 'booking_not_found'
            WHEN b.status IS DISTINCT FROM 'cancelled' AND f.first = (r.requested_at, r.request_id) THEN 'accepted'
            ELSE 'already_cancelled' END AS verdict,
       CAST(CASE WHEN b.id IS NOT NULL AND b.status IS DISTINCT FROM 'cancelled' AND f.first = (r.requested_at, r.request_id)
                  AND b.payment_method = 'wallet' AND b.payment_status = 'paid'
                  AND EXISTS (SELECT 1 FROM users u WHERE u.id = b.user_id)
                 THEN b.amount ELSE 0 END AS DECIMAL(12,2)) AS refund
FROM r LEFT JOIN bookings b ON b.id = r.booking_id LEFT JOIN f ON f.booking_id = r.booking_id
"""

MARK_PAID_SQL = """
WITH r AS (SELECT DISTINCT request_id, booking_id FROM booking_actions WHERE action = 'mark_paid')
SELECT r.request_id, r.booking_id,
       CASE WHEN b.id IS NULL THEN 'booking_not_found' ELSE 'accepted' END AS verdict,
       CASE WHEN b.id IS NULL THEN NULL ELSE 'paid' END AS payment_status
FROM r LEFT JOIN bookings b ON b.id = r.booking_id
"""

APPLY_BOOKING_ACTIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at, action, booking_id FROM booking_actions),
f AS (
  SELECT booking_id,
         min((requested_at, request_id)) FILTER (WHERE action = 'cancel') AS first_cancel,
         min((requested_at, request_id)) FILTER (WHERE action = 'mark_paid') AS first_paid
  FROM r WHERE booking_id IS NOT NULL GROUP BY booking_id
)
SELECT r.request_id, r.action,
       CASE WHEN r.action NOT IN ('cancel', 'mark_paid') THEN 'unknown_action'
            WHEN b.id IS NULL THEN 'booking_not_found'
            WHEN r.action = 'mark_paid' THEN 'accepted'
            WHEN b.status IS DISTINCT FROM 'cancelled' AND f.first_cancel = (r.requested_at, r.request_id) THEN 'accepted'
            ELSE 'already_cancelled' END AS verdict,
       CAST(CASE WHEN r.action = 'cancel' AND b.id IS NOT NULL AND b.status IS DISTINCT FROM 'cancelled'
                  AND f.first_cancel = (r.requested_at, r.request_id) AND b.payment_method = 'wallet'
                  AND (b.payment_status = 'paid' OR f.first_paid < f.first_cancel)
                  AND EXISTS (SELECT 1 FROM users u WHERE u.id = b.user_id)
                 THEN b.amount ELSE 0 END AS DECIMAL(12,2)) AS refund
FROM r LEFT JOIN bookings b ON b.id = r.booking_id LEFT JOIN f ON f.booking_id = r.booking_id
"""
