"""Stored totals and wallet payments checked against, and corrected from, their sources.

Bookings and the wallet ledger are the record of what happened. Seat counters
and wallet balances are totals kept beside them, and payments name their
booking only in text; both can drift apart from the record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodesk.operators.seats import RECONCILE_SEATS_SQL, reconcile_seats
from aerodesk.operators.travelers import ledger_sums
from aerodesk.session import cut_lineage
from aerodesk.sources import schemas
from aerodesk.sources.tables import Tables

_SUM = schemas.MONEY_SUM


@dataclass(frozen=True)
class Repair:
    changes: DataFrame
    tables: Tables


def _with_totals(table: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with the repaired values of ``columns``; all rows of one id are changed at once."""
    fixed = changes.groupBy("id").agg(*[F.max(F.when(F.col("column_name") == c, F.col("new_value"))).alias(f"_{c}") for c in columns])
    types = {f.name: f.dataType for f in table.schema.fields}
    return table.join(fixed, "id", "left").select(*[
        F.coalesce(F.col(f"_{c}").cast(types[c]), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])


def repair_totals(tables: Tables) -> Repair:
    """Set seat counters and wallet balances to what bookings and ledger say.

    ``changes`` has one row for each stored total that differs: table_name,
    id, column_name, old_value, new_value and repaired. A value that is
    negative or too large for its column is reported but not written.
    Travelers without ledger rows are left alone.
    """
    seats = reconcile_seats(tables.flights, tables.bookings).where("stored_available <> expected_available").select(
        F.lit("flights").alias("table_name"), F.col("flight_id").alias("id"), F.concat("cabin", F.lit("_available")).alias("column_name"),
        F.col("stored_available").cast(_SUM).alias("old_value"), F.col("expected_available").cast(_SUM).alias("new_value"),
        F.col("expected_available").between(0, (1 << 31) - 1).alias("repaired"),
    )
    sums = ledger_sums(tables.wallet_transactions)
    wallets = tables.users.join(sums.withColumnRenamed("user_id", "id"), "id").where("wallet_balance <> ledger_sum").select(
        F.lit("users").alias("table_name"), "id", F.lit("wallet_balance").alias("column_name"),
        F.col("wallet_balance").cast(_SUM).alias("old_value"), F.col("ledger_sum").cast(_SUM).alias("new_value"),
        ((F.col("ledger_sum") >= 0) & F.col("ledger_sum").try_cast(schemas.MONEY_WALLET).isNotNull()).alias("repaired"),
    )
    changes = cut_lineage(seats.unionByName(wallets))
    fixed = changes.where("repaired")
    return Repair(changes, tables.replace(
        flights=_with_totals(tables.flights, fixed.where("table_name = 'flights'"), ["economy_available", "business_available"]),
        users=_with_totals(tables.users, fixed.where("table_name = 'users'"), ["wallet_balance"]),
    ))


REPAIR_TOTALS_SQL = f"""
WITH s AS ({RECONCILE_SEATS_SQL}),
w AS (
  SELECT user_id, sum(CASE WHEN type = 'payment' THEN -amount ELSE amount END) AS total
  FROM wallet_transactions WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT 'flights' AS table_name, flight_id AS id, cabin || '_available' AS column_name,
       CAST(stored_available AS DECIMAL(22,2)) AS old_value, CAST(expected_available AS DECIMAL(22,2)) AS new_value,
       expected_available >= 0 AS repaired
FROM s WHERE stored_available <> expected_available
UNION ALL
SELECT 'users', u.id, 'wallet_balance', u.wallet_balance, w.total, w.total >= 0 AND w.total < 10000000000
FROM users u JOIN w ON w.user_id = u.id WHERE u.wallet_balance <> w.total
"""


def _sum_of(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("amount"))), F.lit(0)).cast(_SUM)


def reconcile_payments(bookings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Wallet payments and refunds of each booking reference against what the booking asks for.

    A ledger row names its booking at the end of its description. One row per
    reference that a wallet booking has or a ledger row names. ``result`` is
    the first fault found: ``no_booking``, ``wrong_traveler``,
    ``payment_differs`` or ``refund_differs``, else ``ok``. Both tables are
    summed up by reference before they meet, so rows without a reference cost
    one row per task.
    """
    named = F.when(F.contains("description", F.lit("booking ")), F.substring_index("description", "booking ", -1))
    moves = ledger.where(F.col("type").isin("payment", "refund")).groupBy(named.alias("booking_ref")).agg(
        _sum_of("payment").alias("paid"), _sum_of("refund").alias("refunded"), F.count("*").alias("moves"),
        F.count("user_id").alias("_known"), F.min("user_id").alias("_low"), F.max("user_id").alias("_high"))
    first = F.struct("id", "user_id", "amount", "payment_method", "status", "payment_status")
    booked = bookings.where("booking_ref is not null").groupBy("booking_ref").agg(
        F.min_by(first, "id").alias("b"), F.max(F.col("payment_method") == "wallet").alias("_wallet"))
    both = booked.join(moves, "booking_ref", "full").where("_wallet or moves is not null")

    by_wallet = F.col("b.payment_method") == "wallet"
    payment = F.when(by_wallet, F.col("b.amount")).otherwise(F.lit(0))
    refund = F.when(by_wallet & (F.col("b.status") == "cancelled") & (F.col("b.payment_status") == "paid"), F.col("b.amount")).otherwise(F.lit(0))
    same = F.when(F.col("b.user_id").isNull(), F.col("_known") == 0).otherwise(
        (F.col("_known") == F.col("moves")) & (F.col("_low") == F.col("b.user_id")) & (F.col("_high") == F.col("b.user_id")))
    paid, refunded = [F.coalesce(c, F.lit(0)).cast(_SUM) for c in ("paid", "refunded")]
    result = (
        F.when(F.col("b").isNull(), "no_booking").when(F.col("moves").isNotNull() & ~F.coalesce(same, F.lit(False)), "wrong_traveler")
        .when(paid != payment, "payment_differs").when(refunded != refund, "refund_differs").otherwise("ok")
    )
    return both.select("booking_ref", F.col("b.id").alias("booking_id"), paid.alias("paid"), refunded.alias("refunded"), result.alias("result"))


RECONCILE_PAYMENTS_SQL = """
WITH l AS (
  SELECT CASE WHEN contains(description, 'booking ') THEN string_split(description, 'booking ')[-1] END AS ref, type, amount, user_id
  FROM wallet_transactions WHERE type IN ('payment', 'refund')
),
r AS (SELECT booking_ref AS ref FROM bookings WHERE payment_method = 'wallet' UNION SELECT ref FROM l),
b AS (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY booking_ref ORDER BY id) = 1),
j AS (
  SELECT r.ref, any_value(b.id) AS id, coalesce(sum(l.amount) FILTER (WHERE l.type = 'payment'), 0) AS paid,
         coalesce(sum(l.amount) FILTER (WHERE l.type = 'refund'), 0) AS refunded,
         coalesce(bool_or(l.user_id IS DISTINCT FROM b.user_id) FILTER (WHERE l.type IS NOT NULL), false) AS other,
         coalesce(any_value(b.amount) FILTER (WHERE b.payment_method = 'wallet'), 0) AS due,
         coalesce(any_value(b.amount) FILTER (WHERE b.payment_method = 'wallet' AND b.status = 'cancelled' AND b.payment_status = 'paid'), 0) AS back
  FROM r LEFT JOIN b ON b.booking_ref = r.ref LEFT JOIN l ON l.ref IS NOT DISTINCT FROM r.ref
  GROUP BY r.ref
)
SELECT ref AS booking_ref, id AS booking_id, CAST(paid AS DECIMAL(22,2)) AS paid, CAST(refunded AS DECIMAL(22,2)) AS refunded,
       CASE WHEN id IS NULL THEN 'no_booking' WHEN other THEN 'wrong_traveler' WHEN paid <> due THEN 'payment_differs'
            WHEN refunded <> back THEN 'refund_differs' ELSE 'ok' END AS result
FROM j
"""
