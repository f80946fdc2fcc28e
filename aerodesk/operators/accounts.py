"""Traveler sign-ups and wallet top-ups applied from request logs in bulk.

Each job gives the same verdicts as handling the requests one at a time in
(requested_at, request_id) order, but runs as grouped aggregates, joins and
skew-safe running sums instead of a loop.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.sequence import running_sum, with_sequence
from aerodesk.sources import schemas
from aerodesk.sources.loading import dedupe, without_card_data

TOPUP_LIMIT = 1_000_000
TOPUP_DESCRIPTION = "Wallet top-up"
# Largest balance a decimal(12,2) wallet can hold.
MAX_BALANCE = "9999999999.99"
_NUMBER = r"^\s*([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*$"


def _order() -> Column:
    return F.struct("requested_at", "request_id")


def _next_ids(df: DataFrame, table: DataFrame, name: str = "new_id") -> DataFrame:
    """Number ``df``'s rows after the largest id of ``table``, in request order."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return with_sequence(df.crossJoin(top), ["requested_at", "request_id"], name, start=F.col("_top") + 1).drop("_top")


@dataclass(frozen=True)
class SignupResult:
    verdicts: DataFrame
    users: DataFrame


def register_travelers(users: DataFrame, signups: DataFrame) -> SignupResult:
    """Create traveler accounts; e-mail addresses are unique and case-sensitive.

    Per address, the first request (in order) that passes every check is
    accepted; earlier ones that fail the length checks are ``invalid``,
    later ones see the address as taken. So one ``min`` per address decides
    the whole group, whatever its size.
    """
    reqs = dedupe(signups)
    missing = text.blank("name") | text.blank("email")
    too_long = (F.length("name") > 120) | (F.length("email") > 150) | (F.coalesce(F.length("phone"), F.lit(0)) > 30)
    existing = users.select(F.col("email")).distinct().withColumn("_exists", F.lit(True))
    firsts = (
        reqs.where(~missing & ~too_long)
        .groupBy("email")
        .agg(F.min(_order()).alias("_first"))
    )
    checked = reqs.join(existing, "email", "left").join(firsts, "email", "left")
    verdict = (
        F.when(missing, "missing_fields")
        .when(F.col("_exists") | (F.col("_first") < _order()), "email_taken")
        .when(too_long, "invalid")
        .otherwise("accepted")
    )
    decided = checked.withColumn("verdict", verdict)
    accepted = _next_ids(decided.where(F.col("verdict") == "accepted"), users, "user_id")
    verdicts = decided.join(accepted.select("request_id", "user_id"), "request_id", "left").select(
        "request_id", "verdict", "user_id"
    )
    new_users = accepted.select(
        F.col("user_id").alias("id"), "name", "email",
        F.when(F.col("phone") == "", None).otherwise(F.col("phone")).alias("phone"),
        F.lit(0).cast(schemas.MONEY_WALLET).alias("wallet_balance"),
        F.col("requested_at").alias("created_at"),
    )
    return SignupResult(verdicts, users.unionByName(new_users))


REGISTER_TRAVELERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM signup_requests),
c AS (
  SELECT r.*,
         (name IS NULL OR name = '' OR email IS NULL OR email = '') AS missing,
         (length(name) > 120 OR length(email) > 150 OR coalesce(length(phone), 0) > 30) AS too_long
  FROM r
),
f AS (SELECT email, min((requested_at, request_id)) AS first FROM c WHERE NOT missing AND NOT too_long GROUP BY email),
v AS (
  SELECT c.request_id, c.requested_at,
         CASE WHEN missing THEN 'missing_fields'
              WHEN EXISTS (SELECT 1 FROM users u WHERE u.email = c.email) OR f.first < (c.requested_at, c.request_id)
                THEN 'email_taken'
              WHEN too_long THEN 'invalid' ELSE 'accepted' END AS verdict
  FROM c LEFT JOIN f ON f.email = c.email
)
SELECT request_id, verdict,
       CASE WHEN verdict = 'accepted' THEN (SELECT max(id) FROM users)
         + row_number() OVER (PARTITION BY verdict = 'accepted' ORDER BY requested_at, request_id) END AS user_id
FROM v
"""


@dataclass(frozen=True)
class TopupResult:
    verdicts: DataFrame
    users: DataFrame
    ledger: DataFrame


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _typed_number(raw: Column) -> Column:
    part = lambda i: F.regexp_extract(raw, _NUMBER, i)
    return F.struct(
        raw.rlike(_NUMBER).alias("readable"), part(1).alias("sign"), part(2).alias("whole"), part(3).alias("decimals"), part(4).alias("power"))


def _digits_and_point(n: Column) -> Column:
    typed = F.concat(n["whole"], n["decimals"])
    digits = F.regexp_replace(typed, "^0+", "")
    far = F.when(n["power"].startswith("-"), -(1 << 30)).otherwise(1 << 30)  # an exponent too long for an integer
    exponent = F.when(n["power"] == "", 0).otherwise(F.coalesce(n["power"].try_cast("int"), far)).cast("long")
    # the number is 0.digits times ten to the power of ``point``
    point = F.length(n["whole"]) + exponent - (F.length(typed) - F.length(digits))
    return F.struct(n["readable"].alias("readable"), n["sign"].alias("sign"), digits.alias("digits"), point.alias("point"))


def _checked_amount(n: Column) -> Column:
    digits, point = n["digits"], n["point"]
    limit_point = len(str(TOPUP_LIMIT))
    readable = F.coalesce(n["readable"], F.lit(False))
    positive = readable & (digits != "") & (n["sign"] != "-")
    over = (point > limit_point) | ((point == limit_point) & (F.regexp_replace(digits, "0+$", "") != "1"))
    kept = F.greatest(F.least(point, F.lit(limit_point)) + 2, F.lit(0)).cast("int")  # digits down to cents
    cents = F.concat(F.lit("0"), F.rpad(F.substring(digits, F.lit(1), kept), kept, "0")).cast("long")
    half = (point >= -2) & (F.substring(digits, kept + 1, F.lit(1)) >= "5")
    value = (cents + half.cast("long")).cast("decimal(12,0)") * F.lit("0.01").cast("decimal(3,2)")
    return F.struct(
        readable.alias("readable"), F.coalesce(positive, F.lit(False)).alias("positive"), F.coalesce(over, F.lit(False)).alias("over"),
        F.when(~over, value).alias("value"))


def readable_amount(raw: Column) -> tuple[Column, Column, Column, Column]:
    """(readable, positive, over_limit, value) for a typed amount.

    A readable amount is an optionally signed decimal number with optional
    exponent and surrounding white space; commas, other digits and words
    are not. Sign, limit and rounding are decided on the typed digits, so
    any number of them is exact. ``value`` is rounded half up to cents, and
    null where it is over the limit.
    """
    amount = _once(_once(_typed_number(raw), _digits_and_point), _checked_amount)
    return amount["readable"], amount["positive"], amount["over"], amount["value"]


def top_up_wallets(users: DataFrame, ledger: DataFrame, topups: DataFrame) -> TopupResult:
    """Credit valid top-ups to wallets and append one ledger row per accepted request.

    Verdicts depend only on the request and the traveler's existence; the
    balance after each top-up is the opening balance plus a skew-safe
    running sum of the traveler's accepted amounts in request order.
    """
    reqs = dedupe(without_card_data(topups))
    readable, positive, over, value = readable_amount(F.col("amount"))
    known = users.select(F.col("id").alias("user_id"), F.col("wallet_balance").alias("_opening"))
    checked = reqs.join(known, "user_id", "left")
    verdict = (
        F.when(~readable | ~positive, "invalid_amount")
        .when(over, "over_limit")
        .when(F.col("user_id").isNull() | F.col("_opening").isNull(), "user_not_found")
        .otherwise("accepted")
    )
    decided = checked.withColumn("verdict", verdict).withColumn(
        "credit", F.when(F.col("verdict") == "accepted", F.round(value, 2))
    )
    accepted = decided.where(F.col("verdict") == "accepted")
    summed = running_sum(accepted, ["user_id"], ["requested_at", "request_id"], F.col("credit"), "_added")
    balance = F.col("_opening") + F.col("_added")
    checked_balance = F.when(balance > F.lit(MAX_BALANCE).cast("decimal(14,2)"),
                             F.raise_error(F.lit("wallet balance exceeds decimal(12,2)"))).otherwise(balance)
    summed = summed.withColumn("balance_after", checked_balance.cast(schemas.MONEY_WALLET)).withColumn(
        "credit", F.col("credit").cast(schemas.MONEY_WALLET)
    )
    numbered = _next_ids(summed, ledger, "ledger_id")
    new_rows = numbered.select(
        F.col("ledger_id").alias("id"), "user_id", F.lit("topup").alias("type"), F.col("credit").alias("amount"),
        "balance_after", F.lit(TOPUP_DESCRIPTION).alias("description"),
        F.when(text.blank("card_last4"), None).otherwise(text.last_four("card_last4")).alias("card_last4"),
        F.col("requested_at").alias("created_at"),
    )
    verdicts = decided.select("request_id", "user_id", "verdict").join(
        numbered.select("request_id", F.col("credit").alias("amount"), "balance_after"), "request_id", "left"
    )
    totals = summed.groupBy("user_id").agg(F.sum("credit").alias("_credit"))
    new_users = users.join(totals.withColumnRenamed("user_id", "id"), "id", "left").select(
        *[
            (F.col("wallet_balance") + F.coalesce(F.col("_credit"), F.lit(0))).cast(schemas.MONEY_WALLET)
            .alias("wallet_balance") if c == "wallet_balance" else F.col(c)
            for c in users.columns
        ]
    )
    return TopupResult(verdicts, new_users, ledger.unionByName(new_rows))


# ---------------------------------------------------------------- running short


def from_first_shortfall(events: DataFrame, order: str) -> DataFrame:
    """Add ``late`` and ``left`` to wallet events: whether a traveler may have run short by then, and what was left at that point.

    ``events`` has user_id, ``order``, opening, cents (the amount an event asks
    for, null for credits) and change (what it adds to the balance if it goes
    through). As long as everything asked for so far is covered, all of it was
    granted, so the balance is a plain running sum, also given as
    ``balance_after``. Only events from the first shortfall on depend on each
    other one by one; a traveler with a large share of all events is not
    gathered in one task before that.
    """
    summed = running_sum(events, ["user_id"], [order], "change", "_moved").withColumn("balance_after", F.col("opening") + F.col("_moved"))
    before = F.col("balance_after") - F.col("change")
    first = summed.where(before < F.col("cents")).groupBy("user_id").agg(F.min(F.struct(order, before.alias("left"))).alias("_first"))
    late = F.coalesce(F.col(order) >= F.col(f"_first.{order}"), F.lit(False))
    return summed.join(first, "user_id", "left").select(*events.columns, "balance_after", late.alias("late"), F.col("_first.left").alias("left"))
