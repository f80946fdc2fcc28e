"""Booking admission: decide every booking request as if handled one at a time.

A request needs a free seat on its flight and, when paid from the wallet,
enough balance; rejection on either side frees the other. Flights and
wallets are therefore coupled, and the job finds the serial result as a
fixed point of two keyed folds:

* Seat fold, per flight: given which requests have funds, walk the flight's
  candidates in request order, taking a seat when the cabin counter is
  above zero and the label is free. Before the fold the candidates are cut
  down with aggregates: only the first candidate per (cabin, seat label)
  can ever win, and once a cabin has seen its capacity plus the other
  cabin's capacity in candidates every later one is sold out. The fold's
  group size is therefore bounded by the flight's seat counters, however
  popular the flight.
* Wallet fold, per traveler: walk the traveler's wallet requests that got
  a seat, debiting while the balance covers the fare. Travelers whose
  total asked fares fit their balance skip the fold entirely.

Each request's outcome depends only on earlier requests, so repeating the
two folds until the funds verdicts stop changing reaches the serial result.
Verdicts for requests that never compete (wrong fields, unknown flight,
unknown traveler) and the sold-out and seat-taken verdicts of everyone are
then read off the accepted set with joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.folds import ordered_fold
from aerodesk.functions.sequence import running_sum, with_sequence
from aerodesk.operators.accounts import from_first_shortfall
from aerodesk.operators.seats import cabin_of
from aerodesk.session import cut_lineage
from aerodesk.sources import schemas
from aerodesk.sources.loading import dedupe, without_card_data
from aerodesk.sources.tables import Tables

METHODS = ["card", "wallet", "cash"]
PAYMENT_PREFIX = "Flight "


def _cents(c: Column) -> Column:
    return (c * 100).cast("long")


def prepare(tables: Tables, requests: DataFrame) -> DataFrame:
    """Requests in handling order with everything that does not depend on other requests."""
    reqs = with_sequence(dedupe(without_card_data(requests)), ["requested_at", "request_id"], "seq")
    flights = tables.flights.select(
        F.col("id").alias("flight_id"), "flight_number", "economy_price", "business_price",
        "economy_available", "business_available", F.lit(True).alias("_flight_found"),
    )
    users = tables.users.select(
        F.col("id").alias("user_id"), F.col("wallet_balance").alias("_balance"), F.lit(True).alias("_user_found"),
    )
    asked = reqs.select("flight_id").where(F.col("flight_id").isNotNull()).distinct()
    taken = (
        tables.bookings.where(F.col("status") == "confirmed").join(asked, "flight_id", "left_semi")
        .select("flight_id", "seat_number").distinct()
        .withColumn("_pre_taken", F.lit(True))
    )
    cabin = cabin_of("class")
    joined = reqs.join(flights, "flight_id", "left").join(users, "user_id", "left").join(
        taken, ["flight_id", "seat_number"], "left"
    )
    missing = (
        F.col("user_id").isNull() | (F.col("user_id") == 0) | F.col("flight_id").isNull() | (F.col("flight_id") == 0)
        | text.blank("passenger_name") | text.blank("class") | text.blank("seat_number")
    )
    invalid = (
        (F.length("passenger_name") > 120) | (F.length("class") > 20)
        | F.coalesce(F.length("passenger_gender") > 20, F.lit(False))
        | F.coalesce(F.length("passenger_email") > 150, F.lit(False)) | (F.length("seat_number") > 6)
    )
    prepared = joined.select(
        *reqs.columns, "flight_number",
        cabin.alias("cabin"),
        F.when(F.col("payment_method").isin(METHODS), F.col("payment_method")).otherwise("cash").alias("method"),
        F.when(cabin == "business", F.col("business_price")).otherwise(F.col("economy_price")).alias("fare"),
        F.col("economy_available").alias("_avail_e"), F.col("business_available").alias("_avail_b"),
        F.when(cabin == "business", F.col("business_available")).otherwise(F.col("economy_available")).alias("_avail"),
        F.coalesce("_flight_found", F.lit(False)).alias("_flight_found"),
        F.coalesce("_user_found", F.lit(False)).alias("_user_found"),
        "_balance",
        F.coalesce("_pre_taken", F.lit(False)).alias("_pre_taken"),
        missing.alias("_missing"),
        F.coalesce(invalid, F.lit(False)).alias("_invalid"),
    )
    return cut_lineage(prepared)


# ---------------------------------------------------------------- folds


def _seat_start(row) -> dict:
    return {"cap": {"business": int(row.avail_b), "economy": int(row.avail_e)},
            "used": {"business": 0, "economy": 0}, "taken": set()}


def _seat_step(state: dict, row) -> tuple | None:
    """Take the seat when the cabin still has room and the label is free."""
    if state["used"][row.cabin] < state["cap"][row.cabin] and row.seat_number not in state["taken"]:
        state["used"][row.cabin] += 1
        state["taken"].add(row.seat_number)
        return (int(row.seq),)
    return None


def _wallet_start(row) -> dict:
    return {"balance": int(row.balance_cents)}


def _wallet_step(state: dict, row) -> tuple | None:
    """Debit while the balance covers the fare; report the requests it cannot cover."""
    if state["balance"] >= row.fare_cents:
        if row.debits:
            state["balance"] -= int(row.fare_cents)
        return None
    return (int(row.seq),)


def _seat_winners(prepared: DataFrame, short: DataFrame) -> DataFrame:
    """Requests that take a seat, given the requests known to lack funds."""
    cand = prepared.where(
        ~F.col("_missing") & F.col("_flight_found") & F.col("_user_found") & ~F.col("_invalid")
        & ~F.col("_pre_taken") & (F.col("_avail") > 0)
    ).join(short, "seq", "left_anti")
    first_per_seat = cand.groupBy("flight_id", "cabin", "seat_number").agg(F.min("seq").alias("seq"))
    firsts = cand.join(first_per_seat, ["flight_id", "cabin", "seat_number", "seq"], "left_semi")
    limit = F.greatest(F.col("_avail_e"), F.lit(0)) + F.greatest(F.col("_avail_b"), F.lit(0))
    in_order = Window.partitionBy("flight_id", "cabin").orderBy("seq")
    bounded = firsts.withColumn("_k", F.row_number().over(in_order)).where(F.col("_k") <= limit)
    rows = bounded.select(
        "flight_id", "cabin", "seat_number", "seq", F.col("_avail_e").alias("avail_e"),
        F.col("_avail_b").alias("avail_b"),
    )
    return ordered_fold(rows, "flight_id", ["seq"], _seat_start, _seat_step, "seq long")


def _seat_outcomes(prepared: DataFrame, winners: DataFrame) -> DataFrame:
    """Sold-out and seat-taken tests of every request against the winners."""
    won = prepared.join(winners, "seq", "left_semi").select("seq", "flight_id", "cabin", "seat_number")
    nth = Window.partitionBy("flight_id", "cabin").orderBy("seq")
    capacity = prepared.select("flight_id", "_avail_e", "_avail_b").dropDuplicates(["flight_id"])
    exhausted = (
        won.withColumn("_n", F.row_number().over(nth))
        .join(capacity, "flight_id")
        .where(F.col("_n") == F.when(F.col("cabin") == "business", F.col("_avail_b")).otherwise(F.col("_avail_e")))
        .select("flight_id", "cabin", F.col("seq").alias("_exhausted_at"))
    )
    holders = won.select("flight_id", "seat_number", F.col("seq").alias("_held_from"))
    out = (
        prepared.join(exhausted, ["flight_id", "cabin"], "left")
        .join(holders, ["flight_id", "seat_number"], "left")
        .withColumn("_won", F.col("_held_from") == F.col("seq"))
    )
    sold_out = (F.col("_avail") <= 0) | (F.col("_exhausted_at").isNotNull() & (F.col("_exhausted_at") < F.col("seq")))
    seat_taken = F.col("_pre_taken") | (F.col("_held_from").isNotNull() & (F.col("_held_from") < F.col("seq")))
    return out.withColumn("_sold_out", F.coalesce(sold_out, F.lit(False))).withColumn(
        "_seat_taken", F.coalesce(seat_taken, F.lit(False))
    )


def _funds(outcomes: DataFrame) -> DataFrame:
    """Requests lacking funds: wallet payers that pass the seat tests but cannot pay then."""
    payers = outcomes.where(
        ~F.col("_missing") & F.col("_flight_found") & ~F.col("_sold_out") & ~F.col("_seat_taken")
        & F.col("_user_found") & (F.col("method") == "wallet")
    ).select(
        "seq", "user_id", _cents(F.col("fare")).alias("fare_cents"), _cents(F.col("_balance")).alias("balance_cents"),
        (~F.col("_invalid")).alias("debits"),
    )
    demand = payers.groupBy("user_id").agg(
        F.sum("fare_cents").alias("_asked"), F.first("balance_cents").alias("_bal")
    )
    tight = payers.join(demand.where(F.col("_asked") > F.col("_bal")).select("user_id"), "user_id", "left_semi")
    # Balances only fall during admission, so a fare above the opening balance, or above what is
    # left at the first shortfall, is never covered; such requests are short without entering the fold.
    hopeless = tight.where(F.col("fare_cents") > F.col("balance_cents")).select("seq")
    hopeful = tight.where(F.col("fare_cents") <= F.col("balance_cents"))
    change = F.when(F.col("debits"), -F.col("fare_cents")).otherwise(F.lit(0))
    late = cut_lineage(from_first_shortfall(
        hopeful.select("*", F.col("balance_cents").alias("opening"), F.col("fare_cents").alias("cents"), change.alias("change")), "seq"
    ).where("late").select("seq", "user_id", "fare_cents", "debits", F.col("left").alias("balance_cents")))
    folded = ordered_fold(late.where("fare_cents <= balance_cents"), "user_id", ["seq"], _wallet_start, _wallet_step, "seq long")
    return hopeless.unionByName(late.where("fare_cents > balance_cents").select("seq")).unionByName(folded)


@dataclass(frozen=True)
class Admission:
    verdicts: DataFrame
    decided: DataFrame


def admit_bookings(tables: Tables, requests: DataFrame) -> Admission:
    """Verdict, normalised payment method and fare for every booking request."""
    prepared = prepare(tables, requests)
    short = cut_lineage(prepared.where(F.lit(False)).select("seq"))
    while True:  # each round settles at least the first request that was still open
        winners = cut_lineage(_seat_winners(prepared, short))
        outcomes = _seat_outcomes(prepared, winners)
        fresh = cut_lineage(_funds(outcomes))
        diff = fresh.join(short, "seq", "left_anti").unionByName(
            short.join(fresh, "seq", "left_anti")
        ).limit(1).count()
        short = fresh
        if diff == 0:
            break
    lacking = short.withColumn("_short", F.lit(True))
    decided = outcomes.join(lacking, "seq", "left")
    verdict = (
        F.when(F.col("_missing"), "missing_fields")
        .when(~F.col("_flight_found"), "flight_not_found")
        .when(F.col("_sold_out"), "sold_out")
        .when(F.col("_seat_taken"), "seat_taken")
        .when(~F.col("_user_found"), "user_not_found")
        .when((F.col("method") == "wallet") & F.coalesce(F.col("_short"), F.lit(False)), "insufficient_funds")
        .when(F.col("_invalid"), "invalid")
        .otherwise("accepted")
    )
    decided = cut_lineage(decided.withColumn("verdict", verdict))
    verdicts = decided.select(
        "request_id", "verdict", "method",
        F.when(F.col("verdict") == "accepted", F.col("fare")).cast(schemas.MONEY_FARE).alias("fare"),
    )
    return Admission(verdicts, decided)


# ---------------------------------------------------------------- posting


def assign_booking_refs(bookings: DataFrame, new_rows: DataFrame, highest_id: int = 0) -> DataFrame:
    """Consecutive ids after the largest booking id, and references derived from them.

    ``new_rows`` holds ``request_id`` and ``requested_at``; ids follow
    (requested_at, request_id) and stay above ``highest_id``, the highest ever
    given. A derived reference that already belongs to a booking moves to the
    next value (mod 2^30) that neither an existing booking nor any new row's
    id gives, and that no other moved reference has. References have a fixed
    length, so there are ``REF_SPACE`` of them; the job fails at the start
    if they cannot suffice.
    """
    top = bookings.agg(F.greatest(F.max("id"), F.lit(highest_id)).alias("_top"))
    numbered = with_sequence(new_rows.crossJoin(top), ["requested_at", "request_id"], "id", start=F.col("_top") + 1)
    current = cut_lineage(numbered.select("request_id", "id", text.ref_value("id").alias("_v"), F.lit(True).alias("_moved")))
    existing = bookings.select(F.col("booking_ref").alias("_ref")).where(F.col("_ref").isNotNull())
    own = current.select(text.ref_text("_v").alias("_ref"))
    used = bookings.agg(F.count("booking_ref")).first()[0]
    if used + current.count() > text.REF_SPACE:
        raise ValueError(f"{used} bookings leave too few of the {text.REF_SPACE} booking references for the new ones")
    while True:
        refs = current.withColumn("_ref", text.ref_text("_v"))
        clash_old = refs.where("_moved").join(existing, "_ref").select("id")  # either side may be the small one
        rivals = refs.groupBy("_ref").agg(F.min("id").alias("_keeper"))
        clash_new = refs.join(rivals, "_ref").where(F.col("id") != F.col("_keeper")).select("id")
        clashes = clash_old.unionByName(clash_new).distinct().withColumn("_bump", F.lit(1))
        if clashes.limit(1).count() == 0:
            return refs.select("request_id", "id", F.col("_ref").alias("booking_ref"))
        if own is not None:
            existing, own = existing.unionByName(own), None
        current = cut_lineage(
            current.join(clashes, "id", "left").select(
                "request_id", "id",
                F.pmod(F.col("_v") + F.coalesce(F.col("_bump"), F.lit(0)), F.lit(text.REF_SPACE)).alias("_v"),
                F.col("_bump").isNotNull().alias("_moved"),
            )
        )


@dataclass(frozen=True)
class Posting:
    bookings: DataFrame
    tables: Tables


def _blank_null(c: str) -> Column:
    return F.when(text.blank(c), None).otherwise(F.col(c))


def post_bookings(tables: Tables, decided: DataFrame) -> Posting:
    """New confirmed bookings, seat counters, wallet debits and payment ledger rows.

    ``decided`` is :attr:`Admission.decided`. Ledger balances come from a
    skew-safe running sum of each traveler's wallet fares in request order.
    """
    ok = decided.where(F.col("verdict") == "accepted")
    refs = assign_booking_refs(tables.bookings, ok.select("request_id", "requested_at"), tables.highest_ids.get("bookings", 0))
    rows = ok.join(refs, "request_id")
    card = F.when(
        (F.col("method") == "card") & ~text.blank("card_last4"), text.last_four("card_last4")
    )
    new_bookings = rows.select(
        "request_id", "id", "booking_ref", "user_id", "flight_id", "passenger_name", "passenger_age",
        _blank_null("passenger_gender").alias("passenger_gender"), _blank_null("passenger_email").alias("passenger_email"),
        "class", "seat_number", F.col("fare").cast(schemas.MONEY_FARE).alias("amount"),
        F.col("method").alias("payment_method"), card.alias("card_last4"),
        F.when(F.col("method") == "cash", "pending").otherwise("paid").alias("payment_status"),
        F.lit("confirmed").alias("status"), F.col("requested_at").alias("booked_at"),
    )
    new_bookings = cut_lineage(new_bookings)

    wallet = rows.where(F.col("method") == "wallet").select(
        "request_id", "requested_at", "user_id", "fare", "_balance", "flight_number", "booking_ref"
    )
    spent = running_sum(wallet, ["user_id"], ["requested_at", "request_id"], F.col("fare"), "_spent")
    ledger_top = tables.wallet_transactions.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    payments = with_sequence(spent.crossJoin(ledger_top), ["requested_at", "request_id"], "_id",
                             start=F.col("_top") + 1).select(
        F.col("_id").alias("id"), "user_id", F.lit("payment").alias("type"),
        F.col("fare").cast(schemas.MONEY_WALLET).alias("amount"),
        (F.col("_balance") - F.col("_spent")).cast(schemas.MONEY_WALLET).alias("balance_after"),
        F.concat(F.lit(PAYMENT_PREFIX), F.col("flight_number"), F.lit(" — booking "), F.col("booking_ref"))
        .alias("description"),
        F.lit(None).cast("string").alias("card_last4"), F.col("requested_at").alias("created_at"),
    )

    seats_taken = rows.groupBy("flight_id").agg(
        F.count_if(F.col("cabin") == "business").alias("_b"), F.count_if(F.col("cabin") == "economy").alias("_e")
    )
    flights = tables.flights
    new_flights = flights.join(seats_taken.withColumnRenamed("flight_id", "id"), "id", "left").select(
        *[
            (F.col(c) - F.coalesce("_b", F.lit(0))).cast("int").alias(c) if c == "business_available"
            else (F.col(c) - F.coalesce("_e", F.lit(0))).cast("int").alias(c) if c == "economy_available"
            else F.col(c)
            for c in flights.columns
        ]
    )
    debits = wallet.groupBy("user_id").agg(F.sum("fare").alias("_debit"))
    users = tables.users
    new_users = users.join(debits.withColumnRenamed("user_id", "id"), "id", "left").select(
        *[
            (F.col(c) - F.coalesce("_debit", F.lit(0))).cast(schemas.MONEY_WALLET).alias(c)
            if c == "wallet_balance" else F.col(c)
            for c in users.columns
        ]
    )
    appended = tables.bookings.unionByName(new_bookings.drop("request_id"))
    return Posting(
        new_bookings,
        tables.replace(
            bookings=appended, flights=new_flights, users=new_users,
            wallet_transactions=tables.wallet_transactions.unionByName(payments),
        ),
    )
