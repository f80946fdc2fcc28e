"""The nightly batch: all request logs applied in one serial order.

Requests from the five logs form one sequence ordered by (requested_at,
request_id, log name). Two logs do not depend on the others: schedule edits
only see flights, and sign-ups only see e-mail addresses. Their engines run
once and give timelines over the sequence: which flight ids exist when,
each flight's fares over time, and when each new traveler appears.

Bookings, cancellations, mark-paid requests and wallets are coupled: a
booking needs a free seat and, from a wallet, funds; a cancellation frees a
seat and may refund; new bookings get ids in handling order and actions may
name them. These are solved as a fixed point, like booking admission:

* a per-flight fold walks the flight's booking requests and accepted
  cancellations in order, keeping what they change in the cabin counters and
  in how many confirmed bookings hold each seat label;
* a per-traveler fold walks top-ups, refunds and the wallet bookings that
  got a seat, keeping the balance; travelers whose balance covers all they
  ask for need no fold;
* joins then number the accepted bookings, resolve every action against the
  bookings that exist at its moment, and work out refunds.

Every outcome depends only on earlier requests, so repeating the three steps
until nothing changes reaches the serial result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.folds import ordered_fold
from aerodesk.functions.sequence import running_sum, with_sequence
from aerodesk.operators import accounts, schedule
from aerodesk.operators.admission import METHODS, PAYMENT_PREFIX, assign_booking_refs
from aerodesk.operators.booking_actions import REFUND_PREFIX
from aerodesk.operators.seats import cabin_of
from aerodesk.session import cut_lineage
from aerodesk.sources import schemas
from aerodesk.sources.loading import dedupe, without_card_data
from aerodesk.sources.tables import Tables

LOGS = ["booking_actions", "booking_requests", "schedule_requests", "signup_requests", "topup_requests"]


@dataclass(frozen=True)
class LogResult:
    verdicts: DataFrame
    tables: Tables


def global_order(logs: dict[str, DataFrame]) -> DataFrame:
    """(log, request_id, gseq): position of every distinct request in the one serial order."""
    parts = [
        dedupe(df).select(F.lit(name).alias("log"), "request_id", "requested_at") for name, df in logs.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return with_sequence(union, ["requested_at", "request_id", "log"], "gseq").select("log", "request_id", "gseq")


def _in_order(order: DataFrame, log: str, df: DataFrame) -> DataFrame:
    return df.join(order.where(F.col("log") == log).select("request_id", "gseq"), "request_id")


# ---------------------------------------------------------------- folds


def _flight_start(row) -> dict:
    return {"freed": {"business": 0, "economy": 0}, "held": {}, "won": set()}


def _flight_step(state: dict, row) -> tuple | None:
    """One flight event: kind 0 is a booking request, 1 an accepted cancellation.

    A request brings its cabin's seats left and its label's holders from before
    the log; the state has only what the log changed.
    """
    held, freed = state["held"], state["freed"]
    if row.kind == 0:
        sold = row.seats_left + freed[row.cabin] <= 0
        taken = row.holders + held.get(row.seat_number, 0) > 0
        take = (not sold) and (not taken) and bool(row.candidate)
        if take:
            freed[row.cabin] -= 1
            held[row.seat_number] = held.get(row.seat_number, 0) + 1
            state["won"].add(int(row.gseq))
        return (int(row.gseq), int(row.flight_id), sold, taken, take)
    target = row.target_gseq
    if pd.isna(target) or int(target) in state["won"]:
        freed[row.cabin] += 1
        held[row.seat_number] = held.get(row.seat_number, 0) - 1
    return None


def _wallet_start(row) -> dict:
    return {"balance": int(row.opening)}


def _wallet_step(state: dict, row) -> tuple:
    """One wallet event: kind 1 credits, kind 0 is a wallet booking that debits when covered."""
    if row.kind == 1:
        state["balance"] += int(row.cents)
        return (int(row.gseq), True, state["balance"])
    ok = state["balance"] >= int(row.cents)
    if ok and row.debits:
        state["balance"] -= int(row.cents)
    return (int(row.gseq), ok, state["balance"])


# ---------------------------------------------------------------- timelines


def _flight_timeline(tables: Tables, sched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per flight id: life span on the sequence, first fares and base counters; fares over the sequence of flights that were edited."""
    ok = sched.where(F.col("verdict") == "accepted")
    origin = tables.flights.select(
        F.col("id").alias("flight_id"), F.lit(0).cast("long").alias("gseq"), "economy_price", "business_price",
        "flight_number",
    )
    created = ok.where(F.col("action") == "create").select(
        F.col("new_id").alias("flight_id"), "gseq", "economy_price", "business_price", "flight_number",
    )
    updated = ok.where(F.col("action") == "update").select(
        "flight_id", "gseq", "economy_price", "business_price", "flight_number")
    edited = updated.select("flight_id").distinct()
    fares = origin.unionByName(created).join(edited, "flight_id", "left_semi").unionByName(updated)
    born = tables.flights.select(
        F.col("id").alias("flight_id"), F.lit(0).cast("long").alias("born"),
        F.col("economy_available").alias("base_e"), F.col("business_available").alias("base_b"),
        "economy_price", "business_price", "flight_number",
    ).unionByName(
        ok.where(F.col("action") == "create").select(
            F.col("new_id").alias("flight_id"), F.col("gseq").alias("born"),
            schedule.seats_or_default("economy_seats", schemas.DEFAULT_ECONOMY_SEATS).alias("base_e"),
            schedule.seats_or_default("business_seats", schemas.DEFAULT_BUSINESS_SEATS).alias("base_b"),
            "economy_price", "business_price", "flight_number",
        )
    )
    died = ok.where(F.col("action") == "delete").groupBy("flight_id").agg(F.min("gseq").alias("died"))
    life = born.join(died, "flight_id", "left")
    return life, fares


def _fare_at(requests: DataFrame, fares: DataFrame) -> DataFrame:
    """Cabin fares as they stand at each booking request on a flight in ``fares`` (an as-of lookup)."""
    edited = requests.join(fares.select("flight_id").distinct(), "flight_id", "left_semi")
    marks = edited.select("flight_id", "gseq", F.lit(None).cast(schemas.MONEY_FARE).alias("economy_price"),
                          F.lit(None).cast(schemas.MONEY_FARE).alias("business_price"),
                          F.lit(None).cast("string").alias("flight_number"), F.lit(1).alias("_q"))
    changes = fares.where(F.col("flight_id").isNotNull()).withColumn("_q", F.lit(0))
    upto = Window.partitionBy("flight_id").orderBy("gseq", "_q").rowsBetween(Window.unboundedPreceding, 0)
    both = marks.unionByName(changes).select(
        "flight_id", "gseq", "_q",
        F.last("economy_price", ignorenulls=True).over(upto).alias("_e"),
        F.last("business_price", ignorenulls=True).over(upto).alias("_b"),
        F.last("flight_number", ignorenulls=True).over(upto).alias("_number"),
    )
    return both.where(F.col("_q") == 1).select("gseq", "_e", "_b", "_number")


# ---------------------------------------------------------------- the job


def apply_request_log(tables: Tables, logs: dict[str, DataFrame], all_bookings: DataFrame | None = None) -> LogResult:
    """Apply all five logs in one serial order; one verdict per (log, request_id).

    ``tables`` may hold only the rows that the logs can touch, if
    ``highest_ids`` names the highest ids of all; ``all_bookings`` then has
    every booking, for the seats they hold and the references in use.
    """
    logs = {name: cut_lineage(dedupe(without_card_data(df) if "card_last4" in df.columns else df)) for name, df in logs.items()}
    order = cut_lineage(global_order(logs))

    # Independent logs.
    sched = schedule.apply_schedule(tables, logs["schedule_requests"])
    sched_decided = cut_lineage(sched.decided.join(
        order.where(F.col("log") == "schedule_requests").select("request_id", "gseq"), "request_id"
    ))
    signup = accounts.register_travelers(tables.users, logs["signup_requests"])
    signup_rows = cut_lineage(signup.verdicts.join(
        order.where(F.col("log") == "signup_requests").select("request_id", "gseq"), "request_id"
    ))
    life, fares = _flight_timeline(tables, sched_decided)
    life = cut_lineage(life)
    users_born = tables.users.select(F.col("id").alias("user_id"), F.lit(0).cast("long").alias("user_born"),
                                     F.col("wallet_balance").alias("opening")).unionByName(
        signup_rows.where(F.col("verdict") == "accepted").select(
            "user_id", F.col("gseq").alias("user_born"), F.lit(0).cast(schemas.MONEY_WALLET).alias("opening")
        )
    )
    users_born = cut_lineage(users_born)

    topups = _topups(logs["topup_requests"], order, users_born)
    bookings_req = _booking_requests(logs["booking_requests"], order, life, fares, users_born)
    actions = cut_lineage(_in_order(order, "booking_actions", logs["booking_actions"]).select(
        "request_id", "gseq", "requested_at", "action", "booking_id"))
    # Only existing bookings named by an action, and holders of the seats asked for,
    # can change a verdict; both are looked up once so the rounds never rescan the
    # bookings table.
    named = cut_lineage(actions.select(F.col("booking_id").alias("id")).where(F.col("id").isNotNull()).distinct())
    initial = cut_lineage(_initial_bookings(tables, life, users_born).join(named, "id", "left_semi"))
    asks = cut_lineage(_seat_asks(bookings_req, all_bookings or tables.bookings))
    top = tables.bookings.agg(F.greatest(F.max("id"), F.lit(tables.highest_ids.get("bookings", 0)))).first()[0]

    # Start from the likely answer: every request has funds, and cancellations
    # resolve against the bookings that exist before the log.
    short = asks.where(F.lit(False)).select("gseq", "flight_id")
    cancels = cut_lineage(_cancels(_resolve_actions(actions, initial, users_born)))
    seats = cut_lineage(_seat_round(asks, short, cancels))
    while True:
        registry = cut_lineage(_registry(initial, bookings_req, seats, short, named, top))
        resolved = cut_lineage(_resolve_actions(actions, registry, users_born))
        events = cut_lineage(_wallet_events(bookings_req, seats, topups, resolved, users_born))
        contested = cut_lineage(_contested_wallets(events))
        lacking = contested.where(~F.col("funds_ok") & (F.col("kind") == 0)).select("gseq")
        fresh_short = cut_lineage(asks.select("gseq", "flight_id").join(lacking, "gseq", "left_semi"))
        fresh_cancels = cut_lineage(_cancels(resolved))
        moved = cut_lineage(_flights_that_differ((short, fresh_short), (cancels, fresh_cancels)))
        if moved.isEmpty():
            break
        short, cancels = fresh_short, fresh_cancels
        seats = cut_lineage(_seat_round(asks, short, cancels))
    wallet = cut_lineage(_all_wallets(events, contested))
    return _finish(tables, order, sched, sched_decided, signup, signup_rows, topups, bookings_req, actions,
                   seats.drop("flight_id"), short.select("gseq"), registry, resolved, wallet, all_bookings)


def _flights_that_differ(*pairs: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Flights for which the two tables of a pair have different rows."""
    found = []
    for old, new in pairs:
        sides = old.withColumn("_side", F.lit(-1)).unionByName(new.withColumn("_side", F.lit(1)))
        found.append(sides.groupBy(*old.columns).agg(F.sum("_side").alias("_n")).where("_n <> 0").select("flight_id"))
    return reduce(DataFrame.unionByName, found).distinct()


def _topups(raw: DataFrame, order: DataFrame, users_born: DataFrame) -> DataFrame:
    reqs = _in_order(order, "topup_requests", raw)
    readable, positive, over, value = accounts.readable_amount(F.col("amount"))
    born = users_born.select("user_id", "user_born")
    checked = reqs.join(born, "user_id", "left")
    exists = F.col("user_born").isNotNull() & (F.col("user_born") < F.col("gseq"))
    verdict = (
        F.when(~readable | ~positive, "invalid_amount").when(over, "over_limit")
        .when(F.col("user_id").isNull() | ~exists, "user_not_found").otherwise("accepted")
    )
    return cut_lineage(checked.withColumn("verdict", verdict).withColumn(
        "credit", F.when(F.col("verdict") == "accepted", F.round(value, 2).cast(schemas.MONEY_WALLET))
    ).select("request_id", "gseq", "requested_at", "user_id", "card_last4", "verdict", "credit"))


def _booking_requests(raw, order, life, fares, users_born) -> DataFrame:
    reqs = _in_order(order, "booking_requests", raw)
    cabin = cabin_of("class")
    at = _fare_at(reqs, fares)
    born = users_born.select("user_id", "user_born")
    joined = reqs.join(life, "flight_id", "left").join(born, "user_id", "left").join(at, "gseq", "left")
    flight_ok = F.col("born").isNotNull() & (F.col("born") < F.col("gseq")) & (
        F.col("died").isNull() | (F.col("died") > F.col("gseq")))
    missing = (
        F.col("user_id").isNull() | (F.col("user_id") == 0) | F.col("flight_id").isNull() | (F.col("flight_id") == 0)
        | text.blank("passenger_name") | text.blank("class") | text.blank("seat_number")
    )
    invalid = (
        (F.length("passenger_name") > 120) | (F.length("class") > 20)
        | F.coalesce(F.length("passenger_gender") > 20, F.lit(False))
        | F.coalesce(F.length("passenger_email") > 150, F.lit(False)) | (F.length("seat_number") > 6)
    )
    return cut_lineage(joined.select(
        *reqs.columns, cabin.alias("cabin"),
        F.when(F.col("payment_method").isin(METHODS), F.col("payment_method")).otherwise("cash").alias("method"),
        F.when(cabin == "business", F.coalesce("_b", "business_price")).otherwise(F.coalesce("_e", "economy_price")).alias("fare"),
        missing.alias("_missing"), F.coalesce(invalid, F.lit(False)).alias("_invalid"),
        F.coalesce(flight_ok, F.lit(False)).alias("_flight_ok"),
        F.coalesce(F.col("user_born") < F.col("gseq"), F.lit(False)).alias("_user_ok"),
        "base_e", "base_b", "died", F.coalesce("_number", "flight_number").alias("_number"),
    ))


def _initial_bookings(tables: Tables, life: DataFrame, users_born: DataFrame) -> DataFrame:
    return tables.bookings.join(life.select("flight_id", "died"), "flight_id", "left").select(
        "id", "flight_id", "user_id", cabin_of().alias("cabin"), "seat_number", "status", "payment_status",
        "payment_method", "amount", "booking_ref", F.lit(0).cast("long").alias("created"), "died",
        F.lit(None).cast("long").alias("target_gseq"),
    )


def _seat_asks(reqs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booking requests that reach the seat check, with the seats left in their cabin and the holders of their seat before the log."""
    asks = reqs.where(~F.col("_missing") & F.col("_flight_ok")).select(
        "gseq", "flight_id", "cabin", "seat_number", (F.col("_user_ok") & ~F.col("_invalid")).alias("candidate"),
        F.when(F.col("cabin") == "business", F.col("base_b")).otherwise(F.col("base_e")).alias("seats_left"),
    )
    holders = bookings.where("status = 'confirmed'").groupBy("flight_id", "seat_number").agg(F.count(F.lit(1)).alias("holders"))
    return asks.join(holders, ["flight_id", "seat_number"], "left").fillna(0, ["holders"])


def _cancels(resolved: DataFrame) -> DataFrame:
    """Cancellations that free a seat."""
    return resolved.where(F.col("cancel_ok") & F.col("flight_id").isNotNull()).select(
        "gseq", "flight_id", "target_gseq", "cabin", "seat_number")


def _seat_round(asks: DataFrame, short: DataFrame, cancels: DataFrame) -> DataFrame:
    """Who gets a seat, if the requests in ``short`` lack funds and ``cancels`` free seats."""
    lacking = short.select("gseq", F.lit(True).alias("_short"))
    events = asks.join(lacking, "gseq", "left").select(
        "flight_id", "gseq", F.lit(0).alias("kind"), "cabin", "seat_number", "seats_left", "holders",
        (F.col("candidate") & F.col("_short").isNull()).alias("candidate"), F.lit(None).cast("long").alias("target_gseq"),
    ).unionByName(cancels.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    return ordered_fold(events, "flight_id", ["gseq"], _flight_start, _flight_step,
                        "gseq long, flight_id long, sold_out boolean, seat_taken boolean, seat_won boolean")


def _registry(initial: DataFrame, reqs: DataFrame, seats: DataFrame, short: DataFrame, named: DataFrame, top: int) -> DataFrame:
    """Bookings named by an action: existing ones and this round's accepted requests."""
    won = seats.where("seat_won").join(short, "gseq", "left_anti").select("gseq")
    numbered = with_sequence(won, ["gseq"], "id", start=top + 1).join(named, "id", "left_semi")
    new = reqs.join(numbered, "gseq").select(
        "id", "flight_id", "user_id", "cabin", "seat_number", F.lit("confirmed").alias("status"),
        F.when(F.col("method") == "cash", "pending").otherwise("paid").alias("payment_status"),
        F.col("method").alias("payment_method"), F.col("fare").alias("amount"),
        F.lit(None).cast("string").alias("booking_ref"), F.col("gseq").alias("created"), "died",
        F.col("gseq").alias("target_gseq"),
    )
    return initial.unionByName(new)


def _resolve_actions(actions: DataFrame, registry: DataFrame, users_born: DataFrame) -> DataFrame:
    reg = registry.select(
        F.col("id").alias("booking_id"), "status", "payment_status", "payment_method", "amount", "user_id",
        "flight_id", "cabin", "seat_number", "created", "died", "target_gseq",
    )
    joined = actions.join(reg, "booking_id", "left")
    exists = F.col("created").isNotNull() & (F.col("created") < F.col("gseq")) & (
        F.col("died").isNull() | (F.col("died") > F.col("gseq")))
    joined = joined.withColumn("_exists", F.coalesce(exists, F.lit(False)))
    live = joined.where(F.col("_exists"))
    firsts = live.where(F.col("action") == "cancel").groupBy("booking_id").agg(F.min("gseq").alias("_first_cancel"))
    paid_marks = live.where(F.col("action") == "mark_paid").select("booking_id", F.col("gseq").alias("_mark"))
    first_mark = paid_marks.groupBy("booking_id").agg(F.min("_mark").alias("_first_mark"))
    out = joined.join(firsts, "booking_id", "left").join(first_mark, "booking_id", "left").join(
        users_born.select("user_id", "user_born"), "user_id", "left")
    cancel_ok = (F.col("action") == "cancel") & F.col("_exists") & (F.col("status") != "cancelled") & (
        F.col("_first_cancel") == F.col("gseq"))
    paid_then = (F.col("payment_status") == "paid") | (F.col("_first_mark").isNotNull() & (F.col("_first_mark") < F.col("gseq")))
    refund = F.when(
        cancel_ok & (F.col("payment_method") == "wallet") & paid_then
        & F.col("user_born").isNotNull() & (F.col("user_born") < F.col("gseq")),
        F.col("amount").cast(schemas.MONEY_WALLET),
    )
    verdict = (
        F.when(~F.coalesce(F.col("action").isin("cancel", "mark_paid"), F.lit(False)), "unknown_action")
        .when(~F.col("_exists"), "booking_not_found")
        .when(F.col("action") == "mark_paid", "accepted")
        .when(cancel_ok, "accepted")
        .otherwise("already_cancelled")
    )
    return out.select(
        "request_id", "gseq", "requested_at", "action", "booking_id", "user_id", "flight_id", "cabin", "seat_number",
        "target_gseq", F.coalesce(cancel_ok, F.lit(False)).alias("cancel_ok"), refund.alias("refund"), verdict.alias("verdict"),
    )


def _cents(c: Column) -> Column:
    return (c * 100).cast("long")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(14,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(schemas.MONEY_WALLET)


def _wallet_events(reqs, seats, topups, resolved, users_born) -> DataFrame:
    passed = reqs.join(seats.where(~F.col("sold_out") & ~F.col("seat_taken")), "gseq").where(
        F.col("_user_ok") & (F.col("method") == "wallet")
    ).select("user_id", "gseq", F.lit(0).alias("kind"), _cents(F.col("fare")).alias("cents"),
             (~F.col("_invalid")).alias("debits"))
    credits = topups.where(F.col("verdict") == "accepted").select(
        "user_id", "gseq", F.lit(1).alias("kind"), _cents(F.col("credit")).alias("cents"), F.lit(False).alias("debits")
    ).unionByName(
        resolved.where(F.col("refund").isNotNull()).select(
            "user_id", "gseq", F.lit(1).alias("kind"), _cents(F.col("refund")).alias("cents"),
            F.lit(False).alias("debits"))
    )
    return passed.unionByName(credits).join(
        users_born.select("user_id", _cents(F.col("opening")).alias("opening")), "user_id")


def _change() -> Column:
    """What a wallet event adds to the balance if it goes through."""
    return F.when(F.col("kind") == 1, F.col("cents")).when(F.col("debits"), -F.col("cents")).otherwise(F.lit(0))


def _contested_wallets(events: DataFrame) -> DataFrame:
    """Outcome of every event of travelers whose opening balance may not cover all they ask for.

    Only their events from the first possible shortfall on depend on the
    order of events one by one.
    """
    asked = events.groupBy("user_id").agg(
        F.sum(F.when(F.col("kind") == 0, F.col("cents"))).alias("_asked"), F.first("opening").alias("_opening"))
    tight = events.join(asked.where(F.col("_asked") > F.col("_opening")).select("user_id"), "user_id", "left_semi")
    ready = tight.select(
        "user_id", "gseq", "kind", "opening", "debits", F.col("cents").alias("amount"),
        F.when(F.col("kind") == 0, F.col("cents")).alias("cents"), _change().alias("change"))
    told = cut_lineage(accounts.from_first_shortfall(ready, "gseq"))
    late = told.where("late").select("user_id", "gseq", "kind", "debits", F.col("amount").alias("cents"), F.col("left").alias("opening"))
    folded = ordered_fold(late, "user_id", ["gseq"], _wallet_start, _wallet_step,
                          "gseq long, funds_ok boolean, balance_after_cents long")
    early = told.where("not late").select(
        "gseq", F.lit(True).alias("funds_ok"), F.col("balance_after").alias("balance_after_cents"), "kind", "user_id")
    return early.unionByName(folded.join(late.select("gseq", "kind", "user_id"), "gseq"))


def _all_wallets(events: DataFrame, contested: DataFrame) -> DataFrame:
    """``contested`` and the events of all other travelers, whose balances are plain running sums."""
    covered = events.join(contested.select("user_id").distinct(), "user_id", "left_anti")
    summed = running_sum(covered, ["user_id"], ["gseq"], _change(), "_moved")
    return contested.unionByName(summed.select(
        "gseq", F.lit(True).alias("funds_ok"), (F.col("opening") + F.col("_moved")).alias("balance_after_cents"),
        "kind", "user_id"))


def _finish(tables, order, sched, sched_decided, signup, signup_rows, topups, reqs, actions, seats, short,
            registry, resolved, wallet, all_bookings) -> LogResult:
    short_flag = short.withColumn("_short", F.lit(True))
    decided = reqs.join(seats, "gseq", "left").join(short_flag, "gseq", "left")
    verdict = (
        F.when(F.col("_missing"), "missing_fields")
        .when(~F.col("_flight_ok"), "flight_not_found")
        .when(F.col("sold_out"), "sold_out")
        .when(F.col("seat_taken"), "seat_taken")
        .when(~F.col("_user_ok"), "user_not_found")
        .when((F.col("method") == "wallet") & F.col("_short").isNotNull(), "insufficient_funds")
        .when(F.col("_invalid"), "invalid")
        .otherwise("accepted")
    )
    decided = cut_lineage(decided.withColumn("verdict", verdict))
    verdicts = (
        decided.select(F.lit("booking_requests").alias("log"), "request_id", "verdict")
        .unionByName(topups.select(F.lit("topup_requests").alias("log"), "request_id", "verdict"))
        .unionByName(resolved.select(F.lit("booking_actions").alias("log"), "request_id", "verdict"))
        .unionByName(sched.verdicts.select(F.lit("schedule_requests").alias("log"), "request_id", "verdict"))
        .unionByName(signup.verdicts.select(F.lit("signup_requests").alias("log"), "request_id", "verdict"))
    )
    new_tables = _final_tables(tables, sched, signup, topups, decided, registry, resolved, wallet, all_bookings)
    return LogResult(verdicts, new_tables)


def _highest_ids(tables: Tables, created_flights: DataFrame, created_bookings: DataFrame) -> dict[str, int]:
    """The highest flight and booking id ever given, those of rows deleted by now included."""
    found = {}
    for name, created in (("flights", created_flights.select(F.col("new_id").alias("id"))), ("bookings", created_bookings.select("id"))):
        every = tables.as_dict()[name].select("id").unionByName(created)
        found[name] = every.agg(F.greatest(F.max("id"), F.lit(tables.highest_ids.get(name, 0)))).first()[0]
    return found


def _final_tables(tables, sched, signup, topups, decided, registry, resolved, wallet, all_bookings) -> Tables:
    accepted = decided.where(F.col("verdict") == "accepted")
    refs = assign_booking_refs(all_bookings or tables.bookings, accepted.select("request_id", "requested_at"), tables.highest_ids.get("bookings", 0))
    numbered = cut_lineage(accepted.join(refs, "request_id"))
    refs = numbered.select("id", "booking_ref")
    flights_now = sched.tables.flights
    live_new = numbered.where(F.col("died").isNull())
    new_bookings = live_new.select(
        "id", "booking_ref", "user_id", "flight_id", "passenger_name", "passenger_age",
        F.when(text.blank("passenger_gender"), None).otherwise(F.col("passenger_gender")).alias("passenger_gender"),
        F.when(text.blank("passenger_email"), None).otherwise(F.col("passenger_email")).alias("passenger_email"),
        "class", "seat_number", F.col("fare").cast(schemas.MONEY_FARE).alias("amount"),
        F.col("method").alias("payment_method"),
        F.when((F.col("method") == "card") & ~text.blank("card_last4"), text.last_four("card_last4")).alias("card_last4"),
        F.when(F.col("method") == "cash", "pending").otherwise("paid").alias("payment_status"),
        F.lit("confirmed").alias("status"), F.col("requested_at").alias("booked_at"),
    )
    ok = resolved.where(F.col("verdict") == "accepted")
    changes = ok.groupBy(F.col("booking_id").alias("id")).agg(
        F.bool_or(F.col("action") == "cancel").alias("_c"), F.bool_or(F.col("action") == "mark_paid").alias("_m"))
    touched = sched.tables.bookings.unionByName(new_bookings).join(changes, "id", "left")
    bookings = touched.select(*[
        F.when(F.col("_c"), F.lit("cancelled")).otherwise(F.col("status")).alias("status")
        if c == "status" else
        F.when(F.col("_m"), F.lit("paid")).otherwise(F.col("payment_status")).alias("payment_status")
        if c == "payment_status" else F.col(c)
        for c in schemas.BOOKINGS.fieldNames()
    ])
    booked = accepted.groupBy("flight_id", "cabin").agg(F.count(F.lit(1)).alias("_n"))
    freed = ok.where(F.col("action") == "cancel").groupBy("flight_id", "cabin").agg(F.count(F.lit(1)).alias("_f"))
    delta = booked.join(freed, ["flight_id", "cabin"], "full").select(
        "flight_id", "cabin", (F.coalesce("_f", F.lit(0)) - F.coalesce("_n", F.lit(0))).alias("_d"))
    per_flight = delta.groupBy(F.col("flight_id").alias("id")).agg(
        F.sum(F.when(F.col("cabin") == "economy", F.col("_d")).otherwise(0)).alias("_de"),
        F.sum(F.when(F.col("cabin") == "business", F.col("_d")).otherwise(0)).alias("_db"),
    )
    flights = flights_now.join(per_flight, "id", "left").select(*[
        (F.col(c) + F.coalesce("_de", F.lit(0))).cast("int").alias(c) if c == "economy_available" else
        (F.col(c) + F.coalesce("_db", F.lit(0))).cast("int").alias(c) if c == "business_available" else F.col(c)
        for c in schemas.FLIGHTS.fieldNames()
    ])
    ledger, users = _final_wallets(tables, signup, topups, numbered, resolved, wallet, refs, registry)
    return tables.replace(
        flights=flights, bookings=bookings, users=users, wallet_transactions=ledger,
        highest_ids=_highest_ids(tables, sched.decided, numbered),
    )


def _final_wallets(tables, signup, topups, numbered, resolved, wallet, refs, registry):
    after = wallet.select("gseq", _money(F.col("balance_after_cents")).alias("balance_after"))
    top_rows = topups.where(F.col("verdict") == "accepted").join(after, "gseq").select(
        "gseq", "user_id", F.lit("topup").alias("type"), F.col("credit").alias("amount"), "balance_after",
        F.lit(accounts.TOPUP_DESCRIPTION).alias("description"),
        F.when(text.blank("card_last4"), None).otherwise(text.last_four("card_last4")).alias("card_last4"),
        F.col("requested_at").alias("created_at"),
    )
    paid = numbered.where(F.col("method") == "wallet").join(after, "gseq").select(
        "gseq", "user_id", F.lit("payment").alias("type"), F.col("fare").cast(schemas.MONEY_WALLET).alias("amount"),
        "balance_after",
        F.concat(F.lit(PAYMENT_PREFIX), F.coalesce("_number", F.lit("")), F.lit(" — booking "), F.col("booking_ref"))
        .alias("description"),
        F.lit(None).cast("string").alias("card_last4"), F.col("requested_at").alias("created_at"),
    )
    ref_of = registry.select(F.col("id").alias("booking_id"), F.col("booking_ref").alias("_old_ref")).join(
        refs.select(F.col("id").alias("booking_id"), F.col("booking_ref").alias("_new_ref")), "booking_id", "left")
    refunds = resolved.where(F.col("refund").isNotNull()).join(after, "gseq").join(ref_of, "booking_id", "left").select(
        "gseq", "user_id", F.lit("refund").alias("type"), F.col("refund").alias("amount"), "balance_after",
        F.concat(F.lit(REFUND_PREFIX), F.coalesce("_old_ref", "_new_ref")).alias("description"),
        F.lit(None).cast("string").alias("card_last4"), F.col("requested_at").alias("created_at"),
    )
    rows = top_rows.unionByName(paid).unionByName(refunds)
    highest = F.lit(tables.highest_ids.get("wallet_transactions", 0))
    ledger_top = tables.wallet_transactions.agg(F.greatest(F.max("id"), highest).alias("_top"))
    appended = with_sequence(rows.crossJoin(ledger_top), ["gseq"], "id", start=F.col("_top") + 1).select(
        *schemas.WALLET_TRANSACTIONS.fieldNames())
    last = wallet.groupBy("user_id").agg(F.max_by(F.col("balance_after_cents"), F.col("gseq")).alias("_c"))
    users = signup.users.join(last.withColumnRenamed("user_id", "id"), "id", "left").select(*[
        F.when(F.col("_c").isNotNull(), _money(F.col("_c"))).otherwise(F.col(c)).alias(c)
        if c == "wallet_balance" else F.col(c)
        for c in schemas.USERS.fieldNames()
    ])
    return tables.wallet_transactions.unionByName(appended), users
