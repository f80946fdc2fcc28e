"""Runnable change jobs: apply a request log to the state tables and keep a verdict per request.

Each job reads the current tables and one request log from ``location``,
computes the verdicts and the changed tables, and writes the changed tables
together with the verdicts as one new version. The returned verdicts are
read back from that version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.operators import accounts, admission, booking_actions, rebooking, repairs, request_log, reseating, schedule, versions
from aerodesk.session import measured_steps, new_folder
from aerodesk.sources.tables import read_handled, read_requests, read_tables, read_version, write_version


def _commit(spark: SparkSession, label: str, verdicts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    folder = new_folder(spark, label)
    write_version(spark, folder, {**tables, "verdicts": verdicts})
    return read_version(spark, folder, "verdicts")


def run_create_flights(spark: SparkSession, location: str) -> DataFrame:
    r = schedule.create_flights(read_tables(spark, location), read_requests(spark, location, "schedule_requests"))
    verdicts = r.verdicts.select("request_id", "verdict", "flight_id")
    return _commit(spark, "create-flights", verdicts, {"flights": r.tables.flights})


def run_update_flights(spark: SparkSession, location: str) -> DataFrame:
    r = schedule.update_flights(read_tables(spark, location), read_requests(spark, location, "schedule_requests"))
    verdicts = r.verdicts.select("request_id", "flight_id", "verdict")
    return _commit(spark, "update-flights", verdicts, {"flights": r.tables.flights})


def run_delete_flights(spark: SparkSession, location: str) -> DataFrame:
    r = schedule.delete_flights(read_tables(spark, location), read_requests(spark, location, "schedule_requests"))
    verdicts = r.verdicts.select("request_id", "flight_id", "verdict", "bookings_removed")
    return _commit(spark, "delete-flights", verdicts, {"flights": r.tables.flights, "bookings": r.tables.bookings})


def run_apply_schedule_requests(spark: SparkSession, location: str) -> DataFrame:
    r = schedule.apply_schedule(read_tables(spark, location), read_requests(spark, location, "schedule_requests"))
    verdicts = r.verdicts.select("request_id", "action", "verdict")
    return _commit(spark, "schedule", verdicts, {"flights": r.tables.flights, "bookings": r.tables.bookings})


def run_register_travelers(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    r = accounts.register_travelers(t.users, read_requests(spark, location, "signup_requests"))
    return _commit(spark, "signups", r.verdicts, {"users": r.users})


def run_top_up_wallets(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    r = accounts.top_up_wallets(t.users, t.wallet_transactions, read_requests(spark, location, "topup_requests"))
    verdicts = r.verdicts.select("request_id", "user_id", "verdict", "amount", "balance_after")
    return _commit(spark, "topups", verdicts, {"users": r.users, "wallet_transactions": r.ledger})


def _actions(spark: SparkSession, location: str, fn, label: str, columns: list[str]) -> DataFrame:
    r = fn(read_tables(spark, location), read_requests(spark, location, "booking_actions"))
    t = r.tables
    return _commit(spark, label, r.verdicts.select(*columns), {
        "bookings": t.bookings, "flights": t.flights, "users": t.users, "wallet_transactions": t.wallet_transactions,
    })


def run_cancel_bookings(spark: SparkSession, location: str) -> DataFrame:
    return _actions(spark, location, booking_actions.cancel_bookings, "cancellations",
                    ["request_id", "booking_id", "verdict", "refund"])


def run_mark_paid(spark: SparkSession, location: str) -> DataFrame:
    r = booking_actions.mark_paid(read_tables(spark, location), read_requests(spark, location, "booking_actions"))
    verdicts = r.verdicts.select("request_id", "booking_id", "verdict", "payment_status")
    return _commit(spark, "mark-paid", verdicts, {"bookings": r.tables.bookings})


def run_apply_booking_actions(spark: SparkSession, location: str) -> DataFrame:
    return _actions(spark, location, booking_actions.apply_booking_actions, "booking-actions",
                    ["request_id", "action", "verdict", "refund"])


def run_rebook_cancelled_flights(spark: SparkSession, location: str) -> DataFrame:
    """Find other seats for the passengers of cancelled flights; the outcome for each booking."""
    r = rebooking.rebook_cancelled_flights(read_tables(spark, location))
    t = r.tables
    folder = new_folder(spark, "rebookings")
    write_version(spark, folder, {
        "bookings": t.bookings, "flights": t.flights, "users": t.users, "wallet_transactions": t.wallet_transactions, "outcomes": r.outcomes,
    })
    return read_version(spark, folder, "outcomes")


def run_reseat_passengers(spark: SparkSession, location: str) -> DataFrame:
    """Give every passenger of a coming flight a seat of their own; each booking that changed or has none."""
    t = read_tables(spark, location)
    r = reseating.reseat_passengers(t.flights, t.bookings)
    folder = new_folder(spark, "reseated")
    write_version(spark, folder, {"bookings": r.bookings, "changes": r.changes})
    return read_version(spark, folder, "changes")


def run_repair_totals(spark: SparkSession, location: str) -> DataFrame:
    """Correct drifted seat counters and wallet balances; every stored total that was wrong."""
    r = repairs.repair_totals(read_tables(spark, location))
    folder = new_folder(spark, "repaired-totals")
    write_version(spark, folder, {"flights": r.tables.flights, "users": r.tables.users, "changes": r.changes})
    return read_version(spark, folder, "changes")


def run_admit_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Verdict, payment method and fare of every booking request; nothing is written."""
    with measured_steps(spark):
        return admission.admit_bookings(read_tables(spark, location), read_requests(spark, location, "booking_requests")).verdicts.checkpoint()


def _book(spark: SparkSession, location: str) -> tuple[admission.Admission, admission.Posting]:
    tables = read_tables(spark, location)
    admitted = admission.admit_bookings(tables, read_requests(spark, location, "booking_requests"))
    return admitted, admission.post_bookings(tables, admitted.decided)


def run_post_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Post accepted requests as bookings and write all changed tables under one new folder."""
    folder = new_folder(spark, "post-bookings")
    with measured_steps(spark):
        _, posting = _book(spark, location)
        t = posting.tables
        write_version(spark, folder, {
            "bookings": t.bookings, "flights": t.flights, "users": t.users,
            "wallet_transactions": t.wallet_transactions, "new_bookings": posting.bookings,
        })
    return read_version(spark, folder, "new_bookings")


def run_book_seats(spark: SparkSession, location: str) -> DataFrame:
    """Decide, post and write one new version; verdicts carry the new booking id and reference."""
    with measured_steps(spark):
        admitted, posting = _book(spark, location)
        verdicts = admitted.verdicts.join(
            posting.bookings.select("request_id", F.col("id").alias("booking_id"), "booking_ref"), "request_id", "left"
        ).select("request_id", "verdict", "booking_id", "booking_ref")
        t = posting.tables
        return _commit(spark, "book-seats", verdicts, {
            "bookings": t.bookings, "flights": t.flights, "users": t.users, "wallet_transactions": t.wallet_transactions,
        })


def apply_pending_requests(spark: SparkSession, state: str, logs: str, before: dt.datetime | None = None, months: bool = False) -> str:
    """Apply the requests in folder ``logs`` that the tables in folder ``state`` do not contain yet.

    With ``before``, only requests made before that time are applied. Writes
    the five tables, the list of handled requests and the highest ids given as
    one version, split by month if ``months``, and returns its folder, which
    serves as ``state`` of the next run. A request is applied once, however
    often its log is given, and ids of deleted rows are never given again.
    """
    handled = read_handled(spark, state)
    with measured_steps(spark):
        pending = {}
        for name in request_log.LOGS:
            requests = read_requests(spark, logs, name)
            due = requests.where(F.col("requested_at") < F.lit(before)) if before else requests
            pending[name] = due.join(handled.where(F.col("log") == name), "request_id", "left_anti")
        r = request_log.apply_request_log(read_tables(spark, state), pending)
        highest = spark.createDataFrame(sorted(r.tables.highest_ids.items()), "table_name string, id long")
        frames = {**r.tables.as_dict(), "handled": handled.unionByName(r.verdicts), "highest_ids": highest}
        return write_version(spark, new_folder(spark, "request-log"), frames, months)


def run_apply_request_log(spark: SparkSession, location: str) -> DataFrame:
    """Apply all five logs in one serial order; the verdict of every request handled so far."""
    return read_version(spark, apply_pending_requests(spark, location, location), "handled")


def run_compare_versions(spark: SparkSession, location: str) -> DataFrame:
    """What the nightly run over the logs in ``location`` changes in its tables."""
    new = apply_pending_requests(spark, location, location)
    return versions.compare_versions(read_tables(spark, location), read_tables(spark, new))
