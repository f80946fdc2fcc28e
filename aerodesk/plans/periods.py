"""Closing the books period by period.

Each period's run continues from the tables that the last one stored, takes
in the requests made before the period's end, and reports closing figures
read from the tables it stored itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.operators.request_log import LOGS
from aerodesk.plans.changes import apply_pending_requests
from aerodesk.sources.tables import read_handled, read_requests, read_version

DEFAULT_CUTS = (dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1))


def _received(spark: SparkSession, logs: str, before: dt.datetime | None) -> DataFrame:
    """Number of different requests made before a time, all of them without one."""
    made = [read_requests(spark, logs, name).select(F.lit(name).alias("log"), "request_id", "requested_at") for name in LOGS]
    every = reduce(DataFrame.unionByName, made)
    due = every.where(F.col("requested_at") < F.lit(before)) if before else every
    return due.select("log", "request_id").distinct().agg(F.count("*").alias("received"))


def _closing_figures(spark: SparkSession, folder: str, since: dt.datetime | None, before: dt.datetime | None) -> DataFrame:
    """Bookings and revenue of one period, and the state of wallets and ledger at its end."""
    booked = read_version(spark, folder, "bookings").where("status = 'confirmed' and booked_at is not null")
    if since:
        booked = booked.where(F.col("booked_at") >= F.lit(since))
    if before:
        booked = booked.where(F.col("booked_at") < F.lit(before))
    sales = booked.agg(
        F.count("*").alias("bookings"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "paid", F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    wallets = read_version(spark, folder, "users").agg(F.coalesce(F.sum("wallet_balance"), F.lit(0)).cast("decimal(22,2)").alias("wallet_total"))
    return sales.crossJoin(wallets).crossJoin(read_version(spark, folder, "wallet_transactions").agg(F.count("*").alias("ledger_rows")))


def close_periods(spark: SparkSession, state: str, logs: str, cuts: tuple[dt.datetime, ...] = DEFAULT_CUTS) -> tuple[DataFrame, str]:
    """Apply the logs in one run up to each of ``cuts`` (ascending) and a last run for the rest.

    Returns one row of figures for each run, and the folder of the last
    version. ``received`` counts the different requests delivered to a run,
    ``handled`` those that no earlier run had handled and ``accepted`` those
    of them accepted. Bookings and revenue are those booked within the period.
    The last tables are the same whatever the cuts.
    """
    rows, since = [], None
    counts = [F.count("*").alias("n"), F.count_if(F.col("verdict") == "accepted").alias("ok")]
    for run, cut in enumerate([*cuts, None], 1):
        earlier = read_handled(spark, state).agg(*[c.alias(f"earlier_{i}") for i, c in enumerate(counts)])
        state = apply_pending_requests(spark, state, logs, cut, months=True)
        # all of these are single rows
        figures = _received(spark, logs, cut).crossJoin(read_handled(spark, state).agg(*counts)).crossJoin(earlier).crossJoin(
            _closing_figures(spark, state, since, cut))
        rows.append(figures.select(
            F.lit(run).alias("run"), "received", (F.col("n") - F.col("earlier_0")).alias("handled"), (F.col("ok") - F.col("earlier_1")).alias("accepted"),
            "bookings", "revenue", "wallet_total", "ledger_rows"))
        since = cut
    return reduce(DataFrame.unionByName, rows), state


def run_close_periods(spark: SparkSession, location: str) -> DataFrame:
    """Closing figures of each period, from the tables and logs in one folder."""
    return close_periods(spark, location, location)[0]
