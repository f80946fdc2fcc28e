"""Runnable loading, quality, document and dashboard jobs.

Jobs that persist something write to a fresh folder from
:func:`aerodesk.session.new_folder` and return a result read back from what
they wrote, so the returned rows are exactly the rows on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodesk.operators import documents, quality, reports, seats, travelers
from aerodesk.session import cut_lineage, new_folder
from aerodesk.sources import loading
from aerodesk.sources.tables import read_requests, read_table, read_tables

# ---------------------------------------------------------------- documents


def run_boarding_passes(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return documents.boarding_passes(t.bookings, t.flights, t.airports)


def run_receipts(spark: SparkSession, location: str) -> DataFrame:
    t = read_tables(spark, location)
    return documents.receipts(t.bookings, t.flights, t.airports)


def run_timetable(spark: SparkSession, location: str) -> DataFrame:
    return documents.timetable(read_table(spark, location, "flights"), read_table(spark, location, "airports"))


def run_issue_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write every boarding pass and receipt, each kind to its own new folder."""
    t = read_tables(spark, location)
    kinds = {
        "boarding_pass": documents.boarding_passes(t.bookings, t.flights, t.airports),
        "receipt": documents.receipts(t.bookings, t.flights, t.airports),
    }
    counts = []
    for kind, rows in kinds.items():
        folder = new_folder(spark, f"documents-{kind}")
        rows.write.mode("errorifexists").parquet(folder)
        counts.append(
            spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("documents"))
            .select(F.lit(kind).alias("kind"), "documents")
        )
    return counts[0].unionByName(counts[1])


# ---------------------------------------------------------------- quality


def run_check_constraints(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_constraints(read_tables(spark, location))


def run_screen_checkouts(spark: SparkSession, location: str) -> DataFrame:
    return quality.screen_checkouts(read_requests(spark, location, "booking_requests"))


def run_load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read the tables with their declared schemas, copy them unchanged, list violations.

    A stored column of another type or a missing column fails the read.
    The copies and the violation list go to one new folder; the copies are
    annotated once, and both the violation list and the counts come from
    that annotation.
    """
    tables = read_tables(spark, location)
    folder = new_folder(spark, "load-tables")
    for name, df in tables.as_dict().items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    copies = read_tables(spark, folder)
    annotated = {name: cut_lineage(df.select("_problems")) for name, df in quality.annotate(copies).items()}
    quality.violations_of(annotated).write.mode("errorifexists").parquet(f"{folder}/violations")
    return quality.error_counts_of(annotated)


def run_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count every integrity problem and write each detail list to a new folder."""
    t = read_tables(spark, location)
    folder = new_folder(spark, "integrity-audit")
    details = {
        "violations": quality.check_constraints(t),
        "seats": seats.reconcile_seats(t.flights, t.bookings),
        "wallets": travelers.reconcile_wallets(t.users, t.wallet_transactions),
        "ledger": travelers.running_balance(t.wallet_transactions),
    }
    for name, df in details.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    back = {name: spark.read.parquet(f"{folder}/{name}") for name in details}
    return quality.audit_counts(back["violations"], back["seats"], back["wallets"], back["ledger"])


# ---------------------------------------------------------------- loading


def run_write_tables(spark: SparkSession, location: str) -> DataFrame:
    folder = new_folder(spark, "tables")
    loading.write_tables(read_tables(spark, location), folder)
    return loading.written_counts(spark, folder)


def run_expand_schedule(spark: SparkSession, location: str) -> DataFrame:
    return loading.expand_schedule(read_requests(spark, location, "schedule_templates"))


def run_load_if_absent(spark: SparkSession, location: str) -> DataFrame:
    """Seed template flights whose number is free, write the new flights table, return it."""
    flights = read_table(spark, location, "flights")
    candidates = loading.schedule_candidates(read_requests(spark, location, "schedule_templates"))
    folder = new_folder(spark, "flights")
    loading.load_if_absent(flights, candidates).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def run_opening_balances(spark: SparkSession, location: str) -> DataFrame:
    """Append opening rows to the ledger in a new folder and return the new rows."""
    users = read_table(spark, location, "users")
    ledger = read_table(spark, location, "wallet_transactions")
    rows = loading.opening_balances(users, ledger)
    folder = new_folder(spark, "wallet_transactions")
    ledger.unionByName(rows).write.mode("errorifexists").parquet(folder)
    top = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return spark.read.parquet(folder).crossJoin(top).where(F.col("id") > F.col("_top")).drop("_top")


def run_dedupe_requests(spark: SparkSession, location: str) -> DataFrame:
    """Write each deduplicated log to a new folder and list every request in application order."""
    folder = new_folder(spark, "requests")
    logs = {}
    for name in loading.REQUEST_LOGS:
        raw = read_requests(spark, location, name)
        loading.dedupe(raw).write.mode("errorifexists").parquet(f"{folder}/{name}")
        logs[name] = raw
    return loading.dedupe_requests(logs)


# ---------------------------------------------------------------- dashboard


def booking_cube(bookings: DataFrame) -> DataFrame:
    """Bookings summed by (flight, booking day, class, status, payment status).

    One scan of the bookings feeds every dashboard panel; the cube has one
    row per combination actually booked, far fewer rows than bookings.
    """
    return bookings.groupBy(
        "flight_id", F.to_date("booked_at").alias("day"), "class", "status", "payment_status"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))


def admin_dashboard(flights: DataFrame, users: DataFrame, bookings: DataFrame) -> DataFrame:
    """All dashboard panels as (panel, label, metric, value) rows from one set of tables.

    Bookings are read once into :func:`booking_cube`, which is materialised
    and shared by the overview, trend, route and class panels.
    """
    value = "decimal(20,2)"
    cube = cut_lineage(booking_cube(bookings))
    confirmed = cube.where(F.col("status") == "confirmed")
    paid = F.col("payment_status") == "paid"

    def rows(df: DataFrame, panel: str, label, metrics: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast(value).alias("value")) for m in metrics
        ]))
        return df.select(F.lit(panel).alias("panel"), label.alias("label"), stacked.alias("m")).select(
            "panel", "label", "m.metric", "m.value"
        )

    headline = (
        flights.agg(F.count(F.lit(1)).alias("flights"))
        .crossJoin(users.agg(F.count(F.lit(1)).alias("users")))
        .crossJoin(confirmed.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("bookings"),
            F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0)).alias("revenue"),
        ))
    )
    first, last = reports.trend_days()
    calendar = bookings.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    ) if first <= last else bookings.sparkSession.createDataFrame([], "day date")
    per_day = confirmed.groupBy("day").agg(F.sum("n").alias("b"), F.sum(F.when(paid, F.col("amount"))).alias("r"))
    trend = calendar.join(per_day, "day", "left").select(
        F.date_format("day", "yyyy-MM-dd").alias("day"), F.coalesce("b", F.lit(0)).alias("bookings"),
        F.coalesce("r", F.lit(0)).alias("revenue"),
    )
    route_of = flights.select(F.col("id").alias("flight_id"), "origin_code", "destination_code")
    routes = (
        confirmed.groupBy("flight_id").agg(F.sum("n").alias("n")).join(route_of, "flight_id")
        .groupBy("origin_code", "destination_code").agg(F.sum("n").alias("bookings"))
        .orderBy(F.col("bookings").desc(), F.col("origin_code").asc_nulls_last(),
                 F.col("destination_code").asc_nulls_last())
        .limit(6)
    )
    classes = confirmed.groupBy("class").agg(F.sum("n").alias("bookings"))
    panels = [
        rows(headline, "overview", F.lit(""), ["flights", "users", "bookings", "revenue"]),
        rows(trend, "trend", F.col("day"), ["bookings", "revenue"]),
        rows(routes, "routes",
             F.concat(F.coalesce("origin_code", F.lit("")), F.lit("-"), F.coalesce("destination_code", F.lit(""))),
             ["bookings"]),
        rows(classes, "classes", F.col("class"), ["bookings"]),
        rows(reports.occupancy(flights), "occupancy", F.col("flight_number"),
             ["total_seats", "booked_seats", "remaining"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def run_admin_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Refresh every panel from one listing of the table files and write each panel.

    The three tables are resolved once and shared by all panels, so every
    panel sees the same files; the panels are written together, split by
    panel, and read back.
    """
    flights = read_table(spark, location, "flights")
    users = read_table(spark, location, "users")
    bookings = read_table(spark, location, "bookings")
    folder = new_folder(spark, "dashboard")
    admin_dashboard(flights, users, bookings).write.mode("errorifexists").partitionBy("panel").parquet(folder)
    return spark.read.schema(
        "label string, metric string, value decimal(20,2), panel string"
    ).parquet(folder).select("panel", "label", "metric", "value")


def migrate_wallet_tables(spark: SparkSession, users: DataFrame, bookings: DataFrame) -> DataFrame:
    """Migrate legacy users and bookings, write them with an empty ledger, return the bookings.

    Safe to repeat: running it on its own output writes the same rows.
    """
    users2, bookings2, ledger = loading.migrate_wallet(users, bookings)
    folder = new_folder(spark, "migrated")
    users2.write.mode("errorifexists").parquet(f"{folder}/users.parquet")
    bookings2.write.mode("errorifexists").parquet(f"{folder}/bookings.parquet")
    ledger.write.mode("errorifexists").parquet(f"{folder}/wallet_transactions.parquet")
    return read_table(spark, folder, "bookings").select("id", "payment_method", "payment_status", "status", "amount")
