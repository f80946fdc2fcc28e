"""Change jobs agree with one-at-a-time handling and keep the state invariants."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

import serial_model
from aerodesk.operators import accounts, admission, booking_actions, reports, schedule
from aerodesk.session import new_folder
from aerodesk.sources import loading, schemas
from aerodesk.sources.tables import Tables, read_requests, read_tables


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_admission_matches_serial_handling(spark, folder):
    expected = serial_model.admit(folder)
    got = admission.admit_bookings(read_tables(spark, folder), read_requests(spark, folder, "booking_requests"))
    rows = {r.request_id: (r.verdict, r.method, r.fare) for r in got.verdicts.collect()}
    assert rows.keys() == expected.keys()
    for rid, (verdict, method, fare) in expected.items():
        assert rows[rid][:2] == (verdict, method), rid
        assert (rows[rid][2] is None) == (fare is None)
        if fare is not None:
            assert decimal.Decimal(rows[rid][2]) == fare


@pytest.mark.parametrize("actions", [None, {"create"}, {"update"}, {"delete"}])
def test_schedule_matches_serial_handling(spark, folder, actions):
    expected = serial_model.schedule(folder, actions)
    reqs = read_requests(spark, folder, "schedule_requests")
    if actions:
        reqs = reqs.where(F.col("action").isin(sorted(actions)))
    got = schedule.apply_schedule(read_tables(spark, folder), reqs)
    rows = {r.request_id: (r.verdict, r.flight_id) for r in got.verdicts.collect()}
    assert {k: v[0] for k, v in rows.items()} == {k: v[0] for k, v in expected.items()}
    for rid, (verdict, fid) in expected.items():
        if verdict == "accepted":
            assert rows[rid][1] == fid


def test_topups_match_serial_handling(spark, folder):
    expected = serial_model.topups(folder)
    t = read_tables(spark, folder)
    got = accounts.top_up_wallets(t.users, t.wallet_transactions, read_requests(spark, folder, "topup_requests"))
    rows = {r.request_id: (r.verdict, r.amount, r.balance_after) for r in got.verdicts.collect()}
    assert rows == expected


def test_book_seats_keeps_invariants(spark, sf_small):
    t = read_tables(spark, sf_small)
    admitted = admission.admit_bookings(t, read_requests(spark, sf_small, "booking_requests"))
    posted = admission.post_bookings(t, admitted.decided)
    new = posted.bookings
    accepted = admitted.verdicts.where(F.col("verdict") == "accepted").count()
    assert new.count() == accepted
    # No seat label on a flight gains a second confirmed booking through this run.
    before = t.bookings.where(F.col("status") == "confirmed").select("flight_id", "seat_number")
    assert new.join(before, ["flight_id", "seat_number"], "left_semi").count() == 0
    assert new.groupBy("flight_id", "seat_number").count().where("count > 1").count() == 0
    # Counters fall by exactly the accepted requests and this run never pushes one below zero.
    old = t.flights.select("id", F.col("economy_available").alias("e0"), F.col("business_available").alias("b0"))
    now = posted.tables.flights.select("id", "economy_available", "business_available")
    taken = new.groupBy(F.col("flight_id").alias("id")).agg(
        F.count_if(F.col("class") == "business").alias("b"), F.count_if(F.col("class") != "business").alias("e")
    )
    check = old.join(now, "id").join(taken, "id", "left").fillna(0, ["b", "e"])
    assert check.where((F.col("economy_available") != F.col("e0") - F.col("e"))
                       | (F.col("business_available") != F.col("b0") - F.col("b"))).count() == 0
    assert check.where(((F.col("e") > 0) & (F.col("economy_available") < 0))
                       | ((F.col("b") > 0) & (F.col("business_available") < 0))).count() == 0
    # Wallets fall by the accepted wallet fares and never go negative; one payment row each.
    wallet = new.where(F.col("payment_method") == "wallet")
    assert posted.tables.wallet_transactions.count() == t.wallet_transactions.count() + wallet.count()
    debits = wallet.groupBy(F.col("user_id").alias("id")).agg(F.sum("amount").alias("d"))
    users = t.users.select("id", F.col("wallet_balance").alias("w0")).join(
        posted.tables.users.select("id", "wallet_balance"), "id").join(debits, "id")
    assert users.where(F.col("wallet_balance") != F.col("w0") - F.col("d")).count() == 0
    assert users.where(F.col("wallet_balance") < 0).count() == 0
    refs = posted.tables.bookings.select("booking_ref")
    assert refs.distinct().count() == refs.count()


# Made-up tables and requests for the worked booking sequence.
def _sequence_tables(spark) -> Tables:
    when = dt.datetime(2026, 5, 1, 9, 0)
    flights = spark.createDataFrame(
        [(f, f"HX-{f}", "Halcyra Air", "AAA", "BBB", when, when + dt.timedelta(hours=2),
          decimal.Decimal("100.00"), decimal.Decimal("250.00"), 2, 1, 2, 1, "scheduled", when) for f in (1, 2)],
        schemas.FLIGHTS,
    )
    users = spark.createDataFrame(
        [(1, "Ada One", "ada@example.test", None, decimal.Decimal("150.00"), when),
         (2, "Bo Two", "bo@example.test", None, decimal.Decimal("0.00"), when)],
        schemas.USERS,
    )
    airports = spark.createDataFrame(
        [("AAA", "Alpha", "Alpha Airport", "Here"), ("BBB", "Beta", "Beta Airport", "There")], schemas.AIRPORTS
    )
    return Tables(
        airports=airports, flights=flights, users=users,
        bookings=spark.createDataFrame([], schemas.BOOKINGS),
        wallet_transactions=spark.createDataFrame([], schemas.WALLET_TRANSACTIONS),
    )


def _requests(spark):
    rows = [
        (2, 1, "economy", "2A", "wallet"), (1, 1, "economy", "2A", "wallet"), (2, 1, "economy", "2A", "cash"),
        (1, 2, "economy", "2A", "wallet"), (2, 2, "economy", "2A", "card"), (2, 1, "premium", "9Z", "voucher"),
        (1, 1, "economy", "2B", "card"), (1, 1, "business", "2A", "card"), (1, 9, "economy", "2A", "cash"),
        (9, 2, "economy", "2B", "cash"), (1, 2, "economy", "", "cash"),
    ]
    start = dt.datetime(2026, 4, 1, 8, 0)
    data = [
        (i + 1, start + dt.timedelta(minutes=i), u, f, "Passenger", 30, None, None, c, s, m, "4242",
         None, None, None, None)
        for i, (u, f, c, s, m) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.BOOKING_REQUESTS)


def test_worked_booking_sequence(spark):
    t = _sequence_tables(spark)
    admitted = admission.admit_bookings(t, _requests(spark))
    verdicts = {r.request_id: r.verdict for r in admitted.verdicts.collect()}
    assert verdicts == {
        1: "insufficient_funds", 2: "accepted", 3: "seat_taken", 4: "insufficient_funds", 5: "accepted",
        6: "accepted", 7: "sold_out", 8: "seat_taken", 9: "flight_not_found", 10: "user_not_found",
        11: "missing_fields",
    }
    posted = admission.post_bookings(t, admitted.decided)
    after = posted.tables
    head = reports.overview(after.flights, after.users, after.bookings).first()
    assert (head.bookings, head.revenue) == (3, decimal.Decimal("200.00"))
    split = {r["class"]: r.bookings for r in reports.class_split(after.bookings).collect()}
    assert split == {"economy": 2, "premium": 1}
    sixth = posted.bookings.where("request_id = 6").first()
    assert (sixth.payment_method, sixth.payment_status, sixth.amount) == ("cash", "pending", decimal.Decimal("100.00"))
    assert {r.id: r.wallet_balance for r in after.users.collect()} == {1: decimal.Decimal("50.00"), 2: 0}

    ids = {r.request_id: r.id for r in posted.bookings.collect()}
    when = dt.datetime(2026, 6, 1, 8, 0)
    actions = spark.createDataFrame(
        [(1, when, "cancel", ids[2]), (2, when + dt.timedelta(minutes=1), "cancel", ids[2]),
         (3, when + dt.timedelta(minutes=2), "cancel", ids[5])],
        schemas.BOOKING_ACTIONS,
    )
    done = booking_actions.apply_booking_actions(after, actions)
    got = {r.request_id: (r.verdict, r.refund) for r in done.verdicts.collect()}
    assert got == {1: ("accepted", decimal.Decimal("100.00")), 2: ("already_cancelled", 0), 3: ("accepted", 0)}
    assert {r.id: r.wallet_balance for r in done.tables.users.collect()}[1] == decimal.Decimal("150.00")
    assert reports.overview(done.tables.flights, done.tables.users, done.tables.bookings).first().revenue == 0
    assert done.tables.flights.where("id = 1").first().economy_available == 1


def test_topup_amount_rules(spark):
    t = _sequence_tables(spark)
    start = dt.datetime(2026, 4, 1)
    amounts = ["0", "-5", "abc", "1000000", "1000000.01", " 12.345 ", "1e3", "1,000", "٣", None]
    reqs = spark.createDataFrame(
        [(i + 1, start + dt.timedelta(minutes=i), 1, a, None) for i, a in enumerate(amounts)], schemas.TOPUP_REQUESTS
    )
    got = accounts.top_up_wallets(t.users, t.wallet_transactions, reqs)
    verdicts = [r.verdict for r in got.verdicts.orderBy("request_id").collect()]
    assert verdicts == [
        "invalid_amount", "invalid_amount", "invalid_amount", "accepted", "over_limit", "accepted", "accepted",
        "invalid_amount", "invalid_amount", "invalid_amount",
    ]
    amounts_ok = [r.amount for r in got.verdicts.where("verdict = 'accepted'").orderBy("request_id").collect()]
    assert amounts_ok == [decimal.Decimal("1000000.00"), decimal.Decimal("12.35"), decimal.Decimal("1000.00")]


def test_signup_emails_are_case_sensitive(spark):
    t = _sequence_tables(spark)
    start = dt.datetime(2026, 4, 1)
    reqs = spark.createDataFrame(
        [(1, start, "A", "a@example.test", ""), (2, start + dt.timedelta(minutes=1), "B", "A@example.test", None),
         (3, start + dt.timedelta(minutes=2), "C", "a@example.test", None),
         (4, start + dt.timedelta(minutes=3), "", "x@example.test", None)],
        schemas.SIGNUP_REQUESTS,
    )
    got = accounts.register_travelers(t.users, reqs)
    assert [(r.verdict, r.user_id) for r in got.verdicts.orderBy("request_id").collect()] == [
        ("accepted", 3), ("accepted", 4), ("email_taken", None), ("missing_fields", None)
    ]
    assert got.users.where("id = 3").first().phone is None


def test_mark_paid_twice_changes_nothing(spark, sf_small):
    t = read_tables(spark, sf_small)
    actions = read_requests(spark, sf_small, "booking_actions")
    once = booking_actions.mark_paid(t, actions).tables
    twice = booking_actions.mark_paid(once, actions).tables
    assert once.bookings.exceptAll(twice.bookings).count() == 0


def test_seed_load_is_idempotent(spark, sf_small):
    flights = read_tables(spark, sf_small).flights
    candidates = loading.schedule_candidates(read_requests(spark, sf_small, "schedule_templates"))
    once = loading.load_if_absent(flights, candidates)
    folder = new_folder(spark, "seed-test")
    once.write.parquet(folder)
    again = loading.load_if_absent(spark.read.parquet(folder), candidates)
    assert again.count() == spark.read.parquet(folder).count()
    numbers = spark.read.parquet(folder).groupBy("flight_number").count().where("count > 1")
    assert numbers.count() == flights.groupBy("flight_number").count().where("count > 1").count()


def test_opening_balances_run_twice_add_nothing(spark, sf_small):
    t = read_tables(spark, sf_small)
    rows = loading.opening_balances(t.users, t.wallet_transactions)
    assert loading.opening_balances(t.users, t.wallet_transactions.unionByName(rows)).count() == 0


def test_migration_is_idempotent(spark, sf_small):
    t = read_tables(spark, sf_small)
    users, bookings, ledger = loading.migrate_wallet(t.users.drop("wallet_balance"), t.bookings.drop("payment_status"))
    users2, bookings2, _ = loading.migrate_wallet(users, bookings)
    assert bookings.exceptAll(bookings2).count() == 0 and users.exceptAll(users2).count() == 0
    assert ledger.count() == 0 and bookings.count() == t.bookings.count()
    assert bookings.where((F.col("payment_method") == "card") & (F.col("payment_status") != "paid")).count() == 0


def test_write_tables_round_trip(spark, sf_small):
    t = read_tables(spark, sf_small)
    folder = new_folder(spark, "write-test")
    loading.write_tables(t, folder)
    back = loading.read_written(spark, folder)
    for name, df in t.as_dict().items():
        other = back.as_dict()[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name


def test_request_log_matches_serial_handling(spark, folder):
    from aerodesk.operators import request_log

    expected = serial_model.request_log(folder)
    logs = {name: read_requests(spark, folder, name) for name in request_log.LOGS}
    got = request_log.apply_request_log(read_tables(spark, folder), logs)
    rows = {(r.log, r.request_id): r.verdict for r in got.verdicts.collect()}
    assert rows == expected
    ledger = got.tables.wallet_transactions
    assert ledger.select("id").distinct().count() == ledger.count()


def test_absent_rows_keeps_existing_keys_and_first_new_row(spark):
    target = spark.createDataFrame([("AAA", "x")], "code string, city string")
    rows = spark.createDataFrame(
        [("AAA", "y", 1), ("BBB", "b2", 2), ("BBB", "b1", 1), ("CCC", "c", 5)], "code string, city string, n int"
    )
    got = sorted(tuple(r) for r in loading.absent_rows(target, rows, "code", ["n"]).collect())
    assert got == [("BBB", "b1", 1), ("CCC", "c", 5)]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_text_formats_read_with_declared_schema(spark, sf_small, fmt):
    from aerodesk.sources.tables import FORMAT_OPTIONS, read_table

    folder = new_folder(spark, f"{fmt}-test")
    original = read_table(spark, sf_small, "bookings")
    original.write.format(fmt).options(**FORMAT_OPTIONS[fmt]).save(f"{folder}/bookings.{fmt}")
    back = read_table(spark, folder, "bookings", fmt)
    assert back.schema == original.schema
    assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_dashboard_panels_equal_the_single_reports(spark, sf_small):
    from aerodesk.plans.maintenance import admin_dashboard

    t = read_tables(spark, sf_small)
    board = {(r.panel, r.label, r.metric): r.value for r in admin_dashboard(t.flights, t.users, t.bookings).collect()}
    head = reports.overview(t.flights, t.users, t.bookings).first()
    assert board[("overview", "", "revenue")] == head.revenue and board[("overview", "", "bookings")] == head.bookings
    for r in reports.daily_trend(t.bookings).collect():
        assert board[("trend", r.day, "bookings")] == r.bookings and board[("trend", r.day, "revenue")] == r.revenue
    for r in reports.top_routes(t.flights, t.bookings).collect():
        label = f"{r.origin_code or ''}-{r.destination_code or ''}"
        assert board[("routes", label, "bookings")] == r.bookings
    for r in reports.class_split(t.bookings).collect():
        assert board[("classes", r["class"], "bookings")] == r.bookings
    assert sum(1 for k in board if k[0] == "occupancy") == 3 * reports.occupancy(t.flights).count()
