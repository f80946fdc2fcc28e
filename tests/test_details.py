"""Flight pages, written documents and the integrity audit against plain lookups in the tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from aerodesk.plans import maintenance, read_only
from aerodesk.session import OUTPUT_DIR_CONF, new_folder


def _read(folder: str, name: str) -> list[dict]:
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(params=["small", "odd"])
def folder(request, sf_small, odd_dir):
    return {"small": sf_small, "odd": odd_dir}[request.param]


def test_flight_pages(spark, folder):
    cities = {a["code"]: a["city"] for a in _read(folder, "airports")}
    taken = defaultdict(list)
    for b in _read(folder, "bookings"):
        if b["status"] == "confirmed":
            taken[b["flight_id"]].append(b["seat_number"])
    asked = {r["flight_id"] for r in _read(folder, "booking_requests")}
    flights = [f for f in _read(folder, "flights") if f["id"] in asked and f["origin_code"] in cities and f["destination_code"] in cities]
    got = read_only.run_flight_detail(spark, folder).collect()
    assert {r.id for r in got} == {f["id"] for f in flights} and got
    pages = {r.id: r for r in got}
    for f in flights:
        page = pages[f["id"]]
        assert page.taken == sorted(s for s in taken[f["id"]] if s is not None)
        assert (page.origin_city, page.destination_city) == (cities[f["origin_code"]], cities[f["destination_code"]])
        maps = (page.business_map, page.economy_map)
        assert tuple(map(len, maps)) == (max(f["business_seats"] or 0, 0), max(f["economy_seats"] or 0, 0))
        assert len({*page.business_map, *page.economy_map}) == sum(map(len, maps))


def test_flight_pages_shuffle_no_seats(spark, sf_small):
    plan = read_only.run_flight_detail(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan  # a row for each seat would be sorted by flight


def test_documents_are_written_for_every_listed_booking(spark, folder):
    out = new_folder(spark, "issued")
    before = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.set(OUTPUT_DIR_CONF, out)
    try:
        counts = {r.kind: r.documents for r in maintenance.run_issue_documents(spark, folder).collect()}
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)
    listed = read_only.run_booking_details(spark, folder).count()
    assert counts == {"boarding_pass": listed, "receipt": listed} and listed
    written = {name.split("-")[1]: spark.read.parquet(os.path.join(out, name)) for name in os.listdir(out)}
    refs = sorted(r[0] or "" for r in read_only.run_booking_details(spark, folder).select("booking_ref").collect())
    for rows in written.values():
        assert sorted(r[0] or "" for r in rows.select("booking_ref").collect()) == refs


def test_integrity_audit_counts_the_detail_lists(spark, folder):
    got = {r.check_name: r.violations for r in maintenance.run_integrity_audit(spark, folder).collect()}
    found = maintenance.run_check_constraints(spark, folder).collect()
    seats = read_only.run_reconcile_seats(spark, folder).collect()
    assert got == {
        "constraint_errors": sum(r.severity == "error" for r in found),
        "constraint_warnings": sum(r.severity == "warning" for r in found),
        "counter_mismatches": sum(r.counter_ok is False for r in seats),
        "double_sold_seats": sum(r.double_sold or 0 for r in seats),
        "off_map_bookings": sum(r.off_map or 0 for r in seats),
        "wallet_mismatches": sum(r.balance_ok is False for r in read_only.run_reconcile_wallets(spark, folder).collect()),
        "ledger_mismatches": sum(r.matches is False for r in read_only.run_running_balance(spark, folder).collect()),
    }
