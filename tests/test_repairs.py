"""Repairing totals is final: a second run reports only what could not be written."""

from __future__ import annotations

from aerodesk.operators.repairs import repair_totals
from aerodesk.sources.tables import read_tables


def test_second_run_returns_the_rest(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        tables = read_tables(spark, folder)
        first = repair_totals(tables)
        again = repair_totals(first.tables)
        left = {tuple(r) for r in first.changes.where("not repaired").collect()}
        assert {tuple(r) for r in again.changes.collect()} == left
        assert first.changes.where("repaired").count() > 0
        changed = {r.id for r in first.changes.where("repaired and table_name = 'users'").collect()}
        before = {r.id: r for r in tables.users.collect()}
        assert {r.id for r in first.tables.users.collect() if r != before[r.id]} == changed
