"""Wallet events of a traveler with most of all events: only those after the first shortfall are handled one by one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerodesk.operators.accounts import from_first_shortfall
from aerodesk.operators.request_log import _contested_wallets

SCHEMA = "user_id long, gseq long, kind int, cents long, debits boolean, opening long"


def test_outcomes_equal_a_plain_loop(spark):
    rng = random.Random(3)
    opening = {1: 60_000, **{u: rng.randrange(0, 500) for u in range(2, 40)}}
    rows = []
    for gseq in range(1500):
        user = 1 if rng.random() < 0.6 else rng.randrange(2, 40)
        credit = rng.random() < 0.3
        rows.append((user, gseq, int(credit), rng.randrange(1, 300), not credit and rng.random() < 0.95, opening[user]))
    balance, want = dict(opening), {}
    for user, gseq, credit, cents, debits, _ in rows:
        ok = bool(credit) or balance[user] >= cents
        balance[user] += cents if credit else -cents if ok and debits else 0
        want[gseq] = (ok, balance[user])
    events = spark.createDataFrame(rows, SCHEMA)
    got = {r.gseq: (r.funds_ok, r.balance_after_cents) for r in _contested_wallets(events).collect()}
    assert got == {g: w for g, w in want.items() if g in got} and len(got) > 1400
    assert {g for g, (ok, _) in want.items() if not ok} == {g for g, (ok, _) in got.items() if not ok}

    ready = events.where("user_id = 1").select("user_id", "gseq", "opening", F.expr("if(kind = 0, cents, null)").alias("cents"),
                                               F.expr("if(kind = 1, cents, if(debits, -cents, 0))").alias("change"))
    late = {r.gseq for r in from_first_shortfall(ready, "gseq").where("late").collect()}
    refused = [g for g, (ok, _) in want.items() if not ok and rows[g][0] == 1]
    assert len(late) < 900 and set(refused) <= late
