"""Conversation repair against trying out all edits, one of the conversations far longer than a slice."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from aerodesk.llm.dialogue import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edits string, code int"
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        marks = VISIBLE.findall(text)
        out.append("blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def _all_edits(turns):
    """(cost, letters, repaired turns) of the best repair, from all ways to edit each turn with up to two inserts before it."""
    faults = _faults(turns)
    options = []
    for (role, text), fault in zip(turns, faults):
        own = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            own += [(extra, "K", [(role, text)])] + [(3 + extra, "R", [(r, text)]) for r in ("user", "assistant")]
        options.append(own)
    inserts = [(3 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    found = []

    def extend(i, cost, letters, kept):
        if i == len(turns):
            for c, l, k in inserts:
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept + k)):
                    found.append((cost + c, letters + l, kept + k))
            return
        for (c, l, k), (c2, l2, k2) in product(inserts, options[i]):
            now = "".join(r[:1] or "-" for r, _ in kept + k + k2)
            if re.fullmatch("s?(ua)*u?", now):
                extend(i + 1, cost + c + c2, letters + l + l2, kept + k + k2)

    extend(0, 0, "", [])
    return min(found)


def _digest(kept):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def test_matches_trying_out_all_edits(spark):
    # made-up turns of five roles, some blank, repeated or cut short
    rng = random.Random(5)
    talks = {}
    for conv_id in range(150):
        talks[conv_id] = [(rng.choice(["user", "assistant", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", " \t", "Why? \n", f"{i}!"]))
                          for i in range(rng.randrange(1, 5))]
    rows = [(c, i * 2, r, t, "x", 1) for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in report_repairs(conversations, spark.range(151).withColumnRenamed("id", "conv_id")).collect()}
    for conv_id, talk in talks.items():
        cost, letters, kept = _all_edits(talk)
        r, faults = got[conv_id], _faults(talk)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, letters, _digest(kept)), (talk, r)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == len(talk) - 1
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
    assert tuple(got[150])[1:] == (0, 0, 0, 0, 0, 0, "", _digest([]))


def test_long_conversation_spread_over_slices(spark):
    """A conversation with most of all turns is repaired as if one task had seen all of it."""
    rng = random.Random(6)
    talk = [(rng.choice(["user", "assistant", "system", "tool"]), f"{i}" + rng.choice([".", ".", ""])) for i in range(900)]
    rows = [(7, i, r, t, "x", 1) for i, (r, t) in enumerate(talk)] + [(c, i, "user", "Hm.", "x", 1) for c in range(20) for i in range(2) if c != 7]
    # plain dynamic programme that carries the edits along
    best = {0: (0, "")}
    step = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    free = {0: 2, 1: 2, 2: 3, 3: 2}
    for role, text in talk:
        new, extra = {}, 0 if text[-1] == "." else 3
        for state, (cost, letters) in best.items():
            for n in range(3):
                ways = [(state, 4, "D"), (free[state], 3 + extra, "R")] + ([(step[state, role[0]], extra, "K")] if (state, role[0]) in step else [])
                for after, c, edit in ways:
                    way = (cost + 3 * n + c, letters + "I" * n + edit)
                    new[after] = min(way, new.get(after, way))
                state = free[state]
        best = new
    want = min((cost + 3 * n, letters + "I" * n) for state, (cost, letters) in best.items() for n in [{0: 0, 1: 2, 2: 1, 3: 0}[state]])
    got = report_repairs(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7,)], "conv_id long")).first()
    assert (got.cost, got.audit) == want


def test_odd_rows(spark):
    """Null turns come first, null texts are blank, rows without a conversation are left out, copies count once."""
    rows = [(1, 0, "assistant", "B.", "x", 1), (1, None, "user", "A.", "x", 1), (1, None, "user", "A.", "x", 1), (1, 5, None, None, "x", 1),
            (None, 1, "user", "C.", "x", 1), (2, None, "user", "word " * 200_000 + ".", "x", 1)]
    conversations = spark.createDataFrame(rows, SCHEMA)
    turns = repair_conversations(conversations).collect()
    assert [(r.edit, r.fault, r.new_role) for r in turns if r.conv_id == 1] == [
        ("K", None, "user"), ("D", "duplicate", None), ("K", None, "assistant"), ("D", "blank", None)]
    assert [(r.edit, r.new_role) for r in turns if r.conv_id == 2] == [("K", "user"), ("I", "assistant")]
    report = {r.conv_id: r for r in report_repairs(conversations, conversations).collect()}
    assert report.keys() == {1, 2} and report[1].gaps == 4 and report[2].gaps == 0
    assert repair_conversations(conversations.limit(0)).count() == 0
