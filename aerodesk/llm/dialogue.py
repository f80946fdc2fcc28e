"""Repairing the turn structure of conversations.

A well-formed conversation is an optional system turn followed by pairs of a
user and an assistant turn. Damaged ones are repaired by the cheapest edits:
Keep a turn, give it another role (Rerole), Delete it, or Insert an empty one.

The rule has four states (nothing yet, after system, after user, after
assistant). Cost vectors over these states run forward from the start and
backward from the end of a conversation and meet in the middle. The state in
which the best whole repair crosses the middle splits it into two smaller
repairs, and so on (Hirschberg's method), so memory grows with the number of
turns, not with the number of turns times edits.

The same split spreads a long conversation over tasks: turns are dealt out in
slices of about equal size, each slice of a shared conversation is summed up
by a four-by-four table, and the states at the slices' borders follow from
those tables alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodesk.session import cut_lineage

RETYPE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3

_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}  # (state, role initial) -> state
_FREE = (2, 2, 3, 2)  # the state after a turn whose role may be chosen
_CLOSING = (0, 2, 1, 0)  # turns to insert at the end of a conversation
_INITIALS = "sua"
_KEY = ["conv_id", "turn", "role", "text_hash"]
_SPACE = r"\x20\x09-\x0D"

Steps = list[list[tuple[int, int, str]]]  # for each state: (next state, cost, edits) of one turn


def _steps(initial: str, truncated: bool) -> Steps:
    """The cheapest, then ASCII-least, edits that lead over one turn from each state to each other."""
    table, extra = [], TRUNCATED_COST * truncated
    for state in range(4):
        best: dict[int, tuple[int, str]] = {}
        for inserted in range(3):
            options = [(state, DELETE_COST, "D"), (_FREE[state], RETYPE_COST + extra, "R")]
            if (state, initial) in _NEXT:
                options.append((_NEXT[state, initial], extra, "K"))
            for after, cost, edit in options:
                found = (cost + INSERT_COST * inserted, "I" * inserted + edit)
                best[after] = min(found, best.get(after, found))
            state = _FREE[state]
        table.append([(after, *found) for after, found in best.items()])
    return table


# by code: twice the place of the role's initial in _INITIALS (3: another one), plus 1 if truncated
_STEPS = [_steps(initial, truncated) for initial in (*_INITIALS, "") for truncated in (False, True)]


def _forward(codes: Iterable[int], start: int) -> tuple[list[float], list[int]]:
    """Cost of reaching each state from ``start``, and the order of the states by their ASCII-least edits.

    No edits of one state start those of another, since all hold one letter
    per turn besides inserts and end with it. So their order decides between
    equally cheap repairs whatever follows.
    """
    cost: list[float] = [inf] * 4
    cost[start], rank = 0, [0] * 4
    for code in codes:
        best: list[tuple] = [(inf, 4, "")] * 4
        for state, steps in enumerate(_STEPS[code]):
            if cost[state] < inf:
                for after, step, edits in steps:
                    best[after] = min(best[after], (cost[state] + step, rank[state], edits))
        cost = [b[0] for b in best]
        order = sorted(range(4), key=lambda s: best[s][1:])
        rank = [order.index(s) for s in range(4)]
    return cost, rank


def _backward(codes: Iterable[int], end: int) -> list[float]:
    """Cost of reaching ``end`` from each state; ``codes`` come last turn first."""
    cost: list[float] = [inf] * 4
    cost[end] = 0
    for code in codes:
        cost = [min(step + cost[after] for after, step, _ in steps) for steps in _STEPS[code]]
    return cost


def _crossing(cost: list[float], rank: list[int], rest: Iterable[float]) -> int:
    """The state in which the cheapest, then ASCII-least, repair crosses."""
    return min(range(4), key=lambda s, rest=list(rest): (cost[s] + rest[s], rank[s]))


def _edits(codes: bytes, start: int, end: int) -> list[str]:
    """For each turn, the edits from ``start`` to ``end``: inserts before it, then its own letter."""
    if len(codes) == 1:
        return [next(edits for after, _, edits in _STEPS[codes[0]][start] if after == end)]
    middle = len(codes) // 2
    left, right = codes[:middle], codes[middle:]
    state = _crossing(*_forward(left, start), _backward(reversed(right), end))
    return _edits(left, start, state) + _edits(right, state, end)


def _close(cost: list[float], rank: list[int]) -> int:
    return _crossing(cost, rank, (INSERT_COST * n for n in _CLOSING))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[tuple]]]:
    """(slice, conversation, rows) for each conversation in a slice."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:2] != current:
                if rows:
                    yield *current, rows
                current, rows = row[:2], []
            rows.append(row)
    if rows:
        yield *current, rows


def _borders(dealt: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """(slice, conversation) -> first and last state, for conversations that several slices share.

    At most two conversations of a slice go on in another one, so what comes
    to the driver is bounded by the number of slices.
    """
    ends = sorted(tuple(r) for r in dealt.groupBy("slice").agg(F.min("conv_id"), F.max("conv_id")).collect())
    shared = {last for (_, _, last), (_, first, _) in zip(ends, ends[1:]) if last == first}
    if not shared:
        return {}

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, conv_id, rows in _segments(batches):
            tables = [_forward([row[-1] for row in rows], start) for start in range(4)]
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([at], pa.int32()), "conv_id": pa.array([conv_id], pa.int64()),
                "cost": pa.array([[c for cost, _ in tables for c in cost]], pa.list_(pa.float64())),
                "rank": pa.array([[r for _, rank in tables for r in rank]], pa.list_(pa.int32())),
            })

    rows = dealt.where(F.col("conv_id").isin(shared)).select("slice", *_KEY, "code")
    parts: dict[int, list] = {}
    for r in sorted(rows.mapInArrow(sum_up, "slice int, conv_id long, cost array<double>, rank array<int>").collect()):
        parts.setdefault(r.conv_id, []).append(r)
    found = {}
    for conv_id, tables in parts.items():
        cost, rank, origins = [0, inf, inf, inf], [0] * 4, []
        for t in tables:
            best = [min((cost[p] + t.cost[4 * p + q], rank[p], t.rank[4 * p + q], p) for p in range(4)) for q in range(4)]
            cost, origins = [b[0] for b in best], [*origins, [b[3] for b in best]]
            order = sorted(range(4), key=lambda q: best[q][1:3])
            rank = [order.index(q) for q in range(4)]
        state = _close(cost, rank)
        for t, origin in zip(reversed(tables), reversed(origins)):
            found[t.slice, conv_id] = (origin[state], state)
            state = origin[state]
    return found


def _planned(sound: DataFrame) -> DataFrame:
    """Edits of the turns that are neither blank nor repeated: ``edits`` up to each turn, ``after`` it at the end."""
    slices = int(sound.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sound.repartitionByRange(slices, *_KEY).sortWithinPartitions(*_KEY).withColumn("slice", F.spark_partition_id())
    dealt = cut_lineage(dealt)
    borders = _borders(dealt)
    last = {conv_id: at for at, conv_id in sorted(borders)}
    schema = dealt.select(*_KEY, F.lit("").alias("edits"), F.lit(0).alias("after")).schema

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, out = to_arrow_schema(schema), []
        for at, conv_id, rows in _segments(batches):
            codes = bytes(row[-1] for row in rows)
            start, end = borders.get((at, conv_id)) or (0, _close(*_forward(codes, 0)))
            edits = _edits(codes, start, end)
            out += [(*row[1:-1], e, 0) for row, e in zip(rows, edits)]
            if last.get(conv_id, at) == at:
                out[-1] = (*out[-1][:-1], _CLOSING[end])
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return dealt.select("slice", *_KEY, "code").mapInArrow(plan, schema)


_REPAIR = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (conv_id, turn, role, text) with its edit, and the inserted turns.

    Returns conv_id, turn, role, text, fault, edit and new_role. ``fault`` is
    the first that holds of ``blank`` (no visible character), ``duplicate``
    (role and text seen earlier in the conversation) and ``truncated`` (does
    not end with a full stop, question or exclamation mark). ``edit`` is K, R,
    D or I; blank and duplicate turns are always deleted. ``new_role`` is the
    role after the repair, null for deleted turns. Inserted turns have an
    empty text and a null turn and role. Of equally cheap repairs, the one
    whose letters come first in ASCII order is taken.

    Turns are ordered by ``turn``, nulls first, then by role and a hash of
    the text. A null role or text counts as one space. Rows without a conv_id
    belong to no conversation and are left out. All rows of a conversation
    lie in one partition of the result, in the order of the repair, and pass
    through its task one at a time.
    """
    blank_if_null = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), blank_if_null("role"), blank_if_null("text"))
    turns = turns.select("*", F.xxhash64("text").alias("text_hash"))
    whole = F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    place = F.position(F.substring("role", 1, 1), F.lit(_INITIALS)) - 1
    initial = F.when((F.col("role") == "") | (place < 0), len(_INITIALS)).otherwise(place)
    seen = turns.where(F.col("text").rlike(f"[^{_SPACE}]")).select(*_KEY, (2 * initial + F.when(whole, 0).otherwise(1)).alias("code"))
    # a turn met again, at the same turn number or later, is a duplicate; the groups hold one row for each task
    first = seen.groupBy("conv_id", "role", "text_hash").agg(F.min(F.struct("turn", "code")).alias("first"))
    sound = first.select("conv_id", F.col("first.turn").alias("turn"), "role", "text_hash", F.col("first.code").alias("code"))
    planned = _planned(sound)

    nothing = F.lit(None)
    rows = planned.select(*_KEY, F.lit(0).alias("kind"), nothing.cast("string").alias("text"), "edits", "after").unionByName(
        turns.select(*_KEY, F.lit(1).alias("kind"), "text", nothing.cast("string").alias("edits"), nothing.cast("int").alias("after")))
    slices = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = rows.repartition(slices, "conv_id").sortWithinPartitions(*_KEY, "kind")
    schema = turns.sparkSession.createDataFrame([], _REPAIR).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        conversation, state, closing, edits = None, 0, 0, None

        def chosen() -> str:
            nonlocal state
            state = _FREE[state]
            return "user" if state == 2 else "assistant"

        def finish() -> Iterator[tuple]:
            for _ in range(closing):
                yield conversation, None, None, "", None, "I", chosen()

        for batch in batches:
            out = []
            for conv_id, turn, role, _, kind, text, planned_edits, after in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conversation:
                    out += finish()
                    conversation, state, closing, edits = conv_id, 0, 0, None
                if kind == 0:
                    edits, closing = planned_edits, after
                    continue
                if edits is None:  # met before or blank: only first visible turns have a plan
                    out.append((conv_id, turn, role, text, "duplicate" if text.strip(" \t\n\v\f\r") else "blank", "D", None))
                    continue
                out += [(conv_id, None, None, "", None, "I", chosen()) for _ in edits[:-1]]
                edit, edits = edits[-1], None
                new_role = None
                if edit == "K":
                    state, new_role = _NEXT[state, role[0]], role
                elif edit == "R":
                    new_role = chosen()
                cut = text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"
                out.append((conv_id, turn, role, text, "truncated" if cut else None, edit, new_role))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
        rest = list(finish())
        if rest:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rest), arrow)], schema=arrow)

    return together.mapInArrow(apply, schema)


class _Report:
    """Figures of one conversation, added up turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.low, self.high, self.turns = conv_id, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.before, self.audit, self.digest, self.kept = 0, 0, None, [], hashlib.sha256(), 0

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        if edit != "I":
            if turn is not None and turn != self.high:
                self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += {"K": 0, "R": RETYPE_COST, "I": INSERT_COST, "D": DELETE_COST}[edit]
        self.cost += TRUNCATED_COST * (fault == "truncated" and edit != "D")
        self.audit.append(edit)
        if new_role is not None:
            self.digest.update(("\n" * (self.kept > 0) + f"{new_role}:{text}").encode("utf-8", "replace"))
            self.kept += 1

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


_SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def report_repairs(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of ``conv_ids``: what was wrong with it and how it was repaired.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts
    neighbouring turns whose roles may not follow each other. ``cost`` is that
    of the repair and ``audit`` its letters in order. ``repaired_sha256`` is
    the digest of the repaired turns, ``role:text`` joined by line ends. A
    conversation without turns has zeros, no letters and the digest of an
    empty text.
    """
    schema = conversations.sparkSession.createDataFrame([], _SUMMARY).schema

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, report = to_arrow_schema(schema), None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or report.conv_id != conv_id:
                    done += [report.row()] if report else []
                    report = _Report(conv_id)
                report.add(*turn)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if report:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(report.row(), arrow)], schema=arrow)

    found = repair_conversations(conversations).mapInArrow(sum_up, schema)
    whole = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    default = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return whole.join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, default.get(name, F.lit(0).cast("long"))).alias(name) for name in schema.names[1:]])
