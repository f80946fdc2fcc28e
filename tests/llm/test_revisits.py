"""Revisit resolution against a search through all captures, with one address holding a third of them."""

from __future__ import annotations

import datetime as dt
import random

from aerodesk.llm.revisits import PERMITTED_HEADERS, resolve_revisits

SCHEMA = "record_id long, type string, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string, address string"


def _agree(new: dict, old: dict) -> bool:
    for name in ("etag", "last-modified"):
        if name in new and name in old:
            return new[name].removeprefix("W/") == old[name].removeprefix("W/")
    return True


def test_matches_a_search_through_all_captures(spark):
    rng = random.Random(9)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(900):
        page = 0 if i % 3 == 0 else rng.randrange(60)
        revisit = rng.random() < 0.5
        headers = {"date": str(i), "content-type": f"t{i}"}
        if rng.random() < 0.7:
            headers["etag"] = rng.choice(["", "W/"]) + rng.choice("ab")
        if rng.random() < 0.5:
            headers["last-modified"] = rng.choice("xy")
        url = rng.choice(["http://a.example/{}", "https://www.A.example:443/{}/#top", "a.example/{}?utm_source=x"]).format(page)
        rows.append((i, "revisit" if revisit else "response", url, start + dt.timedelta(minutes=rng.randrange(300)),
                     304 if revisit else rng.choice([200, 200, 404]), headers, None if revisit else f"d{i}", "x", page))
    want = {}
    for i, kind, _, at, _, headers, _, _, page in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[1] == "response" and r[4] == 200 and r[8] == page and r[3] <= at]
        last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
        if last is None:
            want[i] = (None, "missing", None, None)
        elif not _agree(headers, last[5]):
            want[i] = (None, "changed", None, None)
        else:
            want[i] = (last[0], "resolved", last[6], last[5] | {k: v for k, v in headers.items() if k in PERMITTED_HEADERS})
    odd = [(2000, "revisit", None, start, 304, None, None, "x"), (2001, "revisit", "a.example/0", None, 304, {}, None, "x"),
           (None, "revisit", "b.example", start, None, None, None, "x"), (2002, "response", None, start, 200, None, "d", "x")]
    captures = spark.createDataFrame([r[:8] for r in rows] + odd, SCHEMA)
    got = {r.record_id: tuple(r)[1:] for r in resolve_revisits(captures).collect()}
    assert {k: got.pop(k) for k in (2000, 2001, None)} == {k: (None, "missing", None, None) for k in (2000, 2001, None)}
    assert got == want
    assert len({w[1] for w in want.values()}) == 3
    assert resolve_revisits(captures.limit(0)).count() == 0
