"""Plain-Python model: handle requests one at a time, exactly as the rules are written.

Slow and single-threaded on purpose; the Spark jobs must agree with it on
the small test tables.
"""

from __future__ import annotations

import decimal
import os

import pandas as pd


def _load(folder, name: str) -> pd.DataFrame:
    """A table from a folder of Parquet files, or from a dict of pandas frames."""
    if isinstance(folder, dict):
        return folder[name]
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _blank(v) -> bool:
    v = _none(v)
    return v is None or v == ""


def _ordered(df: pd.DataFrame) -> list[dict]:
    df = df.drop_duplicates(subset=["request_id"]).sort_values(["requested_at", "request_id"])
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def admit(folder: str) -> dict[int, tuple[str, str, object]]:
    flights = {int(r["id"]): dict(r) for r in _load(folder, "flights").to_dict("records")}
    users = {int(r["id"]): decimal.Decimal(str(r["wallet_balance"])) for r in _load(folder, "users").to_dict("records")}
    bookings = _load(folder, "bookings")
    taken = {
        (int(f), s) for f, s, st in zip(bookings["flight_id"], bookings["seat_number"], bookings["status"])
        if st == "confirmed" and _none(f) is not None
    }
    out = {}
    for r in _ordered(_load(folder, "booking_requests")):
        cabin = "business" if r["class"] == "business" else "economy"
        method = r["payment_method"] if r["payment_method"] in ("card", "wallet", "cash") else "cash"
        uid, fid = r["user_id"], r["flight_id"]
        verdict = None
        if uid in (None, 0) or fid in (None, 0) or any(_blank(r[c]) for c in ("passenger_name", "class", "seat_number")):
            verdict = "missing_fields"
        elif int(fid) not in flights:
            verdict = "flight_not_found"
        else:
            f = flights[int(fid)]
            avail_key = f"{cabin}_available"
            fare = decimal.Decimal(str(f[f"{cabin}_price"]))
            if f[avail_key] <= 0:
                verdict = "sold_out"
            elif (int(fid), r["seat_number"]) in taken:
                verdict = "seat_taken"
            elif int(uid) not in users:
                verdict = "user_not_found"
            elif method == "wallet" and users[int(uid)] < fare:
                verdict = "insufficient_funds"
            elif (
                len(r["passenger_name"]) > 120 or len(r["class"]) > 20 or len(r["seat_number"]) > 6
                or (r["passenger_gender"] is not None and len(r["passenger_gender"]) > 20)
                or (r["passenger_email"] is not None and len(r["passenger_email"]) > 150)
            ):
                verdict = "invalid"
            else:
                verdict = "accepted"
                f[avail_key] -= 1
                taken.add((int(fid), r["seat_number"]))
                if method == "wallet":
                    users[int(uid)] -= fare
                out[int(r["request_id"])] = (verdict, method, fare)
                continue
        out[int(r["request_id"])] = (verdict, method, None)
    return out


def schedule(folder: str, actions: set[str] | None = None) -> dict[int, tuple[str, object]]:
    """Verdict and resulting flight id per schedule request."""
    flights = {int(r["id"]): r["flight_number"] for r in _load(folder, "flights").to_dict("records")}
    codes = set(_load(folder, "airports")["code"])
    next_id = max(flights) + 1 if flights else 1
    out = {}
    reqs = _load(folder, "schedule_requests")
    if actions is not None:
        reqs = reqs[reqs["action"].isin(actions)]

    def too_long(v, n):
        return v is not None and len(v) > n

    for r in _ordered(reqs):
        a, rid = r["action"], int(r["request_id"])
        number, o, d = r["flight_number"], r["origin_code"], r["destination_code"]
        if a == "create":
            if any(_blank(x) for x in (number, o, d)) or r["departure_time"] is None or r["arrival_time"] is None:
                out[rid] = ("missing_fields", None)
            elif o == d:
                out[rid] = ("same_airport", None)
            elif r["economy_price"] is None or r["business_price"] is None or too_long(number, 20) \
                    or too_long(o, 4) or too_long(d, 4):
                out[rid] = ("invalid", None)
            elif number in flights.values():
                out[rid] = ("duplicate_number", None)
            elif o not in codes or d not in codes:
                out[rid] = ("invalid", None)
            else:
                flights[next_id] = number
                out[rid] = ("accepted", next_id)
                next_id += 1
        elif a == "update":
            fid = r["flight_id"]
            if fid is None or int(fid) not in flights:
                out[rid] = ("flight_not_found", fid)
            elif (
                number is None or r["departure_time"] is None or r["arrival_time"] is None
                or r["economy_price"] is None or r["business_price"] is None or too_long(number, 20)
                or too_long(o, 4) or too_long(d, 4) or too_long(r["status"], 20)
                or (o is not None and o not in codes) or (d is not None and d not in codes)
                or any(n == number and k != int(fid) for k, n in flights.items())
            ):
                out[rid] = ("invalid", fid)
            else:
                flights[int(fid)] = number
                out[rid] = ("accepted", fid)
        elif a == "delete":
            fid = r["flight_id"]
            if fid is None or int(fid) not in flights:
                out[rid] = ("flight_not_found", fid)
            else:
                del flights[int(fid)]
                out[rid] = ("accepted", fid)
        else:
            out[rid] = ("unknown_action", r["flight_id"])
    return out


def topups(folder: str) -> dict[int, tuple[str, object, object]]:
    import re

    pattern = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    users = {int(r["id"]): decimal.Decimal(str(r["wallet_balance"])) for r in _load(folder, "users").to_dict("records")}
    out = {}
    for r in _ordered(_load(folder, "topup_requests")):
        raw = r["amount"]
        value = None
        if raw is not None and pattern.match(raw) and raw.strip().isascii():
            value = decimal.Decimal(raw.strip())
        rid = int(r["request_id"])
        if value is None or value <= 0:
            out[rid] = ("invalid_amount", None, None)
        elif value > 1_000_000:
            out[rid] = ("over_limit", None, None)
        elif r["user_id"] is None or int(r["user_id"]) not in users:
            out[rid] = ("user_not_found", None, None)
        else:
            amount = value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            users[int(r["user_id"])] += amount
            out[rid] = ("accepted", amount, users[int(r["user_id"])])
    return out


ALL_LOGS = ["booking_actions", "booking_requests", "schedule_requests", "signup_requests", "topup_requests"]


def request_log(folder: str, logs: list[str] | None = None) -> dict[tuple[str, int], str]:
    """Verdict per (log, request_id) when the logs (all five by default) are handled in one serial order."""
    import re

    number = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    codes = set(_load(folder, "airports")["code"])
    flights = {}
    for r in _load(folder, "flights").to_dict("records"):
        flights[int(r["id"])] = {
            "number": r["flight_number"], "e": decimal.Decimal(str(r["economy_price"])),
            "b": decimal.Decimal(str(r["business_price"])),
            "avail": {"economy": int(r["economy_available"]), "business": int(r["business_available"])},
        }
    users = {int(r["id"]): decimal.Decimal(str(r["wallet_balance"])) for r in _load(folder, "users").to_dict("records")}
    emails = set(_load(folder, "users")["email"])
    bookings = {}
    held: dict[tuple[int, str], int] = {}
    for r in _load(folder, "bookings").to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        bookings[int(r["id"])] = {
            "flight": None if r["flight_id"] is None else int(r["flight_id"]), "user": r["user_id"],
            "cabin": "business" if r["class"] == "business" else "economy", "seat": r["seat_number"],
            "status": r["status"], "paid": r["payment_status"], "method": r["payment_method"],
            "amount": decimal.Decimal(str(r["amount"])),
        }
        if r["status"] == "confirmed" and r["flight_id"] is not None:
            key = (int(r["flight_id"]), r["seat_number"])
            held[key] = held.get(key, 0) + 1
    next_flight = max(flights) + 1
    next_user = max(users) + 1
    next_booking = max(bookings) + 1
    events = []
    for log in logs or ALL_LOGS:
        for r in _ordered(_load(folder, log)):
            events.append((r["requested_at"], int(r["request_id"]), log, r))
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    out = {}

    def too_long(v, n):
        return v is not None and len(v) > n

    for _, rid, log, r in events:
        if log == "schedule_requests":
            a, num, o, d = r["action"], r["flight_number"], r["origin_code"], r["destination_code"]
            if a == "create":
                if any(_blank(x) for x in (num, o, d)) or r["departure_time"] is None or r["arrival_time"] is None:
                    v = "missing_fields"
                elif o == d:
                    v = "same_airport"
                elif r["economy_price"] is None or r["business_price"] is None or too_long(num, 20) \
                        or too_long(o, 4) or too_long(d, 4):
                    v = "invalid"
                elif any(f["number"] == num for f in flights.values()):
                    v = "duplicate_number"
                elif o not in codes or d not in codes:
                    v = "invalid"
                else:
                    v = "accepted"
                    es = r["economy_seats"] if r["economy_seats"] not in (None, 0) else 24
                    bs = r["business_seats"] if r["business_seats"] not in (None, 0) else 8
                    flights[next_flight] = {
                        "number": num, "e": decimal.Decimal(str(r["economy_price"])),
                        "b": decimal.Decimal(str(r["business_price"])),
                        "avail": {"economy": int(es), "business": int(bs)},
                    }
                    next_flight += 1
            elif a == "update":
                fid = r["flight_id"]
                if fid is None or int(fid) not in flights:
                    v = "flight_not_found"
                elif (
                    num is None or r["departure_time"] is None or r["arrival_time"] is None
                    or r["economy_price"] is None or r["business_price"] is None or too_long(num, 20)
                    or too_long(o, 4) or too_long(d, 4) or too_long(r["status"], 20)
                    or (o is not None and o not in codes) or (d is not None and d not in codes)
                    or any(f["number"] == num and k != int(fid) for k, f in flights.items())
                ):
                    v = "invalid"
                else:
                    v = "accepted"
                    f = flights[int(fid)]
                    f["number"] = num
                    f["e"] = decimal.Decimal(str(r["economy_price"]))
                    f["b"] = decimal.Decimal(str(r["business_price"]))
            elif a == "delete":
                fid = r["flight_id"]
                if fid is None or int(fid) not in flights:
                    v = "flight_not_found"
                else:
                    v = "accepted"
                    del flights[int(fid)]
                    for bid in [k for k, b in bookings.items() if b["flight"] == int(fid)]:
                        b = bookings.pop(bid)
                        if b["status"] == "confirmed":
                            held[(b["flight"], b["seat"])] -= 1
            else:
                v = "unknown_action"
        elif log == "signup_requests":
            if _blank(r["name"]) or _blank(r["email"]):
                v = "missing_fields"
            elif r["email"] in emails:
                v = "email_taken"
            elif too_long(r["name"], 120) or too_long(r["email"], 150) or too_long(r["phone"], 30):
                v = "invalid"
            else:
                v = "accepted"
                emails.add(r["email"])
                users[next_user] = decimal.Decimal("0")
                next_user += 1
        elif log == "topup_requests":
            raw = r["amount"]
            value = None
            if raw is not None and number.match(raw) and raw.strip().isascii():
                value = decimal.Decimal(raw.strip())
            if value is None or value <= 0:
                v = "invalid_amount"
            elif value > 1_000_000:
                v = "over_limit"
            elif r["user_id"] is None or int(r["user_id"]) not in users:
                v = "user_not_found"
            else:
                v = "accepted"
                users[int(r["user_id"])] += value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        elif log == "booking_requests":
            cabin = "business" if r["class"] == "business" else "economy"
            method = r["payment_method"] if r["payment_method"] in ("card", "wallet", "cash") else "cash"
            uid, fid = r["user_id"], r["flight_id"]
            if uid in (None, 0) or fid in (None, 0) or any(
                    _blank(r[c]) for c in ("passenger_name", "class", "seat_number")):
                v = "missing_fields"
            elif int(fid) not in flights:
                v = "flight_not_found"
            else:
                f = flights[int(fid)]
                fare = f["b"] if cabin == "business" else f["e"]
                if f["avail"][cabin] <= 0:
                    v = "sold_out"
                elif held.get((int(fid), r["seat_number"]), 0) > 0:
                    v = "seat_taken"
                elif int(uid) not in users:
                    v = "user_not_found"
                elif method == "wallet" and users[int(uid)] < fare:
                    v = "insufficient_funds"
                elif (
                    len(r["passenger_name"]) > 120 or len(r["class"]) > 20 or len(r["seat_number"]) > 6
                    or too_long(r["passenger_gender"], 20) or too_long(r["passenger_email"], 150)
                ):
                    v = "invalid"
                else:
                    v = "accepted"
                    f["avail"][cabin] -= 1
                    held[(int(fid), r["seat_number"])] = held.get((int(fid), r["seat_number"]), 0) + 1
                    if method == "wallet":
                        users[int(uid)] -= fare
                    bookings[next_booking] = {
                        "flight": int(fid), "user": int(uid), "cabin": cabin, "seat": r["seat_number"],
                        "status": "confirmed", "paid": "pending" if method == "cash" else "paid",
                        "method": method, "amount": fare,
                    }
                    next_booking += 1
        else:
            a, bid = r["action"], r["booking_id"]
            if a not in ("cancel", "mark_paid"):
                v = "unknown_action"
            elif bid is None or int(bid) not in bookings:
                v = "booking_not_found"
            elif a == "mark_paid":
                v = "accepted"
                bookings[int(bid)]["paid"] = "paid"
            elif bookings[int(bid)]["status"] == "cancelled":
                v = "already_cancelled"
            else:
                v = "accepted"
                b = bookings[int(bid)]
                b["status"] = "cancelled"
                if b["flight"] in flights:
                    flights[b["flight"]]["avail"][b["cabin"]] += 1
                if b["flight"] is not None:
                    held[(b["flight"], b["seat"])] = held.get((b["flight"], b["seat"]), 0) - 1
                if b["method"] == "wallet" and b["paid"] == "paid" and b["user"] is not None \
                        and int(b["user"]) in users:
                    users[int(b["user"])] += b["amount"]
        out[(log, rid)] = v
    return out
