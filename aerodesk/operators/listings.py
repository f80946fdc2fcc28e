"""Schedule, booking and traveler listings built from equi-joins.

A flight is on the board only when both of its airport codes match an
airport exactly; airports are a small dimension, so Spark broadcasts them
by their measured size. Listings that carry a ``position`` number it with
:func:`aerodesk.functions.sequence.with_sequence`, which ranks across all
tasks instead of funnelling the table through one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodesk.functions import text
from aerodesk.functions.sequence import rank_within, with_sequence
from aerodesk.operators.seats import cabin_map


BOARD_COLUMNS = [
    "id", "flight_number", "origin_code", "destination_code", "departure_time", "arrival_time",
    "economy_price", "business_price", "economy_available", "business_available", "status",
]


def _side(airports: DataFrame, side: str, with_name: bool) -> DataFrame:
    cols = [F.col("code").alias(f"{side}_code"), F.col("city").alias(f"{side}_city")]
    if with_name:
        cols.append(F.col("name").alias(f"{side}_name"))
    return airports.select(*cols)


def routed_flights(flights: DataFrame, airports: DataFrame, with_names: bool = False) -> DataFrame:
    """Flights whose two codes both match an airport, with the airports' cities."""
    return flights.join(_side(airports, "origin", with_names), "origin_code").join(
        _side(airports, "destination", with_names), "destination_code"
    )


def searchable(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights a traveler can find: routed and not cancelled (past ones included)."""
    return routed_flights(flights.where(F.col("status") != "cancelled"), airports)


# ---------------------------------------------------------------- airports


def airport_directory(airports: DataFrame) -> DataFrame:
    """Every airport with its 'City (CODE)' label, numbered by city then code."""
    labelled = airports.select(
        "code", "city", "name", "country",
        F.concat(F.col("city"), F.lit(" ("), F.col("code"), F.lit(")")).alias("label"),
    )
    return with_sequence(labelled, ["city", "code"], "position")


AIRPORT_DIRECTORY_SQL = """
SELECT code, city, name, country, city || ' (' || code || ')' AS label,
       row_number() OVER (ORDER BY city, code) AS position
FROM airports
"""


# ---------------------------------------------------------------- travelers


def traveler_directory(users: DataFrame) -> DataFrame:
    """Travelers with contact details and balance, newest accounts first."""
    listed = users.select("id", "name", "email", "phone", "wallet_balance", "created_at")
    return with_sequence(listed, [F.col("created_at").desc_nulls_first(), F.col("id").desc()], "position")


TRAVELER_DIRECTORY_SQL = """
SELECT id, name, email, phone, wallet_balance, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position
FROM users
"""


# ---------------------------------------------------------------- flights


def flight_board(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every routed flight, any status, with both cities and airport names."""
    board = routed_flights(flights, airports, with_names=True).select(
        *BOARD_COLUMNS, "origin_city", "origin_name", "destination_city", "destination_name"
    )
    return with_sequence(board, ["departure_time", "id"], "position")


FLIGHT_BOARD_SQL = """
SELECT f.id, f.flight_number, f.origin_code, f.destination_code, f.departure_time, f.arrival_time,
       f.economy_price, f.business_price, f.economy_available, f.business_available, f.status,
       o.city AS origin_city, o.name AS origin_name, d.city AS destination_city, d.name AS destination_name,
       row_number() OVER (ORDER BY f.departure_time, f.id) AS position
FROM flights f JOIN airports o ON f.origin_code = o.code JOIN airports d ON f.destination_code = d.code
"""


def search_matches(
    flights: DataFrame,
    airports: DataFrame,
    origin: str | None = None,
    destination: str | None = None,
    date=None,
) -> DataFrame:
    """Searchable flights matching the given filters exactly, unnumbered.

    An empty or missing filter matches everything. The date filter is
    written as a range on ``departure_time`` so it reaches the Parquet scan.
    """
    picked = flights.where(F.col("status") != "cancelled")
    if origin:
        picked = picked.where(F.col("origin_code") == origin)
    if destination:
        picked = picked.where(F.col("destination_code") == destination)
    if date:
        day = F.to_date(F.lit(str(date)))
        start = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))
        picked = picked.where(
            (F.col("departure_time") >= start) & (F.col("departure_time") < start + F.expr("INTERVAL 1 DAY"))
        )
    return routed_flights(picked, airports).select(*BOARD_COLUMNS, "origin_city", "destination_city")


def search_flights(
    flights: DataFrame,
    airports: DataFrame,
    origin: str | None = None,
    destination: str | None = None,
    date=None,
) -> DataFrame:
    """Searchable flights matching the given filters, numbered earliest first."""
    found = search_matches(flights, airports, origin, destination, date)
    return with_sequence(found, ["departure_time", "id"], "position")


SEARCH_FLIGHTS_SQL = """
SELECT f.id, f.flight_number, f.origin_code, f.destination_code, f.departure_time, f.arrival_time,
       f.economy_price, f.business_price, f.economy_available, f.business_available, f.status,
       o.city AS origin_city, d.city AS destination_city,
       row_number() OVER (ORDER BY f.departure_time, f.id) AS position
FROM flights f JOIN airports o ON f.origin_code = o.code JOIN airports d ON f.destination_code = d.code
WHERE f.status <> 'cancelled'
"""


def flight_detail(flights: DataFrame, airports: DataFrame, bookings: DataFrame, ids: DataFrame) -> DataFrame:
    """Board row, seat map per cabin and confirmed seat labels of requested flights.

    ``ids`` holds a ``flight_id`` column. Seat maps are laid out last, from the
    seat counts in each flight's row, so no seat is shuffled or sorted;
    ``taken`` is as long as the flight has confirmed bookings.
    """
    wanted = ids.select(F.col("flight_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    board = routed_flights(flights.join(wanted, "id", "left_semi"), airports)
    taken = (
        bookings.where(F.col("status") == "confirmed")
        .join(wanted.withColumnRenamed("id", "flight_id"), "flight_id", "left_semi")
        .groupBy(F.col("flight_id").alias("id"))
        .agg(F.array_sort(F.collect_list("seat_number")).alias("taken"))
    )
    return board.join(taken, "id", "left").select(
        "id", "flight_number", "origin_city", "destination_city", "departure_time",
        cabin_map("business").alias("business_map"), cabin_map("economy").alias("economy_map"),
        F.coalesce("taken", F.array().cast("array<string>")).alias("taken"),
    )


# ---------------------------------------------------------------- bookings


BOOKING_DETAIL_COLUMNS = [
    "id", "booking_ref", "user_id", "flight_id", "passenger_name", "class", "seat_number", "amount",
    "payment_method", "payment_status", "status", "booked_at",
]


def joined_bookings(bookings: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Bookings whose flight is routed, with flight number, times, codes and cities."""
    route = routed_flights(flights, airports).select(
        F.col("id").alias("flight_id"), "flight_number", "departure_time", "arrival_time",
        "origin_code", "destination_code", "origin_city", "destination_city",
    )
    return bookings.join(route, "flight_id")


def booking_details(bookings: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """All routed bookings with flight and cities, newest first, cancelled included."""
    rows = joined_bookings(bookings, flights, airports).select(
        *BOOKING_DETAIL_COLUMNS, "flight_number", "departure_time", "arrival_time",
        "origin_code", "destination_code", "origin_city", "destination_city",
    )
    return with_sequence(rows, [F.col("booked_at").desc_nulls_first(), F.col("id").desc()], "position")


def traveler_bookings(
    bookings: DataFrame, flights: DataFrame, airports: DataFrame, user_ids: DataFrame | None = None
) -> DataFrame:
    """Each traveler's own routed bookings, newest first within the traveler.

    ``user_ids`` (a ``user_id`` column) limits the list to those travelers;
    by default every traveler is listed. The per-traveler position comes
    from a skew-safe scan, so a travel desk holding a large share of all
    bookings is spread over many tasks.
    """
    if user_ids is not None:
        bookings = bookings.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    rows = joined_bookings(bookings, flights, airports).where(F.col("user_id").isNotNull()).select(
        "user_id", "id", "booking_ref", "flight_number", "status", "booked_at", "origin_city", "destination_city"
    )
    return rank_within(rows, ["user_id"], [F.col("booked_at").desc_nulls_first(), F.col("id").desc()], "position")


def booking_lookup(bookings: DataFrame, flights: DataFrame, airports: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per requested booking id; ``found`` is false for unknown or unrouted ones."""
    wanted = ids.select(F.col("booking_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    found = joined_bookings(bookings.join(wanted, "id", "left_semi"), flights, airports).select(
        "id", F.lit(True).alias("found"), "booking_ref", "status", "payment_status", "flight_number",
        "origin_city", "destination_city",
    )
    return wanted.join(found, "id", "left").select(
        "id", F.coalesce("found", F.lit(False)).alias("found"), "booking_ref", "status", "payment_status",
        "flight_number", "origin_city", "destination_city",
    )


def payment_worklist(bookings: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Routed bookings with a short payment label and whether cash is collectable."""
    return joined_bookings(bookings, flights, airports).select(
        "id", "booking_ref", "passenger_name", "flight_number", "amount",
        text.card_label("payment_method", "card_last4").alias("label"),
        "payment_status",
        ((F.col("payment_status") == "pending") & (F.col("status") == "confirmed")).alias("collectable"),
    )


# ---------------------------------------------------------------- searches


_WILDCARDS = [(o, d, t) for o in (True, False) for d in (True, False) for t in (True, False)]


def match_searches(flights: DataFrame, airports: DataFrame, searches: DataFrame) -> DataFrame:
    """Answer a whole log of searches: match count and earliest match per search.

    Each searchable flight is written under the 8 keys a search could use
    (each filter either its value or "any", as null), and the flights are
    aggregated per key first, so the join meets one row per key however
    many flights an open search matches. Null-safe equality keeps the join
    an equi-join instead of a nested loop.
    """
    base = searchable(flights, airports).select(
        "id", "departure_time", "origin_code", "destination_code", F.to_date("departure_time").alias("day")
    )
    keyed = base.withColumn(
        "_keys",
        F.array(*[
            F.struct(
                (F.col("origin_code") if o else F.lit(None).cast("string")).alias("o"),
                (F.col("destination_code") if d else F.lit(None).cast("string")).alias("d"),
                (F.col("day") if t else F.lit(None).cast("date")).alias("t"),
            )
            for o, d, t in _WILDCARDS
        ]),
    ).select(F.explode("_keys").alias("k"), F.struct("departure_time", "id").alias("first"))
    per_key = keyed.groupBy(
        F.col("k.o").alias("o"), F.col("k.d").alias("d"), F.col("k.t").alias("t")
    ).agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"))

    wanted = searches.dropDuplicates(["request_id"]).select(
        "request_id",
        F.when(text.blank("origin"), None).otherwise(F.col("origin")).alias("so"),
        F.when(text.blank("destination"), None).otherwise(F.col("destination")).alias("sd"),
        F.col("travel_date").alias("st"),
    )
    cond = (
        wanted["so"].eqNullSafe(per_key["o"])
        & wanted["sd"].eqNullSafe(per_key["d"])
        & wanted["st"].eqNullSafe(per_key["t"])
    )
    return wanted.join(per_key, cond, "left").select(
        "request_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("flights_found"),
        F.col("first.id").alias("first_flight_id"),
    )


MATCH_SEARCHES_SQL = """
WITH s AS (
  SELECT DISTINCT request_id, NULLIF(origin, '') AS so, NULLIF(destination, '') AS sd, travel_date AS st
  FROM flight_searches
), f AS (
  SELECT f.id, f.departure_time, f.origin_code, f.destination_code
  FROM flights f JOIN airports o ON f.origin_code = o.code JOIN airports d ON f.destination_code = d.code
  WHERE f.status <> 'cancelled'
), m AS (
  SELECT s.request_id, f.id, f.departure_time FROM s JOIN f
    ON (s.so IS NULL OR s.so = f.origin_code) AND (s.sd IS NULL OR s.sd = f.destination_code)
   AND (s.st IS NULL OR s.st = CAST(f.departure_time AS DATE))
)
SELECT s.request_id, count(m.id) AS flights_found,
       arg_min(m.id, (m.departure_time, m.id)) AS first_flight_id
FROM s LEFT JOIN m ON s.request_id = m.request_id
GROUP BY s.request_id
"""


def quote_fares(flights: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """Current cabin fare of each booking request and whether the wallet falls short."""
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "user_id", "flight_id", "class")
    fares = flights.select(F.col("id").alias("flight_id"), "economy_price", "business_price")
    wallets = users.select(F.col("id").alias("user_id"), F.col("wallet_balance").alias("balance"))
    quoted = reqs.join(fares, "flight_id", "left").join(wallets, "user_id", "left")
    fare = F.when(F.col("class") == "business", F.col("business_price")).otherwise(F.col("economy_price"))
    return quoted.select(
        "request_id", fare.alias("fare"), "balance", (F.col("balance") < fare).alias("wallet_short")
    )


QUOTE_FARES_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, flight_id, class FROM booking_requests)
SELECT r.request_id,
       CASE WHEN r.class = 'business' THEN f.business_price ELSE f.economy_price END AS fare,
       u.wallet_balance AS balance,
       u.wallet_balance < CASE WHEN r.class = 'business' THEN f.business_price ELSE f.economy_price END
         AS wallet_short
FROM r LEFT JOIN flights f ON r.flight_id = f.id LEFT JOIN users u ON r.user_id = u.id
"""
