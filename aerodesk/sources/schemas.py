"""Declared schemas of the five state tables and the request logs.

The state tables mirror the reservation database: column names, Spark
types, NOT NULL columns, text length limits, keys and value domains.
Everything else in the package relies on these declarations, so a table
is always read with its declared schema and never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_FARE = T.DecimalType(10, 2)
MONEY_WALLET = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(20, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRPORTS = _struct(
    ("code", T.StringType()),
    ("city", T.StringType()),
    ("name", T.StringType()),
    ("country", T.StringType()),
)

FLIGHTS = _struct(
    ("id", T.LongType()),
    ("flight_number", T.StringType()),
    ("airline_name", T.StringType()),
    ("origin_code", T.StringType()),
    ("destination_code", T.StringType()),
    ("departure_time", TS),
    ("arrival_time", TS),
    ("economy_price", MONEY_FARE),
    ("business_price", MONEY_FARE),
    ("economy_seats", T.IntegerType()),
    ("business_seats", T.IntegerType()),
    ("economy_available", T.IntegerType()),
    ("business_available", T.IntegerType()),
    ("status", T.StringType()),
    ("created_at", TS),
)

USERS = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("wallet_balance", MONEY_WALLET),
    ("created_at", TS),
)

BOOKINGS = _struct(
    ("id", T.LongType()),
    ("booking_ref", T.StringType()),
    ("user_id", T.LongType()),
    ("flight_id", T.LongType()),
    ("passenger_name", T.StringType()),
    ("passenger_age", T.IntegerType()),
    ("passenger_gender", T.StringType()),
    ("passenger_email", T.StringType()),
    ("class", T.StringType()),
    ("seat_number", T.StringType()),
    ("amount", MONEY_FARE),
    ("payment_method", T.StringType()),
    ("card_last4", T.StringType()),
    ("payment_status", T.StringType()),
    ("status", T.StringType()),
    ("booked_at", TS),
)

WALLET_TRANSACTIONS = _struct(
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("type", T.StringType()),
    ("amount", MONEY_WALLET),
    ("balance_after", MONEY_WALLET),
    ("description", T.StringType()),
    ("card_last4", T.StringType()),
    ("created_at", TS),
)

STATE_SCHEMAS: dict[str, T.StructType] = {
    "airports": AIRPORTS,
    "flights": FLIGHTS,
    "users": USERS,
    "bookings": BOOKINGS,
    "wallet_transactions": WALLET_TRANSACTIONS,
}

_REQUEST_HEAD = (("request_id", T.LongType()), ("requested_at", TS))

BOOKING_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("user_id", T.LongType()),
    ("flight_id", T.LongType()),
    ("passenger_name", T.StringType()),
    ("passenger_age", T.IntegerType()),
    ("passenger_gender", T.StringType()),
    ("passenger_email", T.StringType()),
    ("class", T.StringType()),
    ("seat_number", T.StringType()),
    ("payment_method", T.StringType()),
    ("card_last4", T.StringType()),
    ("card_name", T.StringType()),
    ("card_number", T.StringType()),
    ("card_expiry", T.StringType()),
    ("card_cvv", T.StringType()),
)

TOPUP_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("user_id", T.LongType()),
    ("amount", T.StringType()),
    ("card_last4", T.StringType()),
)

BOOKING_ACTIONS = _struct(
    *_REQUEST_HEAD,
    ("action", T.StringType()),
    ("booking_id", T.LongType()),
)

SCHEDULE_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("action", T.StringType()),
    ("flight_id", T.LongType()),
    ("flight_number", T.StringType()),
    ("origin_code", T.StringType()),
    ("destination_code", T.StringType()),
    ("departure_time", TS),
    ("arrival_time", TS),
    ("economy_price", MONEY_FARE),
    ("business_price", MONEY_FARE),
    ("economy_seats", T.IntegerType()),
    ("business_seats", T.IntegerType()),
    ("status", T.StringType()),
)

SIGNUP_REQUESTS = _struct(
    *_REQUEST_HEAD,
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
)

FLIGHT_SEARCHES = _struct(
    *_REQUEST_HEAD,
    ("origin", T.StringType()),
    ("destination", T.StringType()),
    ("travel_date", T.DateType()),
)

SCHEDULE_TEMPLATES = _struct(
    *_REQUEST_HEAD,
    ("flight_number", T.StringType()),
    ("origin_code", T.StringType()),
    ("destination_code", T.StringType()),
    ("day_offset", T.IntegerType()),
    ("departure_hour", T.IntegerType()),
    ("arrival_hour", T.IntegerType()),
    ("arrival_minute", T.IntegerType()),
    ("economy_price", MONEY_FARE),
    ("business_price", MONEY_FARE),
)

REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "booking_requests": BOOKING_REQUESTS,
    "topup_requests": TOPUP_REQUESTS,
    "booking_actions": BOOKING_ACTIONS,
    "schedule_requests": SCHEDULE_REQUESTS,
    "signup_requests": SIGNUP_REQUESTS,
    "flight_searches": FLIGHT_SEARCHES,
    "schedule_templates": SCHEDULE_TEMPLATES,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**STATE_SCHEMAS, **REQUEST_SCHEMAS}

# Primary key column of each state table.
PRIMARY_KEYS = {
    "airports": "code",
    "flights": "id",
    "users": "id",
    "bookings": "id",
    "wallet_transactions": "id",
}

# Declared NOT NULL columns (the primary key is implicitly not null).
NOT_NULL = {
    "airports": ["code", "city", "name", "country"],
    "flights": [
        "id", "flight_number", "airline_name", "departure_time", "arrival_time",
        "economy_price", "business_price", "economy_seats", "business_seats",
        "economy_available", "business_available", "status",
    ],
    "users": ["id", "name", "email", "wallet_balance"],
    "bookings": [
        "id", "booking_ref", "passenger_name", "class", "seat_number", "amount",
        "payment_method", "payment_status", "status",
    ],
    "wallet_transactions": ["id", "type", "amount", "balance_after"],
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTHS = {
    "airports": {"code": 4, "city": 80, "name": 150, "country": 80},
    "flights": {
        "flight_number": 20, "airline_name": 100, "origin_code": 4,
        "destination_code": 4, "status": 20,
    },
    "users": {"name": 120, "email": 150, "phone": 30},
    "bookings": {
        "booking_ref": 12, "passenger_name": 120, "passenger_gender": 20,
        "passenger_email": 150, "class": 20, "seat_number": 6,
        "payment_method": 20, "card_last4": 4, "payment_status": 20, "status": 20,
    },
    "wallet_transactions": {"type": 20, "description": 200, "card_last4": 4},
}

# Columns that must be unique besides the primary key.
UNIQUE_COLUMNS = {
    "flights": ["flight_number"],
    "users": ["email"],
    "bookings": ["booking_ref"],
}

# Foreign keys: (table, column) -> (target table, target column).
FOREIGN_KEYS = {
    ("flights", "origin_code"): ("airports", "code"),
    ("flights", "destination_code"): ("airports", "code"),
    ("bookings", "user_id"): ("users", "id"),
    ("bookings", "flight_id"): ("flights", "id"),
    ("wallet_transactions", "user_id"): ("users", "id"),
}

# Listed value domains of the status-like columns.
DOMAINS = {
    ("flights", "status"): ["scheduled", "delayed", "cancelled", "completed"],
    ("bookings", "class"): ["economy", "business"],
    ("bookings", "payment_method"): ["cash", "card", "wallet"],
    ("bookings", "payment_status"): ["pending", "paid"],
    ("bookings", "status"): ["confirmed", "cancelled"],
    ("wallet_transactions", "type"): ["topup", "payment", "refund"],
}

# Default seat counts of a new flight.
DEFAULT_ECONOMY_SEATS = 24
DEFAULT_BUSINESS_SEATS = 8
