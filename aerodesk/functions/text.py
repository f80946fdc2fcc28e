"""Column expressions for display text, references and form checks.

All of these are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a booking reference: 32 letters and digits without I, O, 0 and 1.
REF_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"
REF_PREFIX = "SA-"
# Odd multiplier that scatters consecutive ids over the 2^30 reference space (3^18).
REF_MULTIPLIER = 387420489
REF_SPACE = 1 << 30
# Digits Spark's conv() writes for base 32, in value order.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

DEFAULT_BRAND = "Halcyra"
CARD_DOTS = "Card •••• "


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def blank(x: str | Column) -> Column:
    """True when the value is null or the empty string (a falsy form value)."""
    c = _c(x)
    return c.isNull() | (c == F.lit(""))


def last_four(x: str | Column) -> Column:
    """Last four characters; shorter text is kept whole."""
    return F.right(_c(x), F.lit(4))


def money_text(x: str | Column) -> Column:
    """'PKR 45,000' style: thousands separated, no trailing fractional zeros."""
    return F.concat(F.lit("PKR "), F.call_function("format_number", _c(x), F.lit("#,##0.##")))


def capitalised(x: str | Column) -> Column:
    """First character upper case, the rest lower case."""
    c = _c(x)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 20)))


def first_name(name: str | Column) -> Column:
    """First piece of the name split on single spaces."""
    return F.element_at(F.split(_c(name), " "), 1)


def initials(name: str | Column) -> Column:
    """Upper-cased first characters of the first two space-separated pieces.

    An empty piece (two spaces in a row) adds nothing.
    """
    pieces = F.slice(F.split(_c(name), " "), 1, 2)
    return F.upper(F.array_join(F.transform(pieces, lambda p: F.substring(p, 1, 1)), ""))


def card_label(method: str | Column, last4: str | Column) -> Column:
    """Short payment label of the admin list: card digits, 'Wallet' or 'Cash'."""
    m = _c(method)
    return (
        F.when(m == "card", F.concat(F.lit(CARD_DOTS), F.coalesce(_c(last4), F.lit(""))))
        .when(m == "wallet", F.lit("Wallet"))
        .otherwise(F.lit("Cash"))
    )


def long_payment_label(method: str | Column, last4: str | Column, brand: str, missing_digits: str) -> Column:
    """Payment line of passes and receipts; ``missing_digits`` stands in for null digits."""
    m = _c(method)
    return (
        F.when(m == "card", F.concat(F.lit(CARD_DOTS), F.coalesce(_c(last4), F.lit(missing_digits))))
        .when(m == "wallet", F.lit(f"{brand} Wallet"))
        .otherwise(F.lit("Cash at counter"))
    )


def barcode_seed(ref: str | Column) -> Column:
    """Checksum printed under a pass's barcode.

    Start at 7; for each character h = (31h + character code) mod 97; a
    final 0 becomes 3.
    """
    codes = F.transform(F.split(_c(ref), ""), lambda ch: F.ascii(ch))
    h = F.aggregate(codes, F.lit(7), lambda acc, code: F.pmod(acc * 31 + code, F.lit(97)))
    return F.when(h == 0, F.lit(3)).otherwise(h).cast("int")


def ref_value(booking_id: str | Column) -> Column:
    """The 30-bit value a booking id is scrambled to: id * 3^18 mod 2^30."""
    reduced = F.pmod(_c(booking_id), F.lit(REF_SPACE))
    return F.pmod(reduced * F.lit(REF_MULTIPLIER), F.lit(REF_SPACE))


def ref_text(value: str | Column) -> Column:
    """'SA-' plus the value as six base-32 digits over :data:`REF_ALPHABET`."""
    digits = F.lpad(F.conv(_c(value).cast("string"), 10, 32), 6, "0")
    return F.concat(F.lit(REF_PREFIX), F.translate(digits, _BASE32_DIGITS, REF_ALPHABET))


def booking_ref(booking_id: str | Column) -> Column:
    """Public reference derived from a booking id, unique below 2^30 ids."""
    return ref_text(ref_value(booking_id))


def digits_only(x: str | Column) -> Column:
    return F.regexp_replace(_c(x), r"[^0-9]", "")
