"""Date and time expressions: display patterns, durations and schedule times.

Times are wall-clock ``timestamp_ntz`` values; nothing here converts
between time zones. Month names use fixed English abbreviations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "d MMM yyyy"
TIME_PATTERN = "HH:mm"
PASS_PATTERN = "dd MMM, HH:mm"
RECEIPT_PATTERN = "d MMM yyyy, HH:mm"

_HOUR_MS = 3_600_000
_MINUTE_MS = 60_000


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fmt(x: str | Column, pattern: str) -> Column:
    return F.date_format(_c(x), pattern)


def duration_text(departure: str | Column, arrival: str | Column) -> Column:
    """'Hh Mm' between two times.

    Hours are floored; the leftover (taken toward zero, so it keeps the sign
    of the whole span) is rounded to minutes half toward positive infinity.
    59 min 45 s gives '0h 60m' and -30 min gives '-1h -30m'.
    """
    ms = F.timestamp_diff("MILLISECOND", _c(departure), _c(arrival))
    hours = F.floor(ms / F.lit(_HOUR_MS)).cast("long")
    rest = ms % F.lit(_HOUR_MS)
    minutes = F.floor((rest + F.lit(_MINUTE_MS // 2)) / F.lit(_MINUTE_MS)).cast("long")
    return F.concat(hours.cast("string"), F.lit("h "), minutes.cast("string"), F.lit("m"))


def at_hour(day: Column, hour: Column, minute: Column | None = None) -> Column:
    """``day`` (a date) at hour:minute:00 as a ``timestamp_ntz``."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute if minute is not None else F.lit(0), F.lit(0)
    )


def micros(x: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, in any session time zone."""
    c = _c(x)
    seconds = F.unix_date(F.to_date(c)) * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
