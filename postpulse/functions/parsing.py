"""Lenient parsing of numbers and times that arrive as text.

Producers send likes and event times as text, with surrounding blanks, decimal
fractions and junk.  The accepted form is: optional ASCII white space, an
optional sign, ASCII digits, optionally a point and more digits, optional ASCII
white space.  The fraction is truncated toward zero.  Anything else, including
exponents, non-ASCII digits and values out of range, gives null.  ``try_cast``
keeps the parse null-safe under ANSI mode, so the caller's session settings do
not matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex classes: \s would also be ASCII-only, but spelling it out keeps the
# rule visible.  Group 1 is the signed integer part.
_ASCII_WS = "[ \\t\\n\\x0B\\f\\r]*"
LENIENT_NUMBER_PATTERN = f"^{_ASCII_WS}([+-]?[0-9]+)(\\.[0-9]+)?{_ASCII_WS}\\z"

# Whole seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(c: Column | str) -> Column:
    """The start of a time's UTC hour, whatever the session's time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def lenient_integer_text(c: Column | str) -> Column:
    """The signed integer part of a lenient number, or an empty string."""
    return F.regexp_extract(_col(c), LENIENT_NUMBER_PATTERN, 1)


def parse_int32(c: Column | str) -> Column:
    """Text to a 32-bit integer, decimals truncated; junk or overflow give null."""
    return lenient_integer_text(c).try_cast("int")


def epoch_millis_to_time(c: Column | str) -> Column:
    """Epoch-millisecond text to a UTC timestamp in whole seconds.

    The millisecond count is divided by 1000 truncating toward zero.  Text that
    does not parse, or a time outside years 1-9999, gives null.
    """
    millis = lenient_integer_text(c).try_cast("bigint")
    # Casting to bigint truncates toward zero.  Every in-range millisecond
    # count is below 2**53, so the double quotient is exact enough to truncate;
    # the range test is written with one reference to keep the parse single.
    seconds = millis / F.lit(1000.0)
    # Quotients strictly between MIN - 1 and MAX + 1 truncate into [MIN, MAX].
    middle = (MIN_EPOCH_SECONDS + MAX_EPOCH_SECONDS) / 2
    half = (MAX_EPOCH_SECONDS - MIN_EPOCH_SECONDS + 2) / 2
    in_range = F.abs(seconds - F.lit(middle)) < F.lit(half)
    return F.when(in_range, F.timestamp_seconds(seconds.cast("bigint")))


def parse_window_start(c: Column | str) -> Column:
    """Window bound text to a UTC timestamp.

    Accepts ISO-8601 with milliseconds and zone (``2026-05-04T10:00:10.000Z``)
    and the plain form ``2026-05-04 10:00:10``, which is read as UTC whatever
    the session time zone.
    """
    s = _col(c)
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    plain = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.coalesce(iso, plain)
