"""Column expressions that read dates, prices and instants out of free text.

Quotes and history files arrive as text written by several producers, so every
typed value is parsed from its string form with a strict pattern first and a
``try_`` cast second. Nothing here raises on bad input: a value that does not
match gives NULL, which is what ANSI mode would otherwise turn into a failed job.
All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date at the start of the text: four-digit year, month, day.
LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

# A whole signed decimal number with an optional exponent, or NaN / Infinity.
NUMBER_TEXT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

# White space trimmed from both ends of a number: blank, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"

# \\z is the end of the text, where $ would also match before a final line break.
# An ISO-8601 instant: date, 'T', clock time, optional fraction, then Z or an offset.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space (blank, tab, line breaks) at both ends of a string."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def leading_date(c: Column | str) -> Column:
    """DATE from text that starts with a valid ``yyyy-MM-dd``, else NULL.

    Anything after the date (a time, an offset) is ignored and no offset is
    applied, so ``2024-04-01T23:30:00-05:00`` gives 2024-04-01.
    """
    text = _col(c).cast("string")
    return F.when(
        text.rlike(LEADING_DATE),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def strict_double(c: Column | str) -> Column:
    """DOUBLE from text that, trimmed, is a whole decimal number, NaN or Infinity.

    Thousands separators, ``#N/A``, empty text and Java-only forms such as
    ``1d`` or ``inf`` give NULL.
    """
    text = strip_space(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def iso_instant(c: Column | str) -> Column:
    """TIMESTAMP for an ISO-8601 instant with ``Z`` or an offset, else NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    seconds = (F.unix_micros(_col(ts).cast("timestamp")) / F.lit(1_000_000).cast("decimal(20,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(ts))


def utc_hour(ts: Column | str) -> Column:
    return F.hour(utc_wall_clock(ts))


def utc_minute(ts: Column | str) -> Column:
    return F.minute(utc_wall_clock(ts))


def utc_second(ts: Column | str) -> Column:
    return F.second(utc_wall_clock(ts))


def is_finite(c: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    x = _col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def weekday_name(d: Column | str) -> Column:
    """English three-letter weekday name, ``Mon`` to ``Sun``."""
    return F.date_format(_col(d), "EEE")


def is_weekday(d: Column | str) -> Column:
    """True for Monday to Friday."""
    return F.dayofweek(_col(d)).between(2, 6)
