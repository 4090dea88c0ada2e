"""Run stamps and the key expressions of the star schema.

Every key of the warehouse is a pure function of a value in the row: the date
key is the date written ``yyyyMMdd``, the time key the UTC clock time written
``HHmmss``, the currency key the absolute 32-bit Murmur3 hash of the currency
text. That is what lets facts be keyed by a projection instead of lookup joins.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from bullion.functions.text import utc_hour, utc_minute, utc_second

# The run time the warehouse is stamped with when the caller fixes none in tests.
DEFAULT_RUN_TS = datetime(2024, 5, 1, 6, 30, 15, tzinfo=timezone.utc)
SECOND_RUN_TS = datetime(2024, 5, 1, 7, 30, 15, tzinfo=timezone.utc)

# Display symbols of the currency dimension; any other currency shows this text.
CURRENCY_SYMBOLS = {"USD": "$", "EGP": "E£"}
OTHER_SYMBOL = "Symbol"

INT_MIN = -(2**31)


def to_utc_datetime(ts: datetime | str) -> datetime:
    """A timezone-aware UTC datetime; naive values and strings are taken as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def run_timestamp(run_ts: datetime | str | None) -> Column:
    """The ingestion stamp of a run: the given instant, or the query start time."""
    if run_ts is None:
        return F.current_timestamp()
    ts = to_utc_datetime(run_ts)
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` of a date as an INT: 2024-03-29 gives 20240329."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyyMMdd").cast("int")


def time_key(ts: Column | str) -> Column:
    """UTC ``HHmmss`` of an instant as an INT: 00:05:07 gives 507."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (utc_hour(c) * 10000 + utc_minute(c) * 100 + utc_second(c)).cast("int")


def clock_label(ts: Column | str) -> Column:
    """UTC ``HH:mm:ss`` of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%02d:%02d:%02d", utc_hour(c), utc_minute(c), utc_second(c))


def currency_key(name: Column | str) -> Column:
    """Absolute value of Spark's ``hash`` of the currency text.

    The minimum 32-bit value has no positive counterpart; it is kept as is, the
    value non-ANSI integer arithmetic gives, instead of failing the job.
    """
    c = F.col(name) if isinstance(name, str) else name
    h = F.hash(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(h == INT_MIN, h).otherwise(F.abs(h))


def currency_symbol(name: Column | str) -> Column:
    """``$`` for exactly ``USD``, ``E£`` for exactly ``EGP``, else the text ``Symbol``."""
    c = F.col(name) if isinstance(name, str) else name
    expr = None
    for code, symbol in CURRENCY_SYMBOLS.items():
        expr = F.when(c == code, F.lit(symbol)) if expr is None else expr.when(c == code, F.lit(symbol))
    return expr.otherwise(F.lit(OTHER_SYMBOL))
