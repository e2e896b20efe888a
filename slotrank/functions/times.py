"""Arithmetic on epoch seconds. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
)

from slotrank.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _floor_div(seconds: Column, length: int) -> Column:
    return call_function("div", seconds - pmod(seconds, lit(length)), lit(length))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Days since 1970-01-01."""
    return _floor_div(as_column(timestamp), SECONDS_PER_DAY)


def utc_date(timestamp: ColumnOrName) -> Column:
    """The UTC date; null for a time too far off to be one."""
    return date_from_unix_date(utc_day(timestamp).try_cast("int"))


def epoch_to_timestamp(timestamp: ColumnOrName) -> Column:
    """Epoch seconds as a timestamp; null for a time too far off to be one."""
    return timestamp_micros(try_multiply(timestamp, lit(1_000_000)))


def time_bin(timestamp: ColumnOrName, origin: Column, hours: int = 24) -> Column:
    """The 1-based period counted from ``origin``; a time on an edge is in the later one."""
    return _floor_div(as_column(timestamp) - origin, hours * SECONDS_PER_HOUR) + 1


def seconds_between(
    start: ColumnOrName, end: ColumnOrName, wrap_days: bool = False
) -> Column:
    """Seconds from ``start`` to ``end``; with ``wrap_days``, whole days are dropped."""
    seconds = as_column(end) - as_column(start)
    return pmod(seconds, lit(SECONDS_PER_DAY)) if wrap_days else seconds
