"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from tablewarden.functions.numbers import div

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Counting from year 1 keeps every offset positive, so that integer division rounds down.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def time_since_midnight(time_of_day: time) -> timedelta:
    return datetime.combine(_ORIGIN, time_of_day) - _ORIGIN


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of ``duration`` containing ``timestamp``. Windows align to midnight."""
    return div(timestamp - timestamp_literal(_ORIGIN), lit(duration))


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` containing ``timestamp``."""
    return timestamp_literal(_ORIGIN) + lit(duration) * period_number(
        timestamp, duration
    )


def micros_between(start: Column, end: Column) -> Column:
    return div(end - start, lit(MICROSECOND))


def to_utc_instant(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that streaming watermarks accept."""
    return timestamp_micros(
        micros_between(timestamp_literal(_UNIX_EPOCH), timestamp_ntz)
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_UNIX_EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)
