"""UTC time arithmetic on epoch microseconds.

Unlike Spark's ``to_date``, ``month`` and ``date_trunc``, these ignore the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. The datetime must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return (dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(to_micros(dt)))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(timestamp: Column | str, width: int) -> Column:
    """Return the index of a timestamp's epoch-aligned bucket of ``width`` microseconds."""
    return floor_div(F.unix_micros(timestamp), width)


def floor_time(timestamp: Column | str, width: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bucket of ``width`` microseconds."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(elapsed_micros(start, end), SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def month_floor(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def partition_keys(timestamp: Column | str) -> dict[str, Column]:
    """Derive the archive's ``year`` and ``month`` partition columns from a timestamp."""
    day = utc_date(timestamp)
    return {"year": F.year(day), "month": F.month(day)}
