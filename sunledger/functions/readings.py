"""Derived columns and validity checks for readings."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from sunledger.functions.times import (
    DAY,
    SECOND,
    elapsed_micros,
    timestamp_literal,
    add_micros,
)

JOULES_PER_WH = 3600

# An unset clock starts at the Unix epoch. No real reading predates this cutoff.
EARLIEST_PLAUSIBLE = datetime(2000, 1, 1, tzinfo=UTC)
# Allowed clock skew: how far a healthy gateway's clock may run ahead of its collector's.
CLOCK_TOLERANCE = 300 * SECOND


def duration_seconds() -> Column:
    """Return the period duration in seconds.

    Use this for sums, since summing microseconds overflows a bigint on a large fleet.
    """
    return F.col("period_duration") / SECOND


def has_positive_duration() -> Column:
    """Check whether the period duration is positive. Power is undefined otherwise."""
    return F.col("period_duration") > 0


def has_plausible_period() -> Column:
    """Check whether the period duration is positive and at most one day."""
    return F.col("period_duration").between(1, DAY)


def watts() -> Column:
    """Return the mean power over the period, or null if the duration is not positive."""
    return F.col("joules_produced") / F.when(
        has_positive_duration(), duration_seconds()
    )


def mean_watts() -> Column:
    """Aggregate to the duration-weighted mean power: total energy divided by total time."""
    return F.sum("joules_produced") / F.sum(duration_seconds())


def period_start() -> Column:
    """Return the period start time, treating a negative duration as zero."""
    return add_micros("period_end_time", -F.greatest("period_duration", F.lit(0)))


def period_span() -> dict[str, Column]:
    """Return the period bounds as ``start_time`` and ``end_time`` columns."""
    return {"start_time": period_start(), "end_time": F.col("period_end_time")}


def has_errors() -> Column:
    """Check whether the inverter had a power conversion error during the period."""
    return F.col("power_conversion_error_seconds") > 0


def clock_unset() -> Column:
    """Check whether the reading's timestamp came from an unset clock."""
    return F.col("period_end_time") < timestamp_literal(EARLIEST_PLAUSIBLE)


def ends_after(observed_at: Column) -> Column:
    """Check whether the period ends more than ``CLOCK_TOLERANCE`` after ``observed_at``."""
    return elapsed_micros(observed_at, "period_end_time") > CLOCK_TOLERANCE
