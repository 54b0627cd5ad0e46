"""Range-checked casts from payload values to storage types.

Out-of-range values become null, so they are reported by validation instead of failing the job.
"""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import SECOND
from sunledger.schema import EPOCH_SECONDS, INT32, RANGES, READINGS


def in_range(value: Column, bounds: tuple[int, int]) -> Column:
    """Check whether a number is within inclusive bounds, which may exceed the bigint range."""
    low, high = (bound if bound < 2**63 else Decimal(bound) for bound in bounds)
    return value.between(low, high)


def checked_cast(value: Column, column_name: str) -> Column:
    """Cast an integer to a reading column's type, or null if outside that column's range."""
    return F.when(in_range(value, RANGES[column_name]), value).cast(
        READINGS[column_name].dataType
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1970 to 9999."""
    return F.timestamp_seconds(F.when(in_range(seconds, EPOCH_SECONDS), seconds))


def seconds_to_duration(seconds: Column) -> Column:
    """Convert seconds to microseconds (the archive's unit), or null if the input is not int32."""
    return F.when(in_range(seconds, INT32), seconds).cast("long") * SECOND


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, which means once per array element inside
    a ``transform`` or ``filter`` lambda.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without recomputing them in downstream filters.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    repeats expensive work and can make planning time exponential. Spark does not inline generator
    output, even if the generator yields a single row.
    """
    struct_col = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(
        *[c for c in df.columns if c not in columns], F.inline(F.array(struct_col))
    )
