"""Skew-resistant window operations that never process a whole time series in one task.

A window over ``keys`` sends all rows of a key to one task, and one site, gateway or placeholder
serial can account for much of the data. These operators split each series into time buckets,
process each bucket separately, and then merge the results using one or two rows per bucket.
The result is the same for any bucket width.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunledger.functions.times import DAY, elapsed_micros, add_micros, time_bucket


def _repartition_by_bucket(
    df: DataFrame, keys: list[str], time_col: str, width: int
) -> DataFrame:
    """Repartition by key and time bucket. Otherwise Spark would reuse a key-only partitioning."""
    return df.withColumn("_bucket", time_bucket(time_col, width)).repartition(
        *keys, "_bucket"
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_lookback(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    width: int = DAY,
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` microseconds, in one shuffle.

    Rows in the last ``lookback`` of each bucket are replicated into the next. The window passed
    to ``build_columns`` is ordered by epoch microseconds, so it supports range frames.
    """
    if lookback > width:
        raise ValueError("A bucket must be at least as wide as the look-back")
    source_bucket = time_bucket(time_col, width)
    overlap_bucket = time_bucket(add_micros(time_col, lookback), width)
    replicated = df.withColumn(
        "_bucket", F.explode(F.sequence(source_bucket, overlap_bucket))
    )
    window = Window.partitionBy(*keys, "_bucket").orderBy("_micros")
    return (
        replicated.repartition(*keys, "_bucket")
        .withColumn("_micros", F.unix_micros(time_col))
        .withColumns(build_columns(window))
        .filter(F.col("_bucket") == source_bucket)
        .drop("_bucket", "_micros")
    )


def sliding_sum(column: str, window: WindowSpec, length: int) -> Column:
    """Sum an integer column exactly over the current row and rows less than ``length`` before it.

    Spark recomputes a sliding frame for every row, which is quadratic on a dense series. The
    difference of two running sums is linear. The sums use decimals to avoid rounding and overflow.
    """
    total = F.sum(F.col(column).cast("decimal(20,0)"))
    current_frame, expired_frame = (
        window.rangeBetween(Window.unboundedPreceding, n) for n in (0, -length)
    )
    return total.over(current_frame) - F.zeroifnull(total.over(expired_frame))


def with_neighbour(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    columns: list[str],
    side: str = "previous",
    keep: Column | None = None,
    width: int = DAY,
) -> DataFrame:
    """Add a struct with the ``columns`` of the ``previous`` or ``next`` row, even across buckets.

    ``order_by`` must start with a timestamp and be unique within a series. The struct is named
    after ``side`` and is null if there is no such row. Rows are filtered by the ``keep``
    predicate, which may reference the struct; most filtering happens before the second shuffle.
    """
    direction = {"previous": F.asc, "next": F.desc}[side]
    ordering = [direction(name) for name in order_by]
    keep = F.lit(True) if keep is None else keep
    values = F.struct(*columns)

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*ordering)
    is_interior = F.lag(F.lit(True)).over(bucket_window) & F.lead(F.lit(True)).over(
        bucket_window
    )
    bucketed = _repartition_by_bucket(df, keys, order_by[0], width).withColumns(
        {
            side: F.lag(values).over(bucket_window),
            "_lane": F.when(is_interior, F.col("_bucket")),
        }
    )

    # Each bucket's first and last rows share the null ``_lane`` partition, so lag crosses buckets.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(*ordering)
    return (
        bucketed.filter(F.col("_lane").isNull() | keep)
        .withColumn(side, F.coalesce(side, F.lag(values).over(merge_window)))
        .filter(keep)
        .drop("_bucket", "_lane")
    )


class RunningAggregate(NamedTuple):
    """An aggregate that supports partial aggregation: first over rows, then over buckets."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value`` over preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over preceding rows; null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    bucket: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows of each series, excluding the current row.

    ``bucket`` must be non-decreasing along ``order_by``, and keys must not be null. ``df`` is read
    twice: once for the bucket totals, and once to combine each row with earlier buckets' totals.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_totals = df.groupBy(*keys, "_bucket").agg(
        *[
            agg.aggregate(agg.value).alias(f"_{name}")
            for name, agg in aggregates.items()
        ]
    )
    preceding_buckets = _preceding_frame(Window.partitionBy(*keys).orderBy("_bucket"))
    preceding_totals = bucket_totals.withColumns(
        {
            f"_{name}": agg.aggregate(F.col(f"_{name}")).over(preceding_buckets)
            for name, agg in aggregates.items()
        }
    )
    preceding_rows = _preceding_frame(
        Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    )
    result_columns = [
        agg.combine(
            F.col(f"_{name}"), agg.aggregate(agg.value).over(preceding_rows)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    joined = df.repartition(*keys, "_bucket").join(preceding_totals, [*keys, "_bucket"])
    return joined.select(*df.columns, *result_columns).drop("_bucket")


def collapse_runs(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    state_cols: list[str],
    sum_cols: Sequence[str] = (),
    min_rows: int = 1,
    width: int = DAY,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_rows`` consecutive rows with equal state.

    ``order_by`` must start with a timestamp. Each run has its ``keys``, ``state_cols``,
    ``first_time``, ``last_time``, ``n_rows`` and the totals of ``sum_cols``. ``run_no`` orders
    runs that start at the same time. State comparison is null-safe.
    """
    time_col = order_by[0]
    state = F.struct(*state_cols)
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    # Whether the previous and next rows have the same state; null at a bucket boundary.
    matches_previous = F.col("_like_before")
    matches_next = F.col("_like_after")
    flagged = _repartition_by_bucket(df, keys, time_col, width).withColumns(
        {
            "_like_before": state == F.lag(state).over(bucket_window),
            "_like_after": state == F.lead(state).over(bucket_window),
        }
    )
    if min_rows > 1:
        flagged = flagged.filter(
            F.coalesce(matches_previous | matches_next, F.lit(True))
        )
    starts_run = ~matches_previous.eqNullSafe(True)
    partial_runs = (
        flagged.withColumn(
            "run_no", F.count_if(starts_run).over(_cumulative_frame(bucket_window))
        )
        .groupBy(*keys, "_bucket", "run_no", *state_cols)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
            F.count("*").alias("n_rows"),
            F.bool_or(matches_previous.isNull()).alias("_opens_bucket"),
            F.bool_or(matches_next.isNull()).alias("_closes_bucket"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )

    # Only runs at a bucket boundary can be part of a longer run; they share the null ``_lane``.
    at_boundary = F.col("_opens_bucket") | F.col("_closes_bucket")
    has_min_rows = F.col("n_rows") >= min_rows
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_bucket", "run_no")
    continues_run = F.col("_opens_bucket") & state.eqNullSafe(
        F.lag(state).over(merge_window)
    )
    return (
        partial_runs.filter(at_boundary | has_min_rows)
        .withColumn("_lane", F.when(~at_boundary, F.col("_bucket")))
        .withColumn(
            "_run", F.count_if(~continues_run).over(_cumulative_frame(merge_window))
        )
        .groupBy(*keys, "_lane", "_run", *state_cols)
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.min_by("run_no", "_bucket").alias("run_no"),
            *[F.sum(name).alias(name) for name in ["n_rows", *sum_cols]],
        )
        .filter(has_min_rows)
        .drop("_lane", "_run")
    )


def _with_period_start(
    spans: DataFrame, partition_cols: list[str], max_gap: int
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("start_time")
    previous_max_end = F.max("end_time").over(_preceding_frame(window))
    starts_period = F.coalesce(
        elapsed_micros(previous_max_end, "start_time") > max_gap, F.lit(True)
    )
    flagged = spans.withColumn(
        "period_start", F.when(starts_period, F.col("start_time"))
    )
    return flagged.withColumn("period_start", F.max("period_start").over(window))


def merge_periods(
    spans: DataFrame,
    keys: list[str],
    sum_cols: Sequence[str],
    max_gap: int = 0,
    width: int = DAY,
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge spans at most ``max_gap`` apart, aggregating ``sum_cols`` and ``max_cols`` per period.

    Spans run from ``start_time`` to ``end_time``. Only each bucket's disjoint periods are merged
    across buckets, and ``max_gap`` bounds their number.
    """
    aggregates = [
        *(F.sum(n).alias(n) for n in sum_cols),
        *(F.max(n).alias(n) for n in max_cols),
    ]

    def merge_spans(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        return (
            _with_period_start(df, partition_cols, max_gap)
            .groupBy(*partition_cols, F.col("period_start").alias("start_time"))
            .agg(F.max("end_time").alias("end_time"), *aggregates)
        )

    return merge_spans(
        merge_spans(
            _repartition_by_bucket(spans, keys, "start_time", width), [*keys, "_bucket"]
        ),
        keys,
    )


def label_periods(
    spans: DataFrame, keys: list[str], max_gap: int = 0, width: int = DAY
) -> DataFrame:
    """Group spans at most ``max_gap`` apart into periods, and add each span's ``period_start``.

    Spans run from ``start_time`` to ``end_time``. Those with the same start are pre-aggregated
    before any window, and only each bucket's disjoint periods are merged across buckets.
    ``spans`` is read several times, so it should be materialised.
    """
    max_end = F.max("end_time").alias("end_time")
    distinct_starts = _repartition_by_bucket(
        spans.groupBy(*keys, "start_time").agg(max_end), keys, "start_time", width
    )
    bucketed = _with_period_start(distinct_starts, [*keys, "_bucket"], max_gap)
    partial_periods = bucketed.groupBy(
        *keys, "_bucket", F.col("period_start").alias("start_time")
    ).agg(max_end)
    periods = _with_period_start(partial_periods, keys, max_gap).select(
        *keys, F.col("start_time").alias("_chain"), "period_start"
    )
    labels = bucketed.select(*keys, "start_time", F.col("period_start").alias("_chain"))
    return spans.join(
        labels.join(periods, [*keys, "_chain"]).drop("_chain"), [*keys, "start_time"]
    )
