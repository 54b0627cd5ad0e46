"""Smoothing, resampling and gap detection for irregular inverter time series."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sunledger.analytics.energy import QUARTER_HOUR, with_local_time
from sunledger.functions.readings import (
    JOULES_PER_WH,
    has_positive_duration,
    period_start,
    watts,
)
from sunledger.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_div,
    floor_time,
    elapsed_seconds,
)
from sunledger.operators.series import sliding_sum, with_lookback, with_neighbour
from sunledger.schema import KEY

_SERIAL, _END = KEY


def inverter_power_series(readings: DataFrame) -> DataFrame:
    """Return the power, trailing one-hour mean power and ramp rate for each reading."""
    sum_cols = "joules_produced", "period_duration"

    def build_rolling_metrics(window: WindowSpec) -> dict[str, Column]:
        time_delta = elapsed_micros(F.lag(_END).over(window), _END)
        power_delta = F.col("watts") - F.lag("watts").over(window)
        joules, micros = (
            sliding_sum(name, window, HOUR).cast("double") for name in sum_cols
        )
        return {
            "watts_1h": joules / (micros / SECOND),
            "ramp_watts_per_minute": F.when(
                time_delta <= HOUR, power_delta / (time_delta / MINUTE)
            ),
        }

    points = readings.filter(has_positive_duration()).select(
        *KEY, watts().alias("watts"), *sum_cols
    )
    return with_lookback(points, [_SERIAL], _END, HOUR, build_rolling_metrics).drop(
        *sum_cols
    )


def chart_downsample(readings: DataFrame, bucket_width: int = 6 * HOUR) -> DataFrame:
    """Downsample to the first, last, minimum and maximum reading per inverter and time bucket.

    This is M4 aggregation: with one bucket per pixel, the line chart matches the full series.
    """
    point = F.struct(_END, "watts")
    extremes = F.array(
        F.min(point),
        F.max(point),
        F.min_by(point, F.struct("watts", _END)),
        F.min_by(point, F.struct(-F.col("watts"), _END)),
    )
    return (
        readings.filter(has_positive_duration())
        .withColumn("watts", watts())
        .groupBy(_SERIAL, floor_time(_END, bucket_width).alias("bucket_start"))
        .agg(F.array_distinct(extremes).alias("points"))
        .select(_SERIAL, "bucket_start", F.inline_outer("points"))
        .select(*KEY, "bucket_start", "watts")
    )


def resample_inverter_readings(
    readings: DataFrame, step: int = QUARTER_HOUR, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Resample power and temperature to a regular grid, interpolating gaps up to ``max_gap``."""
    temperature = F.col("inverter_temperature_celsius").cast("double")
    points = readings.filter(has_positive_duration()).select(
        *KEY, watts().alias("watts"), temperature.alias("temperature_celsius")
    )
    prev_point = F.lag(F.struct(_END, "watts", "temperature_celsius"))
    pairs = with_lookback(
        points,
        [_SERIAL],
        _END,
        max_gap,
        lambda window: {"previous": prev_point.over(window)},
    )

    # Each point generates the grid timestamps in the interval (previous point, current point].
    prev_end = F.col(f"previous.{_END}")
    end_micros = F.unix_micros(_END)
    start_micros = F.when(
        elapsed_micros(prev_end, _END) <= max_gap, F.unix_micros(prev_end)
    ).otherwise(end_micros - 1)
    first_tick = floor_div(start_micros, step) + 1
    last_tick = floor_div(end_micros, step)
    is_observed = F.col("grid_time") == F.col(_END)
    weight = elapsed_micros(prev_end, "grid_time") / elapsed_micros(prev_end, _END)

    def interpolate(name: str) -> Column:
        previous = F.col(f"previous.{name}")
        current = F.col(name)
        return (
            F.when(is_observed, current)
            .otherwise(previous + (current - previous) * weight)
            .alias(name)
        )

    return (
        pairs.filter(first_tick <= last_tick)
        .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
        .withColumn("grid_time", F.timestamp_micros(F.col("tick") * step))
        .select(
            _SERIAL,
            "grid_time",
            interpolate("watts"),
            interpolate("temperature_celsius"),
            F.when(is_observed, 0)
            .otherwise(elapsed_seconds(prev_end, _END))
            .alias("span_seconds"),
        )
    )


def reading_gaps(
    readings: DataFrame, gateways: DataFrame, gap_threshold: int = MINUTE
) -> DataFrame:
    """Find gaps in each inverter's local day and derive the missing energy from its daily counter."""
    lag_cols = [_END, "local_date", "watt_hours_today"]
    series = with_local_time(readings, gateways).select(
        _SERIAL, *lag_cols, period_start().alias("gap_end"), "joules_produced"
    )
    gap_start = F.col(f"previous.{_END}")
    is_same_day = F.col("previous.local_date") == F.col("local_date")
    is_gap = is_same_day & (elapsed_micros(gap_start, "gap_end") > gap_threshold)
    counter_delta_wh = F.col("watt_hours_today").cast("long") - F.col(
        "previous.watt_hours_today"
    )
    missing_joules = counter_delta_wh * JOULES_PER_WH - F.col("joules_produced")
    return with_neighbour(series, [_SERIAL], [_END], lag_cols, keep=is_gap).select(
        _SERIAL,
        gap_start.alias("gap_start"),
        "gap_end",
        elapsed_seconds(gap_start, "gap_end").alias("gap_seconds"),
        F.greatest(missing_joules, F.lit(0)).alias("missing_joules"),
    )
