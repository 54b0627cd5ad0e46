"""Approximate distinct counts and quantiles using bounded-size sketches, combined map-side."""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import HOUR, floor_time, utc_date
from sunledger.operators.normalise import REPORT_KEY
from sunledger.operators.payloads import (
    explode_channels,
    only_inverters,
    parse_devices,
    split_payloads,
)
from sunledger.schema import CREATED_FIELD, IDENTITY_FIELDS, MONTH

# 2^14 registers give a standard error of 0.8% and use at most 16 kB (less for small groups).
HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

ELECTRICAL_MEASURES = [
    "ac_voltage_mv",
    "ac_frequency_mhz",
    "dc_voltage_mv",
    "inverter_temperature_celsius",
]


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch, hashing first because it takes one column and skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_PRECISION)


def daily_inverter_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HLL ``sketch`` of inverters per site and UTC day."""
    return readings.groupBy(
        "site_id", utc_date("period_end_time").alias("utc_date")
    ).agg(
        F.count("*").alias("n_readings"),
        _distinct_sketch("serial_number").alias("sketch"),
    )


def active_inverters(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active inverter counts per site."""
    is_current_day = F.col("days_ago") == 0
    return (
        sketches.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("site_id", F.date_add("utc_date", "days_ago").alias("utc_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("n_readings"))).alias("n_readings"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "inverters_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("inverters_week"),
        )
        .dropna(subset="n_readings")
    )


def count_inverters_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct inverters per site over an inclusive date range."""
    return (
        sketches.filter(F.col("utc_date").between(start_date, end_date))
        .groupBy("site_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_inverters"))
    )


def approx_distinct_readings(polls: DataFrame) -> DataFrame:
    """Count inverter rows and estimate distinct readings per site in a backlog of polls.

    Polls are parsed map-side, and only sketches are shuffled. Identical bodies are deduplicated
    within each Arrow batch so that they are parsed once.
    """

    def deduplicate_with_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([([], "count_all")]).to_batches()

    bodies = polls.select("site_id", "body")
    responses = bodies.mapInArrow(
        deduplicate_with_counts, "site_id long, body string, count_all long"
    )
    devices = split_payloads(responses).select(
        "site_id", "count_all", F.explode_outer(F.map_values("devices")).alias("device")
    )
    return (
        explode_channels(
            only_inverters(parse_devices(devices, IDENTITY_FIELDS)), [CREATED_FIELD]
        )
        .dropna(subset=REPORT_KEY)
        .groupBy("site_id")
        .agg(
            F.sum("count_all").alias("n_copies"),
            F.hll_sketch_estimate(_distinct_sketch(*REPORT_KEY)).alias("n_readings"),
        )
    )


def _percentiles(column: str, percents: list[int]) -> Column:
    fractions = [percent / 100 for percent in percents]
    return F.percentile_approx(F.col(column).cast("long"), fractions, QUANTILE_ACCURACY)


def _percentile_columns(percents: list[int]) -> list[Column]:
    return [
        F.col("percentiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]


def approx_electrical_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate p01, p50 and p99 of voltages, frequency and temperature per site and month."""
    percents = [1, 50, 99]
    group_cols = ["site_id", *MONTH]
    return (
        readings.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_readings"),
            *[_percentiles(name, percents).alias(name) for name in ELECTRICAL_MEASURES],
        )
        .unpivot(
            [*group_cols, "n_readings"], ELECTRICAL_MEASURES, "measure", "percentiles"
        )
        .select(*group_cols, "measure", "n_readings", *_percentile_columns(percents))
    )


def approx_metric_percentiles(metrics: DataFrame) -> DataFrame:
    """Estimate the hourly fleet-wide p50, p95 and p99 of each run metric."""
    percents = [50, 95, 99]
    group_cols = ["metric_name", "unit", "hour_start"]
    return (
        metrics.withColumn("hour_start", floor_time("sent_at", HOUR))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_values"),
            F.max("metric_value").alias("max_value"),
            _percentiles("metric_value", percents).alias("percentiles"),
        )
        .select(*group_cols, "n_values", "max_value", *_percentile_columns(percents))
    )
