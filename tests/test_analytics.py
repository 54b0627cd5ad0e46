"""Test reports that have no exact SQL equivalent: estimates, diagnoses and tiled peer search."""

import math
import random
from datetime import date, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sunledger.analytics import sketches
from sunledger.analytics.diagnosis import diagnose_inverter_faults
from sunledger.analytics.peers import inverter_best_peer
from sunledger.analytics.series import inverter_power_series
from sunledger.monitoring.flush_history import flush_batches
from sunledger.plans import analytics
from sunledger.plans.snapshot import read_table, read_tables, table_path
from sunledger.schema import FLEET_READINGS, GATEWAYS
from tests import by_hand
from tests.builders import DAY, HOUR, NOON, make_dataframe, reading, collect_sorted_rows
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def archived(tables):
    readings = pd.read_parquet(table_path(tables, "reading_archive"))
    return readings.assign(day=readings.period_end_time.dt.date)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(values, estimates, rank_tolerance):
    for quantile, estimate in estimates.items():
        assert (values == estimate).any()
        assert (values < estimate).mean() <= quantile + rank_tolerance
        assert (values <= estimate).mean() >= quantile - rank_tolerance


def test_active_inverters(spark, tables, archived):
    rows = collect_sorted_rows(analytics.approx_active_inverters(spark, tables))
    assert len(rows) == archived.groupby(["site_id", "day"]).ngroups
    by_site = dict(list(archived.groupby("site_id")))
    for site, day, n_readings, daily_active, weekly_active in rows:
        week_readings = by_site[site][
            by_site[site].day.between(day - timedelta(6), day)
        ]
        day_readings = week_readings[week_readings.day == day]
        assert n_readings == len(day_readings)
        assert daily_active == approx_count(day_readings.serial_number.nunique())
        assert weekly_active == approx_count(week_readings.serial_number.nunique())


def test_daily_sketches_merge_across_date_ranges_for_large_site(spark):
    readings = spark.range(200_000).selectExpr(
        "0 AS site_id",
        "string(id % 70000) AS serial_number",
        "timestamp_seconds(id * 4) AS period_end_time",
    )
    daily_sketches = sketches.daily_inverter_sketches(readings)
    for last_day, n_inverters in ((2, 43_200), (31, 70_000)):
        estimate = sketches.count_inverters_between(
            daily_sketches, date(1970, 1, 1), date(1970, 1, last_day)
        )
        assert estimate.first().n_inverters == approx_count(n_inverters)


def test_distinct_readings(spark, tables):
    polls = pq.read_table(table_path(tables, "raw_polls")).to_pylist()
    rows = pd.DataFrame(by_hand.extract_inverter_rows(polls))[
        ["site_id", "serial_number", "created"]
    ]
    assert collect_sorted_rows(analytics.approx_distinct_readings(spark, tables)) == [
        (site, len(site_rows), approx_count(len(site_rows.drop_duplicates())))
        for site, site_rows in rows.dropna().groupby("site_id")
    ]


def test_electrical_quantiles(spark, tables, archived):
    rows = collect_sorted_rows(analytics.approx_electrical_quantiles(spark, tables))
    groups = archived.groupby(["site_id", "year", "month"])
    assert len(rows) == 4 * groups.ngroups
    for *group_key, measure, n_readings, p01, p50, p99 in rows:
        values = groups.get_group(tuple(group_key))[measure]
        assert n_readings == len(values)
        assert_quantiles(values, {0.01: p01, 0.5: p50, 0.99: p99}, 0.002)


def test_metric_percentiles(spark, snapshot):
    metrics = pd.read_parquet(table_path(snapshot, "run_metrics"))
    groups = metrics.groupby(
        ["metric_name", "unit", metrics.sent_at.dt.floor("h")]
    ).metric_value
    rows = collect_sorted_rows(analytics.approx_metric_percentiles(spark, snapshot))
    assert len(rows) == groups.ngroups
    for *group_key, n_values, max_value, p50, p95, p99 in rows:
        values = groups.get_group(tuple(group_key))
        assert (n_values, max_value) == (len(values), values.max())
        assert_quantiles(values, {0.5: p50, 0.95: p95, 0.99: p99}, 0.005)


def test_trailing_mean_of_dense_series(spark):
    readings = spark.range(200_000).selectExpr(
        "'placeholder' AS serial_number",
        "timestamp_millis(id * 100) AS period_end_time",
        "1000000L AS period_duration",
        "id AS joules_produced",
    )
    expected = (F.col("watts") + F.greatest(F.col("watts") - 35_999, F.lit(0))) / 2
    assert (
        inverter_power_series(readings).where(F.col("watts_1h") == expected).count()
        == 200_000
    )


def test_tiled_peer_search_matches_sql(spark, snapshot):
    tiled_df = inverter_best_peer(
        read_table(spark, snapshot, "reading_archive"), block_size=2
    )
    assert_matches_sql(tiled_df, "inverter_best_peer", snapshot)


def test_best_peer_breaks_ties_by_serial_and_requires_variance_in_shared_hours(spark):
    increasing = range(1, 13)
    hourly_joules = {
        "a": increasing,
        "b": [7 * n for n in increasing],
        "c": [3 * n + 1 for n in increasing],
        "flat while shared": [1] * 12 + [10**9, 7],
        "too short": increasing[:11],
    }
    rows = [
        reading(s, NOON + HOUR * n, j)
        for s in hourly_joules
        for n, j in enumerate(hourly_joules[s])
    ]
    peers = inverter_best_peer(make_dataframe(spark, rows, FLEET_READINGS))
    assert collect_sorted_rows(peers, "serial_number", "peer_serial") == [
        ("a", "b"),
        ("b", "a"),
        ("c", "a"),
    ]


@pytest.mark.parametrize("minutes", [2, 25])
def test_flush_batches_are_independent_of_split_boundaries(spark, tables, minutes):
    inputs = read_tables(spark, tables, "raw_polls", "gateways")
    assert_matches_sql(
        flush_batches(*inputs, minutes * 60_000_000), "flush_batches", tables
    )


def test_diagnoses_each_injected_fault(spark):
    fault_models = {
        "healthy": lambda watts, day, hour: watts,
        "hardware": lambda watts, day, hour: watts * (day % 3 > 0),
        "shading": lambda watts, day, hour: watts * (0.5 if 10 <= hour < 11.5 else 1),
        "soiling": lambda watts, day, hour: watts * (1 - 0.015 * day),
        "orientation": lambda watts, day, hour: watts * (0.85 + 0.08 * (hour - 12)),
        "clipping": lambda watts, day, hour: min(watts, 150),
        "unexplained": lambda watts, day, hour: watts * 0.7,
    }
    injected_faults = {name: name for name in fault_models} | {
        f"peer {n}": "healthy" for n in range(8)
    }
    rng = random.Random(11)
    rows = [reading("alone", site_id=1)]
    for day in range(10):
        peak = rng.uniform(180, 300)
        for hour in (6 + quarter / 4 for quarter in range(1, 48)):
            for serial, fault in injected_faults.items():
                base_watts = (
                    peak * math.sin((hour - 6) / 12 * math.pi) * rng.uniform(0.97, 1.03)
                )
                joules = round(fault_models[fault](base_watts, day, hour) * 900)
                rows.append(
                    reading(serial, NOON + day * DAY + (hour - 12) * HOUR, joules)
                )

    diagnoses = diagnose_inverter_faults(
        make_dataframe(spark, rows, FLEET_READINGS), make_dataframe(spark, [], GATEWAYS)
    )

    assert dict(
        collect_sorted_rows(diagnoses, "serial_number", "diagnosis")
    ) == injected_faults | {"alone": "no_peers"}


def test_every_inverter_with_power_gets_one_diagnosis(spark, tables, archived):
    valid_readings = archived[(archived.period_duration > 0) & (archived.year >= 2000)]
    diagnoses = analytics.diagnose_inverter_faults(spark, tables).dropna(
        subset="diagnosis"
    )
    inverters = sorted(set(zip(valid_readings.site_id, valid_readings.serial_number)))
    assert collect_sorted_rows(diagnoses, "site_id", "serial_number") == inverters


def test_noisy_healthy_inverters_have_few_false_positives(spark):
    rng, rows = random.Random(12), []
    peaks = [rng.uniform(80, 300) for _ in range(7)]
    for serial in range(100):
        efficiency = rng.gauss(1, 0.02)
        tilt = rng.gauss(0, 0.03)
        for day, peak in enumerate(peaks):
            for hour in (
                6 + quarter / 4 for quarter in range(1, 48) if rng.random() < 0.9
            ):
                base_watts = (
                    peak
                    * math.sin((hour - 6) / 12 * math.pi)
                    * (1 + tilt * (hour - 12))
                )
                joules = round(base_watts * efficiency * rng.uniform(0.7, 1.3) * 900)
                rows.append(
                    reading(str(serial), NOON + day * DAY + (hour - 12) * HOUR, joules)
                )

    diagnoses = diagnose_inverter_faults(
        make_dataframe(spark, rows, FLEET_READINGS), make_dataframe(spark, [], GATEWAYS)
    )

    assert diagnoses.where("findings != ''").count() > 2
    assert diagnoses.where("diagnosis != 'healthy'").count() <= 2


def test_only_underperforming_inverters_are_diagnosed_with_faults(spark, snapshot):
    diagnoses = analytics.diagnose_inverter_faults(spark, snapshot).dropna(
        subset="relative_yield"
    )
    for diagnosis, underperforming, relative_yield in collect_sorted_rows(
        diagnoses, "diagnosis", "underperforming", "relative_yield"
    ):
        assert (diagnosis != "healthy") == underperforming and (
            relative_yield < 0.95 or not underperforming
        )


@pytest.mark.parametrize("long_seconds", [2**31 - 1, 10**12])
def test_trailing_mean_keeps_precision_after_very_long_period(spark, long_seconds):
    rows = [
        reading(seconds=long_seconds),
        reading(end=NOON + 2 * HOUR, joules=3, seconds=1e-6),
    ]
    series = inverter_power_series(make_dataframe(spark, rows, FLEET_READINGS))
    assert collect_sorted_rows(series, "watts_1h") == [
        (100 / long_seconds,),
        (3_000_000,),
    ]
