"""Test the physical plan and scratch space properties that affect job scalability."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sunledger.operators.normalise import dedupe_polls, parse_and_validate_polls
from sunledger.plans import analytics, monitoring
from sunledger.plans.snapshot import read_table
from sunledger.schema import READINGS
from sunledger.scratch import materialise, scratch_scope
from sunledger.sources.archive import Archive, filter_since
from tests.builders import NOON, utc_datetime, make_dataframe, reading


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_normalisation_uses_one_scan_two_shuffles_and_no_python_udfs(
    spark, snapshot, plan_of
):
    plan = plan_of(
        dedupe_polls(parse_and_validate_polls(read_table(spark, snapshot, "raw_polls")))
    )
    assert (
        extract_operators(plan).count("Scan"),
        extract_operators(plan).count("Exchange"),
    ) == (1, 2)
    assert "Python" not in plan
    assert plan.count("from_json(ArrayType(MapType") == plan.count("conv(") == 1


def test_time_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, plan_of
):
    archive = Archive(spark, str(tmp_path))
    archive.append(make_dataframe(spark, [reading()], READINGS))
    plan = plan_of(filter_since(archive.read(), utc_datetime(NOON)))
    assert re.search(r"PartitionFilters: \[.*year", plan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(period_end_time", plan)


@pytest.mark.parametrize(
    ("report", "n_shuffles", "unread"),
    [
        (analytics.inverter_daily_energy, 1, "flags"),
        (analytics.inverter_power_series, 1, "flags"),
        (analytics.resample_inverter_readings, 1, "flags"),
        (analytics.reading_gaps, 2, "flags"),
        (analytics.frozen_sensors, 2, "flags"),
        (monitoring.flush_due, 2, "content"),
    ],
)
def test_reports_prune_columns_and_minimise_shuffles(
    spark, snapshot, plan_of, report, n_shuffles, unread
):
    plan = plan_of(report(spark, snapshot))
    assert extract_operators(plan).count("Exchange") == n_shuffles
    assert unread not in plan and "SinglePartition" not in plan


def test_approx_distinct_readings_shuffles_only_sketches(spark, snapshot, plan_of):
    plan = plan_of(analytics.approx_distinct_readings(spark, snapshot))
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert re.sub(r"#\w+", "", shuffled_columns) == "site_id, sum, buf"


def test_flush_batch_assignment_uses_no_python_udfs(spark, snapshot, plan_of):
    assert "Python" not in plan_of(monitoring.flush_batches(spark, snapshot))


def test_retained_result_outlives_scratch_scope(spark):
    with scratch_scope(spark) as retain:
        result = retain(materialise(spark.range(3)))
    assert result.count() == 3


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        table = materialise(spark.range(3))
        file = Path(urlparse(table.inputFiles()[0]).path)
        assert file.exists() and table.count() == 3
    assert not file.parent.parent.exists() and file.parent.parent.parent.exists()
