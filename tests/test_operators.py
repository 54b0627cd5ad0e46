"""Tests that skew-safe operators match a single window over the series for any bucket width."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sunledger.functions.times import SECOND, time_bucket
from sunledger.operators import series
from sunledger.operators.components import connected_components
from sunledger.operators.medians import exact_medians
from sunledger.operators.spans import collect_daily_spans, within_spans
from tests.builders import DAY, utc_datetime, make_dataframe, collect_sorted_rows

WIDTHS = [1 * SECOND, 7 * SECOND, 10_000 * SECOND]


@pytest.fixture(scope="module")
def points():
    """Return time-ordered (second, value) pairs for a hot, a sparse and a single-row key."""
    rng = random.Random(5)
    row_counts = {"hot": 150, "sparse": 12, "single": 1}
    return {
        key: [
            (t, rng.choice([1, 1, 1, 2, None]))
            for t in sorted(rng.sample(range(-90, 90), n))
        ]
        for key, n in row_counts.items()
    }


@pytest.fixture(scope="module")
def table(spark, points):
    rows = [
        {"key": k, "t": t, "time": utc_datetime(t), "v": v}
        for k in points
        for t, v in points[k]
    ]
    return make_dataframe(spark, rows, "key string, t long, time timestamp, v long")


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("side", ["previous", "next"])
def test_with_neighbour(table, points, width, side):
    predicate = F.coalesce(F.abs(F.col("t") - F.col(f"{side}.t")) > 1, F.lit(True))
    result = series.with_neighbour(
        table, ["key"], ["time"], ["t"], side, predicate, width
    )
    expected = []
    for key, rows in points.items():
        times = sorted((t for t, _ in rows), reverse=side == "next")
        pairs = zip(times, [None, *times])
        expected += [
            (key, t, neighbour)
            for t, neighbour in pairs
            if neighbour is None or abs(t - neighbour) > 1
        ]
    assert collect_sorted_rows(
        result, "key", "t", F.col(f"{side}.t").alias("other")
    ) == sorted(expected)


@pytest.mark.parametrize("width", WIDTHS)
def test_with_running_aggregates(table, points, width):
    result = series.with_running_aggregates(
        table,
        ["key"],
        ["time"],
        time_bucket("time", width),
        total=series.sum_before(F.col("v")),
        last_two=series.max_before(F.when(F.col("v") == 2, F.col("t"))),
    )
    expected = []
    for key, rows in points.items():
        total, last_match_time = 0, None
        for t, v in rows:
            expected.append((key, t, total, last_match_time))
            total = total + (v or 0)
            last_match_time = t if v == 2 else last_match_time
    assert collect_sorted_rows(result, "key", "t", "total", "last_two") == sorted(
        expected
    )


@pytest.mark.parametrize("width", [5 * SECOND, 7 * SECOND, 10_000 * SECOND])
def test_with_lookback(table, points, width):
    def build_rolling_count(window):
        return {"n": F.count("*").over(window.rangeBetween(-5 * SECOND, 0))}

    result = series.with_lookback(
        table, ["key"], "time", 5 * SECOND, build_rolling_count, width
    )
    expected = [
        (key, t, sum(t - 5 <= other_t <= t for other_t, _ in rows))
        for key, rows in points.items()
        for t, _ in rows
    ]
    assert collect_sorted_rows(result, "key", "t", "n") == sorted(expected)


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("min_rows", [1, 3])
def test_collapse_runs(table, points, width, min_rows):
    result = series.collapse_runs(
        table, ["key"], ["time"], ["v"], ["t"], min_rows, width
    )
    expected = []
    for key, rows in points.items():
        for value, run in groupby(rows, key=lambda row: row[1]):
            if len(times := [t for t, _ in run]) >= min_rows:
                expected.append(
                    (
                        key,
                        utc_datetime(times[0]),
                        utc_datetime(times[-1]),
                        len(times),
                        sum(times),
                        value,
                    )
                )
    assert collect_sorted_rows(
        result, "key", "first_time", "last_time", "n_rows", "t", "v"
    ) == sorted(expected)


@pytest.mark.parametrize("width", WIDTHS)
def test_periods_merge_transitively_across_long_intervals(spark, width):
    rng = random.Random(6)
    starts = rng.choices(range(-200, 200), k=60)
    intervals = sorted((t, t + rng.choice([0, 0, 1, 2, 25])) for t in starts)
    periods, expected_labels = [], []
    for start, end in intervals:
        if not periods or start - periods[-1][1] > 2:
            periods.append([start, end, 0])
        periods[-1][1:] = max(periods[-1][1], end), periods[-1][2] + 1
        expected_labels.append((utc_datetime(start), utc_datetime(periods[-1][0])))
    rows = [
        {"key": 1, "start_time": utc_datetime(a), "end_time": utc_datetime(b), "n": 1}
        for a, b in intervals
    ]
    intervals_df = make_dataframe(
        spark, rows, "key long, start_time timestamp, end_time timestamp, n long"
    )

    merged_df = series.merge_periods(intervals_df, ["key"], ["n"], 2 * SECOND, width)
    assert collect_sorted_rows(merged_df.drop("key")) == [
        (utc_datetime(a), utc_datetime(b), n) for a, b, n in periods
    ]
    labelled_df = series.label_periods(intervals_df, ["key"], 2 * SECOND, width)
    assert (
        collect_sorted_rows(labelled_df, "start_time", "period_start")
        == expected_labels
    )


@pytest.mark.parametrize("band_width", [1, 8, 2**16])
def test_exact_medians(spark, band_width):
    rng = random.Random(7)
    groups = {
        n: rng.choices([*range(-20, 20), 2**40], k=n)
        for n in (1, 2, 3, 4, 9, 10, 500, 501)
    }
    rows = [
        {"key": key, "v": v} for key, values in groups.items() for v in [*values, None]
    ]
    result = exact_medians(
        make_dataframe(spark, rows, "key long, v long"), ["key"], "v", band_width
    )
    assert collect_sorted_rows(result) == [
        (n, statistics.median(values), n) for n, values in groups.items()
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(8).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 140)), (300, 300)]
    edges_df = make_dataframe(
        spark, [{"node": a, "other": b} for a, b in edges], "node long, other long"
    )
    expected = [(n, -20) for n in range(-19, 20)] + [
        (n, 100) for n in (*range(101, 140), 150)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_daily_spans_cover_all_timestamps_and_exclude_largest_gaps(spark):
    def make_timestamps_df(days):
        return make_dataframe(
            spark, [{"time": utc_datetime(day * DAY)} for day in days], "time timestamp"
        )

    days = [n * n for n in range(100)]
    span_filter = within_spans(
        "time", collect_daily_spans(make_timestamps_df(days), "time")
    )
    assert make_timestamps_df(days).filter(span_filter).count() == 100
    assert (
        make_timestamps_df([day - 1 for day in days[-31:]])
        .filter(span_filter)
        .isEmpty()
    )
