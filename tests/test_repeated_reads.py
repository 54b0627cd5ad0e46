"""Tests that jobs avoid redundant scans by using Parquet footers and results of earlier passes."""

import pyarrow.parquet as pq
import pytest

from sunledger.jobs import maintenance, merge, publish
from sunledger.schema import MONTH, POLLS, READINGS, STAGED_READINGS
from sunledger.sources.archive import Archive
from sunledger.sources.quarantine import INVALID_READINGS, quarantine
from sunledger.streaming.polls import start_ingest
from tests.builders import (
    DAY,
    NOON,
    make_arrow_table,
    utc_datetime,
    append_parquet_file,
    make_dataframe,
    inverter,
    payload,
    poll,
    reading,
    collect_sorted_rows,
)
from tests.costs import costs

N_ROWS = 1000


@pytest.fixture
def archive(spark, tmp_path):
    """Create an archive with one January reading for each of ``N_ROWS`` inverters."""
    table = Archive(spark, str(tmp_path / "archive"))
    table.load(
        make_dataframe(spark, [reading(f"{n:03}") for n in range(N_ROWS)], READINGS)
    )
    return table


def add_empty_parquet_file(partition_dir):
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table([], READINGS).drop_columns(MONTH),
        partition_dir / "no rows.parquet",
    )


def test_merge_scans_existing_keys_once(spark, archive, monkeypatch):
    monkeypatch.setattr(merge, "READINGS_PER_TASK", N_ROWS // 2)
    batch_df = make_dataframe(spark, [reading("001"), reading("new")], STAGED_READINGS)

    with costs(spark) as metrics:
        report = merge.merge_into_archive(batch_df, archive.path)

    assert (report.n_rows_loaded_from_archive, report.n_rows_appended) == (N_ROWS, 1)
    assert N_ROWS <= metrics["rows_read"] < 1.1 * N_ROWS


def test_merge_scans_source_once_each_for_valid_and_invalid_rows(spark, tmp_path):
    other_gateway_rows = [reading("other", gateway_id=2)] * (N_ROWS - 2)
    path = append_parquet_file(
        tmp_path / "staged",
        [reading(), reading(None), *other_gateway_rows],
        STAGED_READINGS,
    )
    batch_df = spark.read.parquet(path).filter("gateway_id = 1")

    with costs(spark) as metrics:
        report = merge.merge_into_archive(batch_df, str(tmp_path / "archive"))

    assert report.n_rows_appended == 1
    assert 2 * N_ROWS <= metrics["rows_read"] < 2.1 * N_ROWS


def test_merge_report_handles_nulls_duplicates_and_empty_input(
    spark, tmp_path, archive
):
    add_empty_parquet_file(tmp_path / "archive/year=2026/month=2")
    rows = [
        reading("001"),
        reading("new", NOON + DAY),
        reading(None),
        reading(joules=None),
    ] * 2

    reports = [
        merge.merge_into_archive(
            make_dataframe(spark, batch, STAGED_READINGS), archive.path
        )
        for batch in (rows, [reading(None)], [])
    ]

    assert [month[:4] for month in reports[0].months] == [
        (2026, 1, N_ROWS, 0),
        (2026, 2, 0, 1),
    ]
    assert (reports[0].n_rows_loaded, reports[0].time_range) == (
        4,
        (utc_datetime(NOON), utc_datetime(NOON + DAY)),
    )
    assert reports[1:] == [merge.MergeReport(0, [])] * 2
    reasons = collect_sorted_rows(
        quarantine(spark, archive.path, INVALID_READINGS).read(), "reasons"
    )
    assert reasons == [("joules_produced:null",)] * 2 + [("serial_number:null",)] * 2


def test_compaction_scans_once_each_for_key_ranges_and_write(spark, archive):
    with costs(spark) as metrics:
        maintenance.compact_archive(spark, archive.path)

    assert 2 * N_ROWS <= metrics["rows_read"] < 2.1 * N_ROWS


def test_publish_replaces_partition_without_comparison_when_row_counts_differ(
    spark, tmp_path, archive
):
    publish.publish_archive(spark, archive.path, bucket := str(tmp_path / "bucket"))
    archive.append(make_dataframe(spark, [reading("new")], READINGS))
    maintenance.compact_archive(spark, archive.path)

    with costs(spark) as metrics:
        report = publish.publish_archive(spark, archive.path, bucket)

    assert report.months == [(2026, 1, "replaced", N_ROWS + 1, N_ROWS)]
    assert collect_sorted_rows(Archive(spark, bucket).read()) == collect_sorted_rows(
        archive.read()
    )
    assert N_ROWS <= metrics["rows_read"] < 1.1 * N_ROWS


def test_publish_comparison_handles_nulls_duplicates_and_empty_files(spark, tmp_path):
    source, target = (Archive(spark, str(tmp_path / name)) for name in "ab")
    rows_with_nulls = [reading(None), reading(None), reading(joules=None)]
    source.load(
        make_dataframe(spark, [*rows_with_nulls, reading(end=NOON + DAY)], READINGS)
    )
    target.load(make_dataframe(spark, rows_with_nulls, READINGS))
    for partition_dir in (
        "b/year=2026/month=2",
        "a/year=2026/month=3",
        "b/year=2026/month=3",
    ):
        add_empty_parquet_file(tmp_path / partition_dir)

    report = publish.publish_archive(spark, source.path, target.path, verify=True)

    assert report.months == [(2026, 1, "unchanged", 3, 3), (2026, 2, "added", 1, 0)]


def test_ingest_stream_does_not_deduplicate_batch_only_to_count_rows(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    counted_columns = []
    original_count = dataframe_cls.count
    monkeypatch.setattr(
        dataframe_cls,
        "count",
        lambda df: counted_columns.extend(df.columns) or original_count(df),
    )
    paths = [str(tmp_path / name) for name in ("polls", "archive", "checkpoint")]
    duplicate_polls = [
        poll(payload(inverter("A"))),
        poll(payload(inverter("B")), None, name="x.json"),
    ] * 2

    for batch in ([], [poll(None)], duplicate_polls):
        append_parquet_file(tmp_path / "polls", batch, POLLS)
        start_ingest(spark, *paths).awaitTermination()

    assert collect_sorted_rows(Archive(spark, paths[1]).read(), "serial_number") == [
        ("A",),
        ("B",),
    ]
    assert "serial_number" not in counted_columns
