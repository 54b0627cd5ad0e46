"""Test plans on tables that exceed the target rows per task, which is set very low here."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from sunledger.jobs import ingest, merge, recovery
from sunledger.plans import snapshot, steps, streams
from sunledger.plans.archive import (
    merge_into_archive,
    scan_latest_month,
    scan_readings_since,
)
from sunledger.plans.ingest import replay_after_schema_change
from sunledger.schema import READINGS
from sunledger.session import session_settings
from sunledger.sources import archive, quarantine
from tests.builders import (
    DAY,
    NOON,
    utc_datetime,
    list_data_files,
    append_parquet_file,
    make_dataframe,
    inverter,
    payload,
    poll,
    reading,
    collect_sorted_rows,
    write_poll_file,
)

SHARE = 25
SERIALS = [f"{n:03}" for n in range(150)]
ARCHIVED = SERIALS[:100]
COALESCING_BY_SIZE = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


@pytest.fixture
def fleet(spark, tmp_path, monkeypatch):
    """Yield a snapshot with four tasks' readings in one row group, using one shuffle partition."""
    monkeypatch.setattr(archive, "READINGS_PER_TASK", SHARE)
    monkeypatch.setattr(
        snapshot, "new_folder", Mock(return_value=str(tmp_path / "box"))
    )
    append_to_table(
        tmp_path, "reading_archive", [reading(serial) for serial in reversed(ARCHIVED)]
    )
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, settings):
        yield str(tmp_path)


@pytest.fixture
def batch_files(fleet, monkeypatch):
    """Stage 50 archived and 50 new readings, and track the file count of each merge's batch."""
    monkeypatch.setattr(merge, "READINGS_PER_TASK", SHARE)
    append_to_table(
        fleet, "staged_readings", [reading(serial, joules=7) for serial in SERIALS[50:]]
    )
    return track_file_counts(monkeypatch, merge, "n_copies")


@pytest.fixture
def inspected_files(monkeypatch):
    """Track the number of files materialised each time a recovery job parses polls."""
    monkeypatch.setattr(recovery, "POLLS_PER_TASK", SHARE, raising=False)
    monkeypatch.setattr(recovery, "POLL_SHUFFLE_BYTES", 1, raising=False)
    return track_file_counts(monkeypatch, recovery, "polls")


def track_file_counts(monkeypatch, module, column):
    """Return a list of file counts, updated as ``module`` materialises tables with ``column``."""
    file_counts = []
    original_materialise = module.materialise

    def materialise_and_count_files(df):
        materialised_df = original_materialise(df)
        if column in materialised_df.columns:
            file_counts.append(len(materialised_df.inputFiles()))
        return materialised_df

    monkeypatch.setattr(module, "materialise", materialise_and_count_files)
    return file_counts


def append_to_table(fleet, name, rows):
    append_parquet_file(
        Path(snapshot.table_path(fleet, name)), rows, snapshot.TABLES[name]
    )


def count_rows_per_file(fleet):
    """Return the row count of each restored archive file. Each file was sorted by one task."""
    archive_dir = Path(fleet, "box", "reading_archive")
    return sorted(
        pq.read_metadata(archive_dir / name).num_rows
        for name in list_data_files(archive_dir)
    )


def test_large_row_group_is_sorted_by_multiple_tasks(spark, fleet):
    assert collect_sorted_rows(steps.categorical_serial(spark, fleet)) == [
        (serial, 1) for serial in ARCHIVED
    ]
    assert count_rows_per_file(fleet) == [SHARE] * 4


@pytest.mark.parametrize(("n_rows", "sizes"), [(0, []), (50, [50]), (51, [17, 17, 17])])
def test_load_shuffles_only_above_twice_the_rows_per_task(spark, fleet, n_rows, sizes):
    rows = [reading(serial) for serial in ARCHIVED[:n_rows]]
    table = snapshot.Sandbox(spark, fleet).empty_archive("reading_archive")

    table.load(make_dataframe(spark, rows, READINGS).coalesce(1))

    assert count_rows_per_file(fleet) == sizes


def test_large_batch_is_deduplicated_by_multiple_tasks(spark, fleet, batch_files):
    assert collect_sorted_rows(steps.count_appended_rows(spark, fleet)) == [(50,)]
    assert batch_files == [9]


def test_counts_archived_rows_across_all_partitions(spark, fleet, batch_files):
    assert collect_sorted_rows(steps.count_archive_rows(spark, fleet)) == [(100,)]
    assert (count_rows_per_file(fleet), batch_files) == ([SHARE] * 4, [9])


def test_counts_merged_rows_across_all_partitions(spark, fleet, batch_files):
    assert collect_sorted_rows(steps.count_merged_rows(spark, fleet)) == [(150,)]
    assert (count_rows_per_file(fleet), batch_files) == ([SHARE] * 4, [9])


def test_time_range_covers_all_partitions(spark, fleet, batch_files):
    append_to_table(
        fleet, "reading_archive", [reading("last", NOON + n - 5) for n in range(SHARE)]
    )

    assert collect_sorted_rows(steps.time_extent(spark, fleet)) == [
        (utc_datetime(NOON - 5), utc_datetime(NOON + 19))
    ]
    assert (count_rows_per_file(fleet), batch_files) == ([SHARE] * 5, [9])


def test_finds_high_water_mark_in_multi_month_row_group(spark, fleet):
    end_times = [NOON - 40 * DAY, NOON + 2 * DAY]
    append_to_table(
        fleet,
        "reading_archive",
        [reading(serial, end) for serial in ARCHIVED for end in end_times],
    )

    assert collect_sorted_rows(steps.high_water_mark(spark, fleet)) == [
        (utc_datetime(end_times[1]).date(),)
    ]
    assert count_rows_per_file(fleet) == [SHARE] * 12


def test_shuffled_load_preserves_values_and_writes_sorted_files(spark, fleet):
    stored_df = steps.scan_archive(spark, fleet)

    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        make_dataframe(spark, list(map(reading, ARCHIVED)), READINGS)
    )
    serials_per_file = [
        pq.read_table(file)["serial_number"].to_pylist()
        for file in stored_df.inputFiles()
    ]
    assert sorted(serials_per_file) == [
        ARCHIVED[n : n + SHARE] for n in range(0, 100, SHARE)
    ]


def test_latest_month_skewed_to_one_inverter_is_split_across_tasks(spark, fleet):
    end_times = [NOON + DAY + n for n in range(100)]
    append_to_table(fleet, "reading_archive", [reading("A", end) for end in end_times])

    latest_df = scan_latest_month(spark, fleet)

    assert collect_sorted_rows(latest_df, "period_end_time") == [
        (utc_datetime(end),) for end in end_times
    ]
    assert count_rows_per_file(fleet) == [SHARE] * 8


def test_finds_recent_readings_across_all_partitions(spark, fleet):
    append_to_table(
        fleet,
        "reading_archive",
        [reading(serial, NOON - 1, joules=7) for serial in ARCHIVED],
    )

    recent_df = scan_readings_since(spark, fleet, utc_datetime(NOON))

    assert collect_sorted_rows(recent_df, "serial_number", "joules_produced") == [
        (s, 100) for s in ARCHIVED
    ]
    assert count_rows_per_file(fleet) == [SHARE] * 8


def test_new_readings_are_appended_by_multiple_tasks(spark, fleet, batch_files):
    merged_rows = collect_sorted_rows(
        merge_into_archive(spark, fleet), "serial_number", "joules_produced"
    )

    assert merged_rows == [
        (serial, 100 if serial in ARCHIVED else 7) for serial in SERIALS
    ]
    assert count_rows_per_file(fleet) == [SHARE] * 6


def test_large_batch_merge_is_idempotent(spark, fleet, batch_files):
    assert collect_sorted_rows(steps.write_if_changed(spark, fleet)) == [
        (1, 50, True),
        (2, 0, False),
    ]
    assert (count_rows_per_file(fleet), batch_files) == ([SHARE] * 6, [9, 9])


def test_large_micro_batch_is_merged_by_multiple_tasks(spark, fleet, batch_files):
    arrivals_df = streams.stream_late_data(spark, fleet)

    assert collect_sorted_rows(arrivals_df, "n_added", "joules_added") == [(50, 350)]
    assert (count_rows_per_file(fleet), batch_files) == ([SHARE] * 6, [9])


def test_replay_partitions_are_not_coalesced_by_aqe(spark, fleet, monkeypatch):
    monkeypatch.setattr(ingest, "POLLS_PER_TASK", SHARE)
    monkeypatch.setattr(ingest, "POLL_SHUFFLE_BYTES", 1, raising=False)
    parsed_file_counts = track_file_counts(monkeypatch, ingest, "reasons")
    bodies = [
        payload(inverter(s, acCurrentInmA=None, acCurrentINmA=5)) for s in SERIALS[50:]
    ]
    append_to_table(
        fleet, "raw_polls", [poll(body, gateway=n) for n, body in enumerate(bodies)]
    )

    with session_settings(spark, COALESCING_BY_SIZE):
        recovered_df = replay_after_schema_change(spark, fleet)

    assert collect_sorted_rows(recovered_df, "serial_number", "ac_current_ma") == [
        (s, 5) for s in SERIALS[100:]
    ]
    assert parsed_file_counts == [4]


def test_stranded_polls_are_parsed_by_multiple_tasks(spark, fleet, inspected_files):
    buffers = Path(fleet, "buffers")
    sealed_dir = f"processing_{NOON}"
    for n, serial in enumerate(SERIALS[50:]):
        write_poll_file(
            buffers, f"{NOON}.json", payload(inverter(serial)), n, sealed_dir
        )
    paths = str(buffers), snapshot.Sandbox(spark, fleet).archive().path

    with session_settings(spark, COALESCING_BY_SIZE):
        report_df = recovery.recover_stranded_batches(spark, *paths)

    assert collect_sorted_rows(report_df, "gateway_id", "n_recovered") == [
        (n, n // 50) for n in range(100)
    ]
    assert inspected_files == [4]


def test_due_polls_are_validated_by_multiple_tasks(spark, fleet, inspected_files):
    buffers = Path(fleet, "buffers")
    for n, serial in enumerate(SERIALS[51:]):
        write_poll_file(buffers, f"{NOON}.json", payload(inverter(serial)), n)
    # The truncated payload is synthetic test data.
    write_poll_file(buffers, f"{NOON + 60}.json", "{", 98)
    paths = str(buffers), snapshot.Sandbox(spark, fleet).archive().path

    with session_settings(spark, COALESCING_BY_SIZE):
        report_df = recovery.unblock_failed_gateways(
            spark, *paths, utc_datetime(NOON + DAY)
        )

    assert collect_sorted_rows(
        report_df, "gateway_id", "n_files", "n_bad_files", "n_recovered"
    ) == [(98, 2, 1, 1)]
    assert inspected_files == [4, 1]


@pytest.mark.parametrize(
    ("plan", "report"),
    [
        (steps.count_archive_rows, (100,)),
        (steps.count_merged_rows, (200,)),
        (steps.time_extent, (utc_datetime(NOON), utc_datetime(NOON + 1))),
    ],
)
def test_merge_key_join_reads_bounded_splits(spark, fleet, monkeypatch, plan, report):
    monkeypatch.setattr(merge, "READINGS_PER_TASK", SHARE)
    monkeypatch.setattr(merge, "SORTED_SPLIT_BYTES", 16 * 1024)
    append_to_table(
        fleet, "staged_readings", [reading(serial, NOON + 1) for serial in ARCHIVED]
    )
    batch_and_new_file_counts = track_file_counts(monkeypatch, merge, "serial_number")

    assert collect_sorted_rows(plan(spark, fleet)) == [report]
    assert batch_and_new_file_counts == [9, 9]


def test_quarantined_rows_are_deduplicated_by_multiple_tasks(spark, fleet, monkeypatch):
    monkeypatch.setattr(quarantine, "ROWS_PER_TASK", 2 * SHARE, raising=False)
    table = quarantine.quarantine(spark, fleet, quarantine.DAMAGED_FILES)
    rows = [{"path": serial, "reasons": "empty"} for serial in SERIALS]
    table.add(make_dataframe(spark, rows[:50], "path string, reasons string"), "first")

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.add(make_dataframe(spark, rows, "path string, reasons string"), "second")

    stored_df = table.read()
    assert collect_sorted_rows(stored_df, "path") == [(serial,) for serial in SERIALS]
    assert (
        stored_df.filter("batch = 'second'")
        .selectExpr("input_file_name()")
        .distinct()
        .count()
        == 4
    )


def test_replay_partitions_table_by_delivery_without_sorting(spark, fleet, monkeypatch):
    batch_times = [
        utc_datetime(NOON),
        utc_datetime(NOON + 1),
        utc_datetime(NOON + 2),
        None,
    ]
    append_to_table(
        fleet,
        "staged_readings",
        [reading(s, batch_time=t) for s, t in zip("ABCD", batch_times)],
    )
    sandbox = snapshot.Sandbox(spark, fleet)
    original_write = snapshot.write_parquet
    query_plans = []

    def explain_and_write(df, path, partition_by):
        df.limit(0).write.saveAsTable("deliveries", partitionBy=partition_by)
        df.createOrReplaceTempView("delivered")
        query_plans.append(
            spark.sql("EXPLAIN INSERT INTO deliveries TABLE delivered").first().plan
        )
        original_write(df, path, partition_by)

    monkeypatch.setattr(snapshot, "write_parquet", explain_and_write)
    sandbox.replay(
        "staged_readings", "batch_time", start_stream := Mock(), sandbox.path("output")
    )

    assert "WriteFiles" in query_plans[0] and "Sort [" not in query_plans[0]
    delivered_rows = collect_sorted_rows(
        spark.read.parquet(sandbox.path("inbox")), "serial_number", "delivery"
    )
    assert (delivered_rows, start_stream.call_count) == (
        [("A", 0), ("B", 1), ("C", 2), ("D", None)],
        4,
    )
