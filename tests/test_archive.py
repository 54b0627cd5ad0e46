"""Test storing, merging, compacting and publishing readings, including crash recovery."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.analytics.performance import underperforming_inverters
from sunledger.errors import InvalidInput, SchemaMismatch
from sunledger.jobs import publish as publishing
from sunledger.jobs.adoption import adopt_archive
from sunledger.jobs.maintenance import compact_archive, restore_from_bucket
from sunledger.jobs.merge import merge_batches, merge_into_archive, prepare_merge
from sunledger.jobs.publish import owed_months, publish_archive
from sunledger.operators.compare import tables_equal
from sunledger.operators.validation import filter_accepted_readings, validate_deliveries
from sunledger.schema import GATEWAYS, KEY, READING_COLUMNS, READINGS, STAGED_READINGS
from sunledger.session import session_settings
from sunledger.sources.archive import Archive
from sunledger.sources.filesystem import FileSystem
from sunledger.sources.journal import get_journal
from sunledger.sources.quarantine import DAMAGED_FILES, INVALID_READINGS, quarantine
from tests.builders import (
    DAY,
    NOON,
    make_arrow_table,
    utc_datetime,
    list_data_files,
    make_dataframe,
    make_legacy_file,
    reading,
    collect_sorted_rows,
    corrupt_data_pages,
)

DECEMBER = NOON - 40 * DAY
JANUARY = NOON
FEBRUARY = NOON + DAY


def make_archive(spark, path, *readings):
    archive = Archive(spark, str(path))
    archive.append(make_dataframe(spark, list(readings), READINGS))
    return archive


def make_staged_df(spark, *readings):
    return make_dataframe(spark, list(readings), STAGED_READINGS)


def collect_joules(archive):
    return collect_sorted_rows(archive.read(), "serial_number", "joules_produced")


def filter_files_by_month(files, month):
    return {name: mtime for name, mtime in files.items() if f"month={month}/" in name}


def test_missing_or_empty_archive_returns_empty_dataframe_with_schema(spark, tmp_path):
    for archive in (
        Archive(spark, str(tmp_path)),
        Archive(spark, str(tmp_path / "missing")),
    ):
        for readings in (
            archive.read(),
            archive.latest_month(),
            archive.since(utc_datetime(0)),
        ):
            assert readings.schema == READINGS
            assert readings.isEmpty()


def test_reads_prune_month_partitions(spark, tmp_path):
    end_times = (DECEMBER, JANUARY - 1, JANUARY, FEBRUARY)
    archive = make_archive(spark, tmp_path, *[reading(end=end) for end in end_times])
    latest_df = archive.latest_month()
    recent_df = archive.since(utc_datetime(JANUARY))
    assert collect_sorted_rows(latest_df, "period_end_time") == [
        (utc_datetime(FEBRUARY),)
    ]
    assert collect_sorted_rows(recent_df, "period_end_time") == [
        (utc_datetime(JANUARY),),
        (utc_datetime(FEBRUARY),),
    ]
    assert all("month=2" in file for file in latest_df.inputFiles())
    assert not any("month=12" in file for file in recent_df.inputFiles())


def test_supports_legacy_archive_with_unsigned_and_duration_columns(spark, tmp_path):
    legacy_types = {
        "serial_number": pa.dictionary(pa.uint32(), pa.string()),
        "period_duration": pa.duration("us"),
        "joules_produced": pa.uint32(),
        "ac_voltage_mv": pa.uint32(),
        "flags": pa.uint64(),
        "watt_hours_today": pa.uint16(),
        "year": pa.uint16(),
        "month": pa.uint8(),
    }
    legacy_row = reading("A", joules=2**32 - 1, flags=2**64 - 1)
    table = make_arrow_table([legacy_row], READINGS)
    table = table.cast(
        pa.schema((f.name, legacy_types.get(f.name, f.type)) for f in table.schema)
    )
    (folder := tmp_path / "year=2026" / "month=1").mkdir(parents=True)
    pq.write_table(
        table.rename_columns({"ac_voltage_mv": "ac_voltage_mV"}), folder / "0.parquet"
    )

    merge_into_archive(make_staged_df(spark, reading("A"), reading("B")), str(tmp_path))
    compact_archive(spark, str(tmp_path))

    expected = [
        tuple(row[name] for name in READING_COLUMNS)
        for row in (legacy_row, reading("B"))
    ]
    assert collect_sorted_rows(Archive(spark, str(tmp_path)).read()) == expected


def test_merge_is_insert_only_and_idempotent(spark, tmp_path):
    archive = make_archive(
        spark, tmp_path, reading("A", JANUARY, 5), reading("B", FEBRUARY, 5)
    )
    february_files = filter_files_by_month(list_data_files(tmp_path), 2)
    late_rows = [
        reading("A", JANUARY, 1),
        reading("A ", JANUARY, 3),
        reading("A ", JANUARY, 2),
    ]
    batch = make_staged_df(
        spark,
        *late_rows,
        reading("A ", JANUARY, -1),
        reading("C", JANUARY + 365 * DAY, 4),
    )

    report = merge_into_archive(batch, archive.path)

    assert collect_joules(archive) == [("A", 5), ("A ", 2), ("B", 5), ("C", 4)]
    assert (report.n_rows_loaded, report.n_rows_loaded_from_archive) == (4, 1)
    assert (report.n_rows_appended, report.n_rows_after_merging) == (2, 3)
    assert report.time_range == (
        utc_datetime(JANUARY),
        utc_datetime(JANUARY + 365 * DAY),
    )
    assert (
        filter_files_by_month(files := list_data_files(tmp_path), 2) == february_files
    )

    assert not merge_into_archive(batch, archive.path).changed
    assert list_data_files(tmp_path) == files
    quarantined_df = quarantine(spark, archive.path, INVALID_READINGS).read()
    assert collect_sorted_rows(quarantined_df, "reasons") == [
        ("joules_produced:range",)
    ]


def test_invalid_readings_are_not_archived(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    with pytest.raises(InvalidInput):
        prepare_merge(
            archive.path, make_dataframe(spark, [reading(joules=-1)], READINGS)
        )
    with pytest.raises(SchemaMismatch, match="joules_produced"):
        merge_into_archive(
            make_staged_df(spark, reading()).drop("joules_produced"), archive.path
        )
    assert not list_data_files(tmp_path)
    assert collect_sorted_rows(
        get_journal(spark, archive.path, "runs").read(), "status"
    ) == [("error",)]


def test_delivery_with_one_invalid_row_is_rejected(spark):
    df = make_staged_df(
        spark, reading("A"), reading("B", gateway_id=2), reading(None, gateway_id=2)
    )
    accepted_df = filter_accepted_readings(df).select(*READING_COLUMNS)
    assert accepted_df.dtypes == make_dataframe(spark, [], READINGS).dtypes
    assert collect_sorted_rows(accepted_df, "serial_number") == [("A",)]
    for bad_schema_df in (
        df.withColumn("extra", df.site_id),
        df.withColumn("flags", df.site_id),
    ):
        with pytest.raises(SchemaMismatch):
            validate_deliveries(bad_schema_df)


def test_replayed_batch_keeps_original_metrics(spark, tmp_path):
    paths = str(tmp_path / "archive"), str(tmp_path / "metrics")
    merge_batches(make_staged_df(spark, reading("A")), *paths)
    replay_df = make_staged_df(
        spark, reading("A"), reading("B", batch_time=utc_datetime(FEBRUARY))
    )
    counts = collect_sorted_rows(
        merge_batches(replay_df, *paths), "n_rows_appended", "n_rows_after_merging"
    )
    assert counts == [(1, 1), (1, 2)]


def test_compaction_sorts_requested_months_into_disjoint_zstd_files(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), origins=True)
    for n in range(3):
        rows = [
            reading(str(s), end + n) for s in range(40) for end in (JANUARY, FEBRUARY)
        ]
        archive.append(make_dataframe(spark, rows, archive.schema))
    rows_before = collect_sorted_rows(archive.read())
    february_files = filter_files_by_month(list_data_files(tmp_path), 2)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compact_archive(spark, archive.path, [(2026, 1)])

    assert collect_sorted_rows(archive.read()) == rows_before
    assert filter_files_by_month(list_data_files(tmp_path), 2) == february_files
    files = [
        pq.ParquetFile(tmp_path / name)
        for name in sorted(filter_files_by_month(list_data_files(tmp_path), 1))
    ]
    keys = [tuple(row.values()) for file in files for row in file.read(KEY).to_pylist()]
    assert len(files) > 1 and keys == sorted(keys)
    for file in files:
        serial_column = file.metadata.row_group(0).column(0)
        assert serial_column.compression == "ZSTD" and serial_column.has_dictionary_page
        assert file.schema_arrow.field("period_end_time").type == pa.timestamp(
            "us", "UTC"
        )
    positions = collect_sorted_rows(
        archive.with_positions().filter("month = 1"), "position", *KEY
    )
    assert positions == [(n, *key) for n, key in enumerate(keys, start=1)]


@pytest.mark.parametrize("action", ["append", "replace"])
@pytest.mark.parametrize("n_moves", range(4))
def test_write_is_atomic_when_any_move_fails(
    spark, tmp_path, monkeypatch, action, n_moves
):
    archive = make_archive(
        spark, tmp_path, reading("A", JANUARY), reading("B", FEBRUARY)
    )
    old_rows = [("A", 100), ("B", 100)]
    new_rows = [("C", 100), ("D", 100)]
    new_df = make_dataframe(
        spark, [reading("C", JANUARY), reading("D", FEBRUARY)], READINGS
    )
    original_move = FileSystem.move
    move_counter = itertools.count()

    def failing_move(*args):
        if next(move_counter) == n_moves:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(FileSystem, "move", failing_move)
    with pytest.raises(OSError, match="stopped"):
        getattr(archive, action)(new_df)

    expected = (
        old_rows
        if n_moves == 0
        else old_rows + new_rows if action == "append" else new_rows
    )
    assert collect_joules(archive) == expected
    archive.recover()
    assert (
        collect_sorted_rows(
            spark.read.parquet(archive.path), "serial_number", "joules_produced"
        )
        == expected
    )


def test_exchange_rewrites_only_partitions_with_deleted_rows(spark, tmp_path):
    archive = make_archive(
        spark, tmp_path, reading("A", DECEMBER), reading("B", JANUARY)
    )
    january_files = filter_files_by_month(list_data_files(tmp_path), 1)
    moved_df = make_dataframe(spark, [reading("A", JANUARY)], READINGS)

    for _ in range(2):
        archive.exchange(archive.read().filter("month = 12"), moved_df, change="once")

    assert collect_sorted_rows(archive.read(), "serial_number", "month") == [
        ("A", 1),
        ("B", 1),
    ]
    assert archive.partitions() == ["year=2026/month=1"]
    assert january_files.items() < list_data_files(tmp_path).items()


def test_publish_uploads_only_changes(spark, tmp_path):
    archive = make_archive(
        spark, tmp_path / "a", reading("A", JANUARY), reading("B", FEBRUARY, 1)
    )
    published_rows = [
        reading("A", JANUARY),
        reading("B", FEBRUARY, 2),
        reading("K", DECEMBER),
    ]
    bucket = make_archive(spark, tmp_path / "b", *published_rows)
    before = list_data_files(tmp_path / "b")

    def publish():
        return [
            month.action
            for month in publish_archive(spark, archive.path, bucket.path).months
        ]

    assert publish() == ["unchanged", "replaced"]
    after = list_data_files(tmp_path / "b")
    assert all(
        filter_files_by_month(after, month) == filter_files_by_month(before, month)
        for month in (1, 12)
    )
    assert publish() == ["unchanged", "unchanged"]
    assert list_data_files(tmp_path / "b") == after

    archive.append(make_dataframe(spark, [reading("C", FEBRUARY)], READINGS))
    assert publish() == ["unchanged", "extended"]
    assert after.items() < list_data_files(tmp_path / "b").items()

    bucket.append(make_dataframe(spark, [reading("stray", JANUARY)], READINGS))
    assert publish() == ["replaced", "unchanged"]
    assert collect_joules(bucket) == [("A", 100), ("B", 1), ("C", 100), ("K", 100)]


def test_rows_merged_during_publish_are_included_in_next_publish(
    spark, tmp_path, monkeypatch
):
    archive = make_archive(spark, tmp_path / "a", reading("A"))
    bucket = str(tmp_path / "b")
    original_append = publishing.append_parquet

    def append_with_concurrent_merge(*args):
        original_append(*args)
        archive.load(make_dataframe(spark, [reading("B")], READINGS))

    with monkeypatch.context() as patch:
        patch.setattr(publishing, "append_parquet", append_with_concurrent_merge)
        publish_archive(spark, archive.path, bucket)
    publish_archive(spark, archive.path, bucket)
    assert collect_joules(Archive(spark, bucket)) == [("A", 100), ("B", 100)]


def test_failed_publish_is_recorded_and_succeeds_on_retry(spark, tmp_path):
    archive = make_archive(spark, tmp_path / "archive", reading())
    (blocking_file := tmp_path / "mount").write_text("a file where a folder should be")
    target = str(blocking_file / "bucket")

    assert publish_archive(spark, archive.path, target).error
    blocking_file.unlink()
    assert publish_archive(spark, archive.path, target).sent == ["year=2026/month=1"]

    assert collect_joules(Archive(spark, target)) == collect_joules(archive)
    errors = collect_sorted_rows(
        get_journal(spark, archive.path, "publishes").read(), "batch", "error"
    )
    assert [error is None for _, error in errors] == [False, True]


def test_restore_adds_missing_rows_once_without_modifying_bucket(spark, tmp_path):
    archive = make_archive(spark, tmp_path / "a", reading("A", JANUARY, 1))
    bucket = make_archive(
        spark, tmp_path / "b", reading("A", JANUARY, 2), reading("B", DECEMBER)
    )
    published_files = list_data_files(tmp_path / "b")
    assert restore_from_bucket(spark, archive.path, bucket.path).n_rows_appended == 1
    assert not restore_from_bucket(spark, archive.path, bucket.path).changed
    assert collect_joules(archive) == [("A", 1), ("B", 100)]
    assert list_data_files(tmp_path / "b") == published_files


def test_merge_counts_rows_at_other_timestamps_without_scanning_them(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    for days_ago in range(1, 7):
        rows = [reading(serial, JANUARY - days_ago * DAY) for serial in "AB"]
        archive.append(make_dataframe(spark, rows, READINGS))
    for name in list_data_files(tmp_path):
        corrupt_data_pages(tmp_path / name)
    batch = make_staged_df(
        spark, reading(end=JANUARY), reading(end=JANUARY - 20 * DAY), reading(end=5)
    )

    report = merge_into_archive(batch, archive.path)

    assert [month[:4] for month in report.months] == [(1970, 1, 0, 1), (2026, 1, 12, 2)]
    assert report.time_range == (utc_datetime(5), utc_datetime(JANUARY))
    second_report = merge_into_archive(
        make_staged_df(spark, reading(end=JANUARY + 1)), archive.path
    )
    assert second_report.time_range == (
        utc_datetime(JANUARY - 20 * DAY),
        utc_datetime(JANUARY + 1),
    )


def test_merge_counts_rows_in_files_without_statistics(spark, tmp_path):
    existing_df = make_dataframe(
        spark, [reading(end=JANUARY - DAY), reading(end=JANUARY + 5)], READINGS
    )
    with session_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        existing_df.write.partitionBy("year", "month").parquet(
            path := str(tmp_path / "an archive")
        )
    report = merge_into_archive(make_staged_df(spark, reading()), path)
    assert report.n_rows_after_merging == 3
    assert report.time_range == (utc_datetime(JANUARY - DAY), utc_datetime(JANUARY + 5))


def test_publish_lists_only_pending_months(spark, tmp_path, monkeypatch):
    archive = make_archive(
        spark, tmp_path / "a", reading("A", JANUARY), reading("B", FEBRUARY)
    )
    publish_archive(spark, archive.path, bucket := str(tmp_path / "b"))
    merge_into_archive(
        make_staged_df(spark, reading("A", JANUARY), reading("C", FEBRUARY)),
        archive.path,
    )
    listed_paths = []
    original_children = FileSystem.children
    monkeypatch.setattr(
        FileSystem,
        "children",
        lambda fs, f: listed_paths.append(f) or original_children(fs, f),
    )

    assert owed_months(spark, archive.path, bucket) == ["year=2026/month=2"]
    assert publish_archive(spark, archive.path, bucket).sent == ["year=2026/month=2"]

    assert owed_months(spark, archive.path, bucket) == []
    assert not [folder for folder in listed_paths if "month=1" in folder]


def test_partial_publish_is_repaired_on_retry(spark, tmp_path, monkeypatch):
    archive = make_archive(spark, tmp_path / "a", reading("A"))
    publish_archive(spark, archive.path, bucket := str(tmp_path / "b"))
    archive.append(make_dataframe(spark, [reading("B"), reading("C")], READINGS))
    original_append = publishing.append_parquet

    def fail_after_partial_append(df, *args):
        original_append(df.limit(1), *args)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publishing, "append_parquet", fail_after_partial_append)
        assert publish_archive(spark, archive.path, bucket).error
    assert publish_archive(spark, archive.path, bucket).months[0].action == "replaced"
    assert collect_joules(Archive(spark, bucket)) == collect_joules(archive)


def test_adoption_quarantines_corrupt_files_and_preserves_valid_rows(spark, tmp_path):
    max_values_row = reading(
        "007", joules=2**32 - 1, flags=2**64 - 1, watt_hours_today=65_535
    )
    valid_rows = [max_values_row, max_values_row, reading("A", joules=1)]
    files = {
        "month=1/sound.parquet": make_legacy_file(valid_rows),
        "month=1/no rows.parquet": make_legacy_file([]),
        "month=3/misfiled.parquet": make_legacy_file([reading("M", FEBRUARY)]),
        # These four files are deliberately corrupt or invalid.
        "month=1/cut.parquet": make_legacy_file(valid_rows)[:-9],
        "month=1/empty.parquet": b"",
        "month=1/null.parquet": make_legacy_file([reading(None)]),
        "month=1/signed.parquet": make_legacy_file(
            [reading("S")], joules_produced=pa.int32()
        ),
    }
    for name, content in files.items():
        (file := tmp_path / "year=2026" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_bytes(content)
    batch = make_staged_df(spark, reading("A", joules=2), reading("S"))

    first, second = (adopt_archive(spark, str(tmp_path), batch) for _ in range(2))

    assert (
        first.n_rows_adopted,
        first.n_damaged_files,
        first.n_rows_after_merging,
    ) == (4, 4, 5)
    assert first.merge.n_rows_appended == 1 and not (
        second.merge.changed or second.n_damaged_files
    )
    rows = [*valid_rows, reading("M", FEBRUARY), reading("S")]
    expected = [tuple(row[name] for name in READING_COLUMNS) for row in rows]
    assert collect_sorted_rows(Archive(spark, str(tmp_path)).read()) == expected
    assert (
        tmp_path / "year=2026/month=1/sound.parquet"
    ).read_bytes() == make_legacy_file(valid_rows)
    reasons = collect_sorted_rows(
        quarantine(spark, str(tmp_path), DAMAGED_FILES).read(), "path", "reasons"
    )
    assert (
        reasons[2][1] == "Nulls in serial_number" and "joules_produced" in reasons[3][1]
    )
    for path, _ in reasons:
        (quarantined_file,) = (tmp_path / "_damaged").glob(f"*/{path}")
        assert quarantined_file.read_bytes() == files[path.removeprefix("year=2026/")]


def test_site_reports_include_restored_rows_without_origin(spark, tmp_path):
    bucket = make_archive(
        spark, tmp_path / "b", reading("A"), reading("B"), reading("C", joules=1)
    )
    restore_from_bucket(spark, str(tmp_path / "a"), bucket.path)
    readings = Archive(spark, str(tmp_path / "a"), origins=True).read()
    underperforming_df = underperforming_inverters(
        readings, make_dataframe(spark, [], GATEWAYS)
    )
    assert collect_sorted_rows(underperforming_df, "site_id", "serial_number") == [
        (0, "C")
    ]


def test_tables_equal_ignores_row_order_and_detects_changed_value(spark):
    row_a = reading("A")
    row_b = reading("B")
    changed_b = reading("B", flags=1)
    table = make_dataframe(spark, [row_a, row_b], READINGS)
    assert collect_sorted_rows(
        tables_equal(table, make_dataframe(spark, [row_b, row_a], READINGS))
    ) == [(True, 0)]
    assert collect_sorted_rows(
        tables_equal(table, make_dataframe(spark, [row_a, changed_b], READINGS))
    ) == [(False, 1)]
