"""Tests for stream recovery from failures mid-batch, or between a batch and its checkpoint."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from sunledger.jobs.landing import land_raw_polls, retire_archived_polls
from sunledger.jobs.merge import PreparedMerge
from sunledger.schema import CHECKINS, POLLS, STAGED_READINGS
from sunledger.sources.archive import Archive
from sunledger.sources.buffers import Buffers
from sunledger.sources.journal import get_journal
from sunledger.sources.live import LiveTable
from sunledger.sources.partitioned import PartitionedTable
from sunledger.sources.quarantine import REJECTS, quarantine
from sunledger.streaming import files, polls, readings, runs
from tests.builders import (
    DAY,
    HOUR,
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


class StreamHarness:
    """Runs a stream from ``inbox`` to ``output`` to completion, resuming from its checkpoint."""

    def __init__(self, spark, folder, start, **options):
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        paths = str(self.inbox), self.output, str(folder / "checkpoint")
        self.drain = lambda: start(spark, *paths, **options).awaitTermination()


@contextmanager
def stopping(owner, method, after):
    """Patch ``method`` to raise and expect the stream to fail. If ``after``, run it first."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def test_replayed_ingest_batch_is_stored_journalled_and_published_exactly_once(
    spark, tmp_path
):
    bucket = tmp_path / "bucket"
    stream = StreamHarness(spark, tmp_path, polls.start_ingest, target_path=str(bucket))
    append_parquet_file(
        stream.inbox, [poll(payload(inverter())), poll("[1]", NOON + 120)], POLLS
    )
    with stopping(PreparedMerge, "commit", after=True):
        stream.drain()
    stream.drain()
    files_before = list_data_files(tmp_path / "output"), list_data_files(bucket)
    append_parquet_file(
        stream.inbox, [poll(payload(inverter(joulesProduced=1)), NOON + 180)], POLLS
    )
    stream.drain()

    assert (
        list_data_files(tmp_path / "output"),
        list_data_files(bucket),
    ) == files_before
    assert collect_sorted_rows(
        Archive(spark, str(bucket)).read(), "joules_produced"
    ) == [(100,)]
    assert quarantine(spark, stream.output, REJECTS).read().count() == 1
    merges = collect_sorted_rows(
        get_journal(spark, stream.output, "merges").read(), "batch", "n_rows_appended"
    )
    assert [n_appended for _, n_appended in merges] == [1, 0]


def test_strict_ingest_fails_before_writing(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, polls.start_ingest, strict=True)
    append_parquet_file(
        stream.inbox, [poll(payload(inverter())), poll("[1]", NOON + 120)], POLLS
    )
    with pytest.raises(StreamingQueryException, match="bad_payload"):
        stream.drain()
    assert not list_data_files(tmp_path / "output")


def test_running_ingest_processes_newly_landed_polls(spark, tmp_path):
    buffers_path, landing_path, archive_path, checkpoint_path = (
        str(tmp_path / name) for name in "abcd"
    )

    def land_poll(serial, time):
        write_poll_file(tmp_path / "a", f"{time}.json.gz", payload(inverter(serial)))
        land_raw_polls(spark, buffers_path, landing_path)

    land_poll("first", NOON)
    query = polls.start_ingest(
        spark, landing_path, archive_path, checkpoint_path, every="1 second"
    )
    try:
        query.processAllAvailable()
        land_poll("second", NOON + 24 * HOUR)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        Archive(spark, archive_path).read(), "serial_number"
    ) == [("first",), ("second",)]


def test_late_reading_merges_two_sessions_exactly_once(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, readings.start_production_sessions)
    midnight = NOON + 12 * HOUR
    initial_readings = [reading(end=midnight - 1800), reading(end=midnight + 1800)]
    append_parquet_file(stream.inbox, initial_readings, STAGED_READINGS)
    stream.drain()
    table = readings.sessions_table(spark, stream.output)
    assert table.read().count() == 2

    append_parquet_file(
        stream.inbox, [reading(end=midnight), *initial_readings], STAGED_READINGS
    )
    with stopping(PartitionedTable, "append", after=False):
        stream.drain()
    stream.drain()

    sessions = collect_sorted_rows(
        table.read(), "first_end", "last_end", "n_readings", "joules"
    )
    assert sessions == [
        (utc_datetime(midnight - 1800), utc_datetime(midnight + 1800), 3, 300)
    ]


def test_replay_does_not_double_count_site_energy(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, readings.start_site_energy)
    append_parquet_file(stream.inbox, [reading("A"), reading("B")], STAGED_READINGS)
    with stopping(PartitionedTable, "append", after=False):
        stream.drain()
    stream.drain()
    hourly_df = readings.site_energy_table(spark, stream.output).read()
    assert collect_sorted_rows(hourly_df, "n_readings", "n_inverters", "joules") == [
        (2, 2, 200)
    ]


def test_consumed_files_are_stored_before_source_cleanup(spark, tmp_path):
    stored_rows = []
    stream = StreamHarness(
        spark,
        tmp_path,
        files.start_consuming,
        store=lambda batch_df: stored_rows.extend(
            collect_sorted_rows(batch_df, "body")
        ),
        retire=True,
    )
    consumed_file, empty_file = (
        write_poll_file(stream.inbox, *args)
        for args in (("a b.json", "1"), ("e.json", ""))
    )
    with stopping(Buffers, "retire", after=True):
        stream.drain()
    write_poll_file(stream.inbox, "c.json.gz", "2")
    stream.drain()

    ledger = collect_sorted_rows(
        files.read_ledger(spark, stream.output), "file_name", "batch_id"
    )
    assert ledger == [("a b.json", 0), ("c.json.gz", 1)]
    assert stored_rows == [("1",), ("2",)]
    assert empty_file.exists() and not consumed_file.exists()


def test_missed_checkin_alert_opens_and_resolves_across_restarts(spark, tmp_path):
    def make_ok_checkins(gateway, minutes):
        times = [NOON + 60 * minute for minute in minutes]
        return [
            dict(zip(CHECKINS.names, (time, gateway, utc_datetime(time), "ok")))
            for time in times
        ]

    stream = StreamHarness(spark, tmp_path, runs.start_run_alerts)
    alerts = runs.RunAlerts(spark, stream.output)
    opened_event = (1, utc_datetime(NOON + 300), "opened")
    resolved_event = (1, utc_datetime(NOON + 1440), "resolved")

    append_parquet_file(
        stream.inbox,
        make_ok_checkins(1, [0]) + make_ok_checkins(2, range(12)),
        CHECKINS,
    )
    with stopping(PartitionedTable, "insert_new", after=True):
        stream.drain()
    assert collect_sorted_rows(alerts.read()) == [opened_event]

    append_parquet_file(
        stream.inbox,
        make_ok_checkins(1, range(20, 23)) + make_ok_checkins(2, range(12, 23)),
        CHECKINS,
    )
    stream.drain()
    append_parquet_file(
        stream.inbox,
        make_ok_checkins(1, range(23, 26)) + make_ok_checkins(2, range(23, 26)),
        CHECKINS,
    )
    stream.drain()
    assert collect_sorted_rows(alerts.read()) == [opened_event, resolved_event]


def test_single_hidden_file_is_consumed_after_restart(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, files.start_consuming)
    write_poll_file(stream.inbox, "a.json", "1")
    stream.drain()
    write_poll_file(stream.inbox, f"_{NOON}.json", "2")
    stream.drain()
    stream.drain()
    ledger = collect_sorted_rows(
        files.read_ledger(spark, stream.output), "file_name", "batch_id"
    )
    assert ledger == [(f"_{NOON}.json", 1), ("a.json", 0)]


def test_polls_retained_after_cleanup_are_not_quarantined_twice(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, polls.start_ingest)
    write_poll_file(tmp_path / "buffers", f"{NOON}.json", payload(inverter()))
    write_poll_file(tmp_path / "buffers", f"{NOON + 60}.json", "[1]")
    land_raw_polls(spark, str(tmp_path / "buffers"), str(stream.inbox))
    stream.drain()
    retire_archived_polls(spark, str(stream.inbox), stream.output)
    stream.drain()
    assert quarantine(spark, stream.output, REJECTS).read().count() == 1


def _make_staged_readings(time):
    return [reading(end=time, batch_time=utc_datetime(time))]


def _make_polls(time):
    return [poll(payload(inverter(str(time // DAY), time)), time)]


def _make_checkins(time):
    return [
        dict(zip(CHECKINS.names, (time + 10**12 * n, n, utc_datetime(time), "ok")))
        for n in (1, 2)
    ]


@pytest.mark.parametrize(
    ("start", "rows_at", "schema"),
    [
        (readings.start_site_energy, _make_staged_readings, STAGED_READINGS),
        (readings.start_production_sessions, _make_staged_readings, STAGED_READINGS),
        (polls.start_bad_payload_rate, _make_polls, POLLS),
        (polls.start_latest_readings, _make_polls, POLLS),
        (runs.start_checkin_pairs, _make_checkins, CHECKINS),
        (runs.start_run_alerts, _make_checkins, CHECKINS),
    ],
)
def test_batch_reads_and_rewrites_only_affected_date_partitions(
    spark, tmp_path, start, rows_at, schema
):
    stream = StreamHarness(spark, tmp_path, start)
    output_dir = tmp_path / "output"
    history = [
        row for days_ago in (70, 40, 9, 3, 0) for row in rows_at(NOON - days_ago * DAY)
    ]
    append_parquet_file(stream.inbox, history, schema)
    stream.drain()
    older_files = [
        file for file in output_dir.rglob("*.parquet") if "2026-01-31" not in str(file)
    ]
    # Tables with one row per inverter, or per gateway and day, are fully scanned but not rewritten.
    if start is not polls.start_latest_readings:
        for file in older_files:
            if "id_ranges" not in str(file):
                file.write_bytes(b"made unreadable for the test")
    mtimes_before = [file.stat().st_mtime_ns for file in older_files]

    append_parquet_file(stream.inbox, rows_at(NOON + 900), schema)
    stream.drain()

    assert (
        len(older_files) >= 4
        and [file.stat().st_mtime_ns for file in older_files] == mtimes_before
    )
    assert not [
        file for file in output_dir.rglob("*.parquet") if "_history" in str(file)
    ]


def test_run_start_is_paired_with_end_checkin_arriving_months_later(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, runs.start_checkin_pairs)
    for run_id, days_ago, status in (
        (5, 70, "in_progress"),
        (9, 30, "ok"),
        (5, 0, "error"),
    ):
        values = run_id, 1, utc_datetime(NOON - days_ago * DAY), status
        append_parquet_file(stream.inbox, [dict(zip(CHECKINS.names, values))], CHECKINS)
        stream.drain()
    runs_df = runs.runs_table(spark, stream.output).read()
    assert collect_sorted_rows(runs_df, "check_in_id", "run_seconds") == [
        (5, 70 * DAY),
        (9, None),
    ]


def test_live_table_upsert_does_not_delete_unmanaged_files(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), "n long, day int", ["n"], ["day"])
    table.upsert(make_dataframe(spark, [{"n": 1, "day": 1}], table.schema))
    (tmp_path / "day=1" / "_notes.txt").write_text("left here by a user")
    for n in (2, 3):
        table.upsert(make_dataframe(spark, [{"n": n, "day": 1}], table.schema))
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,), (3,)]
    assert [file.name for file in tmp_path.glob("_history/*/*/replaced/day=1/*")] == [
        "_notes.txt"
    ]
