"""Test the jobs' effects on files and tables, and their behaviour on reruns."""

import gzip
import re
from contextlib import nullcontext

import pytest

from sunledger.jobs import daily_energy, flush, ingest, landing, recovery
from sunledger.jobs.maintenance import repair_clock_faults
from sunledger.jobs.telemetry import Telemetry
from sunledger.plans import monitoring
from sunledger.plans.ingest import RENAMED_FIELDS
from sunledger.schema import POLLS, READINGS, STAGED_READINGS
from sunledger.sources.archive import Archive
from sunledger.sources.buffers import Buffers
from sunledger.sources.filesystem import FileSystem
from sunledger.sources.journal import get_journal
from sunledger.sources.landed import landed_polls, read_polls, with_poll_date
from sunledger.sources.quarantine import REJECTS, quarantine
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


def read_serial_numbers(spark, path):
    return [
        serial
        for (serial,) in collect_sorted_rows(
            Archive(spark, str(path)).read(), "serial_number"
        )
    ]


def stop(*_):
    raise OSError("stopped")


def test_flush_retires_only_archived_files(spark, tmp_path, monkeypatch):
    buffers, archive, bucket = (
        tmp_path / name for name in ("buffers", "archive", "bucket")
    )
    due_file = write_poll_file(
        buffers, f"{NOON}.json.gz", payload(inverter("due")), gateway=1
    )
    retained_files = [
        write_poll_file(buffers, "notes.txt", "no poll", gateway=1),
        write_poll_file(
            buffers, f"{NOON + 1}.json", payload(inverter("early")), gateway=2
        ),
        write_poll_file(
            buffers, f"{NOON}.json", payload(inverter("blocked")), gateway=3
        ),
        write_poll_file(buffers, f"{NOON + 60}.json", "", gateway=3),
    ]

    def run_flush():
        paths = map(str, (buffers, archive, bucket))
        return flush.flush_live_buffers(spark, *paths, utc_datetime(NOON + 930))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Archive, "append", stop)
        run_flush()
    assert due_file.exists()

    outcomes = collect_sorted_rows(
        run_flush().gateways, "gateway_id", "outcome", "age_seconds"
    )
    assert outcomes == [(1, "written", 930), (2, "not_due", 929), (3, "failed", 930)]
    assert (
        read_serial_numbers(spark, archive)
        == read_serial_numbers(spark, bucket)
        == ["due"]
    )
    assert collect_sorted_rows(
        Archive(spark, str(archive), origins=True).read(), "gateway_id"
    ) == [(1,)]
    assert spark.read.parquet(str(bucket)).columns == READINGS.names
    assert not due_file.exists() and all(path.exists() for path in retained_files)
    assert len(list((buffers / "_retired").rglob(due_file.name))) == 1
    runs = collect_sorted_rows(
        get_journal(spark, str(archive), "runs").read(), "batch", "status"
    )
    assert [status for _, status in runs] == ["error", "ok"]

    files_before = list_data_files(archive)
    write_poll_file(buffers, due_file.name, payload(inverter("due")), gateway=1)
    report = run_flush()
    assert collect_sorted_rows(report.gateways, "gateway_id", "n_files", "outcome")[
        0
    ] == (1, 1, "unchanged")
    assert (
        report.publish is None
        and list_data_files(archive) == files_before
        and not due_file.exists()
    )


def test_recovery_processes_sealed_folders_once_despite_corrupt_files(spark, tmp_path):
    buffers = tmp_path / "buffers"
    archive = str(tmp_path / "archive")
    sealed_dir = f"processing_{NOON}"
    pending_file = write_poll_file(buffers, "a.json", payload(inverter("waiting")))
    write_poll_file(buffers, "a.json", payload(inverter("sealed")), folder=sealed_dir)
    write_poll_file(buffers, "b.json.gz", gzip.compress(b"{}")[:-3], folder=sealed_dir)

    report_df = recovery.recover_stranded_batches(spark, str(buffers), archive)

    assert collect_sorted_rows(report_df) == [
        (1, sealed_dir, utc_datetime(NOON), 2, 1, 1, 1)
    ]
    assert recovery.recover_stranded_batches(spark, str(buffers), archive).isEmpty()
    assert read_serial_numbers(spark, archive) == ["sealed"] and pending_file.exists()
    rejected = collect_sorted_rows(
        quarantine(spark, archive, REJECTS).read(), "source_file", "reasons"
    )
    assert rejected == [("b.json.gz", "bad_payload")]


def test_landing_preserves_raw_bodies_and_is_idempotent(spark, tmp_path):
    buffers = tmp_path / "buffers"
    polls = tmp_path / "polls"
    write_poll_file(buffers, f"{NOON}.json.gz", "not JSON\r\n é\n")
    write_poll_file(buffers, f"{NOON}.json.gz", "a later folder", folder="processing_1")
    write_poll_file(buffers, "empty.json.gz", b"")
    write_poll_file(buffers, "latin.json", b"\xe9")

    landed_df = landing.land_raw_polls(spark, str(buffers), str(polls))

    assert collect_sorted_rows(landed_df, "body") == [
        ("",),
        ("not JSON\r\n é\n",),
        (None,),
    ]
    assert (polls / "poll_date=2026-01-31").is_dir()
    files_before = list_data_files(polls)
    assert landing.land_raw_polls(spark, str(buffers), str(polls)).isEmpty()
    assert list_data_files(polls) == files_before


def test_polls_are_retired_only_when_all_their_readings_are_archived(spark, tmp_path):
    bodies = [
        payload(inverter("A")),
        payload(inverter("A"), inverter("B")),
        "[1]",
        "[1]",
    ]
    rows = [poll(body, NOON + DAY * min(n, 2)) for n, body in enumerate(bodies)]
    table = landed_polls(spark, str(tmp_path / "polls"))
    archive = Archive(spark, str(tmp_path / "archive"))
    table.append(with_poll_date(make_dataframe(spark, rows, POLLS)))
    archive.append(make_dataframe(spark, [reading("A")], READINGS))

    decisions_df = landing.retire_archived_polls(spark, table.path, archive.path)

    assert [row[2] for row in collect_sorted_rows(decisions_df)] == [
        "retire",
        "keep_unarchived",
        "keep_bad",
    ]
    assert collect_sorted_rows(table.read(), *POLLS.names) == [
        tuple(row.values()) for row in rows[1:]
    ]


def test_ingest_tolerates_publish_failure_and_replay_recovers_renamed_fields(
    spark, tmp_path
):
    renamed_body = payload(inverter("renamed")).replace(
        "acCurrentInmA", "acCurrentINmA"
    )
    rows = [poll(payload(inverter("plain"))), poll(renamed_body, NOON + 120)]
    polls = append_parquet_file(tmp_path / "polls", rows, POLLS)
    archive = str(tmp_path / "archive")

    report = ingest.ingest_polls(spark, polls, archive, "nowhere://bucket")
    assert report.publish.error and read_serial_numbers(spark, archive) == ["plain"]

    for expected in ([("renamed",)], []):
        recovered_df = ingest.replay_after_schema_change(
            spark, polls, archive, RENAMED_FIELDS
        )
        assert collect_sorted_rows(recovered_df, "serial_number") == expected
    assert read_serial_numbers(spark, archive) == ["plain", "renamed"]


def test_refresh_rewrites_only_changed_days_without_double_counting(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    daily_path = tmp_path / "daily"
    archive.append(
        make_dataframe(spark, [reading(end=NOON - DAY), reading(end=NOON)], READINGS)
    )
    daily_energy.build_daily_energy(spark, archive.path, str(daily_path))
    unchanged_files = {
        name: t
        for name, t in list_data_files(daily_path).items()
        if "2026-01-30" in name
    }
    late_df = make_dataframe(
        spark, [reading(end=NOON - DAY), reading(end=NOON + HOUR)], STAGED_READINGS
    )

    for expected in ([("updated", 1, 2, 200)], []):
        changes_df = daily_energy.refresh_daily_energy(
            late_df, archive.path, str(daily_path)
        )
        assert (
            collect_sorted_rows(changes_df, "change", "n_added", "n_readings", "joules")
            == expected
        )

    assert (
        unchanged_files
        and unchanged_files.items() < list_data_files(daily_path).items()
    )
    stored_df = daily_energy.daily_energy_table(spark, str(daily_path)).read()
    assert collect_sorted_rows(stored_df, "joules") == [(100,), (200,)]


def test_clock_repair_corrects_timestamps_only_when_unambiguous(spark, tmp_path):
    def make_day_readings(serial, start, misdated=()):
        end_times = {n: start + 900 * n - NOON * (n in misdated) for n in range(1, 9)}
        return [
            reading(serial, end, 36_000, watt_hours_today=10 * n)
            for n, end in end_times.items()
        ]

    year = 365 * DAY
    # Inverter "twin" has the same gap on both days, so the misdated reading could belong to either.
    ambiguous = (
        make_day_readings("twin", NOON, [4])
        + make_day_readings("twin", NOON - DAY)[:3]
        + make_day_readings("twin", NOON - DAY)[4:]
    )
    future_dated = [
        reading(serial, NOON + year) for serial in ("ahead", "copy", "clash")
    ]
    valid = [reading("copy", NOON), reading("clash", NOON, joules=1)]
    with_gaps = (
        make_day_readings("hole", NOON, [3, 4, 5])
        + make_day_readings("short", NOON, [3])[:3]
        + make_day_readings("short", NOON)[5:]
    )
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.append(
        make_dataframe(spark, with_gaps + ambiguous + future_dated + valid, READINGS)
    )
    devices = [
        inverter(r["serial_number"], NOON + year, created=NOON) for r in future_dated
    ]
    polls = append_parquet_file(tmp_path / "polls", [poll(payload(*devices))], POLLS)

    repairs_df = repair_clock_faults(
        spark, archive.path, polls, utc_datetime(NOON + DAY)
    )

    assert collect_sorted_rows(
        repairs_df, "serial_number", "repaired_time", "evidence", "action"
    ) == [
        ("ahead", utc_datetime(NOON), "created", "moved"),
        ("clash", utc_datetime(NOON), "created", "conflict"),
        ("copy", utc_datetime(NOON), "created", "merged"),
        *[
            ("hole", utc_datetime(NOON + 900 * n), "fills_hole", "moved")
            for n in (3, 4, 5)
        ],
        ("short", utc_datetime(NOON + 2700), "adjoins_hole", "moved"),
        ("twin", None, None, "unresolved"),
    ]
    assert (
        archive.read().count() == len(with_gaps + ambiguous + future_dated + valid) - 1
    )
    assert collect_sorted_rows(
        archive.read().filter("year != 2026"), "serial_number"
    ) == [("clash",), ("twin",)]


def test_rejects_non_numeric_gateway_id(spark, tmp_path):
    (folder := tmp_path / "gateway_id=roof" / "incoming").mkdir(parents=True)
    (folder / "a.json").write_text("{}")
    with pytest.raises(Exception, match="gateway_id is not a 64-bit integer"):
        Buffers(spark, str(tmp_path)).files()


def test_drain_recovers_from_failure_at_each_file_move(spark, tmp_path, monkeypatch):
    buffers, polls, archive, bucket = (str(tmp_path / name) for name in "abcd")
    bodies = {f"{NOON}.json": payload(inverter("A")), f"{NOON + 60}.json": "[1]"}
    original_move = FileSystem.move
    failed_patterns = set()

    def fail_once_per_move_pattern(fs, source, target):
        pattern = re.sub(
            r"[0-9a-f]{32}|batch=[^/]*|part-[^/]*", "*", f"{source} {target}"
        )
        if pattern not in failed_patterns and "batch=" not in target:
            failed_patterns.add(pattern)
            raise OSError("stopped")
        original_move(fs, source, target)

    def write_and_drain_with_retries():
        files = [
            write_poll_file(tmp_path / "a", name, body) for name, body in bodies.items()
        ]
        while True:
            try:
                counts_df = landing.drain_buffers(
                    spark, buffers, polls, archive, bucket
                )
            except OSError as error:
                assert str(error) == "stopped"
                landed_names = [
                    name
                    for (name,) in collect_sorted_rows(
                        read_polls(spark, polls), "source_file"
                    )
                ]
                assert len(landed_names) == len(set(landed_names))
                assert files[1].name in landed_names or files[1].exists()
            else:
                assert not any(file.exists() for file in files)
                return collect_sorted_rows(counts_df)

    monkeypatch.setattr(FileSystem, "move", fail_once_per_move_pattern)
    write_and_drain_with_retries()
    assert len(failed_patterns) >= 12
    assert write_and_drain_with_retries() == [(1, 2, 0, 0, 0)]

    assert (
        read_serial_numbers(spark, archive)
        == read_serial_numbers(spark, bucket)
        == ["A"]
    )
    assert collect_sorted_rows(read_polls(spark, polls), "body") == [("[1]",)]
    assert quarantine(spark, archive, REJECTS).read().count() == 1


def test_rerun_publishes_pending_months_after_post_merge_failure(
    spark, tmp_path, monkeypatch
):
    polls = append_parquet_file(tmp_path / "polls", [poll(payload(inverter()))], POLLS)
    archive = str(tmp_path / "archive")
    bucket = str(tmp_path / "bucket")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ingest, "publish_if_owed", stop)
        ingest.ingest_polls(spark, polls, archive, bucket)

    (tmp_path / "buffers").mkdir()
    idle_report = flush.flush_live_buffers(
        spark, str(tmp_path / "buffers"), archive, bucket, utc_datetime(NOON)
    )
    assert idle_report.publish is None and idle_report.owed_months == [
        "year=2026/month=1"
    ]

    assert not ingest.ingest_polls(spark, polls, archive, bucket).merge.changed
    assert read_serial_numbers(spark, bucket) == ["A"]
    assert ingest.ingest_polls(spark, polls, archive, bucket).publish is None


def test_gateway_resumes_flushing_after_failed_unblock_is_retried(
    spark, tmp_path, monkeypatch
):
    buffers, now = tmp_path / "buffers", NOON + HOUR
    paths = str(buffers), str(tmp_path / "archive")
    write_poll_file(buffers, f"{NOON}.json", payload(inverter("good")))
    write_poll_file(buffers, f"{NOON + 60}.json", "<html>")
    retained_files = [
        write_poll_file(
            buffers, "a.json", payload(inverter("sealed")), folder=f"processing_{now}"
        ),
        write_poll_file(buffers, f"{NOON}.json", payload(inverter("other")), gateway=2),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Archive, "append", stop)
        recovery.unblock_failed_gateways(spark, *paths, utc_datetime(now))

    for expected in ([(1, 2, 1, 0, 1, 1, 0)], []):
        assert (
            collect_sorted_rows(
                recovery.unblock_failed_gateways(spark, *paths, utc_datetime(now))
            )
            == expected
        )

    assert all(file.exists() for file in retained_files) and read_serial_numbers(
        spark, paths[1]
    ) == ["good"]
    (retired_file,) = (buffers / "_retired").rglob(
        f"processing_{now + 1}/{NOON + 60}.json"
    )
    assert (
        retired_file.read_text() == "<html>"
        and quarantine(spark, paths[1], REJECTS).read().count() == 1
    )
    write_poll_file(buffers, f"{now}.json", payload(inverter("later")))
    report = flush.flush_live_buffers(spark, *paths, None, utc_datetime(now + HOUR))
    assert collect_sorted_rows(report.gateways, "outcome") == [("written",)] * 2


def test_flush_records_telemetry_for_monitoring(spark, tmp_path, monkeypatch):
    buffers, archive, telemetry_path = (str(tmp_path / name) for name in "abc")
    write_poll_file(tmp_path / "a", f"{NOON - HOUR}.json", payload(inverter()))

    def run_flush(minute, exc_type=None):
        def raise_error(*_):
            raise exc_type

        with monkeypatch.context() as patch, (
            pytest.raises(exc_type) if exc_type else nullcontext()
        ):
            if exc_type:
                patch.setattr(Archive, "append", raise_error)
            as_of = utc_datetime(NOON + 60 * minute)
            flush.flush_live_buffers(
                spark, buffers, archive, None, as_of, telemetry_path=telemetry_path
            )

    run_flush(0, SystemExit)
    run_flush(1, OSError)
    run_flush(1, OSError)
    run_flush(2)

    status_df = monitoring.run_status(spark, telemetry_path, utc_datetime(NOON + 660))
    statuses = [
        status for _, status in collect_sorted_rows(status_df, "slot", "status")
    ]
    assert statuses[:4] == ["timeout", "error", "ok", "missed"]
    telemetry = Telemetry(spark, telemetry_path)
    assert telemetry.checkins().count() == 5
    assert collect_sorted_rows(telemetry.metrics(), "metric_name", "metric_value") == [
        ("dataframe.n_rows_after_merging", 1),
        ("dataframe.n_rows_appended_after_de_dupe", 1),
        ("dataframe.n_rows_loaded_from_json", 1),
        *[("live_buffer.age", HOUR + 60 * minute) for minute in range(3)],
    ]
