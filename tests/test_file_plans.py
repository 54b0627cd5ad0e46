"""Compare file-reading plans with a Python reference, since SQL cannot decompress the files."""

import hashlib
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.plans import archive, ingest, monitoring, sql, steps, streams
from sunledger.plans.snapshot import AS_OF, table_path
from sunledger.schema import READING_COLUMNS
from tests import by_hand
from tests.awkward import write_snapshot
from tests.builders import utc_datetime, collect_sorted_rows


@dataclass
class Fleet:
    path: str

    def table(self, name: str) -> list[dict]:
        return pq.read_table(table_path(self.path, name)).to_pylist()

    def polls(self) -> list[dict]:
        return [
            poll
            for file in self.table("buffer_files")
            if (poll := by_hand.file_as_poll(file))
        ]

    def folders(self) -> dict[tuple, list[dict]]:
        polls_by_folder = defaultdict(list)
        for poll in self.polls():
            polls_by_folder[poll["gateway_id"], poll["folder"]].append(poll)
        return polls_by_folder

    def readings(self, name: str) -> list[tuple]:
        return [
            tuple(row[column] for column in READING_COLUMNS) for row in self.table(name)
        ]

    def legacy_readings(self) -> list[tuple]:
        rows = []
        for file in self.table("legacy_files"):
            try:
                table = pq.read_table(io.BytesIO(file["content"]))
            except pa.ArrowInvalid:
                continue
            table = table.set_column(
                2, "micros", table["period_duration"].cast(pa.int64())
            )
            rows += [tuple(row.values()) for row in table.to_pylist()]
        return rows

    def flushes(self) -> list[tuple]:
        """Return (gateway ID, polls, buffer age, outcome) for each gateway with pending polls."""
        intervals = {
            g["gateway_id"]: g["flush_minutes"] for g in self.table("gateways")
        }
        flushes = []
        for (gateway, folder), polls in self.folders().items():
            if folder != "incoming":
                continue
            poll_times = [poll["poll_time"] for poll in polls if poll["poll_time"]]
            age_seconds = (
                (AS_OF - min(poll_times)).total_seconds() if poll_times else None
            )
            flush_minutes = 15 if intervals.get(gateway) is None else intervals[gateway]
            errors = [by_hand.parse_devices(poll["body"]) is None for poll in polls]
            errors += [
                row["reasons"]
                for row in by_hand.deduplicate_rows(
                    by_hand.extract_inverter_rows(polls)
                )
            ]
            if poll_times and age_seconds < 0:
                outcome = "clock_error"
            elif not poll_times or round(age_seconds / 60) <= flush_minutes:
                outcome = "not_due"
            else:
                outcome = "failed" if any(errors) else "flushed"
            flushes.append((gateway, polls, age_seconds, outcome))
        return flushes

    def archived_keys(self) -> set[tuple]:
        return {
            (r["serial_number"], r["period_end_time"])
            for r in self.table("reading_archive")
        }


@pytest.fixture(scope="module", params=["fleet", "awkward"])
def fleet(request, spark, snapshot, tmp_path_factory):
    if request.param == "fleet":
        return Fleet(snapshot)
    return Fleet(write_snapshot(tmp_path_factory.mktemp("awkward"), seed=2))


def assert_rows(result_df, expected):
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)


def digest(body):
    return None if body is None else hashlib.sha256(body.encode()).hexdigest()


def size(body):
    return None if body is None else len(body.encode())


def described(poll):
    file_key = poll["gateway_id"], poll.get("folder"), poll["source_file"]
    return *file_key, poll["poll_time"], digest(poll["body"])


def test_reads_plain_and_gzipped_files_in_full(spark, fleet):
    for plan, suffix in ((steps.scan_json_dir, ".json"), (steps.scan_json_gzip, ".gz")):
        polls = [poll for poll in fleet.polls() if poll["source_file"].endswith(suffix)]
        assert_rows(plan(spark, fleet.path), map(described, polls))


def test_union_polls(spark, fleet):
    all_polls = fleet.polls() + fleet.table("raw_polls")
    assert_rows(steps.union_polls(spark, fleet.path), map(described, all_polls))


def test_audit_buffer_files(spark, fleet):
    expected = []
    for file in fleet.table("buffer_files"):
        poll = by_hand.file_as_poll(file)
        status = "ignored"
        poll_time = None
        devices = None
        if poll:
            poll_time = poll["poll_time"]
            devices = by_hand.parse_devices(poll["body"])
            parse_status = "bad_payload" if devices is None else "ok"
            status = {"": "empty", None: "unreadable"}.get(poll["body"], parse_status)
        file_key = file["gateway_id"], file["folder"], file["file_name"]
        n_devices = None if devices is None else len(devices)
        expected.append((*file_key, status, poll_time, len(file["content"]), n_devices))
    assert_rows(monitoring.audit_buffer_files(spark, fleet.path), expected)


def test_normalise_poll_files(spark, fleet):
    assert_rows(
        ingest.normalise_poll_files(spark, fleet.path),
        by_hand.normalise_polls(fleet.polls()),
    )


def test_rebuild_archive(spark, fleet):
    readings = by_hand.normalise_polls(fleet.table("raw_polls") + fleet.polls())
    min_reading_by_key = {reading[:2]: reading for reading in reversed(readings)}
    assert_rows(ingest.rebuild_archive(spark, fleet.path), min_reading_by_key.values())


def test_land_raw_polls(spark, fleet):
    landed_keys = {
        (poll["gateway_id"], poll["source_file"]) for poll in fleet.table("raw_polls")
    }
    expected = []
    for poll in sorted(fleet.polls(), key=lambda poll: poll["folder"]):
        if (key := (poll["gateway_id"], poll["source_file"])) not in landed_keys:
            landed_keys.add(key)
            body = poll["body"]
            expected.append(
                (*key, poll["site_id"], poll["poll_time"], size(body), digest(body))
            )
    assert_rows(ingest.land_raw_polls(spark, fleet.path), expected)


def test_flush_live_buffers(spark, fleet):
    archived_keys = fleet.archived_keys()
    expected = []
    for gateway, polls, _, outcome in fleet.flushes():
        counts = None, None
        if outcome == "flushed":
            readings = by_hand.normalise_polls(polls)
            new_keys = {reading[:2] for reading in readings} - archived_keys
            outcome = "written" if new_keys else "unchanged"
            counts = (len(readings), len(new_keys))
        expected.append((gateway, len(polls), outcome, *counts))
    assert_rows(ingest.flush_live_buffers(spark, fleet.path), expected)


def test_record_run_telemetry(spark, fleet):
    archived_keys = fleet.archived_keys()
    expected = []
    month_counts = Counter(
        reading[-2:] for reading in fleet.readings("reading_archive")
    )
    for gateway, polls, age_seconds, outcome in fleet.flushes():
        status = "error" if outcome in ("failed", "clock_error") else "ok"
        expected += [
            (gateway, "checkin", name, None, None) for name in ("in_progress", status)
        ]
        if age_seconds is not None:
            expected.append(
                (gateway, "metric", "live_buffer.age", age_seconds, "seconds")
            )
        if outcome == "flushed":
            readings = by_hand.normalise_polls(polls)
            n_new = len({reading[:2] for reading in readings} - archived_keys)
            n_stored = sum(
                month_counts[month] for month in {reading[-2:] for reading in readings}
            )
            counts = {
                "loaded_from_json": len(readings),
                "appended_after_de_dupe": n_new,
                "loaded_from_parquet_archive": n_stored,
                "after_merging": n_stored + n_new,
            }
            for name, count in counts.items():
                expected.append(
                    (gateway, "metric", f"dataframe.n_rows_{name}", count, "rows")
                )
    assert_rows(ingest.record_run_telemetry(spark, fleet.path), expected)


def test_unblock_failed_gateways(spark, fleet):
    archived_keys = fleet.archived_keys()
    expected = []
    for gateway, polls, _, outcome in fleet.flushes():
        if outcome == "failed":
            n_bad = sum(by_hand.parse_devices(poll["body"]) is None for poll in polls)
            n_invalid = sum(
                bool(row["reasons"]) for row in by_hand.extract_inverter_rows(polls)
            )
            readings = by_hand.normalise_polls(polls)
            new_keys = {reading[:2] for reading in readings} - archived_keys
            expected.append(
                (gateway, len(polls), n_bad, n_invalid, len(readings), len(new_keys), 0)
            )
    assert expected
    assert_rows(ingest.unblock_failed_gateways(spark, fleet.path), expected)


def test_assign_reading_origins(spark, fleet):
    archived_by_serial = defaultdict(list)
    expected = []
    for row in fleet.table("reading_archive"):
        archived_by_serial[row["serial_number"]].append(row)
    readings = fleet.legacy_readings() + fleet.readings("bucket_readings")
    for serial, end_time in {reading[:2] for reading in readings}:
        candidates = [
            (abs(row["period_end_time"] - end_time), row["period_end_time"], row)
            for row in archived_by_serial[serial]
        ]
        if candidates:
            time_diff, _, row = min(candidates)
            match_type = "nearest" if time_diff else "archived"
            expected.append(
                (serial, end_time, row["gateway_id"], row["site_id"], match_type)
            )
        else:
            expected.append((serial, end_time, 0, 0, "default"))
    assert_rows(archive.assign_reading_origins(spark, fleet.path), expected)


def test_recover_stranded_batches(spark, fleet):
    archived_keys = fleet.archived_keys()
    expected = []
    for (gateway, folder), polls in fleet.folders().items():
        if folder.startswith("processing_"):
            match = re.fullmatch("processing_([0-9]{9,10})", folder)
            n_bad = sum(by_hand.parse_devices(poll["body"]) is None for poll in polls)
            readings = by_hand.normalise_polls(polls)
            new_keys = {reading[:2] for reading in readings} - archived_keys
            counts = len(polls), n_bad, len(readings), len(new_keys)
            expected.append(
                (gateway, folder, match and utc_datetime(int(match[1])), *counts)
            )
    assert_rows(ingest.recover_stranded_batches(spark, fleet.path), expected)


def test_stream_consume_once(spark, fleet):
    consumed_df = streams.stream_consume_once(spark, fleet.path)
    non_empty_polls = [poll for poll in fleet.polls() if poll["body"]]
    assert_rows(
        consumed_df.drop("batch_id"),
        [(*described(p)[:4], size(p["body"])) for p in non_empty_polls],
    )
    assert consumed_df.select("batch_id").distinct().count() > 1


def test_stream_ingest_files(spark, fleet):
    readings = fleet.readings("reading_archive")
    for is_incoming in (False, True):
        batch = [
            poll
            for poll in fleet.polls()
            if (poll["folder"] == "incoming") == is_incoming
        ]
        readings += by_hand.normalise_polls(batch)
    first_reading_by_key = {reading[:2]: reading for reading in reversed(readings)}
    assert_rows(
        streams.stream_ingest_files(spark, fleet.path), first_reading_by_key.values()
    )
