"""Tests that task sizes stay bounded as tables grow and that jobs avoid redundant work."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sunledger.jobs import daily_energy, ingest, landing, maintenance, merge, publish
from sunledger.jobs.run import Run
from sunledger.operators import joins
from sunledger.schema import POLLS, READINGS, STAGED_READINGS
from sunledger.session import session_settings, limit_split_bytes
from sunledger.sources import file_tasks, partitioned
from sunledger.sources.archive import Archive
from sunledger.sources.landed import landed_polls, with_poll_date
from tests.builders import (
    DAY,
    NOON,
    list_data_files,
    append_parquet_file,
    make_dataframe,
    inverter,
    payload,
    poll,
    reading,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("given", "used"), [("1G", 4096), ("2kb", 2048), ("99b", 99), ("7", 7)]
)
def test_limit_split_bytes_caps_and_restores_setting(spark, given, used):
    config_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {config_key: given}):
        with limit_split_bytes(spark, 4096):
            assert spark.conf.get(config_key) == str(used)
        assert spark.conf.get(config_key) == given


def test_retire_archived_polls_does_not_shuffle_bodies(
    spark, tmp_path, monkeypatch, capsys
):
    # The invalid payload is synthetic.
    rows = [poll("[1]", NOON), poll(payload(), NOON + 60), poll(payload(), NOON + DAY)]
    table = landed_polls(spark, str(tmp_path / "polls"))
    original_write = partitioned.write_parquet
    table.load(with_poll_date(make_dataframe(spark, rows, POLLS)))

    def explain_and_write(df, *args):
        if "body" in df.columns:
            df.explain()
        original_write(df, *args)

    monkeypatch.setattr(partitioned, "write_parquet", explain_and_write)
    landing.retire_archived_polls(spark, table.path, str(tmp_path / "archive"))

    plan = capsys.readouterr().out
    assert "body" in plan and "partitioning(" not in plan
    assert collect_sorted_rows(table.read(), "body") == [("[1]",)]


def test_write_and_move_create_each_directory_once(tmp_path, monkeypatch):
    fs = Mock(wraps=file_tasks.locate(tmp_path.as_uri())[0])
    monkeypatch.setattr(file_tasks, "locate", lambda root: (fs, root))
    files = [
        {"home": "h", "folder": "f", "file_name": name, "content": b""}
        for name in "abc"
    ]
    paths = pa.record_batch({"path": [f"h/f/{name}" for name in "abc"]})

    list(file_tasks.write_files(str(tmp_path), [pa.RecordBatch.from_pylist(files)]))
    list(file_tasks.move_files(str(tmp_path), "aside", [paths]))

    assert fs.create_dir.call_count == 2
    assert sorted(file.name for file in (tmp_path / "aside/h/f").iterdir()) == [
        "a",
        "b",
        "c",
    ]


def test_compaction_task_count_scales_with_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintenance, "READINGS_PER_TASK", 25, raising=False)
    archive = Archive(spark, str(tmp_path))
    serials = [f"{n:03}" for n in range(100)]
    archive.load(
        make_dataframe(spark, [reading(serial) for serial in serials], READINGS)
    )
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_settings(spark, settings):
        maintenance.compact_archive(spark, archive.path)

    assert [
        pq.read_metadata(tmp_path / name).num_rows for name in list_data_files(tmp_path)
    ] == [25] * 4
    positions = collect_sorted_rows(
        archive.with_positions(), "position", "serial_number"
    )
    assert positions == list(enumerate(serials, start=1))


def test_load_and_publish_limit_bytes_sorted_per_task(spark, tmp_path, monkeypatch):
    for file_index in range(12):
        append_parquet_file(
            tmp_path / "in",
            [reading(f"{file_index:02}", NOON - n) for n in range(5)],
            READINGS,
        )
    max_file_bytes = max(file.stat().st_size for file in (tmp_path / "in").iterdir())
    for module in (partitioned, publish):
        monkeypatch.setattr(module, "SORTED_SPLIT_BYTES", max_file_bytes, raising=False)
    readings_df = spark.read.parquet(str(tmp_path / "in"))

    Archive(spark, str(tmp_path / "archive")).load(readings_df)
    publish.publish_archive(spark, str(tmp_path / "archive"), str(tmp_path / "bucket"))

    for table_path in (tmp_path / "archive", tmp_path / "bucket"):
        assert [
            pq.read_metadata(table_path / name).num_rows
            for name in list_data_files(table_path)
        ] == [5] * 12
        assert collect_sorted_rows(
            Archive(spark, str(table_path)).read()
        ) == collect_sorted_rows(readings_df)


def test_merge_limits_keys_compared_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "READINGS_PER_TASK", 50, raising=False)
    rows = [reading(f"{n:03}") for n in range(150)]
    Archive(spark, str(tmp_path)).load(make_dataframe(spark, rows[:100], READINGS))
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }

    with session_settings(spark, settings):
        prepared = merge.prepare_merge(
            str(tmp_path), make_dataframe(spark, rows[50:], READINGS)
        )

    assert len(prepared.new_rows.inputFiles()) == 4
    assert collect_sorted_rows(prepared.new_rows, "serial_number") == [
        (str(n),) for n in range(100, 150)
    ]


def test_replay_task_count_scales_with_polls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "POLLS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(
        ingest, "prepare_merge", prepare_merge_spy := Mock(wraps=ingest.prepare_merge)
    )
    devices = [inverter(f"{n:02}", joulesProduced=None, joules=n) for n in range(40)]
    rows = [poll(payload(device), gateway=n) for n, device in enumerate(devices)]
    paths = append_parquet_file(tmp_path / "polls", rows, POLLS), str(
        tmp_path / "archive"
    )
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_settings(spark, settings):
        renamed_fields = {"lastReading.joulesProduced": "lastReading.joules"}
        recovered_df = ingest.replay_after_schema_change(spark, *paths, renamed_fields)

    assert len(prepare_merge_spy.call_args.args[1].inputFiles()) == 4
    assert collect_sorted_rows(recovered_df, "joules_produced") == [
        (n,) for n in range(40)
    ]


def test_merge_prefilters_existing_keys_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "READINGS_PER_TASK", 1000)
    monkeypatch.setattr(
        merge, "absent_from", absent_from_spy := Mock(wraps=merge.absent_from)
    )
    rows = [reading(f"{n:04}") for n in range(2030)]
    Archive(spark, str(tmp_path)).load(make_dataframe(spark, rows[:2000], READINGS))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prepared = merge.prepare_merge(
            str(tmp_path), make_dataframe(spark, rows[1970:], READINGS)
        )

    assert 30 <= absent_from_spy.call_args.args[1].count() < 130
    assert collect_sorted_rows(prepared.new_rows, "serial_number") == [
        (str(n),) for n in range(2000, 2030)
    ]


@pytest.mark.parametrize("max_words", [1, 7, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, monkeypatch, max_words):
    monkeypatch.setattr(joins, "_MAX_WORDS", max_words)
    keys = [
        {"name": name, "n": n} for n in [None, *range(99)] for name in (None, "", "a")
    ]
    df, filter_keys_df = (
        make_dataframe(spark, rows * 2, "name string, n bigint")
        for rows in (keys, keys[:90])
    )

    filtered_rows = [
        row.asDict()
        for row in joins.prefilter_by_keys(df, filter_keys_df, ["name", "n"]).collect()
    ]

    assert [filtered_rows.count(key) for key in keys[:90]] == [2] * 90


def test_daily_energy_refresh_aggregates_before_semi_join(
    spark, tmp_path, monkeypatch, capsys
):
    original_record = Run.record

    def explain_and_record(run, topic, df):
        df.explain()
        return original_record(run, topic, df)

    monkeypatch.setattr(Run, "record", explain_and_record)
    paths = str(tmp_path / "archive"), str(tmp_path / "daily")
    rows = [reading(serial, NOON + n) for serial in "AB" for n in range(5)]
    Archive(spark, paths[0]).load(make_dataframe(spark, rows[1:], READINGS))
    daily_energy.build_daily_energy(spark, *paths)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changed_df = daily_energy.refresh_daily_energy(
            make_dataframe(spark, rows[:2], STAGED_READINGS), *paths
        )

    _, _, plan_below_join = capsys.readouterr().out.partition("LeftSemi")
    assert "partial_sum(joules_produced" in plan_below_join
    assert collect_sorted_rows(changed_df, "serial_number", "n_added", "joules") == [
        ("A", 1, 500)
    ]
