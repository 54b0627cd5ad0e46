"""Test that the number of polls held per task stays bounded as the landing table grows."""

from unittest.mock import Mock

import pyarrow.parquet as pq

from sunledger.jobs import landing
from sunledger.schema import POLLS
from sunledger.session import session_settings
from sunledger.sources.landed import landed_polls, with_poll_date
from tests.builders import (
    DAY,
    NOON,
    list_data_files,
    make_dataframe,
    inverter,
    payload,
    poll,
    collect_sorted_rows,
)
from tests.costs import costs


def land_polls(spark, path, polls):
    table = landed_polls(spark, str(path))
    table.load(with_poll_date(make_dataframe(spark, polls, POLLS)).coalesce(1))
    return table


def test_polls_are_written_without_buffering(spark, tmp_path):
    polls = [poll(payload(), NOON + n % 3 * DAY - n) for n in range(100)]

    with costs(spark) as metrics:
        table = land_polls(spark, tmp_path, polls)
        table.reload(table.read())

    assert metrics["bytes_held"] == 0
    assert table.read().count() == 100


def test_large_poll_file_is_split_into_row_groups(spark, tmp_path):
    land_polls(spark, tmp_path, [poll("{}", NOON + n) for n in range(12_000)])

    (metadata,) = (
        pq.read_metadata(tmp_path / name) for name in list_data_files(tmp_path)
    )
    assert [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)] == [
        5000,
        5000,
        2000,
    ]
    assert spark.conf.get("parquet.block.row.count.limit", None) is None


def test_load_preserves_nulls_and_duplicates_across_date_partitions(spark, tmp_path):
    # The truncated body is synthetic test data.
    edge_cases = [
        poll(None),
        poll(""),
        poll("{"),
        poll(payload(), None, name="undated.json"),
    ]
    polls = [*edge_cases, *(poll(payload(), NOON - n * DAY) for n in range(20))] * 2

    assert collect_sorted_rows(land_polls(spark, tmp_path, []).read()) == []
    table = land_polls(spark, tmp_path, polls)

    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        with_poll_date(make_dataframe(spark, polls, POLLS))
    )
    assert len(table.partitions()) == 21


def test_drain_splits_parsing_and_retirement_checks_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "POLLS_PER_TASK", 50)
    monkeypatch.setattr(landing, "POLL_KEYS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(landing, "POLL_SHUFFLE_BYTES", 2, raising=False)
    monkeypatch.setattr(landing, "rejects", rejects_spy := Mock(wraps=landing.rejects))
    polls = [poll(payload(inverter(f"{n:03}")), gateway=n) for n in range(100)]
    table = land_polls(spark, tmp_path / "polls", polls)
    (buffers := tmp_path / "buffers").mkdir()
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }

    with session_settings(spark, settings):
        counts_df = landing.drain_buffers(
            spark, str(buffers), table.path, str(tmp_path / "archive")
        )

    assert collect_sorted_rows(counts_df, "gateway_id", "n_new", "n_retired") == [
        (n, 1, 1) for n in range(100)
    ]
    assert len(rejects_spy.call_args.args[0].inputFiles()) == 4
    assert len(list((tmp_path / "polls/_journal/retirements").rglob("*.parquet"))) == 2
