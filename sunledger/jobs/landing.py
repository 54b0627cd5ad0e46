"""Landing zone jobs that retain raw responses until their readings are archived.

Millions of small files are read once and landed as Parquet. Later ingests, replays and
investigations read that table instead.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.file_names import poll_time_from_name
from sunledger.functions.times import timestamp_literal
from sunledger.jobs.merge import prepare_merge
from sunledger.jobs.publish import publish_if_owed
from sunledger.jobs.run import Run, job_run
from sunledger.operators.joins import (
    absent_from,
    join_summary,
    counts_per_key,
    first_per_key,
)
from sunledger.operators.normalise import (
    dedupe_polls,
    parse_and_validate_polls,
    is_rejected,
    is_valid,
    rejects,
)
from sunledger.operators.payloads import explode_polls
from sunledger.operators.spans import collect_daily_spans, within_spans
from sunledger.schema import KEY, MONTH
from sunledger.scratch import materialise
from sunledger.session import (
    limit_coalesced_partition_bytes,
    size_join_partitions,
    size_shuffle_partitions,
    limit_split_bytes,
)
from sunledger.sources.archive import Archive
from sunledger.sources.buffers import Buffers
from sunledger.sources.landed import (
    POLL_KEY,
    POLL_KEYS_PER_TASK,
    POLL_SHUFFLE_BYTES,
    POLL_SPLIT_BYTES,
    POLLS_PER_TASK,
    UNDATED_PARTITION,
    landed_polls,
    retired_poll_keys,
    with_poll_date,
)
from sunledger.sources.partitioned import SORTED_SPLIT_BYTES
from sunledger.sources.quarantine import REJECTS

_DECISION_COLUMNS = ["gateway_id", "polls", "device_id", "reasons", *KEY, *MONTH]


def land_raw_polls(
    spark: SparkSession,
    buffer_path: str,
    polls_path: str,
    landed_at: datetime | None = None,
) -> DataFrame:
    """Append new poll files from the buffers to the landing table and return the stored rows.

    Bodies are not parsed or shuffled. Previously landed files are never opened, even if they have
    since been retired. Damaged files land with a null body. If a file name is duplicated across a
    gateway's folders, the first folder takes precedence. All poll files are then moved out of the
    buffers with their contents preserved.
    """
    buffers = Buffers(spark, buffer_path)
    with job_run(spark, polls_path, "land") as run:
        return _land_polls(run, buffers, buffers.poll_files(), landed_at)


def retire_archived_polls(
    spark: SparkSession, polls_path: str, archive_path: str
) -> DataFrame:
    """Remove polls from the landing table once all their readings are archived.

    Returns each poll's ``decision``: ``keep_bad`` if it has any rejects, since a later replay may
    recover them; ``keep_unarchived`` if some of its keys (``n_missing``) are not archived;
    otherwise ``retire``. Only date partitions containing a retired poll are rewritten.
    """
    table = landed_polls(spark, polls_path)
    with job_run(spark, polls_path, "retire") as run:
        table.recover()
        parsed_df, n_polls = _parse_stored_polls(table.read(), *_DECISION_COLUMNS)
        return _retire_polls(run, parsed_df, n_polls, archive_path)


def drain_buffers(
    spark: SparkSession,
    buffer_path: str,
    polls_path: str,
    archive_path: str,
    target_path: str | None = None,
) -> DataFrame:
    """Move buffered polls to the landing table, ingest it, and retire the archived polls.

    Polls are parsed once for the last two steps. Each step derives its work from stored state, so
    an interrupted run is completed by the next. Returns per-gateway counts of poll files found
    (``n_files``), polls landed and retired, and keys added to the archive (``n_new``).
    """
    buffers = Buffers(spark, buffer_path)
    table = landed_polls(spark, polls_path)
    with job_run(spark, polls_path, "drain") as run:
        files = buffers.poll_files()
        # Materialise now for the final counts, because retiring polls moves the table's files.
        landed_df = materialise(_land_polls(run, buffers, files).select("gateway_id"))

        parsed_df, n_polls = _parse_stored_polls(table.read(), "*")
        archive_run = Run(spark, archive_path, run.name)
        archive_run.quarantine(REJECTS, rejects(parsed_df))
        merge = prepare_merge(archive_path, dedupe_polls(parsed_df))
        merge.commit(archive_run)
        decisions = _retire_polls(run, parsed_df, n_polls, archive_path)
        publish_if_owed(spark, archive_path, target_path)

        valid_keys = parsed_df.filter(is_valid()).select("gateway_id", *KEY).distinct()
        dfs_by_metric = {
            "n_files": files,
            "n_landed": landed_df,
            "n_new": valid_keys.join(merge.new_rows, KEY, "left_semi"),
            "n_retired": decisions.filter(F.col("decision") == "retire"),
        }
        return run.record("drains", counts_per_key(["gateway_id"], **dfs_by_metric))


def _land_polls(
    run: Run, buffers: Buffers, files: DataFrame, landed_at: datetime | None = None
) -> DataFrame:
    table = landed_polls(run.spark, run.path)
    retired_keys_table = retired_poll_keys(run.spark, run.path)
    table.recover()
    source_files = files.withColumnRenamed("file_name", "source_file")
    source_files = with_poll_date(
        source_files.withColumn("poll_time", poll_time_from_name(F.col("source_file")))
    )
    partitions = [*table.partitions_of(source_files), UNDATED_PARTITION]
    existing_keys = (
        table.read(partitions)
        .select(*POLL_KEY)
        .union(retired_keys_table.read(partitions).select(*POLL_KEY))
    )
    new_files = absent_from(source_files, existing_keys, POLL_KEY)
    files_to_land = run.record(
        "landings", first_per_key(new_files, POLL_KEY, ["folder", "path"])
    )
    if not files_to_land.isEmpty():
        landing_time = timestamp_literal(landed_at or datetime.now(UTC))
        polls = buffers.with_bodies(files_to_land).withColumn("landed_at", landing_time)
        # Each task reads a bounded, unordered set of files. Sorting clusters duplicate bodies.
        table.load(polls.sortWithinPartitions("poll_date", *POLL_KEY))
    buffers.retire(files, run.name)
    return table.read(partitions).join(files_to_land, POLL_KEY, "left_semi")


def _parse_stored_polls(polls: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """Parse and count stored polls, sizing tasks to deduplicate bodies without spilling."""
    spark, n_polls = polls.sparkSession, polls.count()
    # Halve the task size, because deduplication sorts the text twice: as bodies, then as devices.
    with (
        size_shuffle_partitions(polls, POLLS_PER_TASK // 2, n_polls),
        limit_coalesced_partition_bytes(spark, POLL_SHUFFLE_BYTES // 2),
        limit_split_bytes(spark, POLL_SPLIT_BYTES // 2),
    ):
        return materialise(parse_and_validate_polls(polls).select(*columns)), n_polls


def _retire_polls(
    run: Run, parsed_df: DataFrame, n_polls: int, archive_path: str
) -> DataFrame:
    table = landed_polls(run.spark, run.path)
    should_retire = F.col("decision") == "retire"
    with (
        size_join_partitions(run.spark, n_polls, POLL_KEYS_PER_TASK),
        limit_split_bytes(run.spark, SORTED_SPLIT_BYTES),
    ):
        decisions = run.record(
            "retirements",
            _decide_retirement(parsed_df, Archive(run.spark, archive_path)),
        )
        if partitions := table.partitions_of(decisions.filter(should_retire)):
            # Insert the keys first, so a poll is always in at least one table and cannot re-land.
            retired_poll_keys(run.spark, run.path).insert_new(
                decisions.filter(should_retire)
            )
    if partitions:
        # Few polls are retained. Sizing their keys separately allows a broadcast join, which
        # avoids shuffling the bodies.
        retained_keys = decisions.filter(~should_retire).select(*POLL_KEY)
        retained_polls = join_summary(
            table.read(partitions), retained_keys, POLL_KEY, "left_semi"
        )
        with limit_split_bytes(run.spark, POLL_SPLIT_BYTES):
            table.reload(retained_polls, partitions)
    return decisions.drop("poll_date")


def _decide_retirement(parsed_df: DataFrame, archive: Archive) -> DataFrame:
    df = parsed_df.select(*_DECISION_COLUMNS)
    valid_df = df.filter(is_valid())
    valid_keys = materialise(valid_df.select(*KEY, *MONTH).distinct())
    time_filter = within_spans(
        "period_end_time", collect_daily_spans(valid_keys, "period_end_time")
    )
    archived_df = archive.read(archive.partitions_of(valid_keys)).filter(time_filter)
    missing_keys = absent_from(valid_keys, archived_df, KEY)
    unarchived_df = join_summary(valid_df, missing_keys, KEY, "left_semi")
    n_missing = F.count_distinct(F.when(is_valid(), F.struct(*KEY)))
    decision = (
        F.when(F.bool_or(is_rejected()), "keep_bad")
        .when(n_missing > 0, "keep_unarchived")
        .otherwise("retire")
    )
    return (
        with_poll_date(explode_polls(df.filter(~is_valid()).unionByName(unarchived_df)))
        .groupBy(*POLL_KEY, "poll_date")
        .agg(decision.alias("decision"), n_missing.alias("n_missing"))
    )
