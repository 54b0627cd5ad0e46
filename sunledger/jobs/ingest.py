"""Jobs that load polls into the archive: regular ingest, rebuild, and replay after a schema change.

Bad payloads and invalid rows go to the ``rejects`` quarantine with their origin and reasons.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.jobs.merge import MergeReport, prepare_merge
from sunledger.jobs.publish import PublishReport, publish_if_owed
from sunledger.jobs.run import job_run
from sunledger.operators.normalise import (
    NormalisationResult,
    dedupe_polls,
    keep_first_copies,
    parse_and_validate_polls,
    is_valid,
    normalise,
    rejects,
    require_no_strict_failures,
)
from sunledger.operators.payloads import union_polls
from sunledger.schema import KEY, READING_COLUMNS
from sunledger.scratch import materialise, scratch_scope
from sunledger.session import (
    limit_coalesced_partition_bytes,
    size_shuffle_partitions,
    limit_split_bytes,
)
from sunledger.sources.buffers import Buffers
from sunledger.sources.journal import new_batch_name
from sunledger.sources.landed import (
    POLL_SHUFFLE_BYTES,
    POLL_SPLIT_BYTES,
    POLLS_PER_TASK,
    read_polls,
)
from sunledger.sources.quarantine import REJECTS, Quarantine


@dataclass(frozen=True)
class IngestReport:
    """Merge and publish results. ``publish`` is None if there was nothing to publish."""

    merge: MergeReport
    publish: PublishReport | None


def normalise_polls(
    polls: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> NormalisationResult:
    """Normalise polls into readings and optionally quarantine rejects, without using an archive."""
    result = normalise(polls, strict)
    if quarantine_path:
        _quarantine(result.rejects, quarantine_path)
    return result


def normalise_poll_files(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> NormalisationResult:
    """Normalise the plain and gzipped poll files under a folder into readings.

    Raises if the path does not exist, is not a folder or contains no poll files.
    """
    return normalise_polls(Buffers(spark, path).polls(), quarantine_path, strict)


def quarantine_rejects(polls: DataFrame, quarantine_path: str) -> DataFrame:
    """Add the rejects from ``polls`` to a quarantine table without duplicates, and return it."""
    with scratch_scope(polls.sparkSession):
        return _quarantine(
            materialise(rejects(parse_and_validate_polls(polls))), quarantine_path
        )


def _quarantine(rejected_df: DataFrame, path: str) -> DataFrame:
    table = Quarantine(rejected_df.sparkSession, path, REJECTS)
    table.add(rejected_df, new_batch_name())
    return table.read()


def ingest(
    polls: DataFrame,
    archive_path: str,
    target_path: str | None = None,
    strict: bool = False,
) -> IngestReport:
    """Normalise and merge polls as one batch, then publish pending changes from any run."""
    spark = polls.sparkSession
    with job_run(spark, archive_path, "ingest") as run:
        parsed_df = materialise(parse_and_validate_polls(polls))
        if strict:
            require_no_strict_failures(parsed_df)
        run.quarantine(REJECTS, rejects(parsed_df))
        merge_report = prepare_merge(archive_path, dedupe_polls(parsed_df)).commit(run)
        return IngestReport(
            merge_report, publish_if_owed(spark, archive_path, target_path)
        )


def ingest_polls(
    spark: SparkSession,
    polls_path: str,
    archive_path: str,
    target_path: str | None = None,
    strict: bool = False,
) -> IngestReport:
    """Ingest the landed polls at ``polls_path``, which may also be a single date partition."""
    return ingest(read_polls(spark, polls_path), archive_path, target_path, strict)


def rebuild_archive(
    spark: SparkSession, polls_path: str, buffer_path: str, archive_path: str
) -> IngestReport:
    """Rebuild or backfill the archive from all remaining landed and buffered polls."""
    buffers = Buffers(spark, buffer_path)
    buffered_polls = buffers.polls(buffers.poll_files())
    return ingest(
        union_polls(read_polls(spark, polls_path), buffered_polls), archive_path
    )


def replay_after_schema_change(
    spark: SparkSession,
    polls_path: str,
    archive_path: str,
    alternatives: Mapping[str, str],
) -> DataFrame:
    """Archive and return the readings that were rejected only because a field was renamed.

    ``alternatives`` maps a field's path within a channel to its new path. Keys that have a valid
    row under the old field names are left to the regular ingest.
    """
    if not alternatives:
        raise ValueError("Name at least one renamed field")
    with job_run(spark, archive_path, "replay") as run:
        polls = read_polls(spark, polls_path)
        parsed_df = parse_and_validate_polls(polls, alternatives=alternatives)
        deduped_df = keep_first_copies(
            parsed_df.filter(is_valid()), KEY, "used_alternative"
        )
        with (
            size_shuffle_partitions(polls, POLLS_PER_TASK),
            limit_coalesced_partition_bytes(spark, POLL_SHUFFLE_BYTES),
            limit_split_bytes(spark, POLL_SPLIT_BYTES),
        ):
            replay_df = materialise(deduped_df.filter(F.col("used_alternative")))
        merge = prepare_merge(archive_path, replay_df)
        recovered_readings = run.record(
            "rescued", merge.new_rows.select(*READING_COLUMNS)
        )
        merge.commit(run)
        return recovered_readings
