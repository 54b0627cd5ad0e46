"""Recovery of buffer folders orphaned by an interrupted flush or blocked by an invalid poll.

A bad file is the usual cause, so these jobs quarantine it and process the rest. Folders are
retired last, with their contents intact, so the next run can complete an interrupted one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.file_names import SEALED_PREFIX, is_poll_file, sealed_at
from sunledger.functions.times import SECOND, to_micros
from sunledger.jobs.flush import GATEWAY_KEY, find_due_files
from sunledger.jobs.merge import prepare_merge
from sunledger.jobs.run import Run, job_run
from sunledger.monitoring.buffers import DEFAULT_FLUSH_MINUTES, oldest_pending_poll
from sunledger.operators.joins import counts_per_key
from sunledger.operators.normalise import (
    dedupe_polls,
    parse_and_validate_polls,
    is_bad_payload,
    rejects,
    find_strict_failures,
)
from sunledger.scratch import materialise
from sunledger.session import limit_coalesced_partition_bytes, size_shuffle_partitions
from sunledger.sources.buffers import Buffers
from sunledger.sources.journal import get_journal
from sunledger.sources.landed import POLL_SHUFFLE_BYTES, POLLS_PER_TASK
from sunledger.sources.quarantine import REJECTS

FOLDER_KEY = ["gateway_id", "folder"]


def recover_stranded_batches(
    spark: SparkSession, buffer_path: str, archive_path: str
) -> DataFrame:
    """Merge the sealed folders left by interrupted flushes and return a summary per folder."""
    buffers = Buffers(spark, buffer_path)
    with job_run(spark, archive_path, "recover") as run:
        sealed_files = buffers.poll_files().filter(
            F.col("folder").startswith(SEALED_PREFIX)
        )
        return _recover_files(
            run, buffers, sealed_files, FOLDER_KEY, "recoveries"
        ).select(
            *FOLDER_KEY,
            sealed_at(F.col("folder")).alias("sealed_at"),
            *("n_files", "n_bad_files", "n_readings", "n_recovered"),
        )


def unblock_failed_gateways(
    spark: SparkSession,
    buffer_path: str,
    archive_path: str,
    as_of: datetime,
    gateways: DataFrame | None = None,
    flush_minutes: int = DEFAULT_FLUSH_MINUTES,
) -> DataFrame:
    """Seal each ``incoming`` folder that would fail a flush, and archive its valid readings.

    A failed gateway keeps its files, so it would fail again on every flush. After this job it has
    a new ``incoming`` folder, whose pending polls are counted in ``n_waiting``. Other gateways,
    and folders that this job did not seal, are unaffected.
    """
    buffers = Buffers(spark, buffer_path)
    with job_run(spark, archive_path, "unblock") as run:
        files = buffers.files()
        _, due_files = find_due_files(files, as_of, gateways, flush_minutes)
        failures = find_strict_failures(
            _validate_poll_files(buffers, due_files), GATEWAY_KEY
        )
        seal_journal = get_journal(spark, archive_path, "seals")
        previous_seals = seal_journal.read("gateway_id bigint, folder string").select(
            *FOLDER_KEY
        )

        blocked_gateways = materialise(failures.select(*GATEWAY_KEY).distinct())
        used_folders = (
            files.select(*FOLDER_KEY)
            .union(previous_seals)
            .join(blocked_gateways, GATEWAY_KEY, "left_semi")
        )
        seal_name = _unused_seal_name(used_folders, as_of)
        # Journal before renaming, so that a rerun can identify the folders this job sealed.
        new_seals = run.record(
            "seals", blocked_gateways.withColumn("folder", F.lit(seal_name))
        )
        buffers.seal(
            due_files.join(blocked_gateways, GATEWAY_KEY, "left_semi"), seal_name
        )

        files = buffers.files()
        files_to_recover = files.join(
            new_seals.union(previous_seals), FOLDER_KEY, "left_semi"
        )
        files_to_recover = files_to_recover.filter(is_poll_file(F.col("file_name")))
        summary = _recover_files(
            run, buffers, files_to_recover, GATEWAY_KEY, "unblocked"
        )
        backlog = run.record("backlogs", oldest_pending_poll(files))
        return summary.join(backlog, GATEWAY_KEY, "left").select(
            *summary.columns, F.zeroifnull("n_pending").alias("n_waiting")
        )


def _unused_seal_name(folders: DataFrame, as_of: datetime) -> str:
    """Return a folder name for ``as_of`` or one second after the last seal, whichever is later."""
    latest_seconds = folders.agg(
        F.unix_seconds(F.max(sealed_at(F.col("folder"))))
    ).first()[0]
    return (
        f"{SEALED_PREFIX}{max(to_micros(as_of) // SECOND, (latest_seconds or 0) + 1)}"
    )


def _validate_poll_files(buffers: Buffers, files: DataFrame) -> DataFrame:
    """Parse and validate poll files, sizing shuffle partitions by the number of files."""
    with (
        size_shuffle_partitions(files, POLLS_PER_TASK),
        limit_coalesced_partition_bytes(buffers.spark, POLL_SHUFFLE_BYTES),
    ):
        return materialise(parse_and_validate_polls(buffers.polls(files)))


def _recover_files(
    run: Run, buffers: Buffers, files: DataFrame, source_cols: list[str], topic: str
) -> DataFrame:
    """Archive valid readings, quarantine the rest and return independent counts per source."""
    validated_polls = _validate_poll_files(buffers, files)
    readings = materialise(dedupe_polls(validated_polls, source_cols))
    rejected_rows = rejects(validated_polls)
    merge = prepare_merge(run.path, readings)
    counts = counts_per_key(
        source_cols,
        n_files=files,
        n_bad_files=rejected_rows.filter(is_bad_payload()),
        n_invalid_rows=rejected_rows.filter(~is_bad_payload()),
    )
    summary = counts.join(
        merge.contributions(readings, source_cols), source_cols, "left"
    ).select(
        *counts.columns,
        F.zeroifnull("n_readings").alias("n_readings"),
        F.zeroifnull("n_new").alias("n_recovered"),
    )
    run.quarantine(REJECTS, rejected_rows)
    stored_summary = run.record(topic, summary)
    merge.commit(run)
    buffers.retire(files, run.name)
    return stored_summary
