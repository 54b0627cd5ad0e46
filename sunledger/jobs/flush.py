"""Flush the collectors' buffer folders into the archive.

Files are retired last, so an interrupted run leaves them for the next run, whose merge skips any
readings that are already archived.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.file_names import INCOMING, is_poll_file
from sunledger.jobs.merge import MergeReport, prepare_merge
from sunledger.jobs.publish import PublishReport, owed_months, publish_archive
from sunledger.jobs.run import Run, job_run
from sunledger.jobs.telemetry import Telemetry
from sunledger.monitoring.buffers import DEFAULT_FLUSH_MINUTES, flush_due
from sunledger.operators.normalise import (
    dedupe_polls,
    parse_and_validate_polls,
    rejects,
    find_strict_failures,
)
from sunledger.schema import GATEWAYS
from sunledger.scratch import materialise
from sunledger.session import create_empty_dataframe
from sunledger.sources.archive import Archive
from sunledger.sources.buffers import Buffers
from sunledger.sources.quarantine import REJECTS

log = logging.getLogger(__name__)

GATEWAY_KEY = ["gateway_id"]


@dataclass(frozen=True)
class FlushReport:
    """Backlog age, counts and outcome per gateway, plus the merge and publish results.

    A flush with no new keys skips publishing, so ``owed_months`` may list months left unpublished
    by an earlier failure.
    """

    gateways: DataFrame
    merge: MergeReport
    publish: PublishReport | None
    owed_months: list[str]


def flush_live_buffers(
    spark: SparkSession,
    buffer_path: str,
    archive_path: str,
    target_path: str | None,
    as_of: datetime,
    gateways: DataFrame | None = None,
    flush_minutes: int = DEFAULT_FLUSH_MINUTES,
    telemetry_path: str | None = None,
) -> FlushReport:
    """Flush every overdue ``incoming`` folder, retire its files and publish the changes.

    Files are read only for gateways that are due. Strict validation runs per gateway, and each
    ``outcome`` is ``clock_error``, ``not_due``, ``failed`` (nothing is merged and the files stay
    in place), ``unchanged`` or ``written``. ``gateways`` can set a flush interval per gateway.

    If ``telemetry_path`` is set, each gateway's run is recorded there for the health reports.
    """
    buffers = Buffers(spark, buffer_path)
    with job_run(spark, archive_path, "flush") as run:
        backlog, due_files = find_due_files(
            buffers.files(), as_of, gateways, flush_minutes
        )
        if telemetry_path is None:
            return _flush(run, buffers, backlog, due_files, target_path)
        telemetry = Telemetry(spark, telemetry_path)
        with telemetry.runs(backlog, as_of) as record_outcomes:
            was_empty = Archive(spark, archive_path).latest_month().isEmpty()
            report = _flush(run, buffers, backlog, due_files, target_path)
            record_outcomes(report.gateways, was_empty)
        return report


def find_due_files(
    files: DataFrame, as_of: datetime, gateways: DataFrame | None, flush_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the backlog of each gateway with pending polls, and the files due for flushing."""
    settings = (
        create_empty_dataframe(files.sparkSession, GATEWAYS)
        if gateways is None
        else gateways
    )
    pending_files = files.filter(
        (F.col("folder") == INCOMING) & is_poll_file(F.col("file_name"))
    )
    backlog = flush_due(pending_files, settings, as_of, flush_minutes)
    backlog = materialise(backlog.filter(F.col("n_pending") > 0))
    return backlog, pending_files.join(backlog.filter("due"), GATEWAY_KEY, "left_semi")


def _flush(
    run: Run,
    buffers: Buffers,
    backlog: DataFrame,
    due_files: DataFrame,
    target_path: str | None,
) -> FlushReport:
    parsed_df = materialise(parse_and_validate_polls(buffers.polls(due_files)))
    failed_gateways = materialise(
        find_strict_failures(parsed_df, GATEWAY_KEY).select(*GATEWAY_KEY).distinct()
    )
    readings = materialise(
        dedupe_polls(parsed_df, GATEWAY_KEY).join(
            failed_gateways, GATEWAY_KEY, "left_anti"
        )
    )
    merge = prepare_merge(run.path, readings)

    run.quarantine(REJECTS, rejects(parsed_df))
    counts = merge.contributions(readings, GATEWAY_KEY)
    counts = counts.join(merge.rows_beside(readings, GATEWAY_KEY), GATEWAY_KEY)
    outcomes = run.record("flushes", _build_outcomes(backlog, failed_gateways, counts))
    merge_report = merge.commit(run)
    buffers.retire(due_files.join(failed_gateways, GATEWAY_KEY, "left_anti"), run.name)
    if target_path is None:
        return FlushReport(outcomes, merge_report, None, [])
    publish_report = (
        publish_archive(run.spark, run.path, target_path)
        if merge_report.changed
        else None
    )
    if unpublished_months := owed_months(run.spark, run.path, target_path):
        log.warning(
            "%s still lacks changes to %s; run publish",
            target_path,
            ", ".join(unpublished_months),
        )
    return FlushReport(outcomes, merge_report, publish_report, unpublished_months)


def _build_outcomes(
    backlog: DataFrame, failed_gateways: DataFrame, counts: DataFrame
) -> DataFrame:
    skip_reason = (
        F.when(F.col("clock_error"), "clock_error")
        .when(~F.col("due"), "not_due")
        .when(F.col("failed"), "failed")
    )
    is_flushed = skip_reason.isNull()
    return (
        backlog.join(
            failed_gateways.withColumn("failed", F.lit(True)), GATEWAY_KEY, "left"
        )
        .join(counts, GATEWAY_KEY, "left")
        .select(
            *GATEWAY_KEY,
            F.col("n_pending").alias("n_files"),
            skip_reason.when(F.col("n_new") > 0, "written")
            .otherwise("unchanged")
            .alias("outcome"),
            F.when(is_flushed, F.zeroifnull("n_readings")).alias("n_readings"),
            F.when(is_flushed, F.zeroifnull("n_new")).alias("n_new"),
            F.when(is_flushed, F.zeroifnull("n_archived")).alias("n_archived"),
            "age_seconds",
        )
    )
