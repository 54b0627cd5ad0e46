"""Archive maintenance jobs: compaction, restoring lost rows and correcting timestamps."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.times import partition_keys
from sunledger.jobs.merge import MergeReport, prepare_merge
from sunledger.jobs.run import job_run
from sunledger.operators.redating import propose_repairs
from sunledger.schema import KEY
from sunledger.session import enable_count_pushdown, size_shuffle_partitions
from sunledger.sources.archive import READINGS_PER_TASK, Archive, month_partition
from sunledger.sources.landed import read_polls


def compact_archive(
    spark: SparkSession,
    archive_path: str,
    months: Iterable[tuple[int, int]] | None = None,
) -> None:
    """Rewrite ``(year, month)`` partitions (default: all) as sorted files with disjoint key ranges.

    Every merge adds files, so a month is worth compacting once it has ended.
    """
    archive = Archive(spark, archive_path, origins=True)
    partitions = (
        None if months is None else [month_partition(*month) for month in months]
    )
    with job_run(spark, archive_path, "compact"):
        archive.recover()
        with enable_count_pushdown(spark):
            n_rows = archive.read(partitions).count()
        readings = archive.read(partitions)
        with size_shuffle_partitions(readings, READINGS_PER_TASK, n_rows):
            archive.replace(readings)


def restore_from_bucket(
    spark: SparkSession, archive_path: str, target_path: str
) -> MergeReport:
    """Merge the published copy back into the archive, leaving existing rows unchanged."""
    with job_run(spark, archive_path, "restore") as run:
        published_readings = Archive(spark, target_path).read()
        return prepare_merge(archive_path, published_readings).commit(run)


def repair_clock_faults(
    spark: SparkSession, archive_path: str, polls_path: str, as_of: datetime
) -> DataFrame:
    """Correct reading timestamps from an unset or fast clock in a single commit.

    Returns every suspect reading with its ``repaired_time``, the ``evidence`` for it and the
    ``action`` taken; see :func:`~sunledger.operators.redating.propose_repairs`.
    """
    archive = Archive(spark, archive_path, origins=True)
    with job_run(spark, archive_path, "repair") as run:
        archive.recover()
        repairs = propose_repairs(archive.read(), read_polls(spark, polls_path), as_of)
        repairs = run.record("repairs", repairs)
        corrected_readings = (
            repairs.filter(F.col("action") == "moved")
            .withColumn("period_end_time", F.col("repaired_time"))
            .withColumns(partition_keys("period_end_time"))
        )
        archive.exchange(
            repairs.filter(F.col("action").isin("moved", "merged")), corrected_readings
        )
        return repairs.select(*KEY, "repaired_time", "evidence", "action")
