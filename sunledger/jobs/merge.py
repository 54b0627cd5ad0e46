"""Insert-only merge into the archive.

Existing rows are never updated, so merges are idempotent. There is no cutoff for late or future
readings: a batch is compared with the archived rows in its time range for each day, and its new
rows are appended as new files. Only the Parquet footers of a month's other files are read.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sunledger.errors import InvalidInput
from sunledger.functions.times import DAY, from_micros, month_floor, time_bucket
from sunledger.jobs.run import Run, job_run
from sunledger.operators.joins import absent_from, prefilter_by_keys
from sunledger.operators.merge import dedupe_primary_key, successive_merge_metrics
from sunledger.operators.spans import within_spans
from sunledger.operators.validation import (
    has_violation,
    filter_invalid_staged,
    require_schema,
    filter_valid_staged,
)
from sunledger.schema import KEY, MONTH, ORIGINS
from sunledger.scratch import materialise
from sunledger.session import (
    size_join_partitions,
    size_shuffle_partitions,
    create_small_dataframe,
    limit_split_bytes,
)
from sunledger.sources.archive import READINGS_PER_TASK, Archive, month_partition
from sunledger.sources.partitioned import SORTED_SPLIT_BYTES, PartitionedTable
from sunledger.sources.quarantine import INVALID_READINGS

log = logging.getLogger(__name__)

MERGES_SCHEMA = """
    n_rows_loaded bigint, n_rows_loaded_from_archive bigint, n_rows_appended bigint,
    n_rows_after_merging bigint, start_time timestamp, end_time timestamp, changed boolean
"""


class MergedMonth(NamedTuple):
    """Merge row counts for one month, and the month's time range after the merge."""

    year: int
    month: int
    n_before: int
    n_added: int
    start_micros: int
    end_micros: int


@dataclass(frozen=True)
class MergeReport:
    """The row count of a batch, including duplicates, and statistics for each affected month."""

    n_rows_loaded: int
    months: list[MergedMonth]

    @property
    def partitions(self) -> list[str]:
        return [month_partition(month.year, month.month) for month in self.months]

    @property
    def n_rows_loaded_from_archive(self) -> int:
        return sum(month.n_before for month in self.months)

    @property
    def n_rows_appended(self) -> int:
        return sum(month.n_added for month in self.months)

    @property
    def n_rows_after_merging(self) -> int:
        return self.n_rows_loaded_from_archive + self.n_rows_appended

    @property
    def changed(self) -> bool:
        return self.n_rows_appended > 0

    @property
    def time_range(self) -> tuple[datetime, datetime] | None:
        if not self.months:
            return None
        return from_micros(self.months[0].start_micros), from_micros(
            self.months[-1].end_micros
        )

    def entry(self) -> dict:
        """Return the report as a row of the ``merges`` journal."""
        return {
            "n_rows_loaded": self.n_rows_loaded,
            "n_rows_loaded_from_archive": self.n_rows_loaded_from_archive,
            "n_rows_appended": self.n_rows_appended,
            "n_rows_after_merging": self.n_rows_after_merging,
            "start_time": self.months[0].start_micros if self.months else None,
            "end_time": self.months[-1].end_micros if self.months else None,
            "changed": self.changed,
        }


@dataclass(frozen=True)
class PreparedMerge:
    """A merge that has been computed but not yet committed."""

    archive: Archive
    new_rows: DataFrame
    report: MergeReport

    def commit(self, run: Run) -> MergeReport:
        """Append the new rows. Counts are journalled first so a replay cannot record zeros."""
        run.note("merges", self.report.entry(), MERGES_SCHEMA)
        if self.report.changed:
            with size_shuffle_partitions(
                self.new_rows, READINGS_PER_TASK, self.report.n_rows_appended
            ):
                self.archive.append(self.new_rows)
        log.info(
            "Appended %d readings to %s", self.report.n_rows_appended, self.archive.path
        )
        return self.report

    def contributions(self, readings: DataFrame, source_cols: list[str]) -> DataFrame:
        """Count batch rows (``n_readings``) and distinct unarchived keys (``n_new``) per source."""
        key_counts = readings.groupBy(*source_cols, *KEY).agg(
            F.count("*").alias("n_readings")
        )
        new_keys = self.new_rows.select(*KEY, F.lit(True).alias("new"))
        return (
            key_counts.join(new_keys, KEY, "left")
            .groupBy(*source_cols)
            .agg(F.sum("n_readings").alias("n_readings"), F.count("new").alias("n_new"))
        )

    def rows_beside(self, readings: DataFrame, source_cols: list[str]) -> DataFrame:
        """Count pre-merge archive rows (``n_archived``) in the months of each source's readings."""
        months = [month._asdict() for month in self.report.months]
        month_counts = create_small_dataframe(
            readings.sparkSession, months, "year int, month int, n_before bigint"
        )
        source_months = (
            readings.select(*source_cols, *MONTH).distinct().join(month_counts, MONTH)
        )
        return source_months.groupBy(*source_cols).agg(
            F.sum("n_before").alias("n_archived")
        )


def prepare_merge(
    archive_path: str, readings: DataFrame, *preference: str, n_rows: int | None = None
) -> PreparedMerge:
    """Validate and deduplicate a batch, then find the rows that are not yet archived.

    For duplicate keys, the first row ordered by ``preference`` is kept. ``n_rows`` is an upper
    bound on the batch's row count; providing it avoids an extra pass to count the rows.
    """
    archive = Archive(readings.sparkSession, archive_path, origins=True)
    archive.recover()
    columns = archive.schema.names
    missing_cols = ORIGINS.keys() - set(readings.columns)
    readings = readings.withColumns(
        {name: F.lit(None).cast(ORIGINS[name]) for name in missing_cols}
    )
    require_schema(readings.select(*columns), archive.schema)
    deduplicated = dedupe_primary_key(readings, *preference, n_copies=F.count("*"))
    # Deduplication holds each row's values twice: once for ordering and once for the output.
    with (
        size_shuffle_partitions(readings, READINGS_PER_TASK // 2, n_rows),
        limit_split_bytes(archive.spark, SORTED_SPLIT_BYTES),
    ):
        batch = materialise(deduplicated.select(*columns, "n_copies"))

    micros = F.unix_micros("period_end_time")
    daily_stats = (
        batch.groupBy(*MONTH, time_bucket("period_end_time", DAY))
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(has_violation()).alias("n_invalid"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
        .collect()
    )
    if n_invalid := sum(day.n_invalid for day in daily_stats):
        raise InvalidInput(f"{n_invalid} readings have nulls or values out of range")

    archived_rows = archive.read(
        month_partition(day.year, day.month) for day in daily_stats
    )
    candidates = archived_rows.filter(
        within_spans("period_end_time", [(day.first, day.last) for day in daily_stats])
    )
    before = _stats_by_month(archive.file_extents(archived_rows.inputFiles()))
    n_loaded = sum(day.n_rows for day in daily_stats)
    n_archived = sum(stats.n_rows for stats in before.values())
    if n_archived > READINGS_PER_TASK:
        candidates = prefilter_by_keys(
            candidates, batch, KEY, sum(day.n_keys for day in daily_stats)
        )
    # A task that shuffles into many partitions buffers its whole split to sort it by partition.
    with (
        size_join_partitions(archive.spark, n_loaded + n_archived, READINGS_PER_TASK),
        limit_split_bytes(archive.spark, SORTED_SPLIT_BYTES),
    ):
        new_rows = materialise(absent_from(batch, candidates, KEY).select(*columns))
    stats_cols = {"n_rows": F.lit(1), "start_micros": micros, "end_micros": micros}
    added = _stats_by_month(new_rows.withColumns(stats_cols))
    return PreparedMerge(
        archive,
        new_rows,
        MergeReport(n_loaded, _summarise_merged_months(before, added)),
    )


class _PartitionStats(NamedTuple):
    n_rows: int = 0
    start_micros: int | None = None
    end_micros: int | None = None


def _stats_by_month(stats_df: DataFrame) -> dict[tuple, _PartitionStats]:
    agg_exprs = F.sum("n_rows"), F.min("start_micros"), F.max("end_micros")
    monthly_stats = stats_df.groupBy(*MONTH).agg(*agg_exprs).collect()
    return {
        (year, month): _PartitionStats(*stats) for year, month, *stats in monthly_stats
    }


def _summarise_merged_months(
    before: dict[tuple, _PartitionStats], added: dict[tuple, _PartitionStats]
) -> list[MergedMonth]:
    months = []
    for month in sorted(before.keys() | added.keys()):
        (n_before, *old_bounds), (n_added, *new_bounds) = (
            stats.get(month, _PartitionStats()) for stats in (before, added)
        )
        bounds = [bound for bound in old_bounds + new_bounds if bound is not None]
        start = min(bounds, default=None)
        end = max(bounds, default=None)
        months.append(MergedMonth(*month, n_before, n_added, start, end))
    return months


def merge_into_archive(staged: DataFrame, archive_path: str) -> MergeReport:
    """Merge staged readings as one batch. Invalid rows go to the ``invalid_readings`` journal."""
    spark = staged.sparkSession
    with job_run(spark, archive_path, "merge") as run:
        valid_rows = filter_valid_staged(staged)
        # Materialise the invalid rows and count the valid ones in a single scan.
        observed = staged.observe(
            observation := Observation(), F.count_if(~has_violation()).alias("n_valid")
        )
        invalid_rows = materialise(filter_invalid_staged(observed))
        merge = prepare_merge(
            archive_path, valid_rows, n_rows=observation.get["n_valid"]
        )
        run.quarantine(INVALID_READINGS, invalid_rows)
        return merge.commit(run)


def merge_batches(staged: DataFrame, archive_path: str, metrics_path: str) -> DataFrame:
    """Merge a backlog of batches in ``batch_time`` order, in a single pass.

    Returns the table at ``metrics_path``, with one row per batch from that batch's first merge.
    """
    spark = staged.sparkSession
    with job_run(spark, archive_path, "merge batches") as run:
        merge = prepare_merge(archive_path, filter_valid_staged(staged), "batch_time")
        metrics = successive_merge_metrics(
            staged, merge.archive.read(merge.report.partitions)
        )
        metrics = materialise(
            metrics.withColumn("batch_month", month_floor("batch_time"))
        )
        metrics_table = PartitionedTable(
            spark, metrics_path, metrics.schema, ["batch_time"], ["batch_month"]
        )
        metrics_table.insert_new(metrics)
        run.quarantine(INVALID_READINGS, filter_invalid_staged(staged))
        merge.commit(run)
    return metrics_table.read().drop("batch_month")
