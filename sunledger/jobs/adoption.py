"""Jobs for adopting a legacy archive written by standalone collectors.

Legacy files have unsigned and duration types, mixed-case column names, and no gateway or site.
Spark reads them losslessly with the archive schema, so valid files are left in place unchanged.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sunledger.functions.times import partition_keys
from sunledger.jobs.merge import MergeReport, merge_into_archive
from sunledger.jobs.run import job_run
from sunledger.operators.joins import repartition_for_parallelism
from sunledger.operators.merge import dedupe_primary_key
from sunledger.operators.origins import find_nearest_origins
from sunledger.schema import FLEET_READINGS, KEY, MONTH, READING_COLUMNS, extend_schema
from sunledger.scratch import materialise
from sunledger.session import create_small_dataframe
from sunledger.sources import file_tasks, parquet_tasks
from sunledger.sources.archive import Archive
from sunledger.sources.buffers import run_file_task
from sunledger.sources.partitioned import PartitionedTable
from sunledger.sources.quarantine import DAMAGED_FILES

DAMAGED_FOLDER = "_damaged"
ADOPTIONS_SCHEMA = "n_rows_adopted bigint, n_damaged_files bigint"

# Matches hidden files that Spark ignores and part files written by this library.
_NOT_LEGACY = r"/([._][^/]*|part-[0-9]+-[0-9a-f-]{36}[.-]c[0-9]+\.zstd\.parquet)\z"


@dataclass(frozen=True)
class AdoptionReport:
    """Counts of adopted rows and damaged files, the merge result, and the final row count."""

    n_rows_adopted: int
    n_damaged_files: int
    merge: MergeReport | None
    n_rows_after_merging: int


def adopt_archive(
    spark: SparkSession, archive_path: str, staged: DataFrame | None = None
) -> AdoptionReport:
    """Prepare a legacy archive for use by the other jobs and merge ``staged`` readings into it.

    Each legacy file is first read in full. Files that are truncated, have a schema mismatch or
    contain nulls are moved to ``_damaged`` and quarantined with the reason. Valid rows are kept
    unchanged, even with duplicate keys, but rows in the wrong month partition are moved.
    """
    archive = Archive(spark, archive_path, origins=True)
    with job_run(spark, archive_path, "adopt") as run:
        archive.recover()
        validation_df = materialise(_validate_legacy_files(archive))
        n_rows, n_damaged, months_to_repair = validation_df.agg(
            F.zeroifnull(F.sum("n_rows")),
            F.count("reasons"),
            F.collect_set(F.when(F.col("misfiled"), F.substring_index("path", "/", 2))),
        ).first()
        if n_damaged:
            damaged_files = validation_df.filter(F.col("reasons").isNotNull()).select(
                "path", "reasons"
            )
            run.quarantine(DAMAGED_FILES, damaged_files)
            move_task = partial(
                file_tasks.move_files, archive.path, f"{DAMAGED_FOLDER}/{run.name}"
            )
            run_file_task(repartition_for_parallelism(damaged_files, "path"), move_task)
        if months_to_repair:
            _repair_month_partitions(archive, months_to_repair)
        run.note(
            "adoptions",
            {"n_rows_adopted": n_rows, "n_damaged_files": n_damaged},
            ADOPTIONS_SCHEMA,
        )
    merge_report = None if staged is None else merge_into_archive(staged, archive_path)
    return AdoptionReport(n_rows, n_damaged, merge_report, archive.read().count())


def attributed_readings(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of :func:`assign_reading_origins`, usable by any per-site report."""
    return PartitionedTable(
        spark, path, extend_schema(FLEET_READINGS, basis=StringType()), KEY, MONTH
    )


def assign_reading_origins(
    readings: DataFrame, known: DataFrame, table_path: str
) -> DataFrame:
    """Write adopted or restored readings with their inferred gateway and site.

    ``known`` contains readings with a known origin; see
    :func:`~sunledger.operators.origins.find_nearest_origins`. Readings are deduplicated by primary
    key, keeping the row that sorts first. The table is fully overwritten and then returned.
    """
    spark = readings.sparkSession
    table = attributed_readings(spark, table_path)
    with job_run(spark, table_path, "assign origins"):
        deduped_df = materialise(dedupe_primary_key(readings.select(*READING_COLUMNS)))
        attributed_df = deduped_df.join(
            materialise(find_nearest_origins(deduped_df, known)), KEY
        )
        table.replace(attributed_df, table.partitions())
    return table.read()


def _validate_legacy_files(archive: Archive) -> DataFrame:
    listing_schema = "path string, file_bytes long"
    month_dirs = create_small_dataframe(
        archive.spark, [{"path": name} for name in archive.partitions()], listing_schema
    )
    files = month_dirs.mapInArrow(
        partial(file_tasks.list_entries, archive.path, True), listing_schema
    )
    return repartition_for_parallelism(
        files.filter(~F.col("path").rlike(_NOT_LEGACY)), "path"
    ).mapInArrow(
        partial(parquet_tasks.vet_legacy_files, archive.path),
        "path string, n_rows long, misfiled boolean, reasons string",
    )


def _repair_month_partitions(archive: Archive, months: list[str]) -> None:
    """Move all rows in ``months`` to their correct month partitions in a single commit."""

    def read_with_corrected_month(partitions: list[str]) -> DataFrame:
        return archive.read(partitions).withColumns(partition_keys("period_end_time"))

    affected_partitions = [
        *months,
        *archive.partitions_of(read_with_corrected_month(months)),
    ]
    archive.replace(read_with_corrected_month(affected_partitions), affected_partitions)
