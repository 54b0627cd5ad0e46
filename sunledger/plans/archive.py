"""Plans that read, merge into, publish and maintain the archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.jobs import adoption, daily_energy, maintenance, merge, publish
from sunledger.operators import compare, validation
from sunledger.operators import merge as merging
from sunledger.operators.joins import repartition_for_parallelism
from sunledger.plans.snapshot import AS_OF, Sandbox, read_tables, table_path
from sunledger.schema import KEY, MONTH, READING_COLUMNS
from sunledger.session import create_small_dataframe
from sunledger.sources.archive import READINGS_PER_TASK, Archive
from sunledger.sources.filesystem import write_parquet

SINCE = datetime(2026, 1, 30, tzinfo=UTC)


def _with_totals(months: DataFrame, archive: Archive) -> DataFrame:
    by_month = archive.read().groupBy(*MONTH)
    totals = F.count("*").alias("n_after"), F.sum("joules_produced").alias(
        "joules_after"
    )
    return months.join(by_month.agg(*totals), MONTH, "right")


def scan_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the archive's latest calendar month."""
    return Sandbox(spark, data_dir).archive().latest_month()


def scan_readings_since(
    spark: SparkSession, data_dir: str, since: datetime = SINCE
) -> DataFrame:
    """Return the archived readings that end at or after ``since``."""
    return Sandbox(spark, data_dir).archive().since(since)


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted rows to a table and return each staged delivery's validation result."""
    sandbox = Sandbox(spark, data_dir)
    staged = sandbox.table("staged_readings")
    write_parquet(validation.filter_accepted_readings(staged), sandbox.path("accepted"))
    return validation.validate_deliveries(staged)


def merge_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid staged readings into the archive and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.archive()
    merge.merge_into_archive(sandbox.table("staged_readings"), archive.path)
    return archive.read()


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged batches in order and return the stored counts and time range for each."""
    sandbox = Sandbox(spark, data_dir)
    staged = sandbox.table("staged_readings")
    return merge.merge_batches(staged, sandbox.archive().path, sandbox.path("metrics"))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged readings that a merge drops because their key is archived with other values."""
    tables = read_tables(spark, data_dir, "staged_readings", "reading_archive")
    return merging.merge_conflicts(*tables)


def refresh_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily energy table, refresh it with staged readings and return changed days."""
    sandbox = Sandbox(spark, data_dir)
    paths = sandbox.archive().path, sandbox.path("daily_energy")
    daily_energy.build_daily_energy(spark, *paths)
    return daily_energy.refresh_daily_energy(sandbox.table("staged_readings"), *paths)


def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and return the action taken and resulting bucket totals per month."""
    sandbox = Sandbox(spark, data_dir)
    bucket = sandbox.archive("bucket_readings")
    report = publish.publish_archive(
        spark, sandbox.archive().path, bucket.path, verify=True
    )
    months = create_small_dataframe(
        spark,
        [month._asdict() for month in report.months],
        "year int, month int, action string, n_source bigint, n_before bigint",
    )
    return _with_totals(months, bucket).fillna("failed", ["action"])


def archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys on which the archive and its published copy differ."""
    return compare.archive_diff(
        *read_tables(spark, data_dir, "reading_archive", "bucket_readings")
    )


def restore_from_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the published copy into the archive and return monthly counts before and after."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.archive()
    bucket = sandbox.archive("bucket_readings")
    report = maintenance.restore_from_bucket(spark, archive.path, bucket.path)
    months = create_small_dataframe(
        spark,
        [month._asdict() for month in report.months],
        "year int, month int, n_added bigint",
    )
    n_restored = F.zeroifnull("n_added")
    return _with_totals(months, archive).select(
        *MONTH,
        (F.col("n_after") - n_restored).alias("n_before"),
        n_restored.alias("n_restored"),
        "n_after",
        "joules_after",
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive and return each row with its position in its month's files.

    The archive is first written as several unsorted files per month to simulate repeated appends.
    """
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.empty_archive()
    readings = sandbox.table("reading_archive").select(*READING_COLUMNS)
    fragmented = repartition_for_parallelism(
        readings, *KEY, min_tasks=readings.count() // READINGS_PER_TASK + 1
    )
    write_parquet(fragmented, archive.path, MONTH)
    maintenance.compact_archive(spark, archive.path)
    return archive.with_positions()


def repair_clock_faults(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair archived readings with invalid dates and return each correction and its evidence."""
    archive = Sandbox(spark, data_dir).archive()
    polls_path = table_path(data_dir, "raw_polls")
    return maintenance.repair_clock_faults(spark, archive.path, polls_path, as_of)


def adopt_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stand-alone collectors' archive, merge in staged readings and return its rows."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.legacy_archive()
    adoption.adopt_archive(spark, archive.path, sandbox.table("staged_readings"))
    return archive.read()


def assign_reading_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gateway and site to each migrated or published reading and report the basis."""
    sandbox = Sandbox(spark, data_dir)
    legacy_archive = sandbox.legacy_archive()
    adoption.adopt_archive(spark, legacy_archive.path)
    readings = legacy_archive.read().unionByName(sandbox.table("bucket_readings"))
    reference_readings = sandbox.table("reading_archive")
    output_path = sandbox.path("attributed")
    attributed = adoption.assign_reading_origins(
        readings, reference_readings, output_path
    )
    return attributed.select(*KEY, "gateway_id", "site_id", "basis")
