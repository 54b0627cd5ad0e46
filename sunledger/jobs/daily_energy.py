"""Aggregate table of energy per inverter and UTC day, kept in sync with the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.times import utc_date
from sunledger.jobs.merge import prepare_merge
from sunledger.jobs.run import job_run
from sunledger.operators.validation import filter_invalid_staged, filter_valid_staged
from sunledger.scratch import materialise
from sunledger.sources.archive import Archive
from sunledger.sources.partitioned import PartitionedTable
from sunledger.sources.quarantine import INVALID_READINGS

DAY_KEY = ["serial_number", "utc_date"]


def daily_energy_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily energy table, partitioned by UTC date."""
    schema = "serial_number string, utc_date date, n_readings bigint, joules bigint"
    return PartitionedTable(spark, path, schema, DAY_KEY, ["utc_date"])


def _with_utc_date(readings: DataFrame) -> DataFrame:
    return readings.withColumn("utc_date", utc_date("period_end_time"))


def _aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_readings"), F.sum("joules_produced").alias("joules")
    )


def build_daily_energy(spark: SparkSession, archive_path: str, daily_path: str) -> None:
    """Rebuild the daily energy table from the full archive."""
    table = daily_energy_table(spark, daily_path)
    with job_run(spark, daily_path, "build daily energy"):
        table.replace(
            _aggregate_daily_totals(
                _with_utc_date(Archive(spark, archive_path).read())
            ),
            table.partitions(),
        )


def refresh_daily_energy(
    staged: DataFrame, archive_path: str, daily_path: str
) -> DataFrame:
    """Merge staged readings into the archive, then upsert and return the changed daily totals.

    Affected days are recomputed from the archive rather than incremented, so a rerun never
    double-counts and also completes a refresh that was interrupted after its merge.
    """
    spark = staged.sparkSession
    archive = Archive(spark, archive_path)
    table = daily_energy_table(spark, daily_path)
    with job_run(spark, archive_path, "refresh daily energy") as run:
        table.recover()
        valid_df = filter_valid_staged(staged)
        run.quarantine(INVALID_READINGS, filter_invalid_staged(staged))
        merge_report = prepare_merge(archive_path, valid_df).commit(run)

        affected_keys = materialise(
            _with_utc_date(valid_df).select(*DAY_KEY).distinct()
        )
        partitions = table.partitions_of(affected_keys)
        # Aggregate first, so a join too large to broadcast sorts daily totals instead of readings.
        current_totals = _aggregate_daily_totals(
            _with_utc_date(archive.read(merge_report.partitions))
        ).join(affected_keys, DAY_KEY, "left_semi")
        stored_counts = table.read(partitions).select(
            *DAY_KEY, F.col("n_readings").alias("n_stored")
        )
        changed_totals = (
            current_totals.join(stored_counts, DAY_KEY, "left")
            .withColumn(
                "change", F.nvl2("n_stored", F.lit("updated"), F.lit("inserted"))
            )
            .withColumn("n_added", F.col("n_readings") - F.zeroifnull("n_stored"))
            .filter(F.col("n_added") != 0)
        )
        changed_totals = run.record("refreshed_days", changed_totals.drop("n_stored"))
        table.upsert(changed_totals)
    return changed_totals.select(*DAY_KEY, "change", "n_added").join(
        table.read(partitions), DAY_KEY
    )
