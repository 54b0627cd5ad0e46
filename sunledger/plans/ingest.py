"""Plans that ingest polls from the buffers or the landing table into the archive."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.jobs import flush, ingest, landing, recovery
from sunledger.jobs.telemetry import Telemetry
from sunledger.plans.snapshot import AS_OF, Sandbox, table_path

# Some firmware spells the AC current field like the other electrical fields.
RENAMED_FIELDS = {"lastReading.acCurrentInmA": "lastReading.acCurrentINmA"}


def normalise_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed polls into one typed, validated row per inverter report."""
    sandbox = Sandbox(spark, data_dir)
    return ingest.normalise_polls(
        sandbox.table("raw_polls"), sandbox.path("quarantine")
    ).readings


def normalise_poll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse buffer files into one typed, validated row per inverter report."""
    sandbox = Sandbox(spark, data_dir)
    return ingest.normalise_poll_files(
        spark, sandbox.buffers().path, sandbox.path("quarantine")
    ).readings


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the bad payloads and invalid inverter rows in the landed polls."""
    sandbox = Sandbox(spark, data_dir)
    quarantined = ingest.quarantine_rejects(
        sandbox.table("raw_polls"), sandbox.path("quarantine")
    )
    return quarantined.drop("folder", "batch")


def ingest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed polls into the archive, publish it and return its contents."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.archive()
    ingest.ingest_polls(
        spark, table_path(data_dir, "raw_polls"), archive.path, sandbox.path("bucket")
    )
    return archive.read()


def rebuild_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archive from scratch using all landed and buffered polls and return its rows."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.empty_archive()
    polls_path = table_path(data_dir, "raw_polls")
    ingest.rebuild_archive(spark, polls_path, sandbox.buffers().path, archive.path)
    return archive.read()


def replay_after_schema_change(
    spark: SparkSession, data_dir: str, alternatives: Mapping[str, str] = RENAMED_FIELDS
) -> DataFrame:
    """Reprocess polls with alternative field names, then archive and return recovered readings."""
    polls_path = table_path(data_dir, "raw_polls")
    archive = Sandbox(spark, data_dir).archive()
    return ingest.replay_after_schema_change(
        spark, polls_path, archive.path, alternatives
    )


def flush_live_buffers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flush the fleet's buffers and return the outcome for each gateway with pending polls."""
    sandbox = Sandbox(spark, data_dir)
    paths = sandbox.buffers().path, sandbox.archive().path, sandbox.path("bucket")
    report = flush.flush_live_buffers(spark, *paths, as_of, sandbox.table("gateways"))
    return report.gateways.drop("n_archived", "age_seconds")


def record_run_telemetry(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flush the fleet's buffers and return the check-ins and metrics recorded per gateway."""
    sandbox = Sandbox(spark, data_dir)
    paths = sandbox.buffers().path, sandbox.archive().path, sandbox.path("bucket")
    telemetry_path = sandbox.path("telemetry")
    flush.flush_live_buffers(
        spark, *paths, as_of, sandbox.table("gateways"), telemetry_path=telemetry_path
    )
    telemetry = Telemetry(spark, telemetry_path)
    checkins = telemetry.checkins().selectExpr(
        "gateway_id", "'checkin' AS kind", "status AS name"
    )
    metrics = telemetry.metrics().selectExpr(
        "gateway_id",
        "'metric' AS kind",
        "metric_name AS name",
        "metric_value AS value",
        "unit",
    )
    return checkins.unionByName(metrics, allowMissingColumns=True)


def unblock_failed_gateways(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recover each buffer blocked by a bad poll and report what was archived and quarantined."""
    sandbox = Sandbox(spark, data_dir)
    paths = sandbox.buffers().path, sandbox.archive().path
    return recovery.unblock_failed_gateways(
        spark, *paths, as_of, sandbox.table("gateways")
    )


def recover_stranded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sealed folders orphaned by an interrupted flush and return the outcome for each."""
    sandbox = Sandbox(spark, data_dir)
    return recovery.recover_stranded_batches(
        spark, sandbox.buffers().path, sandbox.archive().path
    )


def land_raw_polls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Land new buffered polls and return them with the size and SHA-256 of each stored body."""
    sandbox = Sandbox(spark, data_dir)
    return landing.land_raw_polls(
        spark, sandbox.buffers().path, sandbox.landed_polls(), as_of
    ).select(
        "gateway_id",
        "source_file",
        "site_id",
        "poll_time",
        F.octet_length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
    )


def retire_archived_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retire landed polls whose readings are archived; report them and why others were retained."""
    sandbox = Sandbox(spark, data_dir)
    return landing.retire_archived_polls(
        spark, sandbox.landed_polls(), sandbox.archive().path
    )
