"""Plans that replay a snapshot through a streaming query, with restarts, and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.snapshot import AS_OF, Sandbox
from sunledger.schema import READING_COLUMNS
from sunledger.sources.archive import Archive
from sunledger.streaming import files, polls, readings, runs


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and publish the landed polls in micro-batches, then return the archive."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.archive()
    bucket = sandbox.path("bucket")
    sandbox.replay(
        "raw_polls", "landed_at", polls.start_ingest, archive.path, target_path=bucket
    )
    return archive.read()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls and return the latest reading for each inverter."""
    sandbox = Sandbox(spark, data_dir)
    table = polls.latest_readings_table(spark, sandbox.path("latest"))
    sandbox.replay("raw_polls", "landed_at", polls.start_latest_readings, table.path)
    return table.read().select(*READING_COLUMNS, "gateway_id", "poll_time")


def stream_bad_payload_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls and return each site's bad payload rate over sliding windows."""
    sandbox = Sandbox(spark, data_dir)
    table = polls.bad_payload_rate_table(spark, sandbox.path("rates"))
    sandbox.replay("raw_polls", "landed_at", polls.start_bad_payload_rate, table.path)
    return table.read().drop(*table.partition_by)


def stream_consume_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay buffer files and return the ledger of consumed files."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.replay_files(files.start_consuming, sandbox.path("ledger"))
    return files.read_ledger(spark, sandbox.path("ledger"))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, publish and retire buffer files as they arrive, then return the archive."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.archive()
    bucket = sandbox.path("bucket")
    sandbox.replay_files(
        files.start_file_ingest, archive.path, target_path=bucket, retire=True
    )
    return archive.read()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged readings into a new archive and return each with its source batch time."""
    sandbox = Sandbox(spark, data_dir)
    archive = Archive(spark, sandbox.path("archive"), origins=True)
    sandbox.replay(
        "staged_readings", "batch_time", readings.start_merging, archive.path
    )
    return archive.read().select(*READING_COLUMNS, "batch_time")


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged readings and report what each batch appended to each archive partition."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.archive()
    sandbox.replay(
        "staged_readings", "batch_time", readings.start_merging, archive.path
    )
    return readings.read_arrivals(spark, archive.path)


def stream_site_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged readings and return hourly energy per site."""
    sandbox = Sandbox(spark, data_dir)
    table = readings.site_energy_table(spark, sandbox.path("site_energy"))
    sandbox.replay(
        "staged_readings", "batch_time", readings.start_site_energy, table.path
    )
    return table.read().drop(*table.partition_by)


def stream_production_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staged readings and return each inverter's production sessions."""
    sandbox = Sandbox(spark, data_dir)
    table = readings.sessions_table(spark, sandbox.path("sessions"))
    sandbox.replay(
        "staged_readings", "batch_time", readings.start_production_sessions, table.path
    )
    return table.read().drop(*table.partition_by)


def stream_checkin_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay check-ins and return runs with their start and end events paired."""
    sandbox = Sandbox(spark, data_dir)
    table = runs.runs_table(spark, sandbox.path("runs"))
    sandbox.replay("run_checkins", "checked_at", runs.start_checkin_pairs, table.path)
    return table.read().drop("first_seen", *table.partition_by)


def stream_run_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Replay check-ins and return the alerts raised and cleared up to ``as_of``."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.replay(
        "run_checkins",
        "checked_at",
        runs.start_run_alerts,
        sandbox.path("alerts"),
        until=as_of,
    )
    alerts = runs.RunAlerts(spark, sandbox.path("alerts"))
    alerts.advance(as_of, skip_pending=True)
    return alerts.read()
