"""Monitoring plans for collectors, buffers, polls and devices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunledger.monitoring import (
    buffers,
    devices,
    flush_history,
    polls,
    runs,
    schema_drift,
)
from sunledger.monitoring import gateway_groups as groups
from sunledger.plans.snapshot import AS_OF, Sandbox, read_table, read_tables
from sunledger.sources.filesystem import write_parquet


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_polls")


def run_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the status of every expected one-minute run for each collector."""
    return runs.run_status(read_table(spark, data_dir, "run_checkins"), as_of)


def run_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find incidents, which open after five consecutive failed runs and close after five successes."""
    return runs.run_incidents(run_status(spark, data_dir, as_of))


def gateway_uptime(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each collector's daily availability and longest failure streak."""
    return runs.gateway_uptime(run_status(spark, data_dir, as_of))


def site_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find periods in which most of a site's gateways failed at the same time."""
    gateways = read_table(spark, data_dir, "gateways")
    return runs.site_outages(run_status(spark, data_dir, as_of), gateways)


def runs_without_polls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find runs that reported success but have no stored poll."""
    tables = read_tables(spark, data_dir, "run_checkins", "raw_polls", "buffer_files")
    return runs.runs_without_polls(*tables, as_of)


def flush_due(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each gateway's backlog size and age, and whether a flush is due."""
    return buffers.flush_due(
        *read_tables(spark, data_dir, "buffer_files", "gateways"), as_of
    )


def audit_buffer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every buffer file and whether it is usable."""
    return buffers.audit_buffer_files(Sandbox(spark, data_dir).buffers())


def flush_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each gateway's polls into batches according to the flush rule."""
    return flush_history.flush_batches(
        *read_tables(spark, data_dir, "raw_polls", "gateways")
    )


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a gateway returned no usable response."""
    return polls.poll_gaps(_load_polls(spark, data_dir))


def poll_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly duplicate rate in each gateway's polls."""
    return polls.poll_redundancy(_load_polls(spark, data_dir))


def reading_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the polling and ingestion latency of each reading."""
    return polls.reading_latency(_load_polls(spark, data_dir))


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings with conflicting values."""
    return polls.conflicting_copies(_load_polls(spark, data_dir))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polled readings with clock skew."""
    return polls.clock_faults(_load_polls(spark, data_dir))


def stale_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inverters that repeat a stale reading while their peers report newer ones."""
    return polls.stale_inverters(_load_polls(spark, data_dir))


def lifetime_counter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counter resets and energy missed by polling for each inverter."""
    return polls.lifetime_counter_check(_load_polls(spark, data_dir))


def flatten_device_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads to one row per poll, device and channel, across all device types."""
    return devices.flatten_device_channels(_load_polls(spark, data_dir))


def incomplete_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateways whose payloads list fewer devices than the declared count."""
    return devices.incomplete_payloads(_load_polls(spark, data_dir))


def device_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices added to or removed from each gateway."""
    return devices.device_set_changes(_load_polls(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in gateway payloads and when each was first seen."""
    return schema_drift.payload_schema_drift(_load_polls(spark, data_dir))


def gateway_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of gateways linked by shared inverters."""
    return groups.gateway_groups(_load_polls(spark, data_dir))


def device_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device inventory history to Parquet and return the stored table."""
    path = Sandbox(spark, data_dir).path("device_history")
    history = devices.device_state_history(_load_polls(spark, data_dir))
    write_parquet(history, path)
    return spark.read.schema(history.schema).parquet(path)
