"""Streaming jobs over staged readings, which must arrive in ``batch_time`` order.

Readings are deduplicated by key, keeping the values from the first batch that contains the key.
Deduplication state is persisted in a table, so duplicates are detected with no time limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_time,
    add_micros,
    utc_date,
)
from sunledger.jobs.merge import prepare_merge
from sunledger.jobs.run import Run
from sunledger.operators.joins import absent_from
from sunledger.operators.merge import dedupe_primary_key
from sunledger.operators.series import merge_periods
from sunledger.operators.spans import collect_daily_spans, within_spans
from sunledger.operators.validation import filter_invalid_staged, filter_valid_staged
from sunledger.schema import KEY, MONTH, STAGED_READINGS
from sunledger.scratch import materialise
from sunledger.sources.journal import get_journal
from sunledger.sources.live import LiveTable
from sunledger.sources.partitioned import PartitionedTable
from sunledger.sources.quarantine import INVALID_READINGS
from sunledger.streaming.runner import read_parquet_stream, start_foreach_batch

LATENESS_THRESHOLD = DAY
SESSION_GAP = 30 * MINUTE

ARRIVALS_SCHEMA = """
    batch_time timestamp, year int, month int, n_added bigint, joules_added bigint, n_late bigint,
    oldest_end timestamp
"""
_HOUR_KEY = ["site_id", "hour_start"]
_END_TIME_COLUMN = "period_end_time"


def _seen_readings_table(run: Run) -> PartitionedTable:
    """Return the state table of already processed readings, partitioned by UTC end date."""
    schema = """
        serial_number string, period_end_time timestamp, site_id bigint, joules_produced bigint,
        end_date date
    """
    return PartitionedTable(
        run.spark, f"{run.path}/_state/seen", schema, KEY, ["end_date"]
    )


def _validate_and_deduplicate(
    staged: DataFrame, run: Run, seen_table: PartitionedTable
) -> DataFrame:
    """Quarantine invalid readings and return the deduplicated valid ones not in ``seen_table``."""
    run.quarantine(INVALID_READINGS, filter_invalid_staged(staged))
    seen_table.recover()
    deduplicated = dedupe_primary_key(filter_valid_staged(staged), "batch_time")
    batch = materialise(
        deduplicated.withColumn("end_date", utc_date(_END_TIME_COLUMN)).select(
            *seen_table.schema.names
        )
    )
    in_batch_spans = within_spans(
        _END_TIME_COLUMN, collect_daily_spans(batch, _END_TIME_COLUMN)
    )
    seen_readings = seen_table.read(seen_table.partitions_of(batch)).filter(
        in_batch_spans
    )
    return materialise(absent_from(batch, seen_readings, KEY))


def start_merging(
    spark: SparkSession,
    staged_path: str,
    archive_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Archive each reading once, in the month partition of its end time, whenever it arrives."""

    def merge_batch(staged: DataFrame, run: Run) -> None:
        run.quarantine(INVALID_READINGS, filter_invalid_staged(staged))
        merge = prepare_merge(archive_path, filter_valid_staged(staged), "batch_time")
        arrivals = merge.new_rows.groupBy("batch_time", *MONTH).agg(
            F.count("*").alias("n_added"),
            F.sum("joules_produced").alias("joules_added"),
            F.count_if(
                elapsed_micros("period_end_time", "batch_time") > LATENESS_THRESHOLD
            ).alias("n_late"),
            F.min("period_end_time").alias("oldest_end"),
        )
        run.record("arrivals", arrivals)
        merge.commit(run)

    stream = read_parquet_stream(spark, staged_path, STAGED_READINGS)
    return start_foreach_batch(
        stream, merge_batch, archive_path, checkpoint_path, every
    )


def read_arrivals(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the totals added and the count of rows over a day late per ``batch_time`` and month."""
    arrivals = get_journal(spark, archive_path, "arrivals").read(ARRIVALS_SCHEMA)
    totals = [F.sum(name).alias(name) for name in ("n_added", "joules_added", "n_late")]
    oldest_end = F.min("oldest_end").alias("oldest_end")
    return arrivals.groupBy("batch_time", *MONTH).agg(*totals, oldest_end)


def site_energy_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of reading counts, inverter counts and energy per site and UTC hour."""
    schema = """
        site_id bigint, hour_start timestamp, n_readings bigint, n_inverters bigint, joules bigint,
        hour_date date
    """
    return LiveTable(spark, path, schema, _HOUR_KEY, ["hour_date"])


def start_site_energy(
    spark: SparkSession,
    staged_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly energy totals per site, recomputing the hours that receive new readings."""

    def with_hour_start(readings: DataFrame) -> DataFrame:
        return readings.withColumn("hour_start", floor_time(_END_TIME_COLUMN, HOUR))

    def process_batch(staged: DataFrame, run: Run) -> None:
        seen_table = _seen_readings_table(run)
        new_readings = _validate_and_deduplicate(staged, run, seen_table)
        if not (partitions := seen_table.partitions_of(new_readings)):
            return
        affected_hours = materialise(
            with_hour_start(new_readings).select(*_HOUR_KEY).distinct()
        )
        in_hour_spans = within_spans(
            _END_TIME_COLUMN,
            collect_daily_spans(affected_hours, "hour_start"),
            HOUR - 1,
        )
        hourly_totals = (
            with_hour_start(
                seen_table.read(partitions)
                .filter(in_hour_spans)
                .unionByName(new_readings)
            )
            .join(affected_hours, _HOUR_KEY, "left_semi")
            .groupBy(*_HOUR_KEY)
            .agg(
                F.count("*").alias("n_readings"),
                F.count_distinct("serial_number").alias("n_inverters"),
                F.sum("joules_produced").alias("joules"),
            )
            .withColumn("hour_date", utc_date("hour_start"))
        )
        # Mark readings as seen last, so that a replayed batch still finds the hours to recompute.
        site_energy_table(run.spark, table_path).upsert(hourly_totals)
        seen_table.append(new_readings)

    stream = read_parquet_stream(spark, staged_path, STAGED_READINGS)
    return start_foreach_batch(
        stream, process_batch, table_path, checkpoint_path, every
    )


def sessions_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of inverter production sessions, partitioned by UTC date of last reading.

    The rare sessions longer than a day go in the null partition. Any session near a given time is
    therefore in that day's partition, an adjacent one, or the null partition.
    """
    schema = """
        serial_number string, first_end timestamp, last_end timestamp, n_readings bigint,
        joules bigint, last_date date
    """
    return LiveTable(spark, path, schema, ["serial_number", "first_end"], ["last_date"])


def _read_nearby_sessions(table: PartitionedTable, readings: DataFrame) -> DataFrame:
    time_bounds = materialise(
        readings.groupBy("serial_number", "end_date").agg(
            add_micros(F.min(_END_TIME_COLUMN), -SESSION_GAP).alias("earliest"),
            add_micros(F.max(_END_TIME_COLUMN), SESSION_GAP).alias("latest"),
        )
    )
    dates = F.sequence(utc_date("earliest"), utc_date(add_micros("latest", DAY)))
    lookup_ranges = time_bounds.select(
        F.col("serial_number").alias("sought_serial"),
        F.explode(F.array_append(dates, None)).alias("sought_date"),
        "earliest",
        "latest",
    )
    join_condition = (
        (F.col("serial_number") == F.col("sought_serial"))
        & F.col("last_date").eqNullSafe(F.col("sought_date"))
        & (F.col("last_end") >= F.col("earliest"))
        & (F.col("first_end") <= F.col("latest"))
    )
    stored_sessions = table.read(
        table.partitions_of(lookup_ranges.withColumnRenamed("sought_date", "last_date"))
    )
    return materialise(stored_sessions.join(lookup_ranges, join_condition, "left_semi"))


def start_production_sessions(
    spark: SparkSession,
    staged_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionise each inverter's readings: a gap of over 30 minutes ends a session.

    New readings are merged with nearby stored sessions, so a late reading can extend a session
    at either end or bridge two sessions, and old readings are never reprocessed.
    """

    def process_batch(staged: DataFrame, run: Run) -> None:
        table = sessions_table(run.spark, table_path)
        seen_table = _seen_readings_table(run)
        table.recover()
        new_readings = _validate_and_deduplicate(staged, run, seen_table)
        if new_readings.isEmpty():
            return
        nearby_sessions = _read_nearby_sessions(table, new_readings)
        periods = (
            nearby_sessions.select(
                "serial_number", "first_end", "last_end", "n_readings", "joules"
            )
            .union(
                new_readings.select(
                    "serial_number",
                    _END_TIME_COLUMN,
                    _END_TIME_COLUMN,
                    F.lit(1),
                    "joules_produced",
                )
            )
            .toDF("serial_number", "start_time", "end_time", "n_readings", "joules")
        )
        is_at_most_one_day = elapsed_micros("first_end", "last_end") <= DAY
        sessions = (
            merge_periods(
                periods, ["serial_number"], ["n_readings", "joules"], SESSION_GAP
            )
            .withColumnsRenamed({"start_time": "first_end", "end_time": "last_end"})
            .withColumn("last_date", F.when(is_at_most_one_day, utc_date("last_end")))
        )
        # Incrementing stored totals is not idempotent, so name the change to apply it only once.
        table.exchange(nearby_sessions, sessions, change=run.name)
        seen_table.append(new_readings)

    stream = read_parquet_stream(spark, staged_path, STAGED_READINGS)
    return start_foreach_batch(
        stream, process_batch, table_path, checkpoint_path, every
    )
