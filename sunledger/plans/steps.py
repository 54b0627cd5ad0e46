"""Individual ingestion steps, for debugging where a reading was dropped or modified."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions import file_names, flags, times, values
from sunledger.jobs.merge import MERGES_SCHEMA, merge_into_archive, prepare_merge
from sunledger.monitoring import buffers
from sunledger.operators import compare, merge, normalise, payloads
from sunledger.operators.validation import filter_valid_staged
from sunledger.plans.archive import SINCE
from sunledger.plans.snapshot import AS_OF, Sandbox, read_table, read_tables
from sunledger.schema import (
    CREATED_FIELD,
    DEVICE_FIELDS,
    IDENTITY_FIELDS,
    KEY,
    MONTH,
    RANGES,
    READING_COLUMNS,
    READING_FIELDS,
    UNARCHIVED_FIELDS,
)
from sunledger.session import create_small_dataframe
from sunledger.sources import archive as archives

_POLL_KEY = ["gateway_id", "source_file"]
_CHANNEL_KEY = [*_POLL_KEY, "device_id", "channel"]


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_polls")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_archive").select(*READING_COLUMNS)


def _load_valid_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_staged(read_table(spark, data_dir, "staged_readings"))


# Reading polls


def _hash_bodies(polls: DataFrame) -> DataFrame:
    return polls.select(
        "gateway_id",
        "folder",
        "source_file",
        "poll_time",
        F.sha2("body", 256).alias("body_sha256"),
    )


def _scan_files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    source = Sandbox(spark, data_dir).buffers()
    return _hash_bodies(
        source.polls(source.files().filter(F.col("file_name").endswith(suffix)))
    )


def scan_json_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uncompressed poll file in the buffers with a hash of its body."""
    return _scan_files(spark, data_dir, ".json")


def scan_json_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gzipped poll file in the buffers with a hash of its body (null if corrupt)."""
    return _scan_files(spark, data_dir, ".json.gz")


def union_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union landed and buffered polls, keeping duplicates."""
    source = Sandbox(spark, data_dir).buffers()
    buffered = source.polls(source.poll_files())
    return _hash_bodies(payloads.union_polls(_load_polls(spark, data_dir), buffered))


def poll_time_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the poll time, if present, from each buffer file name."""
    poll_time = file_names.poll_time_from_name(F.col("file_name")).alias("poll_time")
    files = read_table(spark, data_dir, "buffer_files")
    return files.select("gateway_id", "folder", "file_name", poll_time)


def oldest_pending_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each gateway's pending polls, including the oldest poll time."""
    return buffers.oldest_pending_poll(read_table(spark, data_dir, "buffer_files"))


def buffer_age(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the age of each gateway's oldest pending poll."""
    return buffers.with_buffer_age(oldest_pending_poll(spark, data_dir), as_of)


# Flattening payloads


def drop_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device IDs in each valid payload, dropping the envelope's count fields."""
    parsed = payloads.split_payloads(
        payloads.group_polls_by_body(_load_polls(spark, data_dir))
    )
    device_ids = F.array_join(F.sort_array(F.map_keys("devices")), ",")
    valid_payloads = parsed.withColumn("device_ids", device_ids).dropna(
        subset="device_ids"
    )
    return payloads.explode_polls(valid_payloads).select(*_POLL_KEY, "device_ids")


def _load_devices(
    spark: SparkSession, data_dir: str, fields: payloads.Fields
) -> DataFrame:
    df = payloads.extract_devices(_load_polls(spark, data_dir), fields).dropna(
        subset="device_id"
    )
    return payloads.explode_polls(df).select(
        *_POLL_KEY, "device_id", *[field.name for field in fields]
    )


def unpivot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each payload's device entries into one row per poll and device."""
    return _load_devices(spark, data_dir, ())


def unnest_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll and device, with device-level fields flattened into columns."""
    return _load_devices(spark, data_dir, DEVICE_FIELDS)


def _load_channels(
    spark: SparkSession,
    data_dir: str,
    fields: payloads.Fields,
    inverters_only: bool = True,
) -> DataFrame:
    devices = payloads.extract_devices(_load_polls(spark, data_dir), IDENTITY_FIELDS)
    if inverters_only:
        devices = payloads.only_inverters(devices)
    df = payloads.explode_polls(
        payloads.explode_channels(devices.dropna(subset="device_id"), fields)
    )
    return df.select(*_CHANNEL_KEY, "serial_number", *[field.name for field in fields])


def _with_json_names(fields: payloads.Fields) -> payloads.Fields:
    return [field._replace(name=field.path.rpartition(".")[2]) for field in fields]


def explode_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per poll, device and channel, for all device types."""
    return _load_channels(spark, data_dir, [CREATED_FIELD], inverters_only=False)


def filter_inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channel rows for inverters only."""
    return _load_channels(spark, data_dir, [CREATED_FIELD])


def project_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each inverter row's last reading and daily counter, keeping source names and units."""
    return _load_channels(
        spark, data_dir, _with_json_names([*READING_FIELDS, *UNARCHIVED_FIELDS])
    )


def drop_unused_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each inverter row's last reading, dropping fields that are not archived."""
    return _load_channels(spark, data_dir, _with_json_names(READING_FIELDS))


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename inverter fields to the archive's column names, before conversion or validation."""
    return _load_channels(spark, data_dir, READING_FIELDS)


# Converting values


def _converted(spark: SparkSession, data_dir: str, **conversions: Column) -> DataFrame:
    fields = [field for field in READING_FIELDS if field.name in conversions]
    return _load_channels(spark, data_dir, fields).withColumns(conversions)


def strip_hex_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the hex prefix from each inverter row's flags. Malformed values become null."""
    return _converted(spark, data_dir, flags=flags.strip_hex_prefix(F.col("flags")))


def hex_to_uint64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each inverter row's flags to an unsigned 64-bit integer."""
    return _converted(spark, data_dir, flags=flags.hex_to_uint64(F.col("flags")))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each inverter row's period end from epoch seconds to a timestamp."""
    end_time = values.epoch_to_timestamp(F.col("period_end_time"))
    return _converted(spark, data_dir, period_end_time=end_time)


def seconds_to_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each inverter row's period duration from seconds to microseconds."""
    duration = values.seconds_to_duration(F.col("period_duration"))
    return _converted(spark, data_dir, period_duration=duration)


def checked_int_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast staged measurements to the archive's types. Out-of-range values become null."""
    cast_columns = [
        values.checked_cast(F.col(name), name).alias(name) for name in RANGES
    ]
    return read_table(spark, data_dir, "staged_readings").select(*KEY, *cast_columns)


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC year and month partition keys for each staged reading."""
    staged = read_table(spark, data_dir, "staged_readings")
    return staged.select(*KEY).withColumns(times.partition_keys("period_end_time"))


def month_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of each archived reading's UTC month."""
    month_start = times.month_floor("period_end_time").alias("month_start")
    return _load_readings(spark, data_dir).select(*KEY, month_start)


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archive's 16 columns from all valid inverter rows, before deduplication."""
    valid_df = normalise.parse_and_validate_polls(_load_polls(spark, data_dir)).filter(
        normalise.is_valid()
    )
    return payloads.explode_polls(valid_df).select(*READING_COLUMNS)


# Merging


def dedupe_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inverter reports and return the source poll and channel of each retained row."""
    deduped_df = normalise.dedupe_polls(
        normalise.parse_and_validate_polls(_load_polls(spark, data_dir))
    )
    return deduped_df.select(*normalise.REPORT_KEY, *_CHANNEL_KEY)


def dedupe_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid staged readings by primary key."""
    return merge.dedupe_primary_key(
        _load_valid_staged(spark, data_dir).select(*READING_COLUMNS)
    )


def union_archive_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and valid staged readings, keeping duplicates."""
    return merge.union_readings(
        _load_readings(spark, data_dir), _load_valid_staged(spark, data_dir)
    )


def _dry_run(spark: SparkSession, data_dir: str, *figures: str) -> DataFrame:
    prepared = prepare_merge(
        Sandbox(spark, data_dir).archive().path, _load_valid_staged(spark, data_dir)
    )
    return create_small_dataframe(
        spark, [prepared.report.entry()], MERGES_SCHEMA
    ).select(*figures)


def count_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings produced by normalising the landed polls."""
    return dedupe_polls(spark, data_dir).agg(F.count("*").alias("n_rows_loaded"))


def count_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived rows that the staged readings would be compared against."""
    return _dry_run(spark, data_dir, "n_rows_loaded_from_archive")


def count_appended_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that merging the staged readings would append."""
    return _dry_run(spark, data_dir, "n_rows_appended")


def count_merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the affected partitions would contain after merging the staged readings."""
    return _dry_run(spark, data_dir, "n_rows_after_merging")


def time_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the affected partitions after merging the staged readings."""
    return _dry_run(spark, data_dir, "start_time", "end_time")


def tables_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archive and its published copy contain the same readings."""
    return compare.tables_equal(
        *read_tables(spark, data_dir, "reading_archive", "bucket_readings")
    )


# Writing and reading the archive


def scan_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all year/month partitions of the archive."""
    return Sandbox(spark, data_dir).archive().read()


def scan_empty_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first run: the staged readings merged into an archive that does not exist yet."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.empty_archive()
    merge_into_archive(sandbox.table("staged_readings"), archive.path)
    return archive.read()


def write_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published copy after overwriting only the partitions present in the archive."""
    bucket = Sandbox(spark, data_dir).archive("bucket_readings")
    bucket.replace(_load_readings(spark, data_dir))
    return bucket.read()


def write_if_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged readings twice and report each attempt's appended rows and whether it wrote."""
    sandbox = Sandbox(spark, data_dir)
    archive, attempts = sandbox.archive(), []

    def get_revisions() -> list[str]:
        return [archive.revision(partition) for partition in archive.partitions()]

    for attempt in (1, 2):
        before = get_revisions()
        report = merge_into_archive(sandbox.table("staged_readings"), archive.path)
        attempts.append(
            report.entry() | {"attempt": attempt, "wrote": get_revisions() != before}
        )
    return create_small_dataframe(
        spark, attempts, "attempt int, n_rows_appended bigint, wrote boolean"
    )


def sort_by_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive and return each key's row position within its month partition."""
    archive = Sandbox(spark, data_dir).empty_archive()
    archive.replace(_load_readings(spark, data_dir))
    return archive.with_positions().select(*MONTH, "position", *KEY)


def categorical_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per serial number, as read back from dictionary-encoded storage."""
    readings = Sandbox(spark, data_dir).archive().read()
    return readings.groupBy("serial_number").agg(F.count("*").alias("n_readings"))


def filter_since(
    spark: SparkSession, data_dir: str, since: datetime = SINCE
) -> DataFrame:
    """Return readings that end at or after ``since``."""
    return archives.filter_since(_load_readings(spark, data_dir), since)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of the latest archived reading, scanning only the latest partition."""
    latest_month = Sandbox(spark, data_dir).archive().latest_month()
    return latest_month.agg(times.utc_date(F.max("period_end_time")).alias("last_date"))
