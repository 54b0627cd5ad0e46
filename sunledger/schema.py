"""Table schemas and JSON field mappings for gateway payloads."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + _build_schema(**columns).fields)


# One row per inverter and reporting period. ``period_duration`` is in microseconds,
# ``flags`` is an unsigned 64-bit mask, and ``year`` and ``month`` come from the period end in UTC.
READINGS = _build_schema(
    serial_number=StringType(),
    period_end_time=TimestampType(),
    period_duration=LongType(),
    joules_produced=LongType(),
    ac_voltage_mv=LongType(),
    ac_current_ma=LongType(),
    dc_voltage_mv=LongType(),
    dc_current_ma=LongType(),
    ac_frequency_mhz=LongType(),
    inverter_temperature_celsius=ByteType(),
    power_conversion_error_seconds=IntegerType(),
    power_conversion_max_error_cycles=IntegerType(),
    flags=DecimalType(20, 0),
    watt_hours_today=IntegerType(),
    year=IntegerType(),
    month=IntegerType(),
)

KEY = ["serial_number", "period_end_time"]
MONTH = ["year", "month"]
READING_COLUMNS = READINGS.fieldNames()
REPORTED_COLUMNS = [name for name in READING_COLUMNS if name not in MONTH]
VALUE_COLUMNS = [name for name in REPORTED_COLUMNS if name not in KEY]

INT8 = (-(2**7), 2**7 - 1)
INT32 = (-(2**31), 2**31 - 1)
UINT16 = (0, 2**16 - 1)
UINT32 = (0, 2**32 - 1)
UINT64 = (0, 2**64 - 1)
# From 1970 to the last second of the year 9999.
EPOCH_SECONDS = (0, 253_402_300_799)

# Spark has no unsigned types, so measurements use wider types validated against these ranges.
RANGES = {
    "joules_produced": UINT32,
    "ac_voltage_mv": UINT32,
    "ac_current_ma": UINT32,
    "dc_voltage_mv": UINT32,
    "dc_current_ma": UINT32,
    "ac_frequency_mhz": UINT32,
    "inverter_temperature_celsius": INT8,
    "power_conversion_error_seconds": INT32,
    "power_conversion_max_error_cycles": INT32,
    "flags": UINT64,
    "watt_hours_today": UINT16,
}

# Provenance columns: the source gateway and site and, for staged readings, the batch time.
ORIGINS = {
    "gateway_id": LongType(),
    "site_id": LongType(),
    "batch_time": TimestampType(),
}
# Default gateway and site ID for single-collector setups and readings of unknown origin.
DEFAULT_ORIGIN = 0

# Typed readings staged for merging. They are not validated yet, so every integer is a bigint.
STAGED_READINGS = _build_schema(
    **{
        field.name: (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        for field in READINGS
        if field.name in REPORTED_COLUMNS
    },
    **ORIGINS,
)

# Readings with their source gateway and site, required for reports by site or local time.
FLEET_READINGS = extend_schema(READINGS, gateway_id=LongType(), site_id=LongType())

# One row per buffer file, including its binary content.
BUFFER_FILES = _build_schema(
    gateway_id=LongType(),
    site_id=LongType(),
    folder=StringType(),
    file_name=StringType(),
    content=BinaryType(),
)

# One row per raw gateway response, keyed by ``gateway_id`` and ``source_file``.
POLLS = _build_schema(
    gateway_id=LongType(),
    site_id=LongType(),
    source_file=StringType(),
    poll_time=TimestampType(),
    landed_at=TimestampType(),
    body=StringType(),
)

# Collector check-ins sent to the monitor: ``in_progress`` at run start, then ``ok`` or ``error``.
CHECKINS = _build_schema(
    check_in_id=LongType(),
    gateway_id=LongType(),
    checked_at=TimestampType(),
    status=StringType(),
)

# Run metrics sent to the monitor, such as buffer age.
RUN_METRICS = _build_schema(
    gateway_id=LongType(),
    sent_at=TimestampType(),
    metric_name=StringType(),
    metric_value=LongType(),
    unit=StringType(),
)

# Per-collector settings. Null values and unlisted gateways fall back to the defaults.
GATEWAYS = _build_schema(
    gateway_id=LongType(),
    site_id=LongType(),
    flush_minutes=IntegerType(),
    utc_offset_minutes=IntegerType(),
)


class JsonField(NamedTuple):
    """A payload field mapping: column name, dotted JSON path and required type."""

    name: str
    path: str
    json_type: str = "BIGINT"


# The names below must match the gateway's wire format exactly.
INVERTER_KIND = "pcu"

ENVELOPE_FIELDS = (
    JsonField("device_count", "deviceCount"),
    JsonField("device_limit", "deviceDataLimit"),
)

SERIAL_FIELD = JsonField("serial_number", "sn", "STRING")
IDENTITY_FIELDS = (JsonField("dev_name", "devName", "STRING"), SERIAL_FIELD)
DEVICE_FIELDS = (
    *IDENTITY_FIELDS,
    JsonField("active", "active", "BOOLEAN"),
    JsonField("mod_gone", "modGone", "BOOLEAN"),
)

CREATED_FIELD = JsonField("created", "created")
LIFETIME_FIELD = JsonField("lifetime_joules", "lifetime.joulesProduced")

# Source path of each reading column, relative to a channel. Source times are in seconds. Flags are
# read from the hex string because JSON writers may convert the integer field through a float.
READING_FIELDS = (
    JsonField("period_end_time", "lastReading.endDate"),
    JsonField("period_duration", "lastReading.duration"),
    JsonField("joules_produced", "lastReading.joulesProduced"),
    JsonField("ac_voltage_mv", "lastReading.acVoltageINmV"),
    JsonField("ac_current_ma", "lastReading.acCurrentInmA"),
    JsonField("dc_voltage_mv", "lastReading.dcVoltageINmV"),
    JsonField("dc_current_ma", "lastReading.dcCurrentINmA"),
    JsonField("ac_frequency_mhz", "lastReading.acFrequencyINmHz"),
    JsonField("inverter_temperature_celsius", "lastReading.channelTemp"),
    JsonField("power_conversion_error_seconds", "lastReading.pwrConvErrSecs"),
    JsonField("power_conversion_max_error_cycles", "lastReading.pwrConvMaxErrCycles"),
    JsonField("flags", "lastReading.flags_hex", "STRING"),
    JsonField("watt_hours_today", "wattHours.today"),
)

# The remaining ``lastReading`` fields, excluding the integer ``flags``. These are not archived.
UNARCHIVED_FIELDS = (
    JsonField("eid", "lastReading.eid"),
    JsonField("interval_type", "lastReading.interval_type"),
    JsonField("joules_used", "lastReading.joulesUsed"),
    JsonField("leading_vars", "lastReading.leadingVArs"),
    JsonField("lagging_vars", "lastReading.laggingVArs"),
    JsonField("l1_voltage_mv", "lastReading.l1NAcVoltageInmV"),
    JsonField("l2_voltage_mv", "lastReading.l2NAcVoltageInmV"),
    JsonField("l3_voltage_mv", "lastReading.l3NAcVoltageInmV"),
    JsonField("rssi", "lastReading.rssi"),
    JsonField("issi", "lastReading.issi"),
)
