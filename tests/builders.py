"""Builders for small test inputs.

Payloads use the gateway's real field names, with nominal values such as 240 V at 50 Hz.
Serial numbers and timestamps are synthetic.
"""

import gzip
import io
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Noon UTC on 31 January 2026.
NOON = 1_769_860_800
HOUR, DAY = 3600, 86_400


def utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_channel(end=NOON, created=None, today=10, **overrides) -> dict:
    """Build a valid channel. Extra keyword arguments override ``lastReading`` fields."""
    return {
        "created": end if created is None else created,
        "wattHours": {"today": today},
        "lastReading": {
            "endDate": end,
            "duration": 900,
            "flags_hex": "0x0",
            "joulesProduced": 100,
            "acVoltageINmV": 240_000,
            "acCurrentInmA": 0,
            "acFrequencyINmHz": 50_000,
            "dcVoltageINmV": 30_000,
            "dcCurrentINmA": 1000,
            "channelTemp": 25,
            "pwrConvErrSecs": 0,
            "pwrConvMaxErrCycles": 0,
            **overrides,
        },
    }


def inverter(serial="A", end=NOON, **fields) -> dict:
    return {
        "devName": "pcu",
        "sn": serial,
        "active": True,
        "channels": [make_channel(end, **fields)],
    }


def payload(*devices: dict) -> str:
    devices_by_id = {str(100 + i): device for i, device in enumerate(devices)}
    return json.dumps(
        {"deviceCount": len(devices), **devices_by_id, "deviceDataLimit": 50}
    )


def poll(body, poll_time=NOON + 60, gateway=1, landed=None, name=None) -> dict:
    return {
        "gateway_id": gateway,
        "site_id": gateway // 10,
        "source_file": name or f"{poll_time}.json.gz",
        "poll_time": poll_time and utc_datetime(poll_time),
        "landed_at": utc_datetime(landed or poll_time or NOON),
        "body": body,
    }


def reading(serial="A", end=NOON, joules=100, seconds=900, flags=0, **columns) -> dict:
    """Build the row that :func:`inverter` normalises to, with the columns of all reading tables."""
    return {
        "serial_number": serial,
        "period_end_time": utc_datetime(end),
        "period_duration": round(seconds * 1_000_000),
        "joules_produced": joules,
        "ac_voltage_mv": 240_000,
        "ac_current_ma": 0,
        "dc_voltage_mv": 30_000,
        "dc_current_ma": 1000,
        "ac_frequency_mhz": 50_000,
        "inverter_temperature_celsius": 25,
        "power_conversion_error_seconds": 0,
        "power_conversion_max_error_cycles": 0,
        "flags": Decimal(flags),
        "watt_hours_today": 10,
        "year": utc_datetime(end).year,
        "month": utc_datetime(end).month,
        "gateway_id": 1,
        "site_id": 0,
        "batch_time": utc_datetime(NOON + HOUR),
        **columns,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(folder: Path, rows: list[dict], schema: StructType) -> str:
    """Write the rows to a new Parquet file in ``folder`` and return the folder's path."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def write_poll_file(
    root: Path, name: str, body: str | bytes, gateway=1, folder="incoming"
) -> Path:
    """Write a poll file. Text is gzipped if ``name`` ends in ``.gz``; bytes are written as is."""
    path = root / f"site_id={gateway // 10}" / f"gateway_id={gateway}" / folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    if isinstance(body, str):
        body = gzip.compress(body.encode()) if name.endswith(".gz") else body.encode()
    path.write_bytes(body)
    return path


def make_legacy_file(readings: list[dict], **type_overrides: pa.DataType) -> bytes:
    """Serialise readings to Parquet in the stand-alone collector's schema, with any overrides."""
    electrical_columns = (
        "ac_voltage_mV ac_current_mA dc_voltage_mV dc_current_mA ac_frequency_mHz"
    )
    column_types = {
        "serial_number": pa.dictionary(pa.uint32(), pa.string()),
        "period_end_time": pa.timestamp("us", "UTC"),
        "period_duration": pa.duration("us"),
        **dict.fromkeys(["joules_produced", *electrical_columns.split()], pa.uint32()),
        "inverter_temperature_Celsius": pa.int8(),
        "power_conversion_error_seconds": pa.int32(),
        "power_conversion_max_error_cycles": pa.int32(),
        "flags": pa.uint64(),
        "watt_hours_today": pa.uint16(),
        "year": pa.uint16(),
        "month": pa.uint8(),
    } | type_overrides
    rows = [row | {"flags": int(row["flags"])} for row in readings]
    columns = {
        name: pa.array([row[name.lower()] for row in rows], dtype)
        for name, dtype in column_types.items()
    }
    pq.write_table(pa.table(columns), buffer := io.BytesIO(), compression="zstd")
    return buffer.getvalue()


def corrupt_data_pages(path: Path) -> None:
    """Overwrite a Parquet file's pages but not its footer, so that any scan of its rows fails."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(table_path: Path) -> dict[str, int]:
    """Map the relative path of each data file in a partitioned table to its modification time."""
    files = (path.relative_to(table_path) for path in table_path.rglob("*.parquet"))
    return {
        str(f): (table_path / f).stat().st_mtime_ns
        for f in files
        if not str(f).startswith("_")
    }
