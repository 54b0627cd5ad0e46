"""Pure-Python reference implementation of the ingest rules, used to verify the Spark jobs."""

import gzip
import json
import re
import zlib
from decimal import Decimal

from tests.builders import utc_datetime

# Reading column -> (JSON path within a channel, minimum source value, maximum source value).
_FIELD_SPECS = {
    "period_end_time": ("lastReading.endDate", 0, 253_402_300_799),
    "period_duration": ("lastReading.duration", -2_147_483_648, 2_147_483_647),
    "joules_produced": ("lastReading.joulesProduced", 0, 4_294_967_295),
    "ac_voltage_mv": ("lastReading.acVoltageINmV", 0, 4_294_967_295),
    "ac_current_ma": ("lastReading.acCurrentInmA", 0, 4_294_967_295),
    "dc_voltage_mv": ("lastReading.dcVoltageINmV", 0, 4_294_967_295),
    "dc_current_ma": ("lastReading.dcCurrentINmA", 0, 4_294_967_295),
    "ac_frequency_mhz": ("lastReading.acFrequencyINmHz", 0, 4_294_967_295),
    "inverter_temperature_celsius": ("lastReading.channelTemp", -128, 127),
    "power_conversion_error_seconds": (
        "lastReading.pwrConvErrSecs",
        -(2**31),
        2**31 - 1,
    ),
    "power_conversion_max_error_cycles": (
        "lastReading.pwrConvMaxErrCycles",
        -(2**31),
        2**31 - 1,
    ),
    "flags": ("lastReading.flags_hex", None, None),
    "watt_hours_today": ("wattHours.today", 0, 65_535),
}


def file_as_poll(file_row: dict) -> dict | None:
    file_name = file_row["file_name"]
    if not file_name.endswith((".json", ".json.gz")):
        return None
    try:
        body = (
            gzip.decompress(file_row["content"])
            if file_name[-1] == "z"
            else file_row["content"]
        ).decode()
    except (OSError, EOFError, ValueError, zlib.error):
        body = None
    epoch_text = file_name.removesuffix(".gz").removesuffix(".json").split("_")[-1]
    poll_time = (
        utc_datetime(int(epoch_text))
        if re.fullmatch("[0-9]{9,10}", epoch_text)
        else None
    )
    return {**file_row, "source_file": file_name, "poll_time": poll_time, "body": body}


def parse_devices(body: str | None) -> dict | None:
    """Return the payload's devices keyed by id, or None if the payload is malformed."""
    try:
        entries = json.loads(body or "", parse_constant=int).items()
    except (ValueError, AttributeError):
        return None
    metadata_keys = ("deviceCount", "deviceDataLimit")
    return {
        key: value
        for key, value in entries
        if isinstance(value, dict) and key not in metadata_keys
    }


def field(value: object, path: str, expected_type: type) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def extract_inverter_rows(polls: list[dict]) -> list[dict]:
    """Return inverter rows in poll order, with invalid values set to None."""
    rows = []
    for poll in sorted(polls, key=_poll_sort_key):
        for device_id, device in sorted((parse_devices(poll["body"]) or {}).items()):
            if device.get("devName") == "pcu":
                channels = list(enumerate(field(device, "channels", list) or [])) or [
                    (-1, None)
                ]
                for channel_index, channel in channels:
                    values = {
                        "serial_number": field(device, "sn", str),
                        **_extract_channel_values(channel),
                    }
                    reasons = ",".join(
                        sorted(name for name in values if values[name] is None)
                    )
                    metadata = {
                        "device_id": device_id,
                        "channel": channel_index,
                        "reasons": reasons,
                    }
                    rows.append(poll | values | metadata)
    return rows


def deduplicate_rows(rows: list[dict]) -> list[dict]:
    return list(
        {(row["serial_number"], row["created"]): row for row in reversed(rows)}.values()
    )


def normalise_polls(polls: list[dict]) -> list[tuple]:
    """Return the polls' valid, deduplicated readings as sorted 16-column tuples."""
    readings = []
    for row in deduplicate_rows(
        [row for row in extract_inverter_rows(polls) if not row["reasons"]]
    ):
        end, duration_seconds, *measurements = (row[name] for name in _FIELD_SPECS)
        end = utc_datetime(end)
        readings.append(
            (
                row["serial_number"],
                end,
                duration_seconds * 10**6,
                *measurements,
                end.year,
                end.month,
            )
        )
    return sorted(readings)


def _poll_sort_key(poll: dict) -> tuple:
    poll_time = poll["poll_time"]
    return (
        poll_time is None,
        poll_time,
        poll["gateway_id"],
        poll["source_file"],
        poll.get("folder", ""),
    )


def _extract_channel_values(channel: object) -> dict:
    values = {"created": field(channel, "created", int)}
    for name, (path, min_value, max_value) in _FIELD_SPECS.items():
        if name == "flags":
            flags_hex = field(channel, path, str) or ""
            hex_match = re.fullmatch("0x[0-9a-fA-F]{1,16}", flags_hex)
            values[name] = Decimal(int(flags_hex, 16)) if hex_match else None
        else:
            value = field(channel, path, int)
            values[name] = (
                value if value is not None and min_value <= value <= max_value else None
            )
    return values
