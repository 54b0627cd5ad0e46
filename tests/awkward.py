"""Generators for a small synthetic snapshot that is far dirtier than real fleet data.

Values are sampled from short lists of boundary and near-boundary values, so ties, duplicates,
exact thresholds and rows on either side of day and month boundaries are common.
"""

import gzip
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sunledger.plans.snapshot import AS_OF, TABLES, table_path
from sunledger.schema import GATEWAYS, REPORTED_COLUMNS
from tests.builders import (
    DAY,
    HOUR,
    make_arrow_table,
    utc_datetime,
    make_channel,
    make_legacy_file,
    poll,
    reading,
)

NOW = int(AS_OF.timestamp())
SERIALS = ["A", "a", "A ", "", "000", "010", "é", "Ａ", "\U0001f31e"]
GATEWAY_IDS = [1, 1, 2, 3, 4, 11, 12, 25]

INVALID_VALUES = [
    None,
    "7",
    "",
    1.0,
    1e2,
    True,
    [],
    [1],
    {},
    {"a": [1]},
    -1,
    2**32,
    2**63,
    -(2**63),
]
HEX_EDGE_CASES = [
    "0x",
    "0X1",
    "12",
    "0x1g",
    "0x1\n",
    "0x" + "1" * 17,
    5,
    "0xFFFFFFFFFFFFFFFF",
    "0x00aB",
]
BAD_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[1]",
    "[{}]",
    "{} x",
    "{}{}",
    "{},{}",
    "{'a': 1}",
    "<p>",
]
EMPTY_BODIES = [
    "{}",
    ' {"error": "busy", "retry": 30}\n',
    '{"deviceCount": {"sn": "x"}}',
]


def _generate_channel(rng: random.Random, poll_time: int) -> object:
    aligned_end = poll_time // 900 * 900
    end = aligned_end + rng.choice(
        [0] * 12 + [-7200, 300, 900, 365 * DAY, -aligned_end, -aligned_end - 1]
    )
    channel = make_channel(
        end, end + rng.choice([0] * 9 + [5]), joulesProduced=rng.choice([7, 7, 7, 8])
    )
    channel["lifetime"] = {"joulesProduced": rng.choice([end, end, end, 5, -1, 2**40])}
    last_reading = channel["lastReading"]
    match rng.randrange(24):
        case 0 | 1:
            last_reading[rng.choice(list(last_reading))] = rng.choice(INVALID_VALUES)
        case 2:
            channel[rng.choice(list(channel))] = rng.choice(INVALID_VALUES)
        case 3:
            last_reading["flags_hex"] = rng.choice(HEX_EDGE_CASES)
        case 4 | 5:
            last_reading["acCurrentINmA"] = last_reading.pop("acCurrentInmA") + 3
        case 6:
            return rng.choice([None, 1, [channel], json.dumps(channel)])
    return channel


def _generate_device(rng: random.Random, serial: str, poll_time: int) -> object:
    channels = [
        _generate_channel(rng, poll_time)
        for _ in range(rng.choice([1] * 8 + [0, 2, 3]))
    ]
    device = {
        "devName": "pcu",
        "sn": serial,
        "active": True,
        "modGone": False,
        "channels": channels,
    }
    match rng.randrange(24):
        case 0:
            device[rng.choice(list(device))] = rng.choice(INVALID_VALUES)
        case 1:
            device["devName"] = rng.choice(["PCU", "battery"])
        case 2:
            return rng.choice([5, None, {}, [device], json.dumps(device)])
        case 3:
            device["extra.field"] = [[1, "x", None], {"l1": {"deep": False}}]
    return device


def generate_dirty_body(rng: random.Random, gateway: int, poll_time: int) -> str | None:
    """Generate a response body that is usually parseable but has many malformed devices."""
    serials = [
        SERIALS[(gateway * 2 + i) % len(SERIALS)]
        for i in range(rng.choice([2, 3, 3, 3]))
    ]
    payload = {
        str(9 + i): _generate_device(rng, serial, poll_time)
        for i, serial in enumerate(serials)
    }
    payload["deviceCount"] = rng.choice([3, 3, 4, "4", 4.0])
    payload["deviceDataLimit"] = rng.choice([3, 50, None])
    body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [body] * 20 + [body[:-9], rng.choice(BAD_BODIES), rng.choice(EMPTY_BODIES)]
    )


def _generate_polls(rng: random.Random) -> list[dict]:
    rows = {}
    for gateway in GATEWAY_IDS:
        poll_time = NOW - rng.choice([3 * DAY, 4 * HOUR])
        body = None
        while poll_time < NOW:
            body = (
                body
                if body and rng.random() < 0.5
                else generate_dirty_body(rng, gateway, poll_time)
            )
            landed_at = poll_time + rng.choice([0.5, 300, 300, 3 * HOUR])
            file_name = rng.choice(
                [f"{poll_time}.json.gz"] * 6
                + [f"b_{poll_time}.json", f"copy {poll_time}.json"]
            )
            rows[gateway, file_name] = poll(
                body,
                None if " " in file_name else poll_time,
                gateway,
                landed_at,
                file_name,
            )
            is_old = poll_time < NOW - 6 * HOUR
            poll_time += rng.choice(
                [0, 60, 60, 60, 60, 300, 301, 929, 930] + [5 * HOUR] * 2 * is_old
            )
    return [*rows.values(), *rng.choices(list(rows.values()), k=40), poll("", NOW, 99)]


def _generate_files(rng: random.Random) -> list[dict]:
    rows = {}
    for gateway, age in zip(
        [1, 2, 3, 4, 11, 12, 25, 31], [930, 929, 1830, 1831, -5, 5000, 0, 999]
    ):
        for folder in (
            "incoming",
            f"processing_{NOW - HOUR}",
            "processing_x y",
            "other",
        ):
            for i in range(3):
                poll_time = NOW - age + 60 * i
                file_name = rng.choice(
                    ["{}.json.gz", "_{}.json", "a%20:{}.json", ".é.json", "{}.JSON"]
                )
                file_name = (file_name if i else "{}.json").format(poll_time)
                body = (generate_dirty_body(rng, gateway, poll_time) or "").encode()
                content = gzip.compress(body) if file_name.endswith(".gz") else body
                rows[gateway, folder, file_name] = {
                    "gateway_id": gateway,
                    "site_id": gateway // 10,
                    "folder": folder,
                    "file_name": file_name,
                    "content": rng.choice(
                        [content] * 12 + [content[:-4], b"", b"\xff{}"]
                    ),
                }
    return list(rows.values())


def _generate_archive(rng: random.Random) -> list[dict]:
    rows = []
    for serial in SERIALS:
        primary_gateway = rng.choice(GATEWAY_IDS[:4])
        end = rng.choice([-4000, 0, NOW - 40 * DAY])
        sensor_values, flags = {}, 0
        while end < NOW:
            if rng.random() < 0.3:
                flags = rng.choice([0, 1, 3, 2**63, 2**63 + 1, 2**64 - 1])
                sensor_values = {
                    "ac_voltage_mv": rng.choice(
                        [240_000] * 6 + [0, 216_000, 215_999, 264_001]
                    ),
                    "ac_frequency_mhz": rng.choice([50_000] * 8 + [50_500, 50_501]),
                    "dc_voltage_mv": rng.choice([30_000] * 4 + [0, 41_000]),
                    "dc_current_ma": rng.choice([1000] * 4 + [0, 9000]),
                    "inverter_temperature_celsius": rng.choice([-128, -1, 0, 25, 127]),
                }
            gateway = rng.choice([primary_gateway] * 9 + GATEWAY_IDS[5:])
            rows.append(
                reading(
                    serial,
                    end,
                    rng.choice(
                        [0, 900, 900, 7200, 9000, 2**32 - 1 if serial == "A" else 1]
                    ),
                    rng.choice([900] * 8 + [0, -900, 0.5, 840, 839, DAY, DAY + 1]),
                    flags,
                    gateway_id=gateway,
                    site_id=gateway // 10,
                    watt_hours_today=rng.choice([0, 1, 3, 9, 65_535]),
                    power_conversion_error_seconds=rng.choice([0, 0, 0, 5, -5]),
                    **sensor_values,
                )
            )
            end += rng.choice(
                [900] * 6 + [0.25, 899.75, 1, HOUR, 2 * HOUR, 2 * HOUR + 1, 9 * HOUR]
            )
            if end < NOW - 9 * DAY and rng.random() < 0.1:
                end = NOW - 9 * DAY
    return rows


def _generate_staged_readings(rng: random.Random, archive: list[dict]) -> list[dict]:
    rows = []
    for _ in range(500):
        end = rng.choice(
            [NOW, NOW, NOW - DAY, NOW + 365 * DAY, 0]
        ) - 900 * rng.randrange(24)
        row = reading(
            rng.choice(SERIALS), end + rng.choice([0] * 9 + [0.5]), rng.choice([1, 2])
        )
        row = rng.choice([row, row, row, dict(rng.choice(archive))])
        gateway = rng.choice(GATEWAY_IDS)
        row |= {"gateway_id": gateway, "site_id": gateway // 10}
        row["batch_time"] = utc_datetime(
            NOW - rng.choice([0, HOUR, 3 * HOUR, DAY, 40 * DAY])
        )
        match rng.randrange(20):
            case 0:
                row[rng.choice(REPORTED_COLUMNS)] = None
            case 1 | 2 | 3:
                row[rng.choice(REPORTED_COLUMNS[3:])] = rng.choice(
                    [-1, 127, 128, 2**31, 2**32]
                )
        rows += [row] * rng.choice([1, 1, 2])
    return [
        *rows,
        reading(None, batch_time=utc_datetime(NOW + 1)),
        reading(flags=2**64),
    ]


def _checkins(rng: random.Random) -> list[dict]:
    rows = []
    for gateway in sorted(set(GATEWAY_IDS)):
        last_minute = rng.choice([NOW + 180, NOW + 180, NOW - HOUR])
        for minute in range(NOW - 3 * HOUR, last_minute, 60):
            is_failing = rng.random() < (0.85 if minute // 900 % 2 else 0.1)
            for run_index in range(rng.choice([0, 1] if is_failing else [1, 1, 1, 2])):
                start = minute + rng.choice([0, 0, 1, 59.5])
                end = start + rng.choice(
                    [600.001, 2, 2, HOUR] if is_failing else [0, 2, 2, -1, 600]
                )
                events = [
                    (start, "in_progress"),
                    (end, "ok"),
                    (end, "error" if is_failing else "OK"),
                ]
                for event_time, status in rng.choice(
                    [events] * 8 + [events * 2, events[1:], events[:1]]
                ):
                    run_key = {
                        "gateway_id": gateway,
                        "check_in_id": minute + 1 - run_index,
                    }
                    rows.append(
                        {
                            **run_key,
                            "checked_at": utc_datetime(event_time),
                            "status": status,
                        }
                    )
    return rows


def _generate_legacy_files(rng: random.Random, archive: list[dict]) -> list[dict]:
    files = []
    for year_month in sorted({(row["year"], row["month"]) for row in archive}):
        month_rows = [
            row for row in archive if (row["year"], row["month"]) == year_month
        ]
        first_end = month_rows[0]["period_end_time"]
        second_end = month_rows[min(1, len(month_rows) - 1)]["period_end_time"]
        midpoint_row = month_rows[0] | {
            "period_end_time": first_end + (second_end - first_end) / 2
        }
        conflicting_rows = [
            row | {"ac_current_ma": 2**32 - 1} for row in rng.choices(month_rows, k=5)
        ]
        rekeyed_rows = [
            row | {"serial_number": rng.choice([*SERIALS, "0042"])}
            for row in month_rows[::7]
        ]
        valid_files = [
            make_legacy_file(rows)
            for rows in (
                month_rows[::2],
                [midpoint_row, *conflicting_rows, *rekeyed_rows],
                [],
            )
        ]
        for content in (*valid_files, make_legacy_file(month_rows)[:-20], b""):
            files.append(
                dict(
                    file_id=len(files),
                    year=year_month[0],
                    month=year_month[1],
                    content=content,
                )
            )
    return files


def write_snapshot(output_dir: Path, seed: int) -> str:
    """Write all snapshot tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    archive = _generate_archive(rng)
    modified_rows = [
        row | {"ac_current_ma": rng.choice([0] * 9 + [1])} for row in archive
    ]
    bucket_rows = [row for row in archive if row["year"] < 2000] + [
        row for row in modified_rows if row["year"] == 2025
    ]
    gateway_settings = zip(
        [1, 2, 3, 4, 11, 12, 77], [None, 15, 30, 30, 0, 3000, 5], [-600, None, 345] * 3
    )
    gateways = [
        dict(zip(GATEWAYS.names, (gateway, gateway // 10, *settings)))
        for gateway, *settings in gateway_settings
    ]
    tables = {
        "buffer_files": _generate_files(rng),
        "raw_polls": _generate_polls(rng),
        "reading_archive": archive,
        "bucket_readings": [
            *bucket_rows,
            reading(end=NOW - 200 * DAY),
            reading("lost"),
        ],
        "staged_readings": _generate_staged_readings(rng, archive),
        "run_checkins": _checkins(rng),
        "run_metrics": [],
        "gateways": gateways,
    }
    for name, rows in tables.items():
        shuffled_rows = rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(shuffled_rows, TABLES[name]),
            table_path(str(output_dir), name),
        )
    legacy_table = pa.Table.from_pylist(_generate_legacy_files(rng, archive))
    pq.write_table(legacy_table, table_path(str(output_dir), "legacy_files"))
    return str(output_dir)
