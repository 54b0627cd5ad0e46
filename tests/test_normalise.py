"""Tests for normalising raw poll payloads into readings."""

import json
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from sunledger.errors import InvalidInput
from sunledger.jobs.ingest import normalise_poll_files, quarantine_rejects
from sunledger.operators.normalise import parse_and_validate_polls, normalise
from sunledger.schema import POLLS, READING_COLUMNS, READINGS
from tests import by_hand
from tests.awkward import BAD_BODIES, generate_dirty_body
from tests.builders import (
    NOON,
    make_channel,
    make_dataframe,
    inverter,
    payload,
    poll,
    reading,
    collect_sorted_rows,
    write_poll_file,
)

BATTERY = {"devName": "battery", "sn": "B", "channels": []}


def make_polls_df(spark, *bodies):
    return make_dataframe(
        spark, [poll(body, NOON + 60 * n) for n, body in enumerate(bodies)], POLLS
    )


def as_tuple(row):
    return tuple(row[name] for name in READING_COLUMNS)


def test_normalises_poll_files_into_typed_deduplicated_inverter_readings(
    spark, tmp_path
):
    for name in ("first.json", "second.json"):
        (tmp_path / name).write_text(payload(inverter("SN1", 1000), BATTERY))
    (tmp_path / "notes.txt").write_text(payload(inverter("ignored")))

    result = normalise_poll_files(spark, str(tmp_path), strict=True)

    assert result.readings.schema == READINGS
    assert collect_sorted_rows(result.readings) == [as_tuple(reading("SN1", 1000))]
    assert result.n_rows_loaded == 1


def test_raises_when_path_has_no_poll_files(spark, tmp_path):
    notes_file = write_poll_file(tmp_path, "notes.txt", "nothing")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        normalise_poll_files(spark, str(tmp_path / "missing"))
    with pytest.raises(NotADirectoryError):
        normalise_poll_files(spark, str(notes_file))
    with pytest.raises(FileNotFoundError, match="holds no"):
        normalise_poll_files(spark, str(tmp_path))


def test_deduplication_keeps_first_valid_record_and_distinct_created_times(spark):
    two_channel_inverter = inverter("C") | {
        "channels": [make_channel(joulesProduced=n) for n in (8, 7)]
    }
    result = normalise(
        make_polls_df(
            spark,
            payload(inverter("A", joulesProduced=-1), two_channel_inverter),
            payload(inverter("A", joulesProduced=2)),
            payload(
                inverter("A", joulesProduced=1),
                inverter("A", created=5, joulesProduced=3),
            ),
        )
    )
    deduplicated_rows = collect_sorted_rows(
        result.readings, "serial_number", "joules_produced"
    )
    assert deduplicated_rows == [("A", 2), ("A", 3), ("C", 8)]
    assert collect_sorted_rows(result.rejects, "device_id", "reasons") == [
        ("100", "joules_produced")
    ]


def test_accepts_boundary_values_and_rejects_out_of_range_values(spark):
    boundary_values = {
        "joulesProduced": 2**32 - 1,
        "channelTemp": -128,
        "today": 65_535,
    }
    out_of_range_values = {
        "joulesProduced": 2**32,
        "channelTemp": -129,
        "today": 65_536,
    }
    devices = [
        inverter("in", 253_402_300_799, flags_hex="0x" + "f" * 16, **boundary_values),
        inverter(
            "out", 253_402_300_800, flags_hex="0x1" + "0" * 16, **out_of_range_values
        ),
    ]
    result = normalise(make_polls_df(spark, payload(*devices)))
    assert collect_sorted_rows(result.readings, "flags", "year", "month") == [
        (2**64 - 1, 9999, 12)
    ]
    assert collect_sorted_rows(result.rejects, "reasons") == [
        (
            "flags,inverter_temperature_celsius,joules_produced,period_end_time,watt_hours_today",
        )
    ]


def test_handles_large_payloads_and_duplicate_json_keys(spark):
    large_body = payload(*[inverter(f"{{{n}}}") for n in range(3000)])
    duplicate_key_body = payload(inverter("{twice}"), inverter("{twice}")).replace(
        '"101"', '"100"'
    )
    assert (
        normalise(
            make_polls_df(spark, large_body, large_body, duplicate_key_body)
        ).n_rows_loaded
        == 3001
    )


def test_strict_mode_raises_on_invalid_input_unless_dropped_as_duplicate(spark):
    valid_body = payload(inverter())
    invalid_body = payload(inverter(channelTemp="25"))
    assert (
        normalise(
            make_polls_df(spark, valid_body, invalid_body), strict=True
        ).n_rows_loaded
        == 1
    )
    with pytest.raises(InvalidInput, match="inverter_temperature_celsius"):
        normalise(make_polls_df(spark, invalid_body, valid_body), strict=True)
    with pytest.raises(InvalidInput, match="bad_payload"):
        normalise(make_polls_df(spark, valid_body, valid_body[:-1]), strict=True)


def test_quarantine_rejects_is_idempotent(spark, tmp_path):
    quarantine_rejects(make_polls_df(spark, "[1]"), str(tmp_path))
    quarantined_df = quarantine_rejects(
        make_polls_df(spark, "[1]", None), str(tmp_path)
    )
    assert collect_sorted_rows(quarantined_df, "source_file") == [
        (f"{NOON}.json.gz",),
        (f"{NOON + 60}.json.gz",),
    ]


def test_raises_on_alternative_for_unknown_field(spark):
    with pytest.raises(ValueError, match="rssi"):
        parse_and_validate_polls(
            make_polls_df(spark), alternatives={"lastReading.rssi": "signal"}
        )


def assert_matches_reference(spark, bodies):
    polls = [poll(body, NOON + 60 * n) for n, body in enumerate(bodies)]
    result = normalise(make_dataframe(spark, polls, POLLS))
    assert collect_sorted_rows(result.readings) == by_hand.normalise_polls(polls)

    columns = ("source_file", "device_id", "channel", "reasons")
    invalid_rows = [
        row for row in by_hand.extract_inverter_rows(polls) if row["reasons"]
    ]
    malformed_files = [
        poll["source_file"]
        for poll in polls
        if by_hand.parse_devices(poll["body"]) is None
    ]
    assert Counter(collect_sorted_rows(result.rejects, *columns)) == Counter(
        [tuple(row[name] for name in columns) for row in invalid_rows]
        + [(name, None, None, "bad_payload") for name in malformed_files]
    )


def test_matches_python_reference_on_dirty_payloads(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    valid_body = payload(inverter())
    rng = random.Random(3)
    double_encoded = json.dumps({"1": json.dumps(inverter("quoted"))})
    malformed_json = [
        valid_body + "]",
        valid_body + ",",
        "﻿" + valid_body,
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    escaping_cases = [
        double_encoded,
        double_encoded.replace('"{', '"\\u007b'),
        valid_body.replace('"sn"', '"s\\u006e"'),
    ]
    missing_char_cases = [
        valid_body[:n] + valid_body[n + 1 :] for n in range(len(valid_body))
    ]
    dirty_bodies = [generate_dirty_body(rng, n, NOON + 900 * n) for n in range(1000)]
    bodies = [
        *BAD_BODIES,
        *malformed_json,
        *escaping_cases,
        payload(inverter('{"x"}')),
        *missing_char_cases,
        *dirty_bodies,
    ]
    assert_matches_reference(spark, bodies)


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=3,
)


@st.composite
def altered_payloads(draw):
    device = inverter(end=draw(st.integers(0, 3)))
    (channel,) = device["channels"]
    target = draw(
        st.sampled_from([device, channel, channel["lastReading"], channel["wattHours"]])
    )
    target[draw(st.sampled_from(list(target)))] = draw(json_values)
    return payload(device, draw(json_values))


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(bodies=st.lists(altered_payloads(), min_size=40, max_size=40))
def test_arbitrary_field_value_does_not_affect_other_fields(spark, bodies):
    assert_matches_reference(spark, bodies)
