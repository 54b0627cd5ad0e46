"""Tests for monitoring reports, using small datasets with hand-computed expected results."""

import json

from sunledger.monitoring import devices, polls
from sunledger.monitoring.flush_history import flush_batches
from sunledger.monitoring.gateway_groups import gateway_groups
from sunledger.operators.normalise import parse_and_validate_polls, rejects
from sunledger.schema import BUFFER_FILES, CHECKINS, GATEWAYS, POLLS
from tests.builders import (
    DAY,
    HOUR,
    NOON,
    utc_datetime,
    make_dataframe,
    inverter,
    payload,
    poll,
    collect_sorted_rows,
)

MIDNIGHT = NOON + 12 * HOUR


def minute_timestamp(minute_offset):
    return utc_datetime(MIDNIGHT + 60 * minute_offset)


def test_stale_inverters_reports_only_listed_inverters_lagging_over_one_hour(spark):
    lags = {"fresh": 0, "on the limit": HOUR, "stale": HOUR + 1}
    latest_body = payload(
        *[inverter(serial, NOON - lag) for serial, lag in lags.items()]
    )
    rows = [
        poll(payload(inverter("removed", NOON - DAY)), NOON - HOUR),
        poll(latest_body, NOON),
    ]
    stale_df = polls.stale_inverters(make_dataframe(spark, rows, POLLS))
    assert collect_sorted_rows(stale_df, "serial_number", "lag_seconds") == [
        ("stale", HOUR + 1)
    ]


def test_poll_gaps_reports_intervals_over_five_minutes_between_valid_payloads(spark):
    bodies_by_offset = {0: "{}", 300: "{}", 400: "<html>", 601: "{}", 5000: None}
    rows = [poll(body, NOON + seconds) for seconds, body in bodies_by_offset.items()]
    gaps_df = polls.poll_gaps(make_dataframe(spark, rows, POLLS))
    assert collect_sorted_rows(gaps_df) == [
        (1, utc_datetime(NOON + 300), utc_datetime(NOON + 601), 301, 1)
    ]


def test_batch_flushes_on_first_poll_reaching_age_threshold(spark):
    rows = [
        poll("{}", MIDNIGHT + seconds)
        for seconds in (-900, 29, 30, 31, 3 * DAY, 3 * DAY + 1)
    ]
    batches_df = flush_batches(
        make_dataframe(spark, rows, POLLS), make_dataframe(spark, [], GATEWAYS)
    )
    expected = [(1, 3, True), (2, 2, True), (3, 1, False)]
    assert collect_sorted_rows(batches_df, "batch_no", "n_polls", "flushed") == expected


def test_rejects_payload_with_spoofed_end_marker(spark):
    # Synthetic body whose trailing text imitates the end-of-response marker.
    spoofed_body = payload(inverter()) + ',{"end of response":0}]'
    rejected_df = rejects(
        parse_and_validate_polls(make_dataframe(spark, [poll(spoofed_body)], POLLS))
    )
    assert collect_sorted_rows(rejected_df, "reasons") == [("bad_payload",)]


def test_reports_redundancy_latency_and_conflicts_for_duplicate_readings(spark):
    body = payload(inverter())
    conflicting_body = payload(inverter(joulesProduced=7, flags_hex="0x00"))
    first_poll = poll(body, NOON + 60, landed=NOON + 900)
    rows = [
        first_poll,
        first_poll,
        poll(body, NOON + 120),
        poll(conflicting_body, NOON + 180),
        poll("", NOON + 240),
    ]
    polls_df = make_dataframe(spark, rows, POLLS)
    assert collect_sorted_rows(polls.poll_redundancy(polls_df)) == [
        (1, utc_datetime(NOON), 4, 3, 1, 3, 2 / 3)
    ]
    latency_columns = "n_polls", "poll_delay_seconds", "landing_delay_seconds"
    assert collect_sorted_rows(polls.reading_latency(polls_df), *latency_columns) == [
        (3, 60, 120)
    ]
    assert collect_sorted_rows(polls.conflicting_copies(polls_df)) == [
        ("A", NOON, 3, 2, "joules_produced")
    ]


def test_clock_faults_detects_each_type_and_allows_skew_within_tolerance(spark):
    body = payload(
        inverter("tolerated", NOON + 300),
        inverter("future", NOON + 301),
        inverter("restamped", NOON, created=NOON + 1),
        inverter("unset", 5, created=NOON),
    )
    faults_df = polls.clock_faults(make_dataframe(spark, [poll(body, NOON)], POLLS))
    expected = [(name, name) for name in ("future", "restamped", "unset")]
    assert collect_sorted_rows(faults_df, "serial_number", "fault") == expected


def test_inverter_swap_appears_in_change_log_and_state_history(spark):
    bodies = [payload(inverter("old"))] * 2 + ["<html>", payload(inverter("new"))]
    polls_df = make_dataframe(
        spark, [poll(body, NOON + 60 * n) for n, body in enumerate(bodies)], POLLS
    )
    previous_poll_time = utc_datetime(NOON + 60)
    swap_time = utc_datetime(NOON + 180)
    assert collect_sorted_rows(devices.device_set_changes(polls_df)) == [
        (1, swap_time, "new", "joined", previous_poll_time),
        (1, swap_time, "old", "left", previous_poll_time),
    ]
    columns = "version", "serial_number", "valid_to", "n_polls"
    history = collect_sorted_rows(devices.device_state_history(polls_df), *columns)
    assert history == [(1, "old", swap_time, 2), (2, "new", None, 1)]


def test_payload_with_fewer_devices_than_declared_is_incomplete(spark):
    bodies = [
        json.dumps({"1": {}, "deviceCount": count, "deviceDataLimit": limit})
        for count, limit in ((1, 1), (4, 1), (2, 50), ("9", 1))
    ]
    polls_df = make_dataframe(
        spark, [poll(body, NOON + n) for n, body in enumerate(bodies)], POLLS
    )
    assert collect_sorted_rows(devices.incomplete_payloads(polls_df)) == [
        (1, 3, 2, 1, 3)
    ]


def test_gateway_groups_are_transitive_and_ignore_placeholder_serials(spark):
    serials_by_gateway = {1: ["A"], 2: ["A", "B"], 3: ["B", "000"], 4: ["000"]}
    rows = [
        poll(payload(*map(inverter, serials)), gateway=n)
        for n, serials in serials_by_gateway.items()
    ]
    groups_df = gateway_groups(make_dataframe(spark, rows, POLLS))
    assert collect_sorted_rows(groups_df) == [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 0),
    ]
