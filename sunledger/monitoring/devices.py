"""Inventory and change history for devices of every type listed by gateways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import HOUR, time_bucket
from sunledger.operators.joins import join_summary
from sunledger.operators.payloads import (
    device_field,
    extract_devices,
    explode_polls,
    explode_channels,
    group_polls_by_body,
    split_payloads,
    filter_timestamped_polls,
    with_envelope,
)
from sunledger.operators.series import (
    collapse_runs,
    sum_before,
    with_neighbour,
    with_running_aggregates,
)
from sunledger.schema import (
    CREATED_FIELD,
    DEVICE_FIELDS,
    LIFETIME_FIELD,
    SERIAL_FIELD,
    JsonField,
)
from sunledger.scratch import materialise

# Channel fields useful for debugging, including some that the archive does not store.
DEBUG_FIELDS = (
    CREATED_FIELD,
    JsonField("end_date", "lastReading.endDate"),
    JsonField("joules_produced", "lastReading.joulesProduced"),
    JsonField("joules_used", "lastReading.joulesUsed"),
    JsonField("rssi", "lastReading.rssi"),
    JsonField("watts_now", "watts.now"),
    LIFETIME_FIELD,
)

DEVICE_KEY = ["gateway_id", "device_id"]
_STATE_COLUMNS = ["serial_number", "dev_name", "active", "mod_gone"]


def flatten_device_channels(
    polls: DataFrame, fields: tuple[JsonField, ...] = DEBUG_FIELDS
) -> DataFrame:
    """Return one row per poll, device and channel, without deduplication or range checks."""
    channels = explode_channels(
        extract_devices(polls, DEVICE_FIELDS).dropna(subset="device_id"), fields
    )
    field_names = [field.name for field in (*DEVICE_FIELDS, *fields)]
    return explode_polls(channels).select(
        "gateway_id", "source_file", "device_id", "channel", *field_names
    )


def incomplete_payloads(polls: DataFrame) -> DataFrame:
    """Find gateways that list fewer devices than they declare, as happens at the device limit."""
    n_declared = F.col("device_count")
    n_listed = F.size("devices")
    n_polls = F.size("polls")
    is_incomplete = n_declared > n_listed
    is_at_limit = is_incomplete & (n_listed >= F.col("device_limit"))
    return (
        split_payloads(with_envelope(group_polls_by_body(polls)))
        .filter(F.col("devices").isNotNull() & n_declared.isNotNull())
        .groupBy("gateway_id")
        .agg(
            F.sum(n_polls).alias("n_polls"),
            F.sum(F.when(is_incomplete, n_polls)).alias("n_short"),
            F.sum(F.when(is_at_limit, n_polls).otherwise(0)).alias("n_at_limit"),
            F.max(F.when(is_incomplete, n_declared - n_listed)).alias("max_shortfall"),
        )
        .filter(F.col("n_short") > 0)
    )


def device_set_changes(polls: DataFrame) -> DataFrame:
    """Return the serials that ``joined`` or ``left`` a gateway between consecutive snapshots.

    Consecutive snapshots rarely differ, so they are first compared by a hash of their serials.
    Only the snapshots on either side of a change are exploded.
    """
    serials = F.transform(
        F.map_values("devices"),
        lambda device_json: device_field(device_json, SERIAL_FIELD),
    )
    serial_lists = split_payloads(
        group_polls_by_body(filter_timestamped_polls(polls))
    ).select(
        "gateway_id", "polls", F.sort_array(F.array_compact(serials)).alias("serials")
    )
    serial_lists = materialise(serial_lists).filter(F.size("serials") > 0)
    poll_serials = explode_polls(
        serial_lists.withColumn("roster", F.xxhash64("serials"))
    )

    # Conflicting polls with the same timestamp get a null hash and are always exploded.
    snapshot_hash = F.when(F.min("roster") == F.max("roster"), F.min("roster"))
    snapshots = poll_serials.groupBy("gateway_id", "poll_time").agg(
        snapshot_hash.alias("roster")
    )
    has_changed = F.coalesce(
        F.col("roster") != F.col("previous.roster"), F.col("previous").isNotNull()
    )
    comparison = F.struct(
        "poll_time", F.col("previous.poll_time").alias("previous_poll_time")
    )
    lag_columns = ["poll_time", "roster"]
    snapshots_to_diff = (
        with_neighbour(
            snapshots, ["gateway_id"], ["poll_time"], lag_columns, keep=has_changed
        )
        .select("gateway_id", comparison.alias("comparison"))
        .withColumn("poll_time", F.explode(F.array("comparison.*")))
    )

    is_current = F.col("poll_time") == F.col("comparison.poll_time")
    return (
        join_summary(poll_serials, snapshots_to_diff, ["gateway_id", "poll_time"])
        .withColumn("serial_number", F.explode("serials"))
        .groupBy("gateway_id", "comparison", "serial_number")
        .agg(
            F.when(F.every(is_current), "joined")
            .when(F.every(~is_current), "left")
            .alias("change")
        )
        .dropna(subset="change")
        .select(
            "gateway_id",
            "comparison.poll_time",
            "serial_number",
            "change",
            "comparison.previous_poll_time",
        )
    )


def device_state_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 inventory with a numbered version for each state of a device slot."""
    observations = explode_polls(
        extract_devices(filter_timestamped_polls(polls), DEVICE_FIELDS).dropna(
            subset="device_id"
        )
    )
    runs = collapse_runs(
        observations,
        DEVICE_KEY,
        ["poll_time", "source_file"],
        _STATE_COLUMNS,
        width=HOUR,
    )
    runs = materialise(runs)
    order_by = ["first_time", "run_no"]
    numbered_runs = with_running_aggregates(
        runs,
        DEVICE_KEY,
        order_by,
        time_bucket("first_time", HOUR),
        n_earlier=sum_before(F.lit(1)),
    )
    return with_neighbour(
        numbered_runs, DEVICE_KEY, order_by, ["first_time"], side="next"
    ).select(
        *DEVICE_KEY,
        (F.col("n_earlier") + 1).alias("version"),
        *_STATE_COLUMNS,
        F.col("first_time").alias("valid_from"),
        F.col("next.first_time").alias("valid_to"),
        F.col("n_rows").alias("n_polls"),
    )
