"""Normalise polls into typed, validated and deduplicated inverter readings."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.errors import InvalidInput
from sunledger.functions.flags import hex_to_uint64
from sunledger.functions.readings import ends_after
from sunledger.functions.times import partition_keys
from sunledger.functions.values import (
    checked_cast,
    with_columns_computed_once,
    epoch_to_timestamp,
    matching_condition_names,
    seconds_to_duration,
)
from sunledger.operators.joins import first_per_key
from sunledger.operators.payloads import (
    Fields,
    extract_devices,
    explode_polls,
    explode_channels,
    with_first_poll,
    only_inverters,
    poll_order,
)
from sunledger.operators.validation import require_valid
from sunledger.schema import (
    CREATED_FIELD,
    IDENTITY_FIELDS,
    RANGES,
    READING_COLUMNS,
    READING_FIELDS,
    REPORTED_COLUMNS,
)
from sunledger.scratch import materialise, scratch_scope

log = logging.getLogger(__name__)

BAD_PAYLOAD = "bad_payload"

# Deduplication key for reports. The archive is keyed on the period end time instead.
REPORT_KEY = ["serial_number", "created"]

_REQUIRED_FIELDS = (CREATED_FIELD, *READING_FIELDS)


def parse_and_validate_polls(
    polls: DataFrame,
    extra_fields: Fields = (),
    alternatives: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and validate polls into one row per distinct inverter and channel, with its ``polls``.

    ``reasons`` is empty for a valid row, and otherwise names the columns that are missing,
    wrongly typed or out of range. Each poll is also listed in exactly one row with a null
    ``device_id``, whose reason is ``bad_payload`` if the body is not a JSON object.

    ``alternatives`` maps a field's path within a channel to a fallback path;
    ``used_alternative`` flags the rows that needed a fallback.
    """
    fields_by_path = {field.path: field for field in _REQUIRED_FIELDS}
    if unknown_paths := set(alternatives or ()) - set(fields_by_path):
        raise ValueError(f"No reading column comes from {sorted(unknown_paths)}")
    fallbacks = {
        fields_by_path[path]
        .name: fields_by_path[path]
        ._replace(name=f"other_{fields_by_path[path].name}", path=fallback_path)
        for path, fallback_path in (alternatives or {}).items()
    }
    fields = (*_REQUIRED_FIELDS, *extra_fields, *fallbacks.values())
    df = explode_channels(
        only_inverters(extract_devices(polls, IDENTITY_FIELDS)), fields
    )
    if fallbacks:
        missing_columns = matching_condition_names(
            {name: F.col(name).isNull() for name in fallbacks}
        )
        coalesced = {
            name: F.coalesce(name, fallback.name)
            for name, fallback in fallbacks.items()
        }
        df = df.withColumns({"used_alternative": missing_columns != "", **coalesced})
        df = df.drop(*[fallback.name for fallback in fallbacks.values()])

    invalid_columns = matching_condition_names(
        {name: F.col(name).isNull() for name in ["created", *REPORTED_COLUMNS]}
    )
    reasons = (
        F.when(~F.col("good"), BAD_PAYLOAD)
        .when(F.col("device_id").isNull(), "")
        .otherwise(invalid_columns)
    )
    return cast_to_archive_types(df).withColumn("reasons", reasons).drop("good")


def cast_to_archive_types(df: DataFrame) -> DataFrame:
    """Convert payload values to the archive's types and units; invalid values become null."""
    conversions = {name: checked_cast(F.col(name), name) for name in RANGES} | {
        "period_end_time": epoch_to_timestamp(F.col("period_end_time")),
        "period_duration": seconds_to_duration(F.col("period_duration")),
        "flags": hex_to_uint64(F.col("flags")),
    }
    return with_columns_computed_once(df, **conversions).withColumns(
        partition_keys("period_end_time")
    )


def is_payload_row() -> Column:
    """Return whether a parsed row is a payload-level row rather than an inverter row."""
    return F.col("device_id").isNull()


def is_valid() -> Column:
    """Return whether a parsed row is a valid inverter row."""
    return ~is_payload_row() & ~is_rejected()


def is_rejected() -> Column:
    """Return whether a parsed row is a bad payload or an invalid inverter row."""
    return F.col("reasons") != ""


def is_bad_payload() -> Column:
    """Return whether a parsed row represents a bad payload."""
    return F.col("reasons") == BAD_PAYLOAD


def keep_first_copies(
    df: DataFrame, keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate parsed rows on ``keys``, keeping the first by ``order_by``, then poll order."""
    return first_per_key(
        with_first_poll(df).drop("polls"), keys, [*order_by, *poll_order()]
    )


def dedupe_polls(
    inspected: DataFrame, extra_keys: list[str] | None = None
) -> DataFrame:
    """Keep each report's first valid row, globally or per ``extra_keys`` (e.g. gateway or folder).

    Invalid rows are filtered out first, so an invalid duplicate cannot displace a valid one.
    """
    return keep_first_copies(
        inspected.filter(is_valid()), [*(extra_keys or []), *REPORT_KEY]
    )


def drop_future_readings(inspected: DataFrame) -> DataFrame:
    """Return valid rows with only the ``polls`` in which the reading was not future-dated."""
    valid_polls = F.filter("polls", lambda poll: ~ends_after(poll["poll_time"]))
    return (
        inspected.filter(is_valid())
        .withColumn("polls", valid_polls)
        .filter(F.size("polls") > 0)
    )


def rejects(inspected: DataFrame) -> DataFrame:
    """Return every bad payload and invalid row, once per poll, with its origin and reasons."""
    return explode_polls(inspected.filter(is_rejected())).select(
        "gateway_id", "folder", "source_file", "device_id", "channel", "reasons"
    )


def find_strict_failures(
    inspected: DataFrame, extra_keys: list[str] | None = None
) -> DataFrame:
    """Return strict-mode failures: bad payloads and reports whose first occurrence is invalid."""
    inverters = inspected.filter(~is_payload_row())
    invalid = keep_first_copies(inverters, [*(extra_keys or []), *REPORT_KEY]).filter(
        is_rejected()
    )
    return (
        with_first_poll(inspected.filter(is_bad_payload()))
        .drop("polls")
        .unionByName(invalid)
    )


def require_no_strict_failures(inspected: DataFrame) -> None:
    """Raise :class:`InvalidInput` if there are strict-mode failures, reporting one of them."""
    if failure := find_strict_failures(inspected).drop(*READING_COLUMNS).first():
        raise InvalidInput(
            f"Poll {failure.source_file} of gateway {failure.gateway_id}: {failure.reasons}"
        )


@dataclass(frozen=True)
class NormalisationResult:
    """Readings in the archive schema, their row count, and the rejected rows."""

    readings: DataFrame
    n_rows_loaded: int
    rejects: DataFrame


def normalise(polls: DataFrame, strict: bool = False) -> NormalisationResult:
    """Turn polls into one validated row per inverter report.

    Bad payloads and invalid rows are returned as rejects; if ``strict``, those that would have
    ended up among the readings raise :class:`InvalidInput` instead.
    """
    with scratch_scope(polls.sparkSession) as retain:
        inspected = materialise(parse_and_validate_polls(polls))
        if strict:
            require_no_strict_failures(inspected)
        readings = retain(dedupe_polls(inspected).select(*READING_COLUMNS))
        rejected = retain(rejects(inspected))
    n_rows = require_valid(readings)
    log.info("Loaded %d readings from polls", n_rows)
    return NormalisationResult(readings, n_rows, rejected)
