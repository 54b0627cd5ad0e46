"""Parse JSON payloads into one row per device and channel.

A payload is a single object containing devices, keyed by id, and two counts::

    {"<id>": {"devName": ..., "sn": ..., "channels": [{"created": ..., "lastReading": {...}}]},
     "deviceCount": 1, "deviceDataLimit": 50}

Gateways are polled every minute but inverters report every fifteen, so over 90% of the text is
duplicated, and parsing dominates the cost. Bodies are therefore deduplicated before they are
split into devices, and devices are deduplicated before their fields are parsed. Every row keeps
the list of its source ``polls``, so no information is lost.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sunledger.functions.file_names import name_stem
from sunledger.functions.times import floor_div
from sunledger.functions.values import with_columns_computed_once
from sunledger.schema import ENVELOPE_FIELDS, INVERTER_KIND, JsonField

Fields = Sequence[JsonField]

_SOURCE_KEY = ["gateway_id", "site_id", "group"]
_LARGE_BODY_BYTES = 32 * 1024
# Randomly generated per process, so that no response can contain it.
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# ``from_json`` enforces numeric and boolean types, but coerces any value to a string.
_PARSE_TYPES = {"BIGINT": LongType(), "BOOLEAN": BooleanType(), "STRING": VariantType()}


def union_polls(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union the polls from two sources. Landed polls have a null ``folder``."""
    return first.unionByName(second, allowMissingColumns=True)


def filter_timestamped_polls(polls: DataFrame) -> DataFrame:
    """Return the polls with a non-null ``poll_time``."""
    return polls.filter(F.col("poll_time").isNotNull())


def group_polls_by_body(polls: DataFrame) -> DataFrame:
    """Return one row per distinct body, with its distinct ``polls`` in poll order.

    Partial aggregation removes duplicates before the shuffle. Each deduplication bucket stays in
    one partition afterwards, so deduplicating its devices needs no further shuffle.
    """
    untimed = F.col("poll_time").isNull().alias("untimed")
    poll = F.struct(untimed, "poll_time", "source_file", "landed_at").alias("poll")
    poll_with_digest = F.struct(poll, F.xxhash64("body").alias("digest"))

    # ``collect_set`` skips a null body, so one is added back and dropped again if no poll has it.
    bodies = F.array_append(F.collect_set("body"), F.lit(None))
    responses = F.transform(
        "bodies",
        lambda body: F.struct(body.alias("body"), F.xxhash64(body).alias("digest")),
    )

    def attach_polls(response: Column) -> Column:
        matches = F.filter("sightings", lambda entry: entry.digest == response.digest)
        return F.struct(response.body.alias("body"), matches.poll.alias("polls"))

    return (
        polls.withColumn("group", _dedupe_bucket(polls))
        .groupBy(*_SOURCE_KEY)
        .agg(
            bodies.alias("bodies"),
            F.sort_array(F.collect_set(poll_with_digest)).alias("sightings"),
        )
        .select(*_SOURCE_KEY, F.inline_outer(F.transform(responses, attach_polls)))
        .filter(F.size("polls") > 0)
    )


def _dedupe_bucket(polls: DataFrame) -> Column:
    """Bucket a gateway's polls by hour, or more finely for large bodies to keep buckets small.

    The file name stem caps a bucket at 10,000 polls regardless of their timestamps.
    """
    folder = (
        F.col("folder") if "folder" in polls.columns else F.lit(None).cast("string")
    )
    buckets_per_hour = F.ceil(F.octet_length("body") / _LARGE_BODY_BYTES)
    bucket_index = floor_div(F.unix_seconds("poll_time") * buckets_per_hour, 3600)
    return F.struct(
        folder.alias("folder"), name_stem(F.col("source_file")), bucket_index
    )


def explode_polls(df: DataFrame) -> DataFrame:
    """Explode ``polls`` into one row per poll."""
    return df.select("*", F.inline_outer("polls")).drop("polls", "untimed")


def with_first_poll(df: DataFrame) -> DataFrame:
    """Add the ``poll_time`` and ``source_file`` of each row's first poll."""
    first_poll = F.col("polls")[0]
    return df.withColumns(
        {name: first_poll[name] for name in ("poll_time", "source_file")}
    )


def poll_order() -> list[Column | str]:
    """Return the sort order for deduplicating readings, earliest poll first."""
    untimed = F.col("poll_time").isNull().alias("untimed")
    return [
        untimed,
        "poll_time",
        "gateway_id",
        "source_file",
        "folder",
        "device_id",
        "channel",
    ]


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add the two top-level counts in ``body`` as columns."""
    parsed = with_columns_computed_once(
        responses, parsed=_parse_json_fields(F.col("body"), ENVELOPE_FIELDS)
    )
    return parsed.select("*", *_field_columns(F.col("parsed"), ENVELOPE_FIELDS)).drop(
        "parsed"
    )


def split_payloads(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``devices``, a map from each device's id to its JSON text.

    ``devices`` is null for a bad payload, which is anything but exactly one JSON object. Spark's
    parsers ignore trailing content after the first value, so the body is wrapped in an array and
    must be followed directly by an end sentinel.
    """
    body, values = F.col("body"), F.col("values")
    wrapped_body = F.concat(F.lit("["), body, F.lit(f',{{"{_END_SENTINEL}":0}}]'))
    is_well_formed = (F.size(values) == 2) & F.map_contains_key(
        F.get(values, 1), _END_SENTINEL
    )

    members = F.get(values, 0)
    variants = F.from_json(body, "map<string, variant>")
    non_string_members = F.map_zip_with(
        members, variants, lambda _, text, v: F.when(~_is_string(v), text)
    )
    envelope_keys = [field.path for field in ENVELOPE_FIELDS]
    devices = F.map_filter(
        F.when(
            is_well_formed,
            F.when(_may_contain_quoted_json(body), non_string_members).otherwise(
                members
            ),
        ),
        lambda name, text: text.startswith("{") & ~name.isin(envelope_keys),
    )

    parsed = with_columns_computed_once(
        responses, values=_from_json(wrapped_body, "array<map<string, string>>")
    )
    return parsed.withColumn("devices", devices).drop("body", "values")


def explode_devices(payloads: DataFrame) -> DataFrame:
    """Return one row per distinct ``device`` JSON text, with all the polls that contained it.

    Each poll also appears in exactly one payload-level row, which has a null ``device_id`` and
    whose ``good`` flag indicates whether the payload was well formed.
    """
    entries = F.array_append(F.map_entries("devices"), F.lit(None))
    is_well_formed = F.col("devices").isNotNull().alias("good")
    return (
        payloads.select(*_SOURCE_KEY, "polls", is_well_formed, entries.alias("entries"))
        .select(
            *_SOURCE_KEY,
            "polls",
            "good",
            F.inline_outer("entries").alias("device_id", "device"),
        )
        .groupBy(*_SOURCE_KEY, "good", "device_id", "device")
        .agg(F.sort_array(F.flatten(F.collect_list("polls"))).alias("polls"))
        .withColumn("folder", F.col("group.folder"))
        .drop("group")
    )


def parse_devices(devices: DataFrame, fields: Fields) -> DataFrame:
    """Add a device's ``fields`` as typed columns, and the JSON text of each of its ``channels``."""
    channels_field = StructField("channels", ArrayType(StringType()))
    parsed = with_columns_computed_once(
        devices, parsed=_parse_json_fields(F.col("device"), fields, channels_field)
    )
    return parsed.select(
        "*", *_field_columns(F.col("parsed"), fields), "parsed.channels"
    ).drop("parsed")


def device_field(device: Column, field: JsonField) -> Column:
    """Extract a single field from a device's JSON text."""
    return _field_columns(_parse_json_fields(device, [field]), [field])[0]


def only_inverters(devices: DataFrame) -> DataFrame:
    """Filter out batteries, meters and other non-inverter devices."""
    return devices.filter(
        F.col("device").isNull() | (F.col("dev_name") == INVERTER_KIND)
    )


def explode_channels(devices: DataFrame, fields: Fields) -> DataFrame:
    """Return one row per channel, indexed from 0, with its ``fields`` as typed columns.

    A device without channels keeps one row, with index -1.
    """
    device = F.col("device")
    channel_variant = F.get(
        F.from_json(device, "channels array<variant>").channels, "channel"
    )
    is_object = F.col("text").startswith("{") & ~(
        _may_contain_quoted_json(device) & _is_string(channel_variant)
    )
    channel_json = F.when(is_object, F.col("text"))
    channel_index = F.when(device.isNotNull(), F.coalesce("channel", F.lit(-1)))
    exploded = devices.select(
        "*", F.posexplode_outer("channels").alias("channel", "text")
    )
    return (
        with_columns_computed_once(
            exploded, parsed=_parse_json_fields(channel_json, fields)
        )
        .select("*", *_field_columns(F.col("parsed"), fields))
        .withColumn("channel", channel_index)
        .drop("device", "channels", "text", "parsed")
    )


def extract_devices(polls: DataFrame, fields: Fields) -> DataFrame:
    """Extract distinct devices of any kind, with their ``fields``; see :func:`explode_devices`."""
    return parse_devices(
        explode_devices(split_payloads(group_polls_by_body(polls))), fields
    )


def json_schema(fields: Fields, use_column_names: bool = False) -> StructType:
    """Build the schema of a JSON object, pruned to the given fields.

    With ``use_column_names``, leaf fields use column names instead of JSON names, some of which
    differ only in case.
    """
    schema, nested = StructType(), {}
    for field in fields:
        key, _, subpath = field.path.partition(".")
        if subpath:
            nested.setdefault(key, []).append(field._replace(path=subpath))
        else:
            schema.add(
                field.name if use_column_names else key, _PARSE_TYPES[field.json_type]
            )
    for key, child_fields in nested.items():
        schema.add(key, json_schema(child_fields, use_column_names))
    return schema


def _from_json(text: Column, schema: StructType | str) -> Column:
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def _parse_json_fields(
    text: Column, fields: Fields, *extra_fields: StructField
) -> Column:
    """Parse JSON into a struct. A missing or mistyped field is null and does not affect others."""
    source_schema, target_schema = (
        StructType([*json_schema(fields, use_column_names), *extra_fields])
        for use_column_names in (False, True)
    )
    return _from_json(text, source_schema).cast(target_schema)


def _field_columns(parsed: Column, fields: Fields) -> list[Column]:
    columns = []
    for field in fields:
        value = parsed
        for key in [*field.path.split(".")[:-1], field.name]:
            value = value[key]
        if field.json_type == "STRING":
            value = F.when(_is_string(value), value.cast("string"))
        columns.append(value.alias(field.name))
    return columns


def _is_string(variant: Column) -> Column:
    return F.schema_of_variant(variant) == "STRING"


def _may_contain_quoted_json(text: Column) -> Column:
    """Return whether a string in the text might look like a JSON object once unquoted."""
    return text.contains('"{') | text.contains("\\u007")
