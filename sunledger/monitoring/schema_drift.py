"""Which fields and types the gateways really send, known or not, and since when."""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.payloads import group_polls_by_body
from sunledger.schema import ENVELOPE_FIELDS

# Send these functions along with each task, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The leading digits of a member's number or letters of its string. Putting a 1 in their place
# changes neither a name, nor a type, nor whether the text is JSON.
_VALUE_START_PATTERN = r'(?<=\w)(":\s*)(?:-?[1-9][0-9]*|0(?![0-9])|(")\w*)'
_ENVELOPE_PATHS = {field.path for field in ENVELOPE_FIELDS}
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def payload_schema_drift(polls: DataFrame) -> DataFrame:
    """One row per path and JSON type found in good payloads, at any depth.

    In a path, ``*`` stands for a device id and ``[]`` for a list element. No built-in walks JSON
    of unknown depth, so Python lists the paths. It has little to do: with their values blanked,
    nearly all bodies of a gateway are the same.
    """
    shapes = F.arrow_udf(
        _infer_path_types_batch, "array<struct<path: string, json_type: string>>"
    )
    totals = [
        F.sum("n_polls").alias("n_polls"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    responses = group_polls_by_body(polls).select(
        "gateway_id",
        F.regexp_replace("body", _VALUE_START_PATTERN, r"$1$2\1").alias("outline"),
        F.size("polls").alias("n_polls"),
        F.array_min("polls.poll_time").alias("first_seen"),
        F.array_max("polls.poll_time").alias("last_seen"),
    )
    return (
        responses.groupBy("gateway_id", "outline")
        .agg(*totals)
        .select("*", F.inline_outer(shapes("outline")))
        .dropna(subset="path")
        .groupBy("path", "json_type")
        .agg(F.count_distinct("gateway_id").alias("n_gateways"), *totals)
        .select("path", "json_type", "n_polls", "n_gateways", "first_seen", "last_seen")
    )


def _infer_path_types_batch(bodies: pa.Array) -> pa.Array:
    entry = pa.struct([("path", pa.string()), ("json_type", pa.string())])
    return pa.array(
        (_infer_path_types(body.as_py()) for body in bodies), pa.list_(entry)
    )


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _infer_path_types(body: str | None) -> list[tuple[str, str]]:
    try:
        payload = json.loads(
            body or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return []
    if not isinstance(payload, dict):
        return []
    found = set()
    pending = [
        (
            "*" if isinstance(value, dict) and name not in _ENVELOPE_PATHS else name,
            value,
        )
        for name, value in payload.items()
    ]
    while pending:
        path, value = pending.pop()
        found.add((path, type(value)))
        if isinstance(value, dict):
            pending += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            pending += [(f"{path}[]", element) for element in value]
    # An escaped half of a surrogate pair is legal JSON but cannot be stored as UTF-8.
    return sorted(
        {(path.encode(errors="replace").decode(), _JSON_TYPES[t]) for path, t in found}
    )
