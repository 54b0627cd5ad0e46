"""Validate typed readings against the archive's schema and its not-null and range constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.errors import InvalidInput, SchemaMismatch
from sunledger.functions.times import partition_keys
from sunledger.operators.joins import join_summary
from sunledger.schema import RANGES, READINGS, REPORTED_COLUMNS, STAGED_READINGS

DELIVERY_KEY = ["gateway_id", "batch_time"]

_VIOLATION_PREDICATES = {
    f"{name}:null": f"{name} IS NULL" for name in REPORTED_COLUMNS
} | {
    f"{name}:range": f"({name} < {low} OR {name} > {high})"
    for name, (low, high) in RANGES.items()
}


def require_schema(df: DataFrame, schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` on missing, extra or wrongly typed columns."""
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'none')}"
        for name in sorted(actual.keys() | expected.keys())
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def has_violation() -> Column:
    """Return whether a typed reading has a null or out-of-range value."""
    return F.expr(" OR ".join(_VIOLATION_PREDICATES.values()))


def _violation_names(condition_template: str = "{}") -> Column:
    cases = (
        f"if({condition_template.format(_VIOLATION_PREDICATES[name])}, '{name}', NULL)"
        for name in sorted(_VIOLATION_PREDICATES)
    )
    return F.expr(f"concat_ws(',', {', '.join(cases)})")


def _violation_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_rows"),
        F.count_if(has_violation()).alias("n_invalid"),
        _violation_names("bool_or({})").alias("faults"),
    ]


def require_valid(readings: DataFrame) -> int:
    """Validate readings before archiving and return the row count, raising if any is invalid."""
    require_schema(readings, READINGS)
    summary = readings.agg(*_violation_aggregates()).first()
    if summary.n_invalid:
        raise InvalidInput(f"{summary.n_invalid} invalid readings: {summary.faults}")
    return summary.n_rows


def filter_valid_staged(staged: DataFrame) -> DataFrame:
    """Return valid staged rows, downcast to archive types, with year and month partition keys."""
    require_schema(staged, STAGED_READINGS)
    downcasts = {name: F.col(name).try_cast(READINGS[name].dataType) for name in RANGES}
    return staged.filter(~has_violation()).withColumns(
        downcasts | partition_keys("period_end_time")
    )


def filter_invalid_staged(staged: DataFrame) -> DataFrame:
    """Return invalid staged rows with their original values and rejection ``reasons``."""
    return staged.filter(has_violation()).withColumn("reasons", _violation_names())


def validate_deliveries(staged: DataFrame) -> DataFrame:
    """Accept or reject each gateway's delivery in each batch, and list its violations."""
    require_schema(staged, STAGED_READINGS)
    deliveries = staged.groupBy(*DELIVERY_KEY).agg(*_violation_aggregates())
    return deliveries.withColumn("accepted", F.col("n_invalid") == 0)


def filter_accepted_readings(staged: DataFrame) -> DataFrame:
    """Return rows of accepted deliveries in archive types. One invalid row rejects a delivery."""
    rejected_keys = staged.filter(has_violation()).select(*DELIVERY_KEY).distinct()
    return join_summary(
        filter_valid_staged(staged), rejected_keys, DELIVERY_KEY, "left_anti"
    )
