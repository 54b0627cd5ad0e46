"""DataFrame logic for the insert-only merge: deduplication, conflict detection and metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import DAY, time_bucket
from sunledger.operators.joins import first_per_key
from sunledger.operators.series import (
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from sunledger.operators.validation import has_violation, filter_valid_staged
from sunledger.schema import KEY, MONTH, ORIGINS, READING_COLUMNS, VALUE_COLUMNS
from sunledger.scratch import materialise


def dedupe_primary_key(
    readings: DataFrame, *order_by: str, **aggregates: Column
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties by the lowest values.

    The tie-breaker makes the result independent of row order, partitioning and retries.
    """
    origin_columns = [name for name in ORIGINS if name in readings.columns]
    return first_per_key(
        readings, KEY, [*order_by, *VALUE_COLUMNS, *origin_columns], **aggregates
    )


def union_readings(archived: DataFrame, batch: DataFrame) -> DataFrame:
    """Union archived and new readings on the archive's columns, keeping duplicates."""
    return archived.select(*READING_COLUMNS).unionByName(batch.select(*READING_COLUMNS))


def time_range_aggregates() -> list[Column]:
    """Return aggregates for the earliest (``start_time``) and latest (``end_time``) period end."""
    period_end = F.col("period_end_time")
    return [F.min(period_end).alias("start_time"), F.max(period_end).alias("end_time")]


def merge_conflicts(staged: DataFrame, archived: DataFrame) -> DataFrame:
    """Find corrections a merge discards: valid rows whose key is archived with different values."""
    versions = (
        filter_valid_staged(staged)
        .groupBy(*KEY, *VALUE_COLUMNS)
        .agg(F.min("batch_time").alias("batch_time"))
    )
    stored = archived.select(*KEY, F.struct(*VALUE_COLUMNS).alias("stored"))
    stored_joules = F.col("stored.joules_produced")
    return (
        versions.join(stored, KEY)
        .filter(F.struct(*VALUE_COLUMNS) != F.col("stored"))
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_versions"),
            F.min("batch_time").alias("first_batch_time"),
            F.min(stored_joules).alias("archived_joules"),
            F.max(F.abs(F.col("joules_produced") - stored_joules)).alias(
                "max_joules_difference"
            ),
        )
    )


def successive_merge_metrics(staged: DataFrame, archived: DataFrame) -> DataFrame:
    """Compute metrics per ``batch_time`` as if the batches of ``staged`` were merged in order.

    The batches are not replayed. A key is inserted by the first batch that contains it, so a
    month's state before any batch is a running total over the earlier batches that affected it.
    """
    valid_rows = filter_valid_staged(staged)
    inserted_keys = (
        valid_rows.groupBy(*KEY, *MONTH)
        .agg(F.min("batch_time").alias("batch_time"))
        .join(archived, KEY, "left_anti")
    )
    affected_months = valid_rows.select("batch_time", *MONTH).unionByName(
        inserted_keys, allowMissingColumns=True
    )
    changes = affected_months.groupBy("batch_time", *MONTH).agg(
        F.count("period_end_time").alias("n_added"), *time_range_aggregates()
    )
    history = with_running_aggregates(
        materialise(changes),
        MONTH,
        ["batch_time"],
        time_bucket("batch_time", DAY),
        n_earlier=sum_before(F.col("n_added")),
        earlier_start=min_before(F.col("start_time")),
        earlier_end=max_before(F.col("end_time")),
    )
    archive_stats = (
        archived.groupBy(*MONTH)
        .agg(F.count("*"), *time_range_aggregates())
        .toDF(*MONTH, "n_stored", "stored_start", "stored_end")
    )
    merge_stats = (
        history.join(archive_stats, MONTH, "left")
        .groupBy("batch_time")
        .agg(
            F.sum(F.zeroifnull("n_stored") + F.col("n_earlier")).alias("n_before"),
            F.sum("n_added").alias("n_added"),
            F.min(F.least("start_time", "earlier_start", "stored_start")).alias(
                "start_time"
            ),
            F.max(F.greatest("end_time", "earlier_end", "stored_end")).alias(
                "end_time"
            ),
        )
    )
    load_stats = staged.groupBy("batch_time").agg(
        F.count_if(has_violation()).alias("n_rejects"), F.count("*").alias("n_rows")
    )
    n_before = F.zeroifnull("n_before")
    n_added = F.zeroifnull("n_added")
    return load_stats.join(merge_stats, "batch_time", "left").select(
        "batch_time",
        "n_rejects",
        (F.col("n_rows") - F.col("n_rejects")).alias("n_rows_loaded"),
        n_before.alias("n_rows_loaded_from_archive"),
        n_added.alias("n_rows_appended"),
        (n_before + n_added).alias("n_rows_after_merging"),
        "start_time",
        "end_time",
        (n_added > 0).alias("changed"),
    )
