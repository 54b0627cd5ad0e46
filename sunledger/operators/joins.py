"""Skew-resistant joins and aggregations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.scratch import materialise

# Bloom filter size cap in 64-bit words. Hitting it adds false positives, never false negatives.
_MAX_WORDS = 2**20
_KEYS_PER_WORD = 6


def first_per_key(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``aggregates`` over the key's rows.

    Uses an aggregation, so duplicates are combined map-side before the shuffle. Nulls sort first.
    """
    non_key_columns = [name for name in rows.columns if name not in keys]
    first_row = F.min_by(F.struct(*non_key_columns), F.struct(*order_by)).alias(
        "_first"
    )
    grouped = rows.groupBy(*keys).agg(
        first_row, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(*keys, "_first.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def counts_per_key(keys: list[str], **tables: DataFrame) -> DataFrame:
    """Count each table's rows for every key found in any table, using one small shuffle."""
    tagged = (
        df.select(*keys, F.lit(name).alias("table")) for name, df in tables.items()
    )
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged).groupBy(*keys).agg(*counts)


def absent_from(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``stored``, which is usually far larger.

    A plain anti-join would always shuffle ``stored``. Filtering it with a semi-join first lets
    Spark broadcast ``rows`` when small enough; otherwise both joins share one partitioning.
    ``rows`` should be a stored or materialised table with no hot keys.
    """
    matches = stored.select(*keys).join(rows.select(*keys), keys, "left_semi")
    return rows.join(matches, keys, "left_anti").select(*rows.columns)


def prefilter_by_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    n_lookup_rows: int | None = None,
) -> DataFrame:
    """Keep ``rows`` whose key is in ``lookup``, plus false positives, without shuffling ``rows``.

    Use this before an exact join when the key set is too large to broadcast: its Bloom filter is
    broadcast instead. The keys must have the same types on both sides, and ``lookup`` should be a
    stored or materialised table. It is counted unless ``n_lookup_rows`` is given.
    """
    n_lookup_rows = lookup.count() if n_lookup_rows is None else n_lookup_rows
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 24) % min(
        n_lookup_rows // _KEYS_PER_WORD + 1, _MAX_WORDS
    )
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    ]
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    bit_checks = [F.bit_get("_bits", pos) == 1 for pos in bit_positions]
    return rows.join(
        F.broadcast(bloom_filter),
        [word_index == F.col("_word"), *bit_checks],
        "left_semi",
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key onto the rows it describes.

    Use this where a window over ``keys`` would send a hot key to one task. The summary is
    materialised first, so Spark broadcasts it only if its measured size is under the session's
    threshold. Otherwise Spark splits hot keys with its adaptive skew join, which it cannot do
    against an aggregation in the same plan.
    """
    return rows.join(materialise(summary), keys, how)


def repartition_for_parallelism(
    rows: DataFrame, *partition_by: Column | str, min_tasks: int = 1
) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores, or ``min_tasks`` if greater.

    Adaptive execution sizes partitions by bytes and would coalesce these rows into one task.
    """
    return rows.repartition(
        max(rows.sparkSession.sparkContext.defaultParallelism, min_tasks), *partition_by
    )
