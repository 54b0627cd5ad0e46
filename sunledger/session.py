"""Spark session configuration and utilities."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Allow a small, highly compressed file of landed polls to be split across tasks.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    # File streams launch one listing task per new file, up to 10,000 by default.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Every micro-batch runs the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows wide plans down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "sunledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring them on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def limit_split_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the input of each scan task at ``max_bytes``, or one row group if larger.

    Spark sizes splits by compressed bytes, but sorting a split holds it decoded in memory. The
    file open cost is also lowered so that small files are still packed into one task.
    """
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    limit = min(max_bytes, _get_conf_bytes(spark, max_bytes_key))
    open_cost_key = "spark.sql.files.openCostInBytes"
    settings = {
        max_bytes_key: str(limit),
        open_cost_key: RECOMMENDED_SETTINGS[open_cost_key],
    }
    return session_settings(spark, settings)


def size_shuffle_partitions(
    df: DataFrame, rows_per_task: int, n_rows: int | None = None
) -> AbstractContextManager[None]:
    """Temporarily increase the shuffle partition count as needed for the size of ``df``.

    Adaptive execution coalesces small partitions but does not split uniformly large ones.
    Unless ``n_rows`` is given, ``df`` should be cheap to count.
    """
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = max(int(spark.conf.get(conf_key)), math.ceil(n_rows / rows_per_task))
    return session_settings(spark, {conf_key: str(n_partitions)})


def enable_count_pushdown(spark: SparkSession) -> AbstractContextManager[None]:
    """Use Parquet footers for total or per-partition counts of tables opened in this context.

    Aggregate pushdown requires the DataSource V2 Parquet reader, which is not the default.
    """
    settings = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    return session_settings(spark, settings)


def limit_coalesced_partition_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily cap the target size of coalesced shuffle partitions at ``max_bytes``.

    Adaptive execution uses compressed sizes, so it would otherwise undo the partition sizing
    of highly compressible data.
    """
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    return session_settings(
        spark, {conf_key: str(min(max_bytes, _get_conf_bytes(spark, conf_key)))}
    )


def size_join_partitions(
    spark: SparkSession, n_keys: int, keys_per_task: int
) -> AbstractContextManager[None]:
    """Temporarily size shuffle partitions to hold about ``keys_per_task`` join keys each.

    Keys compress to about ten bytes in a shuffle. Adaptive execution uses that size, so the
    advisory partition size is also capped to stop it from coalescing the partitions again.
    """
    count_conf = "spark.sql.shuffle.partitions"
    size_conf = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    n_partitions = max(
        int(spark.conf.get(count_conf)), math.ceil(n_keys / keys_per_task)
    )
    advisory_bytes = min(_get_conf_bytes(spark, size_conf), 10 * keys_per_task)
    return session_settings(
        spark, {count_conf: str(n_partitions), size_conf: str(advisory_bytes)}
    )


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(conf_key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_arrow_table(rows: Sequence[Mapping], ddl: str) -> pa.Table:
    """Create an Arrow table from a few report rows and a Spark DDL schema."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(StructType.fromDDL(ddl))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting Python workers."""
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)
