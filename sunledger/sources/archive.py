"""Parquet archive of validated readings, partitioned as ``year=<y>/month=<m>``."""

import math
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.functions.times import timestamp_literal
from sunledger.operators.joins import join_summary
from sunledger.schema import (
    DEFAULT_ORIGIN,
    KEY,
    MONTH,
    ORIGINS,
    READINGS,
    extend_schema,
)
from sunledger.session import create_small_dataframe, limit_split_bytes
from sunledger.sources import parquet_tasks
from sunledger.sources.partitioned import ACTIONS, SORTED_SPLIT_BYTES, PartitionedTable

# A task needs about 200 MB of memory to sort this many readings.
READINGS_PER_TASK = 1_000_000


def month_partition(year: int, month: int) -> str:
    """Return the relative partition path for a year and month."""
    return f"year={year}/month={month}"


def month_of(partition: str) -> tuple[int, int]:
    """Parse the year and month from a partition path."""
    year, month = (int(segment.split("=")[1]) for segment in partition.split("/"))
    return year, month


def filter_since(readings: DataFrame, since: datetime) -> DataFrame:
    """Return readings ending at or after ``since``. The month filter enables partition pruning."""
    is_recent = F.col("period_end_time") >= timestamp_literal(since)
    start = since.astimezone(UTC)
    return readings.filter(
        is_recent
        & (F.col("year") * 100 + F.col("month") >= start.year * 100 + start.month)
    )


class Archive(PartitionedTable):
    """A partitioned table with one row per inverter and period end.

    In addition to the 16 reading columns, merges store each row's ``ORIGINS`` where known. These
    are exposed with ``origins=True`` for site-level reports and are never published. A null
    gateway or site is read as ``DEFAULT_ORIGIN`` so that those reports count every row.

    Files are sorted by inverter first: one inverter's values change slowly and compress well.
    """

    def __init__(self, spark: SparkSession, path: str, origins: bool = False):
        schema = extend_schema(READINGS, **ORIGINS) if origins else READINGS
        super().__init__(spark, path, schema, KEY, MONTH)

    def load(self, df: DataFrame, change: str | None = None) -> None:
        """Bulk-append a stored table, repartitioning only if an input split is too large to sort.

        Splits are sized by compressed bytes and never divide a row group, so one may hold many
        millions of readings. Splits up to twice ``READINGS_PER_TASK`` do not justify a shuffle.
        """
        split_counts = (
            df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
        )
        with limit_split_bytes(df.sparkSession, SORTED_SPLIT_BYTES):
            max_split_rows, total_rows = split_counts.agg(
                F.max("count"), F.sum("count")
            ).first()
        if total_rows and max_split_rows > 2 * READINGS_PER_TASK:
            n_tasks = math.ceil(total_rows / READINGS_PER_TASK)
            df = df.select(*self.schema.names).repartitionByRange(n_tasks, *self._order)
        super().load(df, change)

    def revision(self, partition: str) -> str:
        """Return a revision ID that changes with the partition, without reading its directory."""
        revision_id = self.fs.read_text_if_any(f"{self.path}/_revisions/{partition}")
        return "original" if revision_id is None else revision_id

    def file_extents(self, files: Iterable[str]) -> DataFrame:
        """Return each file's month and footer stats: ``n_rows``, ``start_micros``, ``end_micros``.

        ``files`` are URIs as returned by ``DataFrame.inputFiles``.
        """
        rows = []
        for uri in map(unquote, files):
            year, month = month_of("/".join(uri.split("/")[-3:-1]))
            rows.append({"year": year, "month": month, "uri": uri})
        return create_small_dataframe(
            self.spark, rows, "year int, month int, uri string"
        ).mapInArrow(
            parquet_tasks.extents,
            "year int, month int, n_rows long, start_micros long, end_micros long",
        )

    def latest_month(self) -> DataFrame:
        """Read the latest non-empty month partition without scanning older ones."""
        for partition in sorted(self.partitions(), key=month_of, reverse=True):
            readings = self.read([partition])
            if not readings.isEmpty():
                return readings
        return self.read([])

    def since(self, since: datetime) -> DataFrame:
        """Return readings ending at or after ``since``, without listing older partitions' files."""
        start = since.astimezone(UTC)
        partitions = [
            p for p in self.partitions() if month_of(p) >= (start.year, start.month)
        ]
        return filter_since(self.read(partitions), since)

    def with_positions(self) -> DataFrame:
        """Return readings with their 1-based ``position`` in their partition's storage order.

        After compaction this matches key order. The window processes only one row per file; a
        reading's row index within its file comes from the Parquet reader.
        """
        if not self.partitions():
            return self.read().withColumn("position", F.lit(None).cast("long"))
        readings = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select("*", "_metadata.file_name", "_metadata.row_index")
        )
        # Aggregating a key along with the count would make Spark sort every reading.
        row_counts = readings.groupBy(*MONTH, "file_name").agg(
            F.count("*").alias("n_rows")
        )
        files = readings.filter(F.col("row_index") == 0).join(
            row_counts, [*MONTH, "file_name"]
        )
        running_total = F.sum("n_rows").over(Window.partitionBy(*MONTH).orderBy(*KEY))
        offsets = files.select(
            *MONTH, "file_name", (running_total - F.col("n_rows")).alias("offset")
        )
        return join_summary(readings, offsets, [*MONTH, "file_name"]).select(
            *self.schema.names,
            (F.col("offset") + F.col("row_index") + 1).alias("position"),
        )

    def _scan(self, root: str, parts: list[str]) -> DataFrame:
        id_columns = {"gateway_id", "site_id"} & set(self.schema.names)
        filled_ids = {
            name: F.coalesce(name, F.lit(DEFAULT_ORIGIN)) for name in id_columns
        }
        return super()._scan(root, parts).withColumns(filled_ids)

    def _move_in(self, pending_dir: str, history_dir: str) -> None:
        # Update revisions first, as part of the commit, so a crash cannot leave a change undetected.
        for action in ACTIONS:
            for partition in self._partitions_in(f"{pending_dir}/{action}"):
                revision_path = f"{self.path}/_revisions/{partition}"
                self.fs.write_text(revision_path, uuid.uuid4().hex, overwrite=True)
        super()._move_in(pending_dir, history_dir)
