"""Quarantine tables of rejected records and their reasons, deduplicated across batches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.file_names import poll_time_from_name
from sunledger.functions.times import utc_date
from sunledger.schema import STAGED_READINGS
from sunledger.session import size_join_partitions
from sunledger.sources.partitioned import PartitionedTable

# The whole row is the join key, so a task holds each new row twice: as the key and as the value.
ROWS_PER_TASK = 500_000


class QuarantineTopic(NamedTuple):
    """A category of rejected record: its schema and the timestamp expression to partition by."""

    name: str
    columns: str
    time: Callable[[], Column]


REJECTS = QuarantineTopic(
    "rejects",
    "gateway_id bigint, folder string, source_file string, device_id string, channel int",
    lambda: poll_time_from_name(F.col("source_file")),
)
INVALID_READINGS = QuarantineTopic(
    "invalid_readings",
    ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in STAGED_READINGS
    ),
    lambda: F.col("batch_time"),
)
DAMAGED_FILES = QuarantineTopic(
    "damaged_files", "path string", lambda: F.lit(None).cast("timestamp")
)


class Quarantine:
    """A date-partitioned table of a topic's rejected rows, with ``reasons`` and first ``batch``."""

    def __init__(self, spark: SparkSession, path: str, topic: QuarantineTopic):
        schema = f"{topic.columns}, reasons string, batch string, filed_on date"
        self._table = PartitionedTable(spark, path, schema, [], ["filed_on"])
        self._topic = topic

    def read(self) -> DataFrame:
        return self._table.read().drop("filed_on")

    def add(self, rejected: DataFrame, batch: str) -> None:
        """Append rows that are not quarantined yet, scanning only their date partitions."""
        table = self._table
        incoming = rejected.withColumn("filed_on", utc_date(self._topic.time()))
        if partition_counts := dict(
            incoming.groupBy(table.partition_name()).count().collect()
        ):
            table.recover()
            join_key = F.struct(*table.schema.names[:-2])
            existing = table.read(partition_counts.keys()).select(
                join_key.alias("seen")
            )
            new_rows = incoming.join(existing, join_key == F.col("seen"), "left_anti")
            n_rows = sum(partition_counts.values()) + existing.count()
            with size_join_partitions(rejected.sparkSession, n_rows, ROWS_PER_TASK):
                table.load(new_rows.withColumn("batch", F.lit(batch)))


def quarantine(
    spark: SparkSession, table_path: str, topic: QuarantineTopic
) -> Quarantine:
    """Return the quarantine for a topic, stored in a table's hidden ``_journal`` directory."""
    return Quarantine(spark, f"{table_path}/_journal/{topic.name}", topic)
