"""Landing table of raw poll responses, stored as Parquet and partitioned by poll date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType

from sunledger.functions.times import utc_date
from sunledger.schema import POLLS, extend_schema
from sunledger.sources.partitioned import (
    NULL_PARTITION,
    PartitionedTable,
    UnsortedTable,
)

POLL_KEY = ["gateway_id", "source_file"]
UNDATED_PARTITION = f"poll_date={NULL_PARTITION}"

# Bodies are repetitive and compress about 100x, so a split this size is enough text for one task.
POLL_SPLIT_BYTES = 2 * 1024**2
POLLS_PER_TASK = 50_000
# Without its body, a poll uses a few hundred bytes of task memory.
POLL_KEYS_PER_TASK = 500_000
# Deduplicating and parsing shuffled polls uses about 20x their compressed size in task memory.
POLL_SHUFFLE_BYTES = 8 * 1024**2


def landed_polls(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the landing table at ``path``. It compresses best with rows clustered by gateway."""
    schema = extend_schema(POLLS, poll_date=DateType())
    return UnsortedTable(spark, path, schema, POLL_KEY, ["poll_date"])


def retired_poll_keys(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of poll keys retired from ``path``. These polls must not land again."""
    schema = "gateway_id bigint, source_file string, poll_date date"
    return PartitionedTable(
        spark, f"{path}/_state/retired", schema, POLL_KEY, ["poll_date"]
    )


def with_poll_date(polls: DataFrame) -> DataFrame:
    """Add ``poll_date``, the UTC date of each poll, which is null if ``poll_time`` is null."""
    return polls.withColumn("poll_date", utc_date("poll_time"))


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read polls from a landing table, including pending changes, or any compatible Parquet."""
    table = landed_polls(spark, path)
    polls = (
        table.read() if table.partitions() else spark.read.schema(POLLS).parquet(path)
    )
    return polls.select(*POLLS.names)
