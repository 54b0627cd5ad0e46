"""Shared streaming helpers: a Parquet source, a trigger, and replay-safe micro-batches.

Late data is never dropped, so no stream can use a watermark, and without one Spark's state store
would grow without bound. The streams therefore keep their state in date-partitioned tables, and
each batch reads only the partitions it affects. ``foreachBatch`` may run a batch twice, so every
step is either idempotent or uses the batch's name as an idempotency key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunledger.jobs.run import Run
from sunledger.scratch import scratch_scope


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Stream Parquet files found recursively under ``path``, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.options(**options).parquet(path)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one row per trigger, for batch handlers that load their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Run], object],
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch, journalling under the table at ``table_path``.

    If ``every`` is a trigger interval such as ``"15 minutes"``, the query keeps running.
    Otherwise it processes all available data and stops.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Batch ids restart with a new checkpoint, so include the query id to keep run names unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            batch_handler(
                batch, Run(spark, table_path, f"stream-{query_id}-{batch_id:09d}")
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_path).start()


def batch_number(run: Run) -> int:
    """Return a streaming run's micro-batch id, which is scoped to its checkpoint."""
    return int(run.name.rpartition("-")[2])
