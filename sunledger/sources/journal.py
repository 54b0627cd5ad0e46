"""Append-only audit tables that record what each run or micro-batch did."""

import io
import uuid
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from sunledger.schema import extend_schema
from sunledger.session import create_empty_dataframe
from sunledger.sources.filesystem import FileSystem, write_parquet


def new_batch_name() -> str:
    """Generate a unique name for a batch job run. Names sort chronologically."""
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class BatchLog:
    """A Parquet table with one ``batch=<name>`` partition per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._fs = FileSystem(spark, path)

    def has(self, batch: str) -> bool:
        return self._fs.exists(f"{self.path}/batch={batch}")

    def write_once(self, batch: str, rows: DataFrame | pa.Table) -> None:
        """Write a batch atomically. Replaying a batch that is already written is a no-op.

        Small reports can be passed as an Arrow table to avoid running a Spark job.
        """
        if self.has(batch):
            return
        staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
        if isinstance(rows, pa.Table):
            pq.write_table(rows, buffer := io.BytesIO(), compression="zstd")
            self._fs.write_bytes(
                f"{staging_path}/report.zstd.parquet", buffer.getvalue()
            )
        else:
            write_parquet(rows, staging_path)
        self._fs.move(staging_path, f"{self.path}/batch={batch}")

    def read(
        self, schema: StructType | str | None = None, batch: str | None = None
    ) -> DataFrame:
        """Read one or all batches. ``schema`` is required if the log may be empty."""
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            read_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            read_schema = extend_schema(read_schema, batch=StringType())
            if not self._fs.exists(self.path):
                return create_empty_dataframe(self.spark, read_schema)
            reader = reader.schema(read_schema)
        return reader.parquet(f"{self.path}/batch={batch}" if batch else self.path)


def get_journal(spark: SparkSession, table_path: str, topic: str) -> BatchLog:
    """Return the log for a topic, such as ``merges``, in a table's hidden ``_journal``."""
    return BatchLog(spark, f"{table_path}/_journal/{topic}")
