"""Read a snapshot of a fleet's tables and restore it into the storage layouts that jobs expect."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger import schema
from sunledger.functions.file_names import INCOMING
from sunledger.scratch import new_folder
from sunledger.session import session_settings, limit_split_bytes
from sunledger.sources import file_tasks
from sunledger.sources.archive import Archive
from sunledger.sources.buffers import Buffers, run_file_task
from sunledger.sources.filesystem import FileSystem, write_parquet
from sunledger.sources.landed import POLL_SPLIT_BYTES, landed_polls, with_poll_date

TABLES = {
    "buffer_files": schema.BUFFER_FILES,
    "raw_polls": schema.POLLS,
    "reading_archive": schema.FLEET_READINGS,
    "bucket_readings": schema.READINGS,
    "staged_readings": schema.STAGED_READINGS,
    "run_checkins": schema.CHECKINS,
    "run_metrics": schema.RUN_METRICS,
    "gateways": schema.GATEWAYS,
}

# Default snapshot timestamp, used when a plan is not given an explicit one.
AS_OF = datetime(2026, 2, 1, 2, tzinfo=UTC)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a snapshot table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table. Staged readings use an inferred schema, which jobs then validate."""
    reader = (
        spark.read if name == "staged_readings" else spark.read.schema(TABLES[name])
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named snapshot tables."""
    return [read_table(spark, data_dir, name) for name in names]


class Sandbox:
    """A new shared scratch directory into which snapshot tables are restored, row for row."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_folder(spark, "sandbox")

    def path(self, name: str) -> str:
        """Return an output path inside the sandbox."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def empty_archive(self, name: str = "archive") -> Archive:
        """An archive that does not exist yet."""
        return Archive(self.spark, self.path(name))

    def archive(self, name: str = "reading_archive") -> Archive:
        """Restore a table of readings as an archive."""
        archive = self.empty_archive(name)
        archive.load(self.table(name))
        return archive

    def legacy_archive(self) -> Archive:
        """Restore the files of the stand-alone collectors' archive, byte for byte."""
        archive = self.empty_archive("legacy_archive")
        files = self.spark.read.parquet(
            table_path(self.data_dir, "legacy_files")
        ).select(
            F.format_string("year=%s", "year").alias("home"),
            F.format_string("month=%s", "month").alias("folder"),
            F.format_string("%s.parquet", "file_id").alias("file_name"),
            "content",
        )
        run_file_task(files, partial(file_tasks.write_files, archive.path))
        return archive

    def buffers(self) -> Buffers:
        """Restore the buffer folders and their files."""
        buffers = Buffers(self.spark, self.path("buffers"))
        buffers.unpack(self.table("buffer_files"))
        return buffers

    def landed_polls(self) -> str:
        """Restore the table of landed polls and return its path."""
        polls = landed_polls(self.spark, self.path("landed_polls"))
        with limit_split_bytes(self.spark, POLL_SPLIT_BYTES):
            polls.load(with_poll_date(self.table("raw_polls")))
        return polls.path

    def replay(
        self,
        name: str,
        arrival_col: str,
        start: Callable[..., StreamingQuery],
        output_path: str,
        n_deliveries: int = 3,
        **options: object,
    ) -> None:
        """Replay a whole table through a streaming query in ``arrival_col`` order.

        The table is split into deliveries of roughly equal size, keeping equal timestamps
        together. After each delivery, the query restarts from its checkpoint and processes all
        available data.
        """
        df = self.table(name)
        arrival_micros = F.unix_micros(arrival_col)
        quantiles = [n / n_deliveries for n in range(1, n_deliveries + 1)]
        bounds = df.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0] or []
        delivery_index = sum(
            ((arrival_micros > bound).cast("int") for bound in bounds), F.lit(0)
        )
        staging_path = self.path("outbox")
        input_path = self.path("inbox")
        fs = FileSystem(self.spark, self.root)
        # A task sorts its whole split unless the concurrent writer limit exceeds its output file
        # count: one per delivery and one for rows with a null arrival time.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(n_deliveries + 2)
        }
        with session_settings(self.spark, writer_conf):
            write_parquet(
                df.withColumn("delivery", delivery_index), staging_path, ["delivery"]
            )
        for partition_dir in fs.children(staging_path):
            fs.move(f"{staging_path}/{partition_dir}", f"{input_path}/{partition_dir}")
            query = start(
                self.spark, input_path, output_path, self.path("checkpoint"), **options
            )
            query.awaitTermination()

    def replay_files(
        self, start: Callable[..., StreamingQuery], output_path: str, **options: object
    ) -> None:
        """Replay sealed buffer files through a stream, then restart it for the incoming files."""
        buffers = Buffers(self.spark, self.path("buffers"))
        is_incoming = F.col("folder") == INCOMING
        paths = buffers.path, output_path, self.path("checkpoint")
        for folder_filter in (~is_incoming, is_incoming):
            buffers.unpack(self.table("buffer_files").filter(folder_filter))
            start(self.spark, *paths, **options).awaitTermination()
