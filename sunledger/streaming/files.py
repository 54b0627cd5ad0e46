"""Consume each buffer file in exactly one micro-batch.

Spark's file source tracks every file name on the driver and skips some files as hidden. Instead,
each batch lists the buffers once, on the executors, and anti-joins the listing against the
matching date partitions of a ledger of consumed files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.file_names import poll_time_from_name
from sunledger.jobs.ingest import ingest
from sunledger.jobs.run import Run
from sunledger.operators.joins import absent_from
from sunledger.scratch import materialise
from sunledger.sources.buffers import Buffers, as_polls
from sunledger.sources.journal import get_journal
from sunledger.sources.landed import with_poll_date
from sunledger.sources.partitioned import PartitionedTable
from sunledger.streaming.runner import (
    batch_number,
    start_foreach_batch,
    create_trigger_stream,
)

_LEDGER_SCHEMA = """
    gateway_id bigint, folder string, file_name string, poll_time timestamp, body_bytes bigint,
    batch_id bigint, path string, poll_date date
"""


def start_consuming(
    spark: SparkSession,
    buffer_path: str,
    ledger_path: str,
    checkpoint_path: str,
    every: str | None = None,
    store: Callable[[DataFrame], object] | None = None,
    retire: bool = False,
) -> StreamingQuery:
    """Watch the buffers and record each readable, non-empty poll file in a ledger exactly once.

    ``store`` is called with each batch's polls before they are recorded, e.g. to ingest them. With
    ``retire``, consumed files are then moved out of the buffers to keep the listing short. Empty
    and corrupt files are left in place and retried, as they may be only partially written.
    """

    def process_batch(_: DataFrame, run: Run) -> None:
        buffers = Buffers(run.spark, buffer_path)
        ledger = _ledger_table(run.spark, ledger_path)
        ledger.recover()
        poll_time = poll_time_from_name(F.col("file_name"))
        files = with_poll_date(buffers.poll_files().withColumn("poll_time", poll_time))
        partitions = ledger.partitions_of(files)
        if not ledger.has_applied(run.name):
            new_files = buffers.with_bodies(
                absent_from(files, ledger.read(partitions), ["path"])
            )
            entries = new_files.filter(F.col("body") != "").withColumns(
                {
                    "body_bytes": F.octet_length("body").cast("long"),
                    "batch_id": F.lit(batch_number(run)).cast("long"),
                }
            )
            entries = materialise(entries if store else entries.drop("body"))
            if not entries.isEmpty():
                if store:
                    store(as_polls(entries))
                ledger.load(entries, change=run.name)
        if retire:
            buffers.retire(
                files.join(ledger.read(partitions), "path", "left_semi"), run.name
            )

    return start_foreach_batch(
        create_trigger_stream(spark), process_batch, ledger_path, checkpoint_path, every
    )


def start_file_ingest(
    spark: SparkSession,
    buffer_path: str,
    archive_path: str,
    checkpoint_path: str,
    every: str | None = None,
    target_path: str | None = None,
    retire: bool = False,
) -> StreamingQuery:
    """Ingest and publish poll files as they arrive, bypassing the landing table.

    The ledger is stored in the archive's journal, under ``files``.
    """
    ledger_path = get_journal(spark, archive_path, "files").path
    store = partial(ingest, archive_path=archive_path, target_path=target_path)
    return start_consuming(
        spark, buffer_path, ledger_path, checkpoint_path, every, store, retire
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return the consumed files, each with the ID of the batch that processed it."""
    return _ledger_table(spark, ledger_path).read().drop("path", "poll_date")


def _ledger_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _LEDGER_SCHEMA, ["path"], ["poll_date"])
