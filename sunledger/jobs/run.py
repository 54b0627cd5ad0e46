"""Run context for a job or streaming micro-batch: its name, journal and scratch space."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sunledger.scratch import scratch_scope
from sunledger.session import create_arrow_table
from sunledger.sources.journal import get_journal, new_batch_name
from sunledger.sources.quarantine import QuarantineTopic, quarantine

log = logging.getLogger(__name__)

RUNS_SCHEMA = "job string, started_at timestamp, finished_at timestamp, status string, error string"


@dataclass(frozen=True)
class Run:
    """Writes journal entries for the table at ``path`` under a single batch ``name``."""

    spark: SparkSession
    path: str
    name: str

    def record(self, topic: str, df: DataFrame) -> DataFrame:
        """Journal ``df`` idempotently and return the stored copy, which outlives the run."""
        journal = get_journal(self.spark, self.path, topic)
        journal.write_once(self.name, df)
        return journal.read(df.schema, self.name).drop("batch")

    def note(self, topic: str, entry: Mapping, ddl: str) -> None:
        """Write a single-row journal entry idempotently."""
        get_journal(self.spark, self.path, topic).write_once(
            self.name, create_arrow_table([entry], ddl)
        )

    def quarantine(self, topic: QuarantineTopic, rejected_rows: DataFrame) -> None:
        """Quarantine rejected rows, skipping those already stored by an earlier run."""
        quarantine(self.spark, self.path, topic).add(rejected_rows, self.name)


@contextmanager
def job_run(spark: SparkSession, path: str, job: str) -> Iterator[Run]:
    """Run a job on the table at ``path`` and journal its final status, ``ok`` or ``error``."""
    run = Run(spark, path, new_batch_name())
    entry = {"job": job, "started_at": datetime.now(UTC), "status": "ok"}
    try:
        with scratch_scope(spark):
            yield run
    except BaseException as error:
        entry |= {"status": "error", "error": f"{type(error).__name__}: {error}"}
        raise
    finally:
        log.info("%s ended %s", job, entry["status"])
        run.note("runs", entry | {"finished_at": datetime.now(UTC)}, RUNS_SCHEMA)
