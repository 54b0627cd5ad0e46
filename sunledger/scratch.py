"""Intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss, truncates the lineage of iterative jobs, and
gives the planner accurate size statistics for choosing a join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.sources.filesystem import FileSystem, write_parquet

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_root() -> str:
    """Return a temporary directory for local-mode sessions, deleted on process exit."""
    temp_dir = tempfile.mkdtemp(prefix="sunledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique, fully qualified directory URI under the checkpoint directory."""
    root = _get_shared_root(spark)
    return FileSystem(spark, root).qualified(
        f"{root}/sunledger-{purpose}-{uuid.uuid4().hex}"
    )


def _materialise_in_scope(scope: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{scope}/{uuid.uuid4().hex}" if scope else new_folder(spark, "table")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to avoid recomputation.

    Inside :func:`scratch_scope` the table is deleted when the scope exits. Otherwise it stays in
    the checkpoint directory, like Spark's own checkpoints, as the caller may read it at any time.
    """
    return _materialise_in_scope(_scope.get(), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store tables materialised in this context in a new directory that is deleted on exit.

    Yields a function that materialises a result in the parent scope, so it outlives this one.
    """
    materialise_in_parent = partial(_materialise_in_scope, _scope.get())
    scratch_dir = new_folder(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield materialise_in_parent
    finally:
        _scope.reset(token)
        FileSystem(spark, scratch_dir).remove(scratch_dir)
