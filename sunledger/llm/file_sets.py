"""Manifest-based commit protocol for custom file formats, tolerant of failed or duplicate tasks.

Each task attempt writes uniquely named files and reports their names. Spark commits the entries
from one attempt per task as the folder's manifest, and readers only load the files listed in it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.sources.file_tasks import locate
from sunledger.sources.filesystem import FileSystem, write_parquet

_MANIFEST = "_manifest"


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return FileSystem(spark, folder).exists(f"{folder}/{_MANIFEST}")


def commit_files(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks, commit each ``file_name`` they report, and return the manifest.

    Fails without writing anything if the folder already has a manifest.
    """
    write_parquet(manifest_df, f"{folder}/{_MANIFEST}")
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest entry for each committed file, with its fully qualified ``path``."""
    root = FileSystem(spark, folder).qualified(folder)
    manifest_df = spark.read.parquet(f"{root}/{_MANIFEST}/*.parquet")
    return manifest_df.withColumn("path", F.concat(F.lit(f"{root}/"), "file_name"))


@contextmanager
def new_file(
    folder: str, stem: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file from within a task and yield its name and output stream.

    The file stays hidden until the write completes.
    """
    fs, base = locate(folder)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    fs.create_dir(base)
    with fs.open_output_stream(
        f"{base}/.{name}", compression=None, buffer_size=1 << 20
    ) as stream:
        yield name, stream
    fs.move(f"{base}/.{name}", f"{base}/{name}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads from within a task."""
    fs, fs_path = locate(path)
    return fs.open_input_file(fs_path)
