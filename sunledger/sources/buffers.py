"""Read and manage collector buffers, which hold one small file per poll.

A fleet's buffers are laid out as ``site_id=<s>/gateway_id=<g>/<folder>/<file>``. The buffer of a
single collector may omit the first two levels, in which case its site and gateway default to 0.

Spark's file sources keep the whole listing on the driver, and skip empty files and names that
start with ``_`` or ``.``. A fleet has too many files for that and must account for all of them,
so the listing is built as a DataFrame on the executors and filtered before any file is read.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.file_names import is_poll_file, name_stem, poll_time_from_name
from sunledger.operators.joins import repartition_for_parallelism
from sunledger.schema import DEFAULT_ORIGIN
from sunledger.scratch import materialise
from sunledger.sources import file_tasks
from sunledger.sources.filesystem import FileSystem

RETIRED = "_retired"

_FILES_PER_TASK = 10_000


def path_columns(path: Column) -> dict[str, Column]:
    """Parse the gateway, site, folder and file name from a buffer path.

    A non-numeric ID raises an error, as polls from different gateways would be indistinguishable.
    """

    def parse_id(name: str) -> Column:
        digits = F.regexp_extract(path, rf"(?:\A|/){name}=(-?[0-9]+)/", 1)
        parse_error = F.raise_error(
            F.concat(F.lit(f"The {name} is not a 64-bit integer in "), path)
        )
        has_segment = path.rlike(rf"(?:\A|/){name}=[^/]*/")
        parsed_id = F.coalesce(digits.try_cast("long"), parse_error)
        return F.when(has_segment, parsed_id).otherwise(DEFAULT_ORIGIN)

    segments = F.split(path, "/")
    return {
        "gateway_id": parse_id("gateway_id"),
        "site_id": parse_id("site_id"),
        "folder": F.coalesce(F.try_element_at(segments, F.lit(-2)), F.lit("")),
        "file_name": F.element_at(segments, -1),
    }


def as_polls(files: DataFrame) -> DataFrame:
    """Convert poll files with a ``body`` to the landed poll schema, plus ``folder``."""
    return files.select(
        "gateway_id",
        "site_id",
        "folder",
        F.col("file_name").alias("source_file"),
        poll_time_from_name(F.col("file_name")).alias("poll_time"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        "body",
    )


class Buffers:
    """The collector buffers under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._fs = FileSystem(spark, path)
        self.path = self._fs.qualified(path)
        self._n_listed = 0

    def files(self) -> DataFrame:
        """List all current files with their gateway, site, folder, name, relative ``path`` and size.

        The listing is materialised, so a job reads and retires exactly these files even while
        collectors add new ones.
        """
        if not self._fs.exists(self.path):
            raise FileNotFoundError(f"{self.path} does not exist")
        if not self._fs.is_folder(self.path):
            raise NotADirectoryError(f"{self.path} is not a folder")
        entries = self.spark.range(1, numPartitions=1).select(
            F.lit("").alias("path"), F.lit(None).cast("long").alias("file_bytes")
        )
        sites = self._descend(entries).filter(F.col("path") != RETIRED)
        gateways = self._descend(repartition_for_parallelism(sites, "path"))
        files = self._descend(
            repartition_for_parallelism(gateways, "path"), recursive=True
        )
        observed_files = files.observe(
            observation := Observation(), F.count("*").alias("n_files")
        )
        listing = materialise(observed_files.withColumns(path_columns(F.col("path"))))
        self._n_listed = observation.get["n_files"]
        return listing

    def poll_files(self) -> DataFrame:
        """List only the poll files."""
        return self.files().filter(is_poll_file(F.col("file_name")))

    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add each file's decompressed text as ``body``, or null if the file is corrupt.

        A few hours of files from one folder share a partition, so they can be deduplicated locally.
        """
        schema = files.withColumn("body", F.lit(None).cast("string")).schema
        read = partial(file_tasks.read_bodies, self.path)
        return self._deal(files, name_stem(F.col("path"))).mapInArrow(read, schema)

    def polls(self, files: DataFrame | None = None) -> DataFrame:
        """Read polls from ``files``. By default, read all poll files and raise if there are none."""
        if files is None:
            files = self.poll_files()
            if files.isEmpty():
                raise FileNotFoundError(f"{self.path} holds no .json or .json.gz file")
        return as_polls(self.with_bodies(files))

    def retire(self, files: DataFrame, batch: str) -> int:
        """Move files to ``_retired/<batch>``, where they are retained but ignored by all jobs."""
        move = partial(file_tasks.move_files, self.path, f"{RETIRED}/{batch}")
        return run_file_task(
            self._deal(files.select("path"), name_stem(F.col("path"))), move
        )

    def seal(self, files: DataFrame, new_name: str) -> int:
        """Rename the parent folders of ``files`` to ``new_name``.

        None of the affected gateways may already have a folder with that name. Collectors
        continue writing to a new, empty folder under the original name.
        """
        folders = files.select(
            F.regexp_replace("path", r"/[^/]*\z", "").alias("path")
        ).distinct()
        rename = partial(file_tasks.seal_folders, self.path, new_name)
        return run_file_task(repartition_for_parallelism(folders, "path"), rename)

    def unpack(self, buffer_files: DataFrame) -> int:
        """Write each row's ``content`` to the path for its gateway, site, folder and file name."""
        self._fs.make_folder(self.path)
        gateway_dir = F.format_string(
            "site_id=%s/gateway_id=%s", "site_id", "gateway_id"
        )
        files = buffer_files.select(
            gateway_dir.alias("home"), "folder", "file_name", "content"
        )
        write = partial(file_tasks.write_files, self.path)
        return run_file_task(
            repartition_for_parallelism(files, "home", name_stem(F.col("file_name"))),
            write,
        )

    def _deal(self, files: DataFrame, key: Column | str) -> DataFrame:
        """Repartition files by ``key``, scaling the task count to the latest listing's size."""
        return repartition_for_parallelism(
            files, key, min_tasks=self._n_listed // _FILES_PER_TASK
        )

    def _descend(self, entries: DataFrame, recursive: bool = False) -> DataFrame:
        list_entries = partial(file_tasks.list_entries, self.path, recursive)
        return entries.mapInArrow(list_entries, "path string, file_bytes long")


def run_file_task(files: DataFrame, task_fn: Callable) -> int:
    """Run a write or move function from ``file_tasks`` and return the number of items processed."""
    return (
        files.mapInArrow(task_fn, "n_files long").agg(F.sum("n_files")).first()[0] or 0
    )
