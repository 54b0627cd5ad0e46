"""Partitioned Parquet tables with crash-safe writes.

Spark's own ``overwrite`` deletes a partition before its replacement is in place, and its
``append`` can pick up partial output from a killed job. Each change is therefore written to a
staging directory, committed with a single rename, and then moved into the table::

    _staging/<change>   write in progress; uncommitted and ignored by readers
    _pending/<change>   committed; the next writer finishes applying it
    _history/<change>   applied; archives the partitions that it replaced

Stored rows are never physically deleted. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.operators.joins import absent_from
from sunledger.scratch import materialise
from sunledger.session import create_empty_dataframe, limit_split_bytes
from sunledger.sources.filesystem import FileSystem, write_parquet

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ACTIONS = ("replace", "append")

# Each write task sorts its input split, which expands to over ten times its Parquet size.
SORTED_SPLIT_BYTES = 16 * 1024**2

_UNSORTED_WRITE_SETTINGS = {
    # Concurrent writers let a task skip the sort, unless its partition count exceeds this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Row groups are not splittable, and one of the default size may hold gigabytes of text.
    "parquet.block.size": str(4 * 1024**2),
    "parquet.block.row.count.limit": "5000",
}


class PartitionedTable:
    """A table with a declared schema, one row per ``key``, and files sorted by that key.

    A partition is identified by its relative path, such as ``year=2026/month=1``. Partition
    columns are calendar periods, so the partition count does not grow with the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: list[str],
        partition_by: list[str],
    ):
        self.spark = spark
        self.fs = FileSystem(spark, path)
        self.path = self.fs.qualified(path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.partition_by = partition_by
        self._order = list(dict.fromkeys(partition_by + key))

    def partitions(self) -> list[str]:
        """Return the table's partition names without listing their data files."""
        return sorted(
            {name for root in self._roots() for name in self._partitions_in(root)}
        )

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
            )
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        names_df = (
            df.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return sorted(row[0] for row in names_df.collect())

    def files(self, partition: str) -> list[str]:
        """List the data file names in a partition."""
        return self.fs.children(f"{self.path}/{partition}")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default.

        A missing or empty table returns an empty DataFrame with the table's schema. Committed
        changes that have not been applied yet are read directly from ``_pending``.
        """
        requested = None if partitions is None else set(partitions)
        scans, replaced = [], set()
        for root in self._roots():
            available = set(self._partitions_in(root)) - replaced
            if root != self.path and root.endswith("/replace"):
                replaced |= available
            if selected := available if requested is None else available & requested:
                scans.append(self._scan(root, sorted(selected)))
        return reduce(
            lambda a, b: a.union(b),
            scans or [create_empty_dataframe(self.spark, self.schema)],
        )

    def read_files(self, files: Mapping[str, list[str]]) -> DataFrame:
        """Read specific files, given a mapping of partition name to file names."""
        paths = [
            f"{partition}/{name}"
            for partition, names in files.items()
            for name in names
        ]
        return (
            self._scan(self.path, paths)
            if paths
            else create_empty_dataframe(self.spark, self.schema)
        )

    def has_applied(self, change: str) -> bool:
        """Return whether the named change has been applied. Call :meth:`recover` first."""
        return self.fs.exists(f"{self.path}/_history/{change}")

    def append(self, df: DataFrame) -> None:
        """Atomically append rows as new files. The caller must ensure that their keys are new."""
        self._commit({"append": self._in_key_ranges(df)})

    def load(self, df: DataFrame, change: str | None = None) -> None:
        """Bulk append without a shuffle: each task writes a file per partition in its input."""
        self._commit({"append": df}, change=change)

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Any partition listed in ``partitions`` that has no rows in ``df`` is cleared.
        """
        self._commit({"replace": self._in_key_ranges(df)}, partitions)

    def reload(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Like :meth:`replace` without the shuffle, for input that is already well partitioned."""
        self._commit({"replace": df}, partitions)

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key does not already exist in their partition."""
        self.recover()
        existing_df = self.read(self.partitions_of(df))
        new_df = materialise(absent_from(df, existing_df, self.key))
        if not new_df.isEmpty():
            self.append(new_df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key, rewriting only the partitions present in ``df``."""
        self.recover()
        df = materialise(df.select(*self.schema.names))
        if partitions := self.partitions_of(df):
            self.replace(
                df.unionByName(self.read(partitions).join(df, self.key, "left_anti"))
            )

    def exchange(
        self, deletes_df: DataFrame, inserts_df: DataFrame, change: str | None = None
    ) -> None:
        """Delete and insert rows in a single commit.

        Only partitions with deletes are rewritten; inserts into other partitions are appended.
        Passing a ``change`` name makes the call idempotent: it is applied at most once.
        """
        self.recover()
        if change and self.has_applied(change):
            return
        inserts_df = materialise(inserts_df.select(*self.schema.names))
        rewrite_partitions = self.partitions_of(deletes_df)
        needs_rewrite = self.partition_name().isin(rewrite_partitions)
        writes = {}
        if rewrite_partitions:
            retained_df = self.read(rewrite_partitions).join(
                deletes_df.select(*self.key), self.key, "left_anti"
            )
            writes["replace"] = self._in_key_ranges(
                retained_df.unionByName(inserts_df.filter(needs_rewrite))
            )
        if not inserts_df.filter(~needs_rewrite).isEmpty():
            writes["append"] = self._in_key_ranges(inserts_df.filter(~needs_rewrite))
        if writes:
            self._commit(writes, rewrite_partitions, change)

    def recover(self) -> None:
        """Apply any pending commits. Writers call this before reading the table."""
        for change in self.fs.children(f"{self.path}/_pending"):
            pending_dir = f"{self.path}/_pending/{change}"
            history_dir = f"{self.path}/_history/{change}/{uuid.uuid4().hex}"
            self._move_in(pending_dir, history_dir)
            self.fs.move(pending_dir, f"{history_dir}/committed")

    def _in_key_ranges(self, df: DataFrame) -> DataFrame:
        """Repartition by range so large partitions are written in parallel with disjoint key ranges."""
        return df.select(*self.schema.names).repartitionByRange(*self._order)

    def _commit(
        self,
        writes: dict[str, DataFrame],
        partitions_to_clear: Iterable[str] = (),
        change: str | None = None,
    ) -> None:
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        for action, df in writes.items():
            sorted_df = df.select(*self.schema.names).sortWithinPartitions(*self._order)
            with limit_split_bytes(df.sparkSession, SORTED_SPLIT_BYTES):
                write_parquet(sorted_df, f"{staged}/{action}", self.partition_by)
        for partition in partitions_to_clear:
            self.fs.make_folder(f"{staged}/replace/{partition}")
        self._apply(staged, change or uuid.uuid4().hex)

    def _apply(self, staged: str, change: str) -> None:
        self.recover()
        self.fs.move(staged, f"{self.path}/_pending/{change}")
        self.recover()

    def _move_in(self, pending_dir: str, history_dir: str) -> None:
        for partition in self._partitions_in(f"{pending_dir}/append"):
            target_dir = f"{self.path}/{partition}"
            source_dir = f"{pending_dir}/append/{partition}"
            if not self.fs.exists(target_dir):
                self.fs.move(source_dir, target_dir)
            for name in self.fs.children(source_dir):
                if not self.fs.exists(f"{target_dir}/{name}"):
                    self.fs.move(f"{source_dir}/{name}", f"{target_dir}/{name}")
        for partition in self._partitions_in(f"{pending_dir}/replace"):
            target_dir = f"{self.path}/{partition}"
            source_dir = f"{pending_dir}/replace/{partition}"
            if self.fs.exists(target_dir):
                self._set_aside(partition, f"{history_dir}/replaced")
            if self.fs.children(source_dir):
                self.fs.move(source_dir, target_dir)

    def _set_aside(self, partition: str, folder: str) -> None:
        self.fs.move(f"{self.path}/{partition}", f"{folder}/{partition}")

    def _roots(self) -> list[str]:
        pending_dir = f"{self.path}/_pending"
        changes = self.fs.children(pending_dir)
        return [
            *(f"{pending_dir}/{c}/{action}" for c in changes for action in ACTIONS),
            self.path,
        ]

    def _partitions_in(self, root: str) -> list[str]:
        folders = [""]
        for column in self.partition_by:
            folders = [
                f"{folder}{name}/"
                for folder in folders
                for name in self.fs.children(f"{root}/{folder}")
                if name.startswith(f"{column}=")
            ]
        return [folder.rstrip("/") for folder in folders]

    def _scan(self, root: str, subpaths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*[f"{root}/{subpath}" for subpath in subpaths]).select(
            *self.schema.names
        )


class UnsortedTable(PartitionedTable):
    """A table for wide rows, written in input order with small row groups.

    Sorting would make a write task buffer all of its rows. Without it, a task buffers only one
    row group per open file.
    """

    def _commit(
        self,
        writes: dict[str, DataFrame],
        partitions_to_clear: Iterable[str] = (),
        change: str | None = None,
    ) -> None:
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        for action, df in writes.items():
            output_df = df.select(*self.schema.names)
            with _unsorted_write_config(df.sparkSession):
                write_parquet(output_df, f"{staged}/{action}", self.partition_by)
        for partition in partitions_to_clear:
            self.fs.make_folder(f"{staged}/replace/{partition}")
        self._apply(staged, change or uuid.uuid4().hex)


@contextmanager
def _unsorted_write_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the unsorted write settings. The Parquet keys usually start out unset."""
    previous = {key: spark.conf.get(key, None) for key in _UNSORTED_WRITE_SETTINGS}
    try:
        for key, value in _UNSORTED_WRITE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
