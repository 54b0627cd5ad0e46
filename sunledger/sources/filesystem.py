"""File and directory operations on any Spark-supported file system, and shared Parquet writers."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import session_settings

_WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimise skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def write_parquet(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> None:
    """Write zstd Parquet with microsecond UTC timestamps. ``path`` must not exist yet."""
    with session_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


def append_parquet(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append zstd Parquet. Tasks commit independently, so a failure may leave partial output."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    with session_settings(rows.sparkSession, _WRITE_SETTINGS):
        writer.parquet(
            path, mode="append", partitionBy=partition_by, compression="zstd"
        )


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Qualify a path with its scheme and authority, so it resolves the same on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return sorted child names, excluding those Spark hides; empty if ``folder`` is absent."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise FileExistsError if the target already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a path recursively. Only use on paths that the caller created in this run."""
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_text_if_any(self, path: str) -> str | None:
        return self.read_text(path) if self.exists(path) else None

    def write_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        self.write_bytes(path, text.encode(), overwrite)
