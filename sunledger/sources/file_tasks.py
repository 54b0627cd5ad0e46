"""Executor-side operations on buffer files: list, read, decompress, write and move.

Python tasks cannot access Hadoop's file systems, so they use Arrow's: local and mounted
directories, HDFS, S3, GCS and Azure. Every operation is safe to retry.
"""

import gzip
import posixpath
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_FILES_PER_BATCH = 1000
_FOLDER_CACHE_SIZE = 10_000


def locate(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@=')}")


def decode(name: str, content: bytes) -> str | None:
    """Decode a poll file to text. Return None if it has invalid gzip or UTF-8 data."""
    try:
        return (gzip.decompress(content) if name.endswith(".gz") else content).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def list_entries(root: str, recursive: bool, batches: Batches) -> Batches:
    """Expand each directory into its children, or into all files below it if ``recursive``.

    Each entry has a ``path`` and a size in ``file_bytes``, which is null for directories.
    """
    fs, base = locate(root)
    for batch in batches:
        is_folder = batch["file_bytes"].is_null()
        yield batch.drop_null()
        for folder in batch["path"].filter(is_folder).to_pylist():
            selector = arrow_fs.FileSelector(
                posixpath.join(base, folder), allow_not_found=True, recursive=recursive
            )
            entries = [
                {"path": entry.path[len(base) :].lstrip("/"), "file_bytes": entry.size}
                for entry in fs.get_file_info(selector)
                if entry.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def read_bodies(root: str, batches: Batches) -> Batches:
    """Add a ``body`` column with the decoded contents of the file at each ``path``."""
    fs, base = locate(root)
    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            bodies = []
            for path in files["path"].to_pylist():
                with fs.open_input_stream(f"{base}/{path}", compression=None) as stream:
                    bodies.append(decode(path, stream.read()))
            yield files.append_column("body", pa.array(bodies, pa.string()))


def write_files(root: str, batches: Batches) -> Batches:
    """Write each ``content`` to ``<home>/<folder>/<file_name>``."""
    fs, base = locate(root)
    make_folder = lru_cache(_FOLDER_CACHE_SIZE)(fs.create_dir)
    for batch in batches:
        for file in batch.to_pylist():
            for name in (file["folder"], file["file_name"]):
                if name in ("", ".", "..") or "/" in name:
                    raise ValueError(f"{name!r} is not a valid file or folder name")
            folder = f"{base}/{file['home']}/{file['folder']}"
            make_folder(folder)
            with fs.open_output_stream(
                f"{folder}/{file['file_name']}", compression=None
            ) as out:
                out.write(file["content"])
        yield pa.record_batch({"n_files": [batch.num_rows]})


def seal_folders(root: str, name: str, batches: Batches) -> Batches:
    """Rotate the directory at each ``path``: rename it to ``name`` and recreate it empty."""
    fs, base = locate(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            folder = f"{base}/{path}"
            sealed_path = posixpath.join(posixpath.dirname(folder), name)
            if fs.get_file_info(sealed_path).type == arrow_fs.FileType.NotFound:
                fs.move(folder, sealed_path)
            fs.create_dir(folder)
        yield pa.record_batch({"n_files": [batch.num_rows]})


def move_files(root: str, destination: str, batches: Batches) -> Batches:
    """Move the file at each ``path`` to the same path under the subdirectory ``destination``."""
    fs, base = locate(root)
    make_folder = lru_cache(_FOLDER_CACHE_SIZE)(fs.create_dir)
    for batch in batches:
        for path in batch["path"].to_pylist():
            target = f"{base}/{destination}/{path}"
            make_folder(posixpath.dirname(target))
            try:
                fs.move(f"{base}/{path}", target)
            except FileNotFoundError:
                moved_by_earlier_attempt = fs.get_file_info(target).is_file
                if not moved_by_earlier_attempt:
                    raise
        yield pa.record_batch({"n_files": [batch.num_rows]})
