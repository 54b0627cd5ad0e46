"""Utilities for processing text in size-bounded Arrow batches and encoding words as arrays."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import sunledger
from sunledger.scratch import new_folder
from sunledger.sources.filesystem import FileSystem

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2 << 20
_MEMO_BYTES, _MEMO_SLICES = 64 << 20, 1000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet = WeakSet()
_worker_cache: dict[tuple, object] = {}


def _distribute_package(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those that start later."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(sunledger.__file__).parent
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        path = new_folder(spark, "code") + ".zip"
        FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields the columns of ``ddl`` as arrays or lists.

    Spark holds several copies of each batch off-heap, so a batch size limit is set if the session
    has none. The setting is not restored because the result is evaluated lazily.
    """
    spark = df.sparkSession
    _distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(to_arrow_array, columns, schema.types)), schema=schema
            )
        # Return unused memory to the OS, since the worker is idle until its next task.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def cached_on_worker[Value](factory: Callable[..., Value], *args: object) -> Value:
    """Return ``factory(*args)``, cached across tasks. Each worker keeps only the latest entry."""
    key = factory, *args
    if key not in _worker_cache:
        _worker_cache.clear()
        gc.collect()
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


def split_batches(
    batches: Batches, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of about ``size`` bytes or list elements of ``column``.

    A slice may exceed its target size by one row.
    """
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())
        split_points = np.linspace(
            0, offsets[-1], max(round(offsets[-1] / size), 1), endpoint=False
        )
        for start, stop in pairwise(
            np.union1d(np.searchsorted(offsets, split_points), [batch.num_rows])
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Batches, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate slices from :func:`split_batches` until they reach ``size`` bytes.

    Intended for operations with high per-batch overhead.
    """
    pending, n_bytes = [], 0
    for batch in split_batches(batches, column):
        pending.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= size:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets; the inverse of :func:`flat`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack_lists(lists: pa.ListArray, dtype: str = "<u4") -> pa.BinaryArray:
    """Serialise each list of integers to bytes, as little-endian uint32 by default."""
    values, offsets = flat(lists)
    offsets_buffer = pa.array(offsets * np.dtype(dtype).itemsize, pa.int32()).buffers()[
        1
    ]
    buffers = [None, offsets_buffer, pa.py_buffer(values.astype(dtype))]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def unpack_lists(
    blobs: pa.BinaryArray, dtype: str = "<u4"
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of :func:`pack_lists` into flattened values and offsets."""
    chunks = [blob or b"" for blob in blobs.to_pylist()]
    offsets = (
        lengths_to_offsets([len(chunk) for chunk in chunks]) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(chunks), dtype), offsets


class CachedWordEncoder:
    """Encodes texts as numbers word by word, caching the encoding of each word.

    Texts are split on ASCII whitespace. ``encode_words`` returns a list of numbers for each input
    word. The cache is cleared whenever it exceeds a fixed size.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]):
        self._convert = encode_words
        self._forget()

    def _forget(self) -> None:
        self._known = self._converted(pa.array([], pa.string()))

    def _converted(self, words: pa.StringArray) -> pa.Table:
        return pa.table({"word": words, "numbers": self._convert(words.to_pylist())})

    def _look_up(self, unique_words: pa.StringArray) -> pa.ListArray:
        # Probe with the cached words so the hash table is built on the much smaller input set.
        match_indices = pc.index_in(self._known["word"], value_set=unique_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_entries = self._converted(unique_words.take(miss_indices))
        chunks = [
            *self._known["numbers"].filter(match_indices.is_valid()).chunks,
            *new_entries["numbers"].chunks,
        ]
        self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(chunks).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        if (
            self._known.nbytes > _MEMO_BYTES
            or self._known["word"].num_chunks > _MEMO_SLICES
        ):
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.flatten().dictionary_encode()
        encodings = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return to_list_array(
            encodings.flatten(), list_offsets(encodings)[list_offsets(words)]
        )
