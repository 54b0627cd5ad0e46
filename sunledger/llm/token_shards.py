"""Write and query a tokenised corpus stored as a directory of wavelet-matrix shards.

The corpus is one sequence of token ids, with documents concatenated in ascending ``doc_id`` order.
Documents never span shards. See :mod:`sunledger.llm.wavelet` for the shard format.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm import file_sets
from sunledger.llm.batches import (
    Batches,
    CachedWordEncoder,
    flat,
    cached_on_worker,
    map_batches,
    to_list_array,
    lengths_to_offsets,
    pack_lists,
    split_batches,
)
from sunledger.llm.columns import select_id_and_text
from sunledger.llm.vocabularies import broadcast_vocabulary, ignores_whitespace
from sunledger.llm.wavelet import ShardReader, write_shard
from sunledger.sources.filesystem import FileSystem

_SHARDS_SCHEMA = "file_name string, part int, number int, n_docs long, n_tokens long"
_WORDS_PER_CALL = 256
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_TASK = 16 << 20


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_tokens: int = 8 << 20,
) -> "TokenShards":
    """Tokenise each text in full, append ``end_id``, and write the shards to a new directory.

    A shard is closed after the document that brings it to at least ``shard_tokens``, regardless of
    that document's length. Every row is a document, and a null or empty text is encoded as just
    ``end_id``. Null ids sort first, and rows with the same id are ordered by a hash of their text.
    Other columns are ignored, and empty input produces no shards.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"{end_id} is not a token id")
    spark = docs.sparkSession
    folder = FileSystem(spark, folder).qualified(folder)
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer = broadcast_vocabulary(spark, tokenizer_path)
    write_fn = partial(_write_shards, folder, tokenizer, end_id, shard_tokens)
    file_sets.commit_files(map_batches(sorted_docs, write_fn, _SHARDS_SCHEMA), folder)
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for :func:`write_token_shards` output. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self._manifest = file_sets.read_manifest(spark, folder)

    def shards(self) -> DataFrame:
        """Return each shard's ``path``, ``n_docs``, ``n_tokens`` and ``start`` position."""

        def tokens_before(window: WindowSpec) -> Column:
            preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
            return F.coalesce(F.sum("n_tokens").over(preceding_rows), F.lit(0))

        # Aggregate first so that the unpartitioned window processes only one row per write task.
        partitions = self._manifest.groupBy("part").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        partitions = partitions.select(
            "part", tokens_before(Window.orderBy("part")).alias("part_start")
        )
        start = F.col("part_start") + tokens_before(
            Window.partitionBy("part").orderBy("number")
        )
        return self._manifest.join(partitions, "part").select(
            "path", "n_docs", "n_tokens", start.alias("start")
        )

    def documents(self, *, as_bytes: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, end id included.

        With ``as_bytes``, ids are packed as little-endian uint32 bytes instead of an array.
        """
        ids_type = "binary" if as_bytes else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        return self._map_shards(
            self.shards(), partial(_read_documents, as_bytes), schema
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` per ``token``, using two rank queries per bit plane and shard."""
        count_fn = partial(_count_tokens, sorted(set(tokens)))
        counts = self._map_shards(self.shards(), count_fn, "token long, n long")
        return counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def find(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and ``doc_offset`` of each occurrence of a token."""
        schema = "position long, doc_id long, doc_offset long"
        return self._map_shards(
            self.shards(), partial(_find_occurrences, token), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct ``position``, skipping out-of-range positions."""

        def to_bucket(position: Column) -> Column:
            return F.call_function("div", position, F.lit(_TOKENS_PER_BATCH))

        position = F.col("position").cast("long")
        start = F.col("start")
        requested = positions.groupBy(to_bucket(position).alias("stretch")).agg(
            F.collect_set(position).alias("positions")
        )
        buckets = F.sequence(to_bucket(start), to_bucket(start + F.col("n_tokens") - 1))
        lookups = (
            self.shards()
            .withColumn("stretch", F.explode(buckets))
            .join(requested, "stretch")
        )
        return self._map_shards(lookups, _read_tokens_at, "position long, token int")

    def _map_shards(self, shards: DataFrame, visit: Callable, schema: str) -> DataFrame:
        n_tokens = self._manifest.agg(F.sum("n_tokens")).first()[0] or 0
        repartitioned = shards.repartition(1 + n_tokens // _TOKENS_PER_TASK)
        return map_batches(repartitioned, partial(_visit_shards, visit), schema)


def _visit_shards(visit: Callable, batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        for index in range(batch.num_rows):
            (row,) = batch.slice(index, 1).to_pylist()
            with file_sets.open_file(row["path"]) as file:
                yield from visit(ShardReader(file), row)


def _read_documents(
    as_bytes: bool, shard: ShardReader, row: dict
) -> Iterator[Sequence]:
    columns = {
        "doc_id": shard.doc_ids,
        "start": row["start"] + shard.doc_offsets[:-1],
        "n_tokens": np.diff(shard.doc_offsets),
        "ids": to_list_array(shard.tokens(), shard.doc_offsets),
    }
    for batch in split_batches([pa.record_batch(columns)], "ids", _TOKENS_PER_BATCH):
        yield *batch.columns[:-1], (
            pack_lists(batch["ids"]) if as_bytes else batch["ids"]
        )


def _count_tokens(
    tokens: list[int], shard: ShardReader, row: dict
) -> Iterator[Sequence]:
    yield tokens, [shard.count(token) for token in tokens]


def _find_occurrences(token: int, shard: ShardReader, row: dict) -> Iterator[Sequence]:
    offsets = shard.occurrences(token)
    doc_indices = np.searchsorted(shard.doc_offsets, offsets, "right") - 1
    yield row["start"] + offsets, shard.doc_ids.take(
        doc_indices
    ), offsets - shard.doc_offsets[doc_indices]


def _read_tokens_at(shard: ShardReader, row: dict) -> Iterator[Sequence]:
    offsets = np.array(row["positions"], np.int64) - row["start"]
    offsets = offsets[(offsets >= 0) & (offsets < shard.n_tokens)]
    yield row["start"] + offsets, shard.access(offsets)


def _load_encoder(tokenizer_file: str) -> Callable[[pa.StringArray], pa.ListArray]:
    """Return a function that encodes texts as token ids."""
    tokenizer = Tokenizer.from_str(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, lengths = [], [np.zeros(0, np.int64)]
        for chunk in batched(words, _WORDS_PER_CALL):
            encoding = encode(chunk, is_pretokenized=True)
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        return to_list_array(
            pa.array(ids, pa.int32()), lengths_to_offsets(np.concatenate(lengths))
        )

    def encode_texts(texts: pa.StringArray) -> pa.ListArray:
        ids_per_text = [
            np.array(encode(text).ids, np.int32) for text in texts.to_pylist()
        ]
        return pa.array(ids_per_text, pa.list_(pa.int32()))

    return (
        CachedWordEncoder(encode_words)
        if ignores_whitespace(tokenizer)
        else encode_texts
    )


def _tokenise_batches(
    tokenizer: Broadcast, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, offsets = flat(
            cached_on_worker(_load_encoder, tokenizer.value)(batch["text"])
        )
        terminated_ids = to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": terminated_ids})


def _group_into_shards(documents: Batches, shard_tokens: int) -> Iterator[list[tuple]]:
    """Group documents into shards, each a list of ``(doc_ids, lengths, tokens)`` chunks."""
    chunks, remaining_capacity = [], shard_tokens
    for batch in documents:
        while batch.num_rows:
            ids, offsets = flat(batch["ids"])
            n_docs = min(np.searchsorted(offsets, remaining_capacity), batch.num_rows)
            tokens = ids[: offsets[n_docs]]
            downcast = tokens.astype(np.min_scalar_type(tokens.max()))
            chunks.append(
                (batch["doc_id"][:n_docs], np.diff(offsets[: n_docs + 1]), downcast)
            )
            batch = batch.slice(n_docs)
            remaining_capacity = remaining_capacity - len(tokens)
            if remaining_capacity <= 0:
                yield chunks
                chunks, remaining_capacity = [], shard_tokens
    if chunks:
        yield chunks


def _write_shards(
    folder: str, tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[Sequence]:
    partition_id = TaskContext.get().partitionId()
    shards = _group_into_shards(
        _tokenise_batches(tokenizer, end_id, batches), shard_tokens
    )
    for shard_index, chunks in enumerate(shards):
        doc_ids, lengths, tokens = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        lengths = np.concatenate(lengths)
        with file_sets.new_file(
            folder, f"tokens-{partition_id:05}-{shard_index:04}", ".wavelet"
        ) as (name, out):
            write_shard(out, doc_ids, lengths, np.concatenate(tokens))
        yield [name], [partition_id], [shard_index], [len(doc_ids)], [lengths.sum()]
