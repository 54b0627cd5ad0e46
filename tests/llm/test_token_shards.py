"""Test wavelet shards against NumPy arrays and tokenised corpora against the tokenizers library."""

import io

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sunledger.llm import batches
from sunledger.llm.token_shards import write_token_shards
from sunledger.llm.vocabularies import WORD_BPE, vocabulary_path
from sunledger.llm.wavelet import ShardReader, write_shard
from tests.llm.corpus import make_edge_case_rows, as_multiset, documents


@pytest.mark.parametrize(
    ("n_tokens", "n_ids"),
    [(1, 1), (1000, 2), (65_536, 256), (200_001, 49_408), (70_000, 200_000)],
)
def test_shard_queries_match_numpy_array(n_tokens, n_ids):
    rng = np.random.default_rng(n_tokens)
    tokens = ((rng.zipf(1.2, n_tokens) * 7919) % n_ids).astype(
        np.min_scalar_type(n_ids - 1)
    )
    file = io.BytesIO()
    write_shard(
        file, pa.array([None, 5], pa.int64()), np.array([1, n_tokens - 1]), tokens
    )
    shard = ShardReader(io.BytesIO(file.getvalue()))

    assert shard.doc_ids.to_pylist() == [None, 5]
    assert np.array_equal(shard.tokens(), tokens)
    positions = np.append(rng.integers(0, n_tokens, 50), [0, n_tokens - 1])
    assert np.array_equal(shard.access(positions), tokens[positions])
    start, stop = n_tokens // 3, n_tokens // 2
    for token in [*tokens[positions[:8]].tolist(), n_ids - 1, n_ids, 1 << 30, -1]:
        assert np.array_equal(shard.occurrences(token), np.flatnonzero(tokens == token))
        assert shard.count(token, start, stop) == np.sum(tokens[start:stop] == token)


def test_reader_rejects_non_shard_file():
    with pytest.raises(ValueError, match="Not a token shard"):
        ShardReader(io.BytesIO(b"PAR1" * 20))


def test_word_encoder_is_consistent_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 60)

    def encode_letters(texts):
        codes = [list(text.replace(" ", "").encode()) for text in texts]
        return pa.array(codes, pa.list_(pa.int32()))

    cached_encoder = batches.CachedWordEncoder(encode_letters)
    for texts in (["a bb", ""], [" bb ccc "], ["dddd a", "a"], ["bb"]):
        assert cached_encoder(pa.array(texts)) == encode_letters(texts)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_corpus_round_trips_and_is_searchable(spark, tmp_path, name):
    path = vocabulary_path(name)
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(path)
    docs = documents(spark, rows, "ids", "start")
    shards = write_token_shards(docs, str(tmp_path), path, 2, shard_tokens=50)

    stored_docs = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert as_multiset((row.doc_id, row.ids) for row in stored_docs) == as_multiset(
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in rows
    )
    assert [row.doc_id for row in stored_docs] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    lengths = [len(row.ids) for row in stored_docs]
    assert [row[1:3] for row in stored_docs] == list(
        zip(np.cumsum([0, *lengths]), lengths)
    )

    corpus = [token for row in stored_docs for token in row.ids]
    assert dict(shards.count([2, 60_000]).collect()) == {2: corpus.count(2), 60_000: 0}
    eos_occurrences = [
        (r.start + i, r.doc_id, i)
        for r in stored_docs
        for i, n in enumerate(r.ids)
        if n == 2
    ]
    assert as_multiset(shards.find(2).collect()) == as_multiset(eos_occurrences)
    positions_df = spark.range(-97, len(corpus) + 200, 97).toDF("position")
    assert dict(shards.tokens_at(positions_df).collect()) == dict(
        list(enumerate(corpus))[::97]
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path), vocabulary_path(WORD_BPE), 2
    )
    assert shards.documents().count() == 0
