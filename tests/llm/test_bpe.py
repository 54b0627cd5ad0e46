"""Test the prefix encoder against reference BPE, and the codec against the tokenizers library."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunledger.llm import bpe
from sunledger.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.llm.corpus import make_edge_case_rows, as_multiset, documents


def reference_bpe_merge(word, merges):
    symbols = list(word)
    while ranked := [
        (merges.index(p), i) for i, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        _, index = min(ranked)
        symbols[index : index + 2] = ["".join(symbols[index : index + 2])]
    return symbols


@settings(max_examples=400, deadline=None)
@given(st.randoms(use_true_random=False), st.text("ab", min_size=1, max_size=30))
def test_prefix_encoder_matches_reference_for_random_merges(rng, word):
    tokens, merges = ["a", "b"], []
    for _ in range(12):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    encoder = bpe.PrefixEncoder(
        {token: i for i, token in enumerate(tokens)}, merges, ""
    )
    assert [tokens[i] for i in encoder.encode(word)] == reference_bpe_merge(
        word, merges
    )


@pytest.fixture(scope="module")
def codec_and_library():
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    return bpe.Codec(tokenizer.to_str()), tokenizer


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(), max_size=4))
def test_codec_matches_tokenizers_for_arbitrary_text(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_dataframe_encode_and_decode_match_tokenizers(spark, name):
    path = vocabulary_path(name)
    rows = make_edge_case_rows(["a" * 33 + " " + "!" * 70])
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    encoded_df = bpe.encode(documents(spark, rows, "ids"), path)
    assert as_multiset(encoded_df.collect()) == as_multiset(expected_ids)
    expected_texts = [
        (n, tokenizer.decode(ids, skip_special_tokens=False)) for n, ids in expected_ids
    ]
    assert as_multiset(bpe.decode(encoded_df, path).collect()) == as_multiset(
        expected_texts
    )


def test_skips_unknown_ids_and_handles_empty_input(spark):
    path = vocabulary_path(WORD_BPE)
    rows = [(1, None), (2, [0, None, -5, 10**9, 1]), (3, [])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    assert dict(decoded_df.collect()) == {1: "", 2: '! "', 3: ""}
    assert bpe.round_trip(documents(spark, []), path).count() == 0


def test_codec_rejects_model_with_dropout(codec_and_library):
    tokenizer_config = json.loads(codec_and_library[1].to_str())
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(tokenizer_config))


def test_encodes_invalid_utf8_as_replacement_character(spark, codec_and_library):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff' AS string) AS text")
    assert bpe.encode(docs_df, vocabulary_path(WORD_BPE)).first().ids == (
        codec_and_library[1].encode("a\ufffd").ids
    )
