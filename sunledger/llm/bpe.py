"""Byte-pair encoding (BPE) using dynamic programming over prefixes, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*: encoding their concatenated text returns the same two tokens. Each prefix of a word
therefore has a unique last token: the token ending at that position that is compatible with the
last token of the preceding prefix. An Aho-Corasick automaton finds the tokens ending at each
position, so a single pass fills the last-token table and backtracking recovers the token IDs.
Runtime is linear in the word length.

Normalisation and pre-tokenisation follow the rules in the tokenizer file.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from sunledger.llm.batches import (
    Batches,
    CachedWordEncoder,
    cached_on_worker,
    list_offsets,
    map_batches,
    to_list_array,
    pack_lists,
    split_batches,
)
from sunledger.llm.columns import select_id_and_text
from sunledger.llm.vocabularies import broadcast_vocabulary, ignores_whitespace

# All byte-level symbols are below this code point. It is added to a symbol to mark end of word.
_WORD_END_SHIFT = 0x200
_MAX_CACHED_LENGTH = 64


class PrefixEncoder:
    """Encodes individual words in the byte-level alphabet using a list of BPE merges."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ):
        self._marks_word_end = bool(end_of_word_suffix)
        self._pair_ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # For each token reachable by merging: (rank of its final merge, left token, right token).
        self._origins = [(-1, -1, -1)] * (max(vocabulary.values()) + 1)
        patterns = {}
        for text, token in vocabulary.items():
            if len(text) == 1:
                patterns[token] = text
            elif end_of_word_suffix and text[1:] == end_of_word_suffix:
                patterns[token] = chr(ord(text[0]) + _WORD_END_SHIFT)
        defined_tokens = set(patterns)
        for rank, (left_text, right_text) in enumerate(merges):
            left, right = vocabulary[left_text], vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            if not defined_tokens.issuperset((left, right)):
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes"
                )
            defined_tokens.add(token)
            if (
                left in patterns
                and right in patterns
                and self._stay_apart(left, right, rank)
            ):
                patterns[token] = patterns[left] + patterns[right]
                self._origins[token] = rank, left, right
        self._automaton = ahocorasick.Automaton()
        for token, pattern in patterns.items():
            self._automaton.add_word(pattern, (token, len(pattern)))
        self._automaton.make_automaton()
        self._compatible = lru_cache(maxsize=1 << 18)(self._stay_apart)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the token boundary.

        Undoes the merges that produced the two tokens in reverse order. At each step, the pair
        at the boundary must not have a merge that precedes the one just undone. Merges of equal
        rank apply left to right.
        """
        while self._pair_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token IDs for a non-empty word."""
        if self._marks_word_end:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
        last_tokens: list = [None] * len(word)
        is_compatible = self._compatible
        for end, match in self._automaton.iter(word):
            if last_tokens[end] is None:
                prev_end = end - match[1]
                if prev_end < 0 or is_compatible(last_tokens[prev_end][0], match[0]):
                    last_tokens[end] = match
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]


class Codec:
    """Encodes and decodes text columns according to a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_supported(config)
        model = config["model"]
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._encode_long_word = encoder.encode
        self._encode_word = lru_cache(maxsize=1 << 16)(encoder.encode)
        self._normalise = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._cut = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = hf_tokenizer.decoder
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_text = {
            token: text for text, token in (model["vocab"] | self._added).items()
        }
        self._token_texts = pa.array(
            map(id_to_text.get, range(max(id_to_text) + 1)), pa.string()
        )
        self._memo = (
            CachedWordEncoder(self._encode_each)
            if ignores_whitespace(hf_tokenizer)
            else None
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word, _ in self._cut(self._normalise(part)):
                    is_long = len(word) > _MAX_CACHED_LENGTH
                    ids += (
                        self._encode_long_word(word)
                        if is_long
                        else self._encode_word(word)
                    )
        return ids

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            map(self._encode_text, texts), pa.list_(pa.int32()), size=len(texts)
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        return self._memo(texts) if self._memo else self._encode_each(texts.to_pylist())

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten()
        offsets = list_offsets(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._token_texts))
        )
        tokens = self._token_texts.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            n_known = pc.cumulative_sum(tokens.is_valid().cast(pa.int64()))
            offsets = pa.concat_arrays([pa.array([0]), n_known]).to_numpy()[offsets]
            tokens = tokens.drop_null()
        if self._decoder is None:
            return pc.binary_join(to_list_array(tokens, offsets), " ")
        return pa.array(
            map(self._decoder.decode, to_list_array(tokens, offsets).to_pylist()),
            pa.string(),
        )


def _require_supported(config: dict) -> None:
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model.get("type", "BPE") != "BPE" or any(
        model.get(option) for option in options
    ):
        raise ValueError(f"Only BPE models without {', '.join(options)} are supported")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    symbols = [
        byte + suffix
        for byte in pre_tokenizers.ByteLevel.alphabet()
        for suffix in suffixes
    ]
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
    if not is_byte_level or not all(symbol in model["vocab"] for symbol in symbols):
        raise ValueError(
            "Only byte-level vocabularies that hold every byte are supported"
        )
    options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    )
    if any(token[option] for token in config["added_tokens"] for option in options):
        raise ValueError(f"Added tokens with {', '.join(options)} are not supported")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenise each row without a shuffle, returning ``doc_id`` and the token ``ids``.

    No special tokens are inserted, and no padding or truncation is applied. Null and empty texts
    produce an empty list. Duplicate rows and null document IDs are preserved, and empty input
    produces empty output. Other columns are ignored.
    """
    encode_fn = partial(
        _encode, broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    )
    return map_batches(
        select_id_and_text(docs), encode_fn, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    If the tokenizer file has no decoder, tokens are joined with spaces. Null and unknown token IDs
    are skipped, and a null list decodes to an empty string.
    """
    decode_fn = partial(
        _decode, broadcast_vocabulary(encoded.sparkSession, tokenizer_path)
    )
    ids_df = encoded.select("doc_id", F.col("ids").cast("array<long>").alias("ids"))
    return map_batches(ids_df, decode_fn, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to inspect how a tokenizer alters a corpus.

    Returns ``doc_id``, the ``ids`` packed as little-endian unsigned 32-bit integers, and the
    ``decoded`` text.
    """
    round_trip_fn = partial(
        _round_trip, broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    )
    return map_batches(
        select_id_and_text(docs),
        round_trip_fn,
        "doc_id long, ids binary, decoded string",
    )


def _encode(tokenizer: Broadcast, batches: Batches) -> Iterator[Sequence]:
    for batch in split_batches(batches, "text"):
        yield batch["doc_id"], cached_on_worker(Codec, tokenizer.value).encode(
            batch["text"]
        )


def _decode(tokenizer: Broadcast, batches: Batches) -> Iterator[Sequence]:
    for batch in split_batches(batches, "ids", 1 << 20):
        yield batch["doc_id"], cached_on_worker(Codec, tokenizer.value).decode(
            batch["ids"]
        )


def _round_trip(tokenizer: Broadcast, batches: Batches) -> Iterator[Sequence]:
    for doc_ids, ids in _encode(tokenizer, batches):
        yield doc_ids, pack_lists(ids), cached_on_worker(Codec, tokenizer.value).decode(
            ids
        )
