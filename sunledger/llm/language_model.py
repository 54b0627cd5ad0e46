"""Text scoring with a hidden Markov language model trained on the corpus.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended.
The most frequent tokens each get a dedicated HMM symbol. Every other word, whether or not it was
seen in training, is hashed to a class by its first and last bytes. The HMM emits the class, and the
class emits the word in proportion to its smoothed count::

    p(word | state) = p(class | state) * (c + k) / (class tokens + k * (distinct class words + 1))

This keeps the HMM at a fixed size, while the word count table covers the full vocabulary and stays
distributed. A bounded number of the most frequent words are broadcast and the rest are looked up
with a join, which avoids skew from hot keys.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import (
    Batches,
    coalesce_batches,
    list_offsets,
    map_batches,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    pack_lists,
)
from sunledger.llm.columns import select_id_and_text, valid_utf8_text
from sunledger.llm.hidden_markov import SYMBOL_TYPE, Chain, baum_welch
from sunledger.scratch import materialise, scratch_scope

_N_CLASSES = 512
_MAX_SHARED_WORD_BYTES = 64
# Per-batch overhead: rehashing the lexicon, plus one time step per token of the longest text.
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    n_states: int = 8
    n_own_symbols: int = 8192
    iterations: int = 5
    smoothing: float = 0.1
    seed: int = 0
    # Texts are split into training sequences of at most this many tokens. Scoring never splits.
    training_run: int = 1024
    # Number of words (up to 64 bytes each) to broadcast with their counts. Does not affect results.
    n_shared_words: int = 1 << 18


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, sorted by descending count. The end token is the empty string."""

    words: pa.StringArray
    counts: np.ndarray
    n_own_symbols: int

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        ranks = (
            pc.index_in(words, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        symbols = self._symbols[ranks]
        rare_indices = np.flatnonzero(ranks == len(self.words))
        symbols[rare_indices] = word_classes(words.take(rare_indices))
        return symbols, np.append(self.counts, 0)[ranks]

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Rank-to-symbol lookup table, with a trailing placeholder for words not in the lexicon."""
        symbols = np.append(word_classes(self.words), 0).astype(SYMBOL_TYPE)
        symbols[: self.n_own_symbols] = _N_CLASSES + np.arange(self.n_own_symbols)
        return symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` is a materialised table of each ``word`` and ``count``."""

    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    smoothing: float
    lexicon: Lexicon
    # Denominator of p(word | class) for each class.
    class_totals: np.ndarray
    chain: Chain


def train(docs: DataFrame, settings: ModelSettings = ModelSettings()) -> LanguageModel:
    """Count tokens across all texts and fit the HMM with Baum-Welch.

    A null or empty text contributes only the end token, and rows are not deduplicated. Ties in
    word count are broken by byte order. Empty input produces a model with an empty vocabulary.
    """
    if _N_CLASSES + settings.n_own_symbols > np.iinfo(SYMBOL_TYPE).max:
        raise ValueError(f"{settings.n_own_symbols} symbols do not fit into 16 bits")
    spark = docs.sparkSession
    texts = docs.select(valid_utf8_text().alias("text"))
    partial_counts = map_batches(
        texts, _count_words, "word string, class short, count long"
    )
    word_counts = materialise(
        partial_counts.groupBy("word", "class").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(word_counts, settings)

    n_tokens, n_words = np.zeros((2, _N_CLASSES), np.int64)
    for row in word_counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect():
        n_tokens[row[0]], n_words[row[0]] = row[1:]
    corpus_totals = int(n_tokens.sum()), int(n_words.sum())
    top_word_counts = lexicon.counts[: lexicon.n_own_symbols]
    top_word_classes = word_classes(lexicon.words[: lexicon.n_own_symbols])
    np.subtract.at(n_tokens, top_word_classes, top_word_counts)
    np.subtract.at(n_words, top_word_classes, 1)

    frequencies = np.concatenate([n_tokens, top_word_counts]) + settings.smoothing
    chain = Chain.at_random(frequencies, settings.n_states, settings.seed)
    with scratch_scope(spark):
        sequences_fn = partial(
            _build_training_sequences,
            spark.sparkContext.broadcast(lexicon),
            settings.training_run,
        )
        sequences = materialise(map_batches(texts, sequences_fn, "symbols binary"))
        chain = baum_welch(sequences, chain, settings.iterations, settings.smoothing)
    class_totals = n_tokens + settings.smoothing * (n_words + 1)
    return LanguageModel(
        word_counts.drop("class"),
        *corpus_totals,
        settings.smoothing,
        lexicon,
        class_totals,
        chain,
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, token counts and log10 probabilities.

    - ``n_tokens``: number of tokens, including the end token.
    - ``n_known``: number of those tokens that were seen in training.
    - ``base_score``: log10 probability under the smoothed unigram model.
    - ``score``: exact log10 probability under the HMM, from the scaled forward algorithm.

    A null or empty text contains only the end token. Scaling prevents underflow on long texts.
    Duplicate rows and null IDs are preserved, and empty input produces empty output. Other columns
    are ignored.
    """
    spark, k = docs.sparkSession, model.smoothing
    model_bc = spark.sparkContext.broadcast(
        (model.lexicon, model.class_totals, model.chain)
    )
    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double,"
        " rare_words array<string>"
    )
    with scratch_scope(spark) as persist_result:
        partial_scores = map_batches(
            select_id_and_text(docs), partial(_score_common_words, model_bc, k), schema
        )
        keyed_scores = materialise(
            partial_scores.withColumn("key", F.monotonically_increasing_id())
        )
        rare_word_gains = (
            keyed_scores.select("key", F.explode("rare_words").alias("word"))
            .join(model.word_counts, "word")
            .groupBy("key")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10((F.col("count") + k) / k)).alias("gain"),
            )
        )
        gain = F.coalesce("gain", F.lit(0.0))
        log_normaliser = math.log10(model.n_tokens + k * (model.n_distinct + 1))
        return persist_result(
            keyed_scores.join(rare_word_gains, "key", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
                (F.col("base_score") + gain - F.col("n_tokens") * log_normaliser).alias(
                    "base_score"
                ),
                (F.col("score") + gain).alias("score"),
            )
        )


def word_classes(words: pa.StringArray) -> np.ndarray:
    """Assign each word a class by hashing its first byte and last two bytes."""
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    joined = pc.binary_join(to_list_array(words, np.array([0, len(words)])), "")[0]
    word_bytes = np.append(np.frombuffer(joined.as_buffer(), np.uint8), np.uint8(0))
    first, last = offsets[:-1], offsets[1:] - 1
    key_bytes = word_bytes[[first, np.maximum(last - 1, first), last]].astype(np.int64)
    hashes = (
        (key_bytes[0] << 16 | key_bytes[1] << 8 | key_bytes[2]) * 0x9E3779B1
    ) >> 23
    return np.where(last < first, 0, hashes % _N_CLASSES)


def _build_lexicon(word_counts: DataFrame, settings: ModelSettings) -> Lexicon:
    size = max(settings.n_shared_words, settings.n_own_symbols)
    short_words = word_counts.filter(F.octet_length("word") <= _MAX_SHARED_WORD_BYTES)
    # Find the count cutoff first, so that tasks do not each return a full top-k list.
    # The histogram is small: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = short_words.groupBy(F.col("count").alias("level")).count().toArrow()
    histogram = histogram.sort_by([("level", "descending")])
    cutoff_index = np.searchsorted(np.cumsum(histogram["count"].to_numpy()), size)
    min_count = int(np.append(histogram["level"].to_numpy(), 0)[cutoff_index])
    top_words = (
        short_words.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    table = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = table["word"].combine_chunks().cast(pa.string())
    return Lexicon(
        words, table["count"].to_numpy(), min(settings.n_own_symbols, len(words))
    )


class _Tokens(NamedTuple):
    words: pa.StringArray
    offsets: np.ndarray


def _tokenise(texts: pa.StringArray) -> _Tokens:
    # Append a space so the split produces a trailing empty string, which is the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), " ", ""
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return _Tokens(tokens.flatten(), list_offsets(tokens))


def _count_words(batches: Batches) -> Iterator[Sequence]:
    for batch in coalesce_batches(batches, "text", _BATCH_BYTES):
        distinct_words, counts = _tokenise(batch["text"]).words.value_counts().flatten()
        yield distinct_words, word_classes(distinct_words), counts


def _build_training_sequences(
    lexicon: Broadcast, run_length: int, batches: Batches
) -> Iterator[Sequence]:
    for batch in coalesce_batches(batches, "text", _BATCH_BYTES):
        words, offsets = _tokenise(batch["text"])
        symbols, _ = lexicon.value.look_up(words)
        chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // run_length))
        text_indices = parent_indices(chunk_offsets)
        starts = (
            offsets[text_indices]
            + (np.arange(len(text_indices)) - chunk_offsets[text_indices]) * run_length
        )
        yield (
            pack_lists(
                to_list_array(symbols, np.append(starts, len(words))), SYMBOL_TYPE
            ),
        )


def _score_common_words(
    shared: Broadcast, smoothing: float, batches: Batches
) -> Iterator[Sequence]:
    """Score texts treating words outside the lexicon as unseen, and emit those words for lookup."""
    lexicon, class_totals, chain = shared.value
    for batch in coalesce_batches(batches, "text", _BATCH_BYTES):
        words, offsets = _tokenise(batch["text"])
        symbols, counts = lexicon.look_up(words)
        log_counts = np.log10(counts + smoothing)
        in_class_log_probs = log_counts - np.log10(class_totals).take(
            symbols, mode="clip"
        )
        in_class_log_probs *= symbols < _N_CLASSES
        rare_indices = np.flatnonzero(counts == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        yield (
            batch["doc_id"],
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            np.add.reduceat(log_counts, offsets[:-1]),
            np.add.reduceat(in_class_log_probs, offsets[:-1])
            + chain.log10_likelihoods(symbols, offsets),
            to_list_array(words.take(rare_indices), rare_offsets),
        )
