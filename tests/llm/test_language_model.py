"""Test the HMM against path enumeration, and scores against a reference and held-out text."""

import itertools
import math
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sunledger.llm import language_model
from sunledger.llm.hidden_markov import Chain, baum_welch
from sunledger.llm.language_model import Lexicon, ModelSettings
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    lower_ascii,
    generate_prose,
    words,
)

SEQUENCES = [[0, 2], [1, 1, 3, 0, 2], [], [3], [2, 0, 0, 1, 3]]
SYMBOLS = np.concatenate(SEQUENCES).astype(int)
OFFSETS = np.cumsum([0, *map(len, SEQUENCES)])
CHAIN = Chain.from_counts(np.random.default_rng(0).random((3, 8)), 0)


def test_likelihoods_and_counts_match_path_enumeration():
    log_likelihoods, counts = [], np.zeros((3, 8))
    for sequence in SEQUENCES:
        weighted_counts, likelihood = np.zeros((3, 8)), 0
        for path in itertools.product(range(3), repeat=len(sequence)):
            indices = [(state, 0) for state in path[:1]]
            indices += [
                (state, 1 + next_state)
                for state, next_state in itertools.pairwise(path)
            ]
            indices += [(state, 4 + symbol) for state, symbol in zip(path, sequence)]
            params = np.hstack([CHAIN.start[:, None], CHAIN.transition, CHAIN.emission])
            path_prob = math.prod(params[index] for index in indices)
            likelihood += path_prob
            for index in indices:
                weighted_counts[index] += path_prob
        log_likelihoods.append(math.log10(likelihood))
        counts += weighted_counts / likelihood
    assert CHAIN.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(log_likelihoods)
    assert CHAIN.expected_counts(SYMBOLS, OFFSETS) == pytest.approx(counts)


def test_distributed_training_matches_local_training(spark):
    rows = [(np.array(sequence, "<u2").tobytes(),) for sequence in SEQUENCES]
    trained = baum_welch(spark.createDataFrame(rows, "symbols binary"), CHAIN, 2, 0.1)
    expected = CHAIN
    for _ in range(2):
        expected = Chain.from_counts(expected.expected_counts(SYMBOLS, OFFSETS), 0.1)
    assert trained.emission == pytest.approx(expected.emission)
    assert trained.transition == pytest.approx(expected.transition)


def test_scores_match_reference(spark):
    def tokenise(text):
        return [*words(lower_ascii(text)), ""]

    rows = make_edge_case_rows([generate_prose(seed, 50) for seed in range(10, 30)])
    train_rows = rows[5:26] + [(99, "x" * 5000)]
    settings = ModelSettings(
        n_states=3, n_own_symbols=10, n_shared_words=40, iterations=1
    )
    model = language_model.train(
        documents(spark, train_rows, "word", "count"), settings
    )
    counts = Counter(token for _, text in train_rows for token in tokenise(text))
    all_tokens = sorted({token for _, text in rows for token in tokenise(text)})
    symbol_ids = dict(
        zip(all_tokens, model.lexicon.look_up(pa.array(all_tokens))[0].tolist())
    )
    top_tokens = set(sorted(counts, key=lambda token: (-counts[token], token))[:10])
    class_totals = Counter()
    for token in set(counts) - top_tokens:
        class_totals[symbol_ids[token]] += counts[token] + 0.1

    def reference_scores(text):
        base_score = score = 0
        state_probs = model.chain.start
        for token in tokenise(text):
            base_score += math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            state_probs = state_probs * model.chain.emission[:, symbol_ids[token]]
            if token not in top_tokens:
                state_probs = (
                    state_probs
                    * (counts[token] + 0.1)
                    / (class_totals[symbol_ids[token]] + 0.1)
                )
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transition
        return (
            len(tokenise(text)),
            sum(token in counts for token in tokenise(text)),
            base_score,
            score,
        )

    results = language_model.score(
        documents(spark, rows, "score", "key"), model
    ).collect()
    expected = sorted(
        (-1 if n is None else n, *reference_scores(text)) for n, text in rows
    )
    actual = sorted(
        (-1 if row.doc_id is None else row.doc_id, *row[1:]) for row in results
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, snapshot):
    docs_df = spark.read.parquet(f"{snapshot}/documents.parquet")
    is_held_out = F.col("doc_id") % 10 == 0
    scored_df = language_model.score(
        docs_df.filter(is_held_out), language_model.train(docs_df.filter(~is_held_out))
    )
    n_tokens, base_score, score = scored_df.agg(
        *map(F.sum, ("n_tokens", "base_score", "score"))
    ).first()
    assert (score - base_score) / n_tokens > 0.1


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = language_model.train(documents(spark, []), ModelSettings(iterations=1))
    (row,) = language_model.score(documents(spark, [(1, "a b")]), model).collect()
    assert row[1:4] == (3, 0, pytest.approx(0)) and math.isfinite(row.score)
    assert language_model.score(documents(spark, []), model).isEmpty()


def test_likelihood_computation_uses_bounded_memory():
    symbols = np.zeros(200_000, "<u2")
    offsets = np.arange(0, 200_001, 1000)
    tracemalloc.start()
    try:
        CHAIN.log10_likelihoods(symbols, offsets)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < symbols.nbytes


@pytest.mark.parametrize("chance", [0.5, 1e-9, 1e-99, 1e-250])
def test_long_low_probability_sequences_do_not_underflow(chance):
    chain = Chain(CHAIN.start, CHAIN.transition, np.tile([chance, 1 - chance], (3, 1)))
    symbols = np.zeros(3007, "<u2")
    offsets = np.array([0, 7, 3007])
    expected = np.diff(offsets) * math.log10(chance)
    assert chain.log10_likelihoods(symbols, offsets) == pytest.approx(
        expected, rel=1e-12
    )
    assert chain.expected_counts(symbols, offsets)[:, 4].sum() == pytest.approx(
        3007, rel=1e-12
    )


def test_scoring_coalesces_small_batches_up_to_size_limit(monkeypatch):
    batches = [
        pa.record_batch({"doc_id": [n, -n], "text": [f"a {n} b", "a"]})
        for n in range(5)
    ]
    lexicon = Lexicon(pa.array(["a", "", "b"]), np.array([3, 2, 1]), 2)
    broadcast = Mock(
        value=(lexicon, np.full(512, 9.0), Chain.at_random(np.ones(514), 3, 0))
    )

    def score_batches():
        return [
            columns[4]
            for columns in language_model._score_common_words(broadcast, 0.1, batches)
        ]

    (single_batch_scores,) = score_batches()
    monkeypatch.setattr(language_model, "_BATCH_BYTES", 2 * batches[0].nbytes)
    assert list(map(len, score_batches())) == [4, 4, 2]
    assert np.concatenate(score_batches()) == pytest.approx(
        single_batch_scores, rel=1e-12
    )
