"""Test SimHash fingerprints and groups against a brute-force pairwise comparison."""

import random

import numpy as np
import xxhash

from sunledger.llm import simhash
from tests.llm.corpus import (
    make_edge_case_rows,
    as_multiset,
    documents,
    lower_ascii,
    generate_prose,
    words,
)


def reference_fingerprint(text):
    tokens = words(lower_ascii(text))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def propagate_min_labels(fingerprints, labels):
    fingerprints = np.array(fingerprints).view(np.uint64)
    labels = np.array(labels)
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    while not np.array_equal(
        new_labels := np.where(is_close, labels, labels.max()).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def make_near_duplicates():
    rng, texts = random.Random(0), []
    for seed in range(4):
        tokens = words(generate_prose(seed + 10, 300))
        for _ in range(12):
            tokens[rng.randrange(300)] = "edit"
            texts.append(" ".join(tokens))
    return [*texts, texts[5].upper()]


def test_groups_match_brute_force_and_dedupe_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows(make_near_duplicates())
    null_id_sentinel = 10**6
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    min_ids = propagate_min_labels(
        fingerprints, [null_id_sentinel if n is None else n for n, _ in rows]
    )
    min_ids = [None if n == null_id_sentinel else n for n in min_ids]
    docs = documents(spark, rows, "fingerprint", "row_key", "row")
    assert as_multiset(simhash.find_near_duplicates(docs).collect()) == as_multiset(
        zip([n for n, _ in rows], fingerprints, min_ids)
    )

    groups = dict(zip(propagate_min_labels(fingerprints, fingerprints), min_ids))
    assert len(groups) < len(set(fingerprints))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert as_multiset([row.doc_id] for row in deduped_df.collect()) == as_multiset(
        [n] for n in groups.values()
    )


def test_splitting_dense_cluster_preserves_connected_components(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << b for b in rng.sample(range(40, 64), 5)) for _ in range(500)
    }
    outliers = {rng.getrandbits(64) for _ in range(100)}
    neighbours = {fp ^ sum(1 << b for b in rng.sample(range(64), 3)) for fp in outliers}
    fingerprints = (
        np.array(sorted(cluster | outliers | neighbours), np.uint64)
        .view(np.int64)
        .tolist()
    )
    distinct_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    expected = {
        fp: root
        for fp, root in zip(
            fingerprints, propagate_min_labels(fingerprints, fingerprints)
        )
        if fp != root
    }
    assert (
        dict(simhash.find_connected_components(distinct_df, 3, cell_size=40).collect())
        == expected
    )


def test_pivot_pruning_finds_all_close_pairs():
    rng = np.random.default_rng(2)
    fingerprints = np.unique(
        rng.integers(0, 1 << 14, 600, dtype=np.uint64) << np.uint64(50)
    )
    pair_batches = simhash.find_close_pairs(
        fingerprints, np.zeros(len(fingerprints), int), 3
    )
    pairs = sorted(
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    )
    is_close = np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3, 1)
    assert pairs == list(zip(*np.nonzero(is_close)))


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).count() == 0
