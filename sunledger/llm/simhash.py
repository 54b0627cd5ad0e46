"""Near-duplicate detection using 64-bit SimHash fingerprints and pivot distance tables.

Each fingerprint has a vector of Hamming distances to fixed reference fingerprints (pivots). By
the triangle inequality, the largest difference between two vectors is a lower bound on the
distance between their fingerprints. Pairs whose bound is too large are pruned, and the remaining
candidates are verified.

Pivots prune well within a task but cannot partition a corpus across tasks, because nearly all
distances to a pivot are within a few bits of 32. Fingerprints are therefore first assigned to
buckets (cells) of bounded size, such that every close pair shares a bucket, and a pivot table is
built per bucket.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.values import let
from sunledger.llm.batches import (
    Batches,
    flat,
    map_batches,
    parent_indices,
    split_batches,
)
from sunledger.llm.columns import (
    WORD,
    lower_ascii,
    regex_matches,
    row_key,
    text_or_empty,
    word_windows,
)
from sunledger.operators.components import connected_components
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope

_N_PIVOTS = 32
_PIVOTS = np.random.default_rng(0).integers(0, 1 << 64, _N_PIVOTS, dtype=np.uint64)
_SHINGLES_PER_SLICE = 1 << 17
_FINGERPRINTS_PER_SLICE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. ``cell_size`` limits the number
    of fingerprints compared per bucket and does not affect the result.

    All shingles contribute, regardless of text length, and a text with fewer than
    ``shingle_words`` words is a single shingle. Null and empty texts have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved, and empty input produces empty output.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession) as persist:
        fingerprints = persist(
            compute_fingerprints(docs, shingle_words).drop("row_key")
        )
        min_ids = persist(
            _min_per_component(fingerprints, F.col("doc_id"), max_distance, cell_size)
        )
    return fingerprints.join(min_ids, "fingerprint").select(
        "doc_id", "fingerprint", F.col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` component.

    The row with the minimum id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    with scratch_scope(docs.sparkSession) as persist:
        fingerprints = materialise(compute_fingerprints(docs, shingle_words))
        min_sort_keys = _min_per_component(
            fingerprints, sort_key, max_distance, cell_size
        )
        retained_keys = persist(min_sort_keys.select("smallest.row_key").distinct())
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["row_key"])
        .join(retained_keys, "row_key", "left_semi")
        .select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the SimHash ``fingerprint`` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates, after ASCII lowercasing.
    """

    def build_shingles(words: Column) -> Column:
        is_short = F.size(words).between(1, shingle_words - 1)
        single_shingle = F.array(F.array_join(words, " "))
        ngrams = word_windows(words, shingle_words, partial(F.concat_ws, " "))
        return F.when(is_short, single_shingle).otherwise(ngrams)

    shingles = let(regex_matches(lower_ascii(text_or_empty()), WORD), build_shingles)
    hashed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row_key"),
        F.transform(shingles, lambda shingle: F.xxhash64(shingle)).alias("hashes"),
    )
    return map_batches(
        hashed, _simhash_batches, "doc_id long, row_key string, fingerprint long"
    )


def find_connected_components(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Map each non-root ``fingerprint`` to ``root``, the minimum fingerprint in its component."""
    buckets = _assign_buckets(fingerprints, max_distance, cell_size)
    members = buckets.groupBy("cell").agg(
        F.collect_list("fingerprint").alias("members")
    )
    members = members.filter(F.size("members") > 1).select("members")
    edges = map_batches(
        members, partial(_build_spanning_forest, max_distance), "node long, other long"
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int, cell_size: int
) -> DataFrame:
    """Deduplicate by ``fingerprint`` and add its component's minimum value as ``smallest``."""
    deduplicated = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    roots = find_connected_components(
        deduplicated.select("fingerprint"), max_distance, cell_size
    )
    with_roots = deduplicated.join(roots, "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    min_values = with_roots.groupBy("root").agg(F.min("own").alias("smallest"))
    return join_summary(with_roots, min_values, ["root"]).select(
        "fingerprint", "smallest"
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows such that every close pair shares a small bucket.

    The bits that vary within an oversized bucket are split into ``max_distance + 1`` bands. A
    close pair matches on at least one band, so the bucket can be replaced by one bucket per band
    and value. This repeats until no bucket is oversized, which also splits large clusters of near
    duplicates. The input fingerprints are expected to be distinct.
    """
    n_bands = max_distance + 1
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    sub_bucket_id = F.xxhash64(
        "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    initial_masks = _split_mask(F.lit(-1).cast("long"), n_bands)
    pending = fingerprints.withColumns({"cell": F.lit(0), "masks": initial_masks})
    completed = []
    while True:
        exploded = pending.withColumn("mask", F.explode("masks"))
        buckets = materialise(
            exploded.select(sub_bucket_id.alias("cell"), "fingerprint")
        )
        oversized = materialise(
            buckets.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter((F.col("size") > cell_size) & (F.bit_count("varying") >= n_bands))
            .select("cell", _split_mask(F.col("varying"), n_bands).alias("masks"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, buckets)
        completed.append(buckets.join(oversized, "cell", "left_anti"))
        pending = buckets.join(oversized, "cell")


def _split_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` masks."""
    one = F.lit(1).cast("long")
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(mask, pos) == 1
    )
    bits = F.transform(positions, lambda pos: F.call_function("shiftleft", one, pos))

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_band_mask)


def _simhash_batches(batches: Batches) -> Iterator[Sequence]:
    for batch in split_batches(batches, "hashes", _SHINGLES_PER_SLICE):
        hashes, offsets = flat(batch["hashes"])
        n_shingles = np.diff(offsets)
        nonempty_rows = np.flatnonzero(n_shingles)
        fingerprints = np.zeros(batch.num_rows, np.int64)
        # Count bits pos and pos + 32 together, one in each 32-bit half of the sum.
        for pos in range(32):
            bit_counts = np.add.reduceat(
                (hashes >> pos) & 0x1_0000_0001, offsets[nonempty_rows]
            )
            for shift in (0, 32):
                majority = (
                    2 * ((bit_counts >> shift) & 0xFFFF_FFFF)
                    > n_shingles[nonempty_rows]
                )
                fingerprints[nonempty_rows] |= majority.astype(np.int64) << (
                    pos + shift
                )
        yield batch["doc_id"], batch["row_key"], fingerprints


def _build_spanning_forest(max_distance: int, batches: Batches) -> Iterator[Sequence]:
    """Yield a spanning forest of each bucket's close pairs, with at most one edge per member."""
    for batch in split_batches(batches, "members", _FINGERPRINTS_PER_SLICE):
        members, offsets = flat(batch["members"])
        roots = np.arange(len(members))
        for left, right in find_close_pairs(
            members.view(np.uint64), parent_indices(offsets), max_distance
        ):
            _union_sets(roots, left, right)
        has_parent = roots != np.arange(len(members))
        yield members[has_parent], members[roots[has_parent]]


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of close pairs within each bucket, in chunks no longer than the input.

    Rows are sorted by bucket and distance to the first pivot. Each row is compared with the rows
    after it, at increasing lag, while that distance still allows a match. Large buckets sort
    first so that the active rows stay in a contiguous slice of the distance table.
    """
    distances = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    keys = (
        np.argsort(np.argsort(-np.bincount(bucket_ids)))[bucket_ids] * 256
        + distances[0]
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    distances = distances[1:].take(order, axis=1)
    n_candidates = (
        np.searchsorted(keys, keys + max_distance, "right") - np.arange(len(keys)) - 1
    )
    reverse_cummax = np.maximum.accumulate(n_candidates[::-1])
    for lag in range(1, n_candidates.max(initial=0) + 1):
        n_rows = len(keys) - np.searchsorted(reverse_cummax, lag)
        lower_bound = np.abs(
            distances[:, :n_rows] - distances[:, lag : lag + n_rows]
        ).max(axis=0)
        candidates = np.flatnonzero(lower_bound <= max_distance)
        candidates = candidates[n_candidates[candidates] >= lag]
        left = order[candidates]
        right = order[candidates + lag]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so every index points to the minimum index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
