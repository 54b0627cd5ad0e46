"""Benchmark contamination detection, including copies with changed numbers, names or units.

1. Items and documents are converted to template windows (:mod:`sunledger.llm.templates`).
2. During the scan, a size-bounded Bloom filter drops windows that occur in no item.
3. A hash join on the remaining windows generates candidate (document, item) pairs.
4. A pair matches if enough windows align and the slots are substituted consistently: a value that
   replaces "Tom" in one position must also replace it in the others.

Items with many names and numbers get a second, loose template, in which windows that are mostly
placeholders also match other values. A loose match needs as many literal words across all its
windows as a single regular window has, so a plain list of names or numbers only matches verbatim.

Only an item's rarest windows are used as join keys, with enough selected that every match contains
at least one (prefix filtering). This prevents a join explosion when thousands of items share an
instruction that many documents quote.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.batches import Batches, list_offsets, map_batches, split_batches
from sunledger.llm.columns import row_key, valid_utf8_text
from sunledger.llm.templates import (
    KIND_BITS,
    NAME,
    NUMBER,
    Windows,
    concat_windows,
    template_windows,
    verbatim_windows,
)
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope

_WINDOWS_TYPE = "array<struct<position int, hash long, tokens array<long>>>"
_MATCHES_SCHEMA = "row_key string, item_id long, coverage double, slot_consistency double, n_changed_slots int"
# Each shift of a window's hash selects a Bloom filter bit. The filter has 2^16 to 2^28 bits (32 MB).
_FILTER_SHIFTS = (0, 12, 24, 36)
_FILTER_BITS_PER_WINDOW = 64
_MIN_FILTER_EXPONENT = 16
_MAX_FILTER_EXPONENT = 28


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for matching a document span to a benchmark item."""

    window: int = 8
    # Fraction of the item's distinct windows that must match, capped at enough_windows windows.
    min_coverage: float = 0.3
    enough_windows: int = 40
    # An excerpt also matches if it has this many windows unique to the item (13 consecutive tokens).
    excerpt_windows: int = 6
    # Maximum offset, in tokens, that insertions and deletions may cause between aligned windows.
    drift: int = 6
    min_slot_consistency: float = 0.8


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Flag each row of ``docs`` as ``contaminated`` if it matches a benchmark ``(item_id, text)``.

    ``n_items`` is the number of distinct item IDs matched. ``coverage`` (of the item's windows),
    ``slot_consistency`` and ``n_changed_slots`` (0 for a verbatim copy) describe the best match,
    with ties broken by lowest ``item_id``. They are null if there is no match.

    Matching ignores case, whitespace and punctuation. An item shorter than one window must appear
    verbatim and in full. Texts with no tokens, including null and empty texts, never match, and an
    empty benchmark produces no matches. Long texts are not truncated. Duplicate rows and null IDs
    are preserved, and empty input produces empty output. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        doc_keys, matches = _find_benchmark_matches(docs, benchmark, rules)
        match_cols = ["item_id", "coverage", "slot_consistency", "n_changed_slots"]
        sort_key = F.struct(
            -F.col("coverage"), "item_id", "n_changed_slots", "slot_consistency"
        )
        best_matches = matches.groupBy("row_key").agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min_by(F.struct(*match_cols), sort_key).alias("best"),
        )
        return persist_result(
            doc_keys.join(best_matches, "row_key", "left").select(
                "doc_id",
                F.col("n_items").isNotNull().alias("contaminated"),
                F.coalesce("n_items", F.lit(0)).alias("n_items"),
                "best.*",
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination`, preserving all columns."""
    with scratch_scope(docs.sparkSession) as persist_result:
        _, matches = _find_benchmark_matches(docs, benchmark, rules)
        contaminated_keys = persist_result(matches.select("row_key").distinct())
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: every document's ``(doc_id, row_key)``, and the verified matches."""
    templates = _item_templates(benchmark, rules)
    item_index = _build_item_index(templates)
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_index))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row_key"),
        valid_utf8_text().alias("text"),
    )
    width_rows = (
        templates.filter(F.col("short_width") > 0)
        .select("short_width")
        .distinct()
        .collect()
    )
    scan_fn = partial(
        _document_hits, bloom, rules.window, [row.short_width for row in width_rows]
    )
    doc_hits = materialise(
        map_batches(
            texts, scan_fn, f"doc_id long, row_key string, hits {_WINDOWS_TYPE}"
        )
    )

    candidate_docs = materialise(
        doc_hits.filter(F.size("hits") > 0)
        .select("row_key", "hits")
        .dropDuplicates(["row_key"])
    )
    hashes = candidate_docs.select(
        "row_key", F.explode(F.array_distinct("hits.hash")).alias("hash")
    )
    pairs = (
        hashes.join(item_index.filter("is_probe"), "hash")
        .select("row_key", "template")
        .distinct()
    )
    exclusive_hashes = F.collect_list(F.when(F.col("is_own"), F.col("hash"))).alias(
        "own_hashes"
    )
    enriched_templates = templates.join(
        item_index.groupBy("template").agg(exclusive_hashes), "template"
    )
    candidates = join_summary(
        pairs.join(candidate_docs, "row_key"), enriched_templates, ["template"]
    )
    return doc_hits.drop("hits"), map_batches(
        candidates, partial(_verify_candidates, rules), _MATCHES_SCHEMA
    )


def _item_templates(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Build template windows for the original and lowercased text of each item.

    No names are detected in all-lowercase or all-uppercase copies, so they match the lowercased
    variant. An item shorter than one window becomes a single window of ``short_width`` literal
    tokens.
    """
    case_variants = F.array_distinct(
        F.array(valid_utf8_text(), F.lower(valid_utf8_text()))
    )
    texts = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.explode(case_variants).alias("text"),
    ).distinct()
    windows_fn = partial(_item_windows, rules.window)
    schema = f"item_id long, windows {_WINDOWS_TYPE}, min_literals int, short_width int"
    templates = map_batches(texts, windows_fn, schema)
    n_windows = F.size(F.array_distinct("windows.hash"))
    n_needed = F.least(
        F.ceil(n_windows * rules.min_coverage), F.lit(rules.enough_windows)
    )
    return materialise(
        templates.filter(F.size("windows") > 0).withColumns(
            {
                "template": F.monotonically_increasing_id(),
                "n_needed": n_needed,
                "n_probes": n_windows - n_needed + 1,
            }
        )
    )


def _build_item_index(templates: DataFrame) -> DataFrame:
    """Index each template's distinct window hashes, with ``is_own`` and ``is_probe`` flags.

    ``is_own`` marks windows exclusive to one item. ``is_probe`` marks the join keys: the exclusive
    windows plus the template's ``n_probes`` windows that occur in the fewest templates.
    """
    window_hash = F.explode(F.array_distinct("windows.hash")).alias("hash")
    windows = templates.select("template", "item_id", "n_probes", window_hash)
    hash_stats = windows.groupBy("hash").agg(
        F.count("*").alias("n_templates"),
        F.min("item_id").eqNullSafe(F.max("item_id")).alias("is_own"),
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("template").orderBy("n_templates", "hash")
    )
    is_probe = (F.col("is_own") | (rarity_rank <= F.col("n_probes"))).alias("is_probe")
    windows_with_stats = join_summary(windows, hash_stats, ["hash"])
    return materialise(
        windows_with_stats.select("template", "hash", "is_own", is_probe)
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window hashes as an array of 64-bit words.

    Once the size cap is reached the false positive rate rises, but there are no false negatives.
    """
    exponent = (windows.count() * _FILTER_BITS_PER_WINDOW).bit_length()
    n_bits = 1 << min(max(exponent, _MIN_FILTER_EXPONENT), _MAX_FILTER_EXPONENT)
    bits = [
        F.shiftrightunsigned("hash", shift).bitwiseAND(n_bits - 1)
        for shift in _FILTER_SHIFTS
    ]
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
    )
    nonzero_words = (
        windows.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("index"))
        .agg(F.bit_or(bit_mask).alias("word"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return bitset.view(np.uint64)


def _item_windows(width: int, batches: Batches) -> Iterator[Sequence]:
    def build_columns(
        ids: Sequence, windows: Sequence, min_literals: int = 0, short_width: int = 0
    ) -> Sequence:
        return ids, windows, [min_literals] * len(ids), [short_width] * len(ids)

    for batch in split_batches(batches, "text", 1 << 20):
        strict, loose, n_literals = template_windows(batch["text"], width)
        ids, windows = batch["item_id"], strict.per_text()
        yield build_columns(ids, windows)

        loose_only = loose.only((loose.hashes != strict.hashes) & (n_literals > 0))
        loose_indices = np.flatnonzero(np.diff(list_offsets(loose_only.per_text())))
        loose_windows = loose.only(n_literals > 0).per_text().take(loose_indices)
        yield build_columns(
            ids.take(loose_indices), loose_windows, min_literals=width - width // 2
        )

        short_items = batch.filter(np.diff(list_offsets(windows)) == 0)
        for verbatim in verbatim_windows(short_items["text"], None):
            yield build_columns(
                short_items["item_id"], verbatim.per_text(), short_width=verbatim.width
            )


def _document_hits(
    bloom: Broadcast, width: int, short_widths: list[int], batches: Batches
) -> Iterator[Sequence]:
    bitset = bloom.value

    def apply_bloom_filter(windows: Windows) -> Windows:
        for shift in _FILTER_SHIFTS:
            bits = (windows.hashes >> shift) & (len(bitset) * 64 - 1)
            windows = windows.only(
                np.flatnonzero((bitset[bits >> 6] >> (bits & 63)) & 1)
            )
        return windows

    for batch in split_batches(batches, "text"):
        strict, loose, n_literals = template_windows(batch["text"], width)
        loose_only = loose.only((loose.hashes != strict.hashes) & (n_literals > 0))
        hits = [apply_bloom_filter(strict), apply_bloom_filter(loose_only)]
        if short_widths:
            hits += map(
                apply_bloom_filter, verbatim_windows(batch["text"], short_widths)
            )
        yield batch["doc_id"], batch["row_key"], concat_windows(hits, batch.num_rows)


def _verify_candidates(
    rules: ContaminationRules, batches: Batches
) -> Iterator[Sequence]:
    for batch in batches:
        matches = []
        for index in range(batch.num_rows):
            (candidate,) = batch.slice(index, 1).to_pylist()
            if match := max(_score_matches(candidate, rules), default=None):
                coverage, consistency, neg_n_changed = match
                keys = candidate["row_key"], candidate["item_id"]
                matches.append((*keys, coverage, consistency, -neg_n_changed))
        if matches:
            yield list(zip(*matches))


def _score_matches(
    candidate: dict, rules: ContaminationRules
) -> Iterator[tuple[float, float, int]]:
    """Yield ``(coverage, slot_consistency, -n_changed_slots)`` for each matching occurrence."""
    first_by_hash = {
        window["hash"]: window for window in reversed(candidate["windows"])
    }
    exclusive_hashes = set(candidate["own_hashes"])

    def meets_threshold(hashes: set[int]) -> bool:
        return (
            len(hashes) >= candidate["n_needed"]
            or len(hashes & exclusive_hashes) >= rules.excerpt_windows
        )

    for occurrence in _occurrences(candidate["hits"], first_by_hash, rules.drift):
        matched_hashes = {window["hash"] for window, _ in occurrence}
        if not meets_threshold(matched_hashes):
            continue
        verbatim_hashes = {
            hit["hash"]
            for window, hit in occurrence
            if window["tokens"] == hit["tokens"]
        }
        aligned = {
            window["position"] + offset: (original, replacement)
            for window, hit in occurrence
            for offset, (original, replacement) in enumerate(
                zip(window["tokens"], hit["tokens"])
            )
        }
        slots = {
            position: pair
            for position, pair in aligned.items()
            if pair[0] & KIND_BITS >= NUMBER
        }
        if len(aligned) - len(slots) < candidate["min_literals"]:
            continue
        consistency = slot_consistency(list(slots.values()))
        if consistency >= rules.min_slot_consistency or meets_threshold(
            verbatim_hashes
        ):
            n_changed = sum(
                original != replacement for original, replacement in slots.values()
            )
            yield len(matched_hashes) / len(first_by_hash), consistency, -n_changed


def _occurrences(
    hits: list[dict], windows_by_hash: dict[int, dict], drift: int
) -> Iterator[list[tuple]]:
    """Yield the aligned ``(item window, document window)`` pairs for each candidate start offset."""
    by_start: dict[int, list[tuple]] = {}
    for hit in hits:
        if window := windows_by_hash.get(hit["hash"]):
            by_start.setdefault(hit["position"] - window["position"], []).append(
                (window, hit)
            )
    for start in by_start:
        yield [
            pair
            for offset in range(start, start + drift + 1)
            for pair in by_start.get(offset, ())
        ]


def slot_consistency(slots: list[tuple[int, int]]) -> float:
    """Return the fraction of ``(original, replacement)`` slots consistent with a single mapping.

    Each original maps to one replacement. Distinct names must remain distinct, whereas numbers
    or units may map to the same value. Returns 1 if there are no slots.
    """
    substitution = {}
    used_names = set()
    n_consistent = 0
    for (original, replacement), count in Counter(slots).most_common():
        if original not in substitution and replacement not in used_names:
            substitution[original] = replacement
            n_consistent += count
            if replacement & KIND_BITS == NAME:
                used_names.add(replacement)
    return n_consistent / len(slots) if slots else 1.0
