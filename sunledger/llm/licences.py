"""Licence notice detection using a positional index of each template's rarest words.

A first pass computes the document frequency of every template word. The words with the highest
inverse document frequency (IDF) become a template's *anchors*, and the index records each anchor's
offsets in each template. Every anchor found in a document then votes for a template and its implied
start position. Where votes agree, the candidate window is checked for the template's key phrases
and scored by its IDF-weighted coverage of the template's words.

Only DataFrame functions are used. The index scales with the templates rather than the corpus and
is embedded in the query plan, so document text is never shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.values import let
from sunledger.llm.columns import (
    lower_ascii,
    regex_matches,
    indices_where,
    text_or_empty,
)
from sunledger.llm.licence_templates import LICENCE_NAMES, TEMPLATES, Template

# Java regex checks listed characters with a single lookup, but checks ranges sequentially.
_SEPARATORS = [
    code for code in range(128) if not (chr(code).isdigit() or chr(code).islower())
]
_WORD = "[^" + "".join(rf"\x{code:02x}" for code in _SEPARATORS) + "]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MAX_CONSTANT_BYTES = 8 << 20

_NAMES_TYPE = "array<struct<words array<string>, label string>>"
_POSTINGS_TYPE = "map<string, array<struct<template int, offset int>>>"
_PROFILES_TYPE = (
    "array<struct<label string, n_words int, required array<string>, excluded array<string>,"
    " weights array<struct<word string, weight double>>>>"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a window of text against a template."""

    n_anchors: int = 6
    min_votes: int = 2
    # Tolerance, in words, for vote agreement and for key phrases outside the template's bounds.
    drift: int = 3
    min_score: float = 0.75


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    names: Mapping[str, str] = LICENCE_NAMES,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Return each row's ``doc_id`` with the licence mentions and notices found in its text.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z
    lower-cased. Word positions are zero-based.

    - ``n_words``: the total word count.
    - ``mentions``: the ``start`` and ``label`` of each occurrence of one of ``names``.
    - ``notices``: the ``start``, ``label`` and ``score`` of each window that matches a template.
    - ``labels``: the sorted, distinct labels of all mentions and notices.
    - ``score``: the highest notice score, from 0 to 1, or 0 if there are no notices.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and null
    ids are preserved, and each counts towards the document frequencies. IDF ties are broken
    lexicographically. Empty input gives empty output, and other columns are ignored.
    """
    words = regex_matches(lower_ascii(text_or_empty()), _WORD)
    idf = _compute_idf(
        docs, words, {w for template in templates for w in _tokenise(template.text)}
    )
    postings = _build_postings(templates, idf, rules.n_anchors)
    profiles = _nested_literal(
        [_build_template_profile(template, idf) for template in templates],
        _PROFILES_TYPE,
    )

    def scan_words(doc_words: Column) -> Column:
        return F.struct(
            F.size(doc_words).cast("long").alias("n_words"),
            _find_mentions(doc_words, names).alias("mentions"),
            _find_notices(doc_words, postings, profiles, rules).alias("notices"),
        )

    scanned = docs.select("doc_id", F.inline(F.array(let(words, scan_words))))
    labels = F.sort_array(F.array_union("mentions.label", "notices.label"))
    score = F.coalesce(F.array_max("notices.score"), F.lit(0.0))
    return scanned.withColumns({"labels": labels, "score": score})


def _tokenise(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_TO_LOWER))


def _nested_literal(value: object, ddl: str) -> Column:
    """Build a size-checked nested constant that the optimiser folds into a single literal."""
    json_text = json.dumps(value)
    if len(json_text) > _MAX_CONSTANT_BYTES:
        raise ValueError(
            f"The templates take over {_MAX_CONSTANT_BYTES} bytes; scan in groups"
        )
    return F.from_json(F.lit(json_text), ddl)


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each word in the template vocabulary."""
    matched_words = F.array_distinct(
        F.filter(words, lambda word: word.isin(sorted(vocabulary)))
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    exploded = docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(exploded.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log(1 + (n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], idf: dict[str, float], n_anchors: int
) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        words = _tokenise(template.text)
        anchors = sorted(set(words), key=lambda word: (-idf[word], word))[:n_anchors]
        for offset, word in enumerate(words):
            if word in anchors:
                postings[word].append({"template": template_index, "offset": offset})
    return postings


def _build_template_profile(template: Template, idf: dict[str, float]) -> dict:
    def normalise_phrases(phrases: Sequence[str]) -> list[str]:
        return [f" {' '.join(_tokenise(phrase))} " for phrase in phrases]

    words = _tokenise(template.text)
    distinct_words = sorted(set(words))
    total_idf = sum(idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "n_words": len(words),
        "required": normalise_phrases(template.required),
        "excluded": normalise_phrases(template.excluded),
        "weights": [
            {"word": word, "weight": idf[word] / total_idf} for word in distinct_words
        ],
    }


def _find_mentions(words: Column, names: Mapping[str, str]) -> Column:
    phrases = [
        {"words": _tokenise(name), "label": label} for name, label in names.items()
    ]
    names_literal = _nested_literal(phrases, _NAMES_TYPE)

    def find_mentions_at(start: Column) -> Column:
        def matches_at_start(name: Column) -> Column:
            return F.slice(words, start + 1, F.size(name["words"])) == name["words"]

        return F.transform(
            F.filter(names_literal, matches_at_start),
            lambda name: F.struct(
                start.cast("long").alias("start"), name["label"].alias("label")
            ),
        )

    first_words = sorted({phrase["words"][0] for phrase in phrases})
    return F.flatten(
        F.transform(
            indices_where(words, lambda word: word.isin(first_words)), find_mentions_at
        )
    )


def _find_notices(
    words: Column, postings: dict, profiles: Column, rules: MatchRules
) -> Column:
    index = _nested_literal(postings, _POSTINGS_TYPE)

    def get_anchor_votes(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda posting: F.struct(
                posting["template"].alias("template"),
                (position - posting["offset"]).alias("start"),
            ),
        )

    def select_candidates(votes: Column) -> Column:
        def is_candidate(vote: Column, i: Column) -> Column:
            last_vote = F.get(votes, i + (rules.min_votes - 1))
            is_within_drift = last_vote["start"] - vote["start"] <= rules.drift
            is_duplicate = F.get(votes, i - 1).eqNullSafe(vote)
            return (
                (last_vote["template"] == vote["template"])
                & is_within_drift
                & ~is_duplicate
            )

        return F.filter(votes, is_candidate)

    def score_candidate(candidate: Column) -> Column:
        profile = profiles[candidate["template"]]
        window_start = F.greatest(candidate["start"] - rules.drift, F.lit(0))
        window_length = (
            candidate["start"] + profile["n_words"] + rules.drift - window_start
        )
        window = F.slice(words, window_start + 1, window_length)
        # An extra clause means a different licence, so also look past the window for exclusions.
        extended_window = F.slice(
            words, window_start + 1, window_length + profile["n_words"]
        )
        has_required = _contains_phrases(window, F.forall, profile["required"])
        is_match = has_required & ~_contains_phrases(
            extended_window, F.exists, profile["excluded"]
        )
        score = F.when(
            is_match, let(window, lambda w: _weighted_coverage(w, profile))
        ).otherwise(0.0)
        return F.struct(
            F.greatest(candidate["start"], F.lit(0)).cast("long").alias("start"),
            profile["label"].alias("label"),
            score.alias("score"),
        )

    anchor_positions = indices_where(words, lambda word: word.isin(sorted(postings)))
    candidates = let(
        F.sort_array(F.flatten(F.transform(anchor_positions, get_anchor_votes))),
        select_candidates,
    )
    notices = F.transform(candidates, score_candidate)
    return F.sort_array(
        F.filter(notices, lambda notice: notice["score"] >= rules.min_score)
    )


def _contains_phrases(window: Column, quantifier: Callable, phrases: Column) -> Column:
    padded_text = F.concat_ws(" ", F.lit(""), window, F.lit(""))
    return let(
        padded_text,
        lambda text: quantifier(phrases, lambda phrase: text.contains(phrase)),
    )


def _weighted_coverage(window: Column, profile: Column) -> Column:
    """Return the IDF-weighted fraction of a template's words that occur in the window."""
    matched = F.filter(
        profile["weights"], lambda entry: F.array_contains(window, entry["word"])
    )
    return F.round(
        F.aggregate(matched["weight"], F.lit(0.0), lambda acc, weight: acc + weight), 6
    )
