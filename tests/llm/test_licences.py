"""Test licence mentions against a Python reference, and notices on exact and edited templates."""

import random
import re

from sunledger.llm.licence_templates import LICENCE_NAMES, TEMPLATES
from sunledger.llm.licences import scan_licences
from tests.llm.corpus import (
    make_edge_case_rows,
    as_multiset,
    documents,
    lower_ascii,
    generate_prose,
)


def reference_mentions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    return len(words), [
        (start, label)
        for start in range(len(words))
        for name, label in LICENCE_NAMES.items()
        if words[start : start + len(name.split())] == name.split()
    ]


def notices(spark, texts):
    rows = [
        (n, f"{generate_prose(n, 20)}\n{text}\n{generate_prose(-n, 20)}")
        for n, text in enumerate(texts)
    ]
    results = scan_licences(documents(spark, rows)).orderBy("doc_id").collect()
    return [({notice.label for notice in row.notices}, row.score) for row in results]


def test_mentions_match_reference(spark):
    rng = random.Random(0)
    parts = [
        "MIT ",
        "mit-",
        "License.",
        "license\n",
        "apache ",
        "general public ",
        "é",
        "licenses",
    ]
    rows = make_edge_case_rows(["".join(rng.choices(parts, k=25)) for _ in range(100)])
    results = scan_licences(
        documents(spark, rows, "score", "n_words", "word")
    ).collect()
    assert as_multiset(
        (row.doc_id, row.n_words, row.mentions) for row in results
    ) == as_multiset((doc_id, *reference_mentions(text)) for doc_id, text in rows)
    assert all({m.label for m in row.mentions} <= set(row.labels) for row in results)


def test_each_template_matches_only_its_own_label(spark):
    commented_texts = [
        template.text.upper().replace(" ", "\n * ", 3) for template in TEMPLATES
    ]
    assert notices(spark, commented_texts) == [
        ({template.label}, 1.0) for template in TEMPLATES
    ]


def test_notice_matching_tolerates_edits_but_requires_key_phrases_and_word_order(spark):
    mit_text = next(
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is")
    )
    edited = mit_text.replace("any person", "any natural or legal person").replace(
        "obtaining", "with"
    )
    reordered = " ".join(sorted(mit_text.split()))
    combined = f"{mit_text}. All rights reserved."
    results = notices(
        spark,
        [edited, mit_text.replace("free of charge", "for a fee"), reordered, combined],
    )
    assert results[0][0] == {"mit"} and 0.75 < results[0][1] < 1
    assert results[1:] == [(set(), 0), (set(), 0), ({"mit", "all-rights-reserved"}, 1)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).count() == 0
