"""Test quality metrics against a Python reference, and filtering on synthetic and labelled data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sunledger.llm import quality
from tests.llm.corpus import (
    FUNCTION_WORDS,
    make_edge_case_rows,
    as_multiset,
    documents,
    generate_prose,
    words,
)


def counts(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_tokens = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(text.count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        n_repeated_tokens,
        len(tokens) < 10 or 100 * n_repeated_tokens > 20 * len(tokens),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "#é\n", "\n", " \n", "a\r\n", "<😀>\t"]
    rows = make_edge_case_rows(
        ["".join(rng.choices(parts, k=rng.randint(3, 90))) for _ in range(150)]
    )
    results = quality.assess(
        documents(spark, rows, "n_words", "kept", "row_key")
    ).collect()
    assert as_multiset(row[:7] for row in results) == as_multiset(
        (n, *counts(text)) for n, text in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    row = (
        spark.range(1)
        .select(*[quality.jensen_shannon(*map(F.lit, p)) for p in pairs])
        .first()
    )
    assert list(row) == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_filter_keeps_only_prose_despite_heavily_duplicated_noise(spark):
    tokens = words(generate_prose(1000, 3000))
    # Synthetic low-quality text: all caps, symbol noise, numbers only, and no function words.
    low_quality = [
        " ".join(tokens[:60]).upper(),
        " ".join(token + "$$$" for token in tokens[60:120]),
        " ".join(str(n * 7919) for n in range(60)),
        " ".join(token for token in tokens if token not in FUNCTION_WORDS),
    ]
    high_quality = [(generate_prose(seed, 10 + 6 * seed), "en") for seed in range(60)]
    high_quality += [(generate_prose(99, 50), None)]
    samples = high_quality + [
        (text, "en") for text in low_quality + [low_quality[1]] * 33
    ]
    samples += [(low_quality[0], "a language of one text")]
    rows = [(n, *sample) for n, sample in enumerate(samples)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert as_multiset(quality.filter_by_quality(docs_df).collect()) == as_multiset(
        rows[: len(high_quality)]
    )


def test_assesses_rare_and_null_languages_and_keeps_prose_in_any_script(spark):
    def generate_noisy_text(seed):
        return " ".join(token + "%%%" for token in words(generate_prose(seed, 150)))

    def generate_non_latin_prose(seed, first_code_point, separator):
        char_map = {ord("a") + n: first_code_point + n for n in range(26)}
        return (
            generate_prose(seed, 150)
            .lower()
            .translate(char_map | {ord(" "): separator, ord("."): ". "})
        )

    # Synthetic data: symbol noise, and prose mapped to Hebrew and Han characters.
    high_quality = [(generate_prose(seed, 150), "en") for seed in range(40)]
    high_quality += [
        (generate_prose(40 + n, 150), lang)
        for n, lang in enumerate(["es", "es", "fi", None])
    ]
    high_quality += [
        (generate_non_latin_prose(seed, 0x4E00, ""), "zh") for seed in range(30)
    ]
    high_quality += [(generate_non_latin_prose(30, 0x05D0, " "), "he")]
    low_quality = [
        (generate_noisy_text(50), "es"),
        (generate_noisy_text(51), None),
        *[(generate_noisy_text(52), "copies")] * 100,
    ]
    low_quality += [(generate_noisy_text(seed), "only noise") for seed in range(53, 58)]
    rows = [(n, *sample) for n, sample in enumerate(high_quality + low_quality)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    results = quality.assess(docs_df).collect()
    assert sorted(row.doc_id for row in results if row.kept) == list(
        range(len(high_quality))
    )
    assert not any(row.base_failed or row.character_distance is None for row in results)


def test_predictions_agree_with_held_out_labels(spark, snapshot):
    assessed_df = quality.assess(spark.read.parquet(f"{snapshot}/documents.parquet"))
    labelled_df = assessed_df.join(
        spark.read.parquet(f"{snapshot}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.filter(~F.col("base_failed")).collect()
    assert sum(row.kept == (row.quality == 1) for row in rows) >= 0.97 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess(documents(spark, [])).count() == 0
