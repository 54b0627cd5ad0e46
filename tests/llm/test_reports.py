"""Test each report on a full corpus against a Python reference implementation."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sunledger.llm import reports
from sunledger.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.llm.corpus import as_multiset, lower_ascii, words
from tests.llm.test_licences import reference_mentions
from tests.llm.test_pii import REFERENCE_RULES, plain_spans
from tests.llm.test_quality import counts
from tests.llm.test_secret_scan import shaped_spans
from tests.llm.test_simhash import reference_fingerprint, propagate_min_labels
from tests.llm.test_warc import expected_records


def table(data_dir, name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


@pytest.fixture(scope="module")
def texts(snapshot):
    return {
        doc_id: text or ""
        for doc_id, text in table(snapshot, "documents", "doc_id", "text")
    }


def assert_leading_columns(result_df, expected):
    expected = list(expected)
    assert as_multiset(
        row[: len(expected[0])] for row in result_df.collect()
    ) == as_multiset(expected)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_warc_round_trip(spark, snapshot):
    records = expected_records(table(snapshot, "pages", "page_id", "url", "html"))
    assert_leading_columns(
        reports.warc_round_trip(spark, snapshot), (r[:5] for r in records)
    )


@pytest.mark.parametrize(
    ("report", "find", "kinds"),
    [
        (reports.secret_spans, shaped_spans, ["assign", "access", "hex"]),
        (reports.personal_data_spans, plain_spans, list(REFERENCE_RULES)),
    ],
)
def test_span_reports(spark, snapshot, texts, report, find, kinds):
    def summarise_spans(spans):
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return *(sum(span[0] == kind for span in spans) for kind in kinds), sha256(
            serialised.encode()
        )

    expected = (
        (doc_id, *summarise_spans(find(text))) for doc_id, text in texts.items()
    )
    assert_leading_columns(report(spark, snapshot), expected)


def test_benchmark_leaks(spark, snapshot, texts):
    items = [
        text.casefold() for _, text in table(snapshot, "benchmark", "item_id", "text")
    ]
    casefolded = {doc_id: text.casefold() for doc_id, text in texts.items()}
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in casefolded.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_leading_columns(reports.benchmark_leaks(spark, snapshot), expected)


def test_token_reports(spark, snapshot, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_BPE))
    bpe_rows = []
    shard_rows = []
    offset = 0
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        bpe_rows.append(
            (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(decoded))
        )
        shard_rows.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert_leading_columns(reports.bpe_round_trip(spark, snapshot), bpe_rows)
    assert_leading_columns(reports.token_shard_round_trip(spark, snapshot), shard_rows)


def test_language_model_scores(spark, snapshot, texts):
    tokens = {
        doc_id: [*words(lower_ascii(text)), None] for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    n_train_tokens = train_counts.total()
    rows = reports.language_model_scores(spark, snapshot).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        freqs = [train_counts[token] for token in tokens[row.doc_id]]
        base_score = sum(
            math.log10((n + 0.1) / (n_train_tokens + 0.1 * (len(train_counts) + 1)))
            for n in freqs
        )
        expected = (
            row.doc_id in held_out_ids,
            len(freqs),
            np.count_nonzero(freqs),
            n_train_tokens,
        )
        assert row[1:6] == (*expected, pytest.approx(base_score, rel=1e-10))
    held_out_rows = [row for row in rows if row.held_out]
    score_gain = sum(row.score - row.base_score for row in held_out_rows)
    assert score_gain > 0.1 * sum(row.n_tokens for row in held_out_rows)


def test_simhash_components(spark, snapshot, texts):
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    hex_fingerprints = [f"{fingerprint % 2**64:016x}" for fingerprint in fingerprints]
    expected = zip(
        texts, hex_fingerprints, propagate_min_labels(fingerprints, list(texts))
    )
    assert_leading_columns(reports.simhash_components(spark, snapshot), expected)


def test_licence_labels(spark, snapshot, texts):
    expected = []
    for doc_id, text in texts.items():
        n_words, mentions = reference_mentions(text)
        offset_range = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
        labels = ",".join(sorted({label for _, label in mentions}))
        expected.append((doc_id, n_words, len(mentions), *offset_range, labels))
    assert_leading_columns(reports.licence_labels(spark, snapshot), expected)


def test_quality_verdicts(spark, snapshot, texts):
    expected = ((doc_id, *counts(text)) for doc_id, text in texts.items())
    assert_leading_columns(reports.quality_verdicts(spark, snapshot), expected)
