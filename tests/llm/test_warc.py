"""Test that WARC files round-trip exactly and that records embedded in payloads are not parsed."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import AnalysisException, PythonException

from sunledger.llm.warc import read_warc, write_warc
from sunledger.llm.warc_records import serialise_record
from tests.llm.corpus import EDGE_CASE_TEXTS, as_multiset, generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic record to embed in payloads.
DECOY_RECORD = serialise_record(
    {"WARC-Type": "resource", "Page-ID": -1}, b"decoy", None
)


def expected_records(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        first_id = min(
            (i for i, p in payloads if p == payload and i is not None), default=None
        )
        is_revisit = (
            page_id is not None
            and page_id > first_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def read_warc_records(spark, folder, **options):
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return as_multiset(
        read_warc(spark, str(folder), **options).select(*columns).collect()
    )


@pytest.mark.parametrize(("gzip_level", "min_revisit_bytes"), [(None, 0), (1, 4)])
def test_pages_round_trip_with_small_splits(
    spark, tmp_path, gzip_level, min_revisit_bytes
):
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 9000),
        DECOY_RECORD.decode() * 300,
        "\r\n\r\nWARC/1.1\r\n" * 50,
    ] * 2
    rows = [
        (n, f"http://example.com/{n}\r\nPage-ID: 7", html)
        for n, html in enumerate(htmls)
    ]
    rows += [rows[3], (None, None, "one")]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS sha1"
    )
    options = {"gzip_level": gzip_level, "min_revisit_bytes": min_revisit_bytes}
    files = write_warc(pages, str(tmp_path), max_file_bytes=20_000, **options).collect()

    assert sum(file.n_records for file in files) == len(rows) and len(files) > 3
    expected = as_multiset(expected_records(rows, min_revisit_bytes))
    assert read_warc_records(spark, tmp_path, split_bytes=4001) == expected
    with pytest.raises(AnalysisException):
        write_warc(pages, str(tmp_path))


def test_reader_skips_nested_archives_across_many_splits(spark, tmp_path):
    nested = gzip.compress(DECOY_RECORD) * 5
    # Gzip level 0 stores the nested members verbatim, so they look just like top-level members.
    records = [
        serialise_record({"WARC-Type": "resource", "Page-ID": n}, nested, 0)
        for n in range(17)
    ]
    (tmp_path / "foreign.warc.gz").write_bytes(b"".join(records))
    rows = read_warc(spark, str(tmp_path), split_bytes=len(records[0]) - 7).collect()
    assert sorted((row.page_id, row.payload) for row in rows) == [
        (n, nested) for n in range(17)
    ]


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    # Both files are corrupted on purpose.
    (tmp_path / "cut.warc").write_bytes(DECOY_RECORD * 2 + DECOY_RECORD[:-6])
    (tmp_path / "junk.warc.gz").write_bytes(b"junk" + gzip.compress(DECOY_RECORD))
    rows = read_warc(spark, str(tmp_path), split_bytes=100, strict=False).collect()
    assert as_multiset((row.offset, row.damage is None) for row in rows) == as_multiset(
        [
            (0, True),
            (len(DECOY_RECORD), True),
            (2 * len(DECOY_RECORD), False),
            (0, False),
        ]
    )
    with pytest.raises(PythonException, match="is damaged at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_reads_back_empty_despite_file_from_failed_attempt(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    (tmp_path / "pages-00000-lost.warc").write_bytes(DECOY_RECORD)
    assert not read_warc_records(spark, tmp_path)
