"""Test secret scanning against reference regexes. All credentials are synthetic."""

import hashlib
import random
import re
import string
import uuid

from sunledger.llm.secret_scan import find_secrets
from sunledger.llm.vocabularies import BYTE_RANKS, vocabulary_path
from tests.llm.corpus import make_edge_case_rows, as_multiset, documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def scan_secrets(spark, rows):
    return find_secrets(
        documents(spark, rows, "spans"), vocabulary_path(BYTE_RANKS)
    ).collect()


def shaped_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_pattern_based_spans_match_reference(spark):
    rng = random.Random(0)
    parts = ["token", "API_KEY", "to\u212aen", "=", ": ", '"', " ", "😀"]
    parts += ["AKIA", "AB12CD34", "0fa9" * 3]
    rows = make_edge_case_rows(["".join(rng.choices(parts, k=60)) for _ in range(200)])
    results = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "random"])
        for row in scan_secrets(spark, rows)
    ]
    assert as_multiset(results) == as_multiset(
        (doc_id, shaped_spans(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in results for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_flags_random_strings_but_not_digests_or_identifiers(spark):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(300)]
    keys.append("gkfhjwyznfztjgksbihxl")
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        str(uuid.UUID(int=rng.getrandbits(128))),
        "sha512-" + keys[0] + "==",
        "AbstractSingletonProxyFactoryBean",
        "XMLHttpRequestUploadHandler",
        "MAX_HTTP2_FRAME_SZ_16384",
        "usr/lib/x86_64-linux-gnu/libgcc_s",
        "commit/" + hashlib.sha1(b"x").hexdigest(),
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALISATIONS",
        "counterrevolutionaries",
        "2026-02-01_0200_000017_0042",
    ]
    texts = [f"é use {candidate} now" for candidate in keys + non_secrets]
    flagged = {
        texts[row.doc_id][span.start : span.end]
        for row in scan_secrets(spark, list(enumerate(texts)))
        for span in row.spans
        if span.kind == "random"
    }
    assert (
        flagged <= set(keys)
        and len(flagged) >= 0.98 * len(keys)
        and keys[-1] in flagged
    )


def test_flags_random_strings_formatted_as_identifiers(spark):
    # The keys are synthetic.
    base_key = "gkfhjwyznfztjgksbihxl"
    keys = [
        f"{base_key}7",
        f"key_{base_key}",
        f"v1/{base_key.upper()}",
        "XKQZV-JHGFP-DMNBT-RLSYC-WQZXJ",
    ]
    keys.append("xkqz-jhgf-dmnb-rlsy-wqzx")
    non_secrets = ["internationalisation_settings2", "2026-02-01_0200_000017_v2_tz"]
    results = scan_secrets(spark, list(enumerate(keys + non_secrets)))
    assert {
        row.doc_id: [span[:3] for span in row.spans] for row in results if row.spans
    } == {doc_id: [("random", 0, len(key))] for doc_id, key in enumerate(keys)}


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(spark, []) == []
