"""Test PII redaction against reference regexes. All addresses and numbers are synthetic."""

import math
import random
import re

from pyspark.sql import functions as F

from sunledger.llm import pii
from tests.llm.corpus import make_edge_case_rows, as_multiset, documents, generate_prose


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
NO_TERMS_POLICY = pii.DisclosurePolicy(max_disclosure=2.0)


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_entity_spans_match_reference_and_other_text_is_preserved(spark):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.",
        "25",
        "00007",
        " ",
        "-",
        "+1 (",
        ")",
        "😀",
        "4111 1111",
    ]
    parts += [" 4111-1111-1111-1111", "10.0.0.256", "x"]
    rows = make_edge_case_rows(["".join(rng.choices(parts, k=40)) for _ in range(300)])
    docs_df = documents(spark, rows, "spans", "row", "key", "mentions", "odd.name")
    results = pii.sanitise(docs_df, NO_TERMS_POLICY, pii.BASE_RULES).collect()

    assert as_multiset((row.doc_id, row.text) for row in results) == as_multiset(rows)
    assert {span.kind for row in results for span in row.spans} == set(REFERENCE_RULES)
    for row in results:
        expected_spans = plain_spans(row.text)
        assert [span[:3] for span in row.spans] == expected_spans and row[
            "odd.name"
        ] == "extra"
        masked_offsets = {
            i for _, start, end in expected_spans for i in range(start, end)
        }
        unmasked_text = row.text and "".join(
            c for i, c in enumerate(row.text) if i not in masked_offsets
        )
        assert (
            row.sanitised and re.sub(r"\[[A-Z]+\]", "", row.sanitised)
        ) == unmasked_text


def test_scales_to_long_character_runs_and_many_mentions(spark):
    texts = [
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "a@" + "b." * 50_000 + "c",
        "é a@b.c " * 20_000,
    ]
    results = (
        pii.sanitise(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in results] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_generalises_or_removes_quasi_identifiers_cooccurring_with_entity(spark):
    pii_text = "It is Thistlewood of Quarrybank on t@example.org for that."
    rows = [
        (n, f"{generate_prose(n, 30)} {pii_text} {generate_prose(n + 500, 30)}")
        for n in range(6)
    ]
    rows += [
        (6, f"QUARRYBANK {generate_prose(6, 60)} t@example.org"),
        (7, "Thistlewood, with no address."),
    ]
    rows += [(8, "Zyzzyva is beside lone@example.org just once.")]
    rows += [(n, generate_prose(n, 60)) for n in range(9, 400)]
    rows_by_id = {
        row.doc_id: row for row in pii.sanitise(documents(spark, rows)).collect()
    }

    assert "It is th* of [REMOVED] on [EMAIL] for that." in rows_by_id[0].sanitised
    assert [span.kind for span in rows_by_id[0].spans][:2] == ["email", "generalised"]
    assert rows_by_id[6].sanitised == f"[REMOVED] {generate_prose(6, 60)} [EMAIL]"
    assert rows_by_id[8].sanitised == "Zyzzyva is beside [EMAIL] just once."
    assert all(
        row.sanitised == row.text for n, row in rows_by_id.items() if n == 7 or n > 8
    )


def test_redacts_names_linked_to_low_frequency_entities(spark):
    texts = ["It is oxbow58@example.org Oxbow for that.", "An oxbow is a lake."]
    texts += ["It is Quillon on q@example.org", "q@example.org is for Quillon"]
    rows = list(enumerate(texts + [generate_prose(n, 20) for n in range(2000)]))
    results = (
        pii.sanitise(documents(spark, rows))
        .filter("doc_id < 4")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.sanitised for row in results] == [
        "It is [EMAIL] [REMOVED] for that.",
        texts[1],
        "It is [REMOVED] on [EMAIL]",
        "[EMAIL] is for [REMOVED]",
    ]


def test_redacts_names_regardless_of_distance_from_email(spark):
    filler = "it is for that " * 30
    texts = [f"Quillon {filler} q@example.org"] * 10
    texts += [f"{filler} Oxbow o@example.org"] * 3 + [
        f"Oxbow {filler} o@example.org"
    ] * 7
    rows = list(enumerate(texts + [generate_prose(n, 40) for n in range(300)]))
    results = (
        pii.sanitise(documents(spark, rows))
        .filter("doc_id < 20")
        .orderBy("doc_id")
        .collect()
    )
    masked_texts = [re.sub(r"\S+@\S+", "[EMAIL]", text) for text in texts]
    expected = [re.sub("Quillon|Oxbow", "[REMOVED]", text) for text in masked_texts]
    assert [row.sanitised for row in results] == expected


def test_quasi_identifiers_match_all_pairs_reference(spark):
    rng, texts, postings = random.Random(0), [], {}
    for doc_id in range(300):
        person_ids = [int(rng.paretovariate(0.4)) for _ in range(rng.randint(0, 3))]
        tokens = [f"n{i}" for i in person_ids] + [
            f"w{rng.randrange(400)}" for _ in range(30)
        ]
        tokens += [
            f"{'nm'[i % 2]}{i}@example.org" for i in person_ids if rng.random() < 0.9
        ]
        texts.append(" ".join(tokens))
        for token in tokens + re.findall(r"\w+", texts[doc_id]):
            postings.setdefault(token, set()).add(doc_id)

    def is_quasi_identifier(term, entity):
        prior = len(postings[entity]) / len(texts)
        smoothing = not entity.startswith(f"{term}@")
        joint_count = len(postings[term] & postings[entity]) + smoothing * prior
        return math.log(
            joint_count / (len(postings[term]) + smoothing) / prior
        ) > -0.9 * math.log(prior)

    results = pii.sanitise(documents(spark, list(enumerate(texts)))).collect()
    for row in results:
        entities = {token for token in row.text.split() if "@" in token}
        terms = set(row.text.split()) - entities
        redacted = {
            row.text[span.start : span.end]
            for span in row.spans
            if span.kind != "email"
        }
        assert redacted == {
            term
            for term in terms
            if any(is_quasi_identifier(term, e) for e in entities)
        }
    assert any(span.kind == "removed" for row in results for span in row.spans)


def test_large_contact_list_avoids_name_email_cartesian_product(spark):
    contact_list = "".join(f"name{n} name{n}@example.org " for n in range(10_000))
    result_df = pii.sanitise(
        documents(spark, [(0, contact_list), (1, "other")])
    ).filter("doc_id = 0")
    assert result_df.first().sanitised == "[REMOVED] [EMAIL] " * 10_000


def test_masks_adjacent_numeric_entities(spark):
    card = "4111111111111111"
    phone = "+1 (555) 010-0199"
    expected = {
        f"{phone} {card}": "[PHONE] [CARD]",
        f"10.0.0.200 {card} 12-29": "[IP] [CARD] 12-29",
        f"{phone}. 192.168.0.1 x": "[PHONE]. [IP] x",
        f"{card} or {phone}": "[CARD] or [PHONE]",
        "2026 4111111111111112": "2026 4111111111111112",
    }
    results = pii.sanitise(
        documents(spark, list(enumerate(expected))), NO_TERMS_POLICY
    ).collect()
    assert {row.text: row.sanitised for row in results} == expected
    assert all(len(row.spans) == row.sanitised.count("[") for row in results)


def test_supports_custom_entity_rules(spark):
    rules = {"illness": pii.EntityRule("(?i)measles", "(?i)measles", F.lower)}
    row = pii.sanitise(documents(spark, [(1, "Has Measles.")]), rules=rules).first()
    assert row.sanitised == "Has [ILLNESS]."


def test_empty_input_returns_no_rows(spark):
    assert pii.sanitise(documents(spark, [])).count() == 0
