"""Test detection of verbatim and re-parameterised benchmark leaks. All questions are synthetic."""

import pyarrow as pa

from sunledger.llm import decontamination
from sunledger.llm.templates import KIND_BITS, NAME, NUMBER, UNIT, WORD, template_tokens
from tests.llm.corpus import make_edge_case_rows, as_multiset, documents, generate_prose

QUESTION_TEMPLATE = (
    "{0} drives {1} to visit {2} at the farm. On the way back {3} stops for {4} and then meets"
    " {5} again at the station. How far did {6} travel before seeing {7} for the last time?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "60 km", "Sue", "Tom", "15 minutes", "Sue", "Tom", "Sue"
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_placeholders_are_typed_and_span_multiple_words():
    tokens, offsets = template_tokens(
        pa.array(["Mary Ann drives twenty five miles", "", "5 figs"])
    )
    assert (tokens & KIND_BITS).tolist() == [NAME, WORD, NUMBER, UNIT, NUMBER, UNIT]
    assert offsets.tolist() == [0, 4, 4, 6]


def test_flags_only_copies_and_consistent_variants(spark):
    name, passage = "Mary Ann", generate_prose(77, 15)
    variant = QUESTION_TEMPLATE.format(
        name, "2.5 miles", "Raj", name, "three hours", "Raj", name, "Raj"
    )
    leaks = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower().replace(" ", ",\n"),
        variant,
        passage,
    ]
    leaks += [
        BENCHMARK_ITEM.replace("and then", "and only much later"),
        f"{variant} {passage}",
    ]
    clean_texts = [
        QUESTION_TEMPLATE.format("Al", "1 km", "Bo", "Cy", "2 days", "Di", "Ed", "Flo"),
        QUESTION_TEMPLATE.format("Al", "1 km", "Al", "Al", "2 days", "Al", "Al", "Al"),
        " ".join(BENCHMARK_ITEM.split()[:10]),
        " ".join(reversed(BENCHMARK_ITEM.split())),
        "9, 8, 7, 6, 5, 4, 3, 2, 1, 0",
    ]
    rows = make_edge_case_rows(
        f"{generate_prose(n, 36)} {t} {generate_prose(-n, 20)}"
        for n, t in enumerate(leaks + clean_texts)
    )
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, passage),
        (3, None),
        (4, "short"),
        (5, "1, 2, 3, " * 4),
    ]
    docs_df = documents(spark, rows, "hits", "row_key", "item_id")
    items = benchmark(spark, items)
    results = decontamination.detect_contamination(docs_df, items).collect()

    assert len(results) == len(rows)
    flagged = {row.doc_id: row for row in results if row.contaminated}
    assert sorted(flagged) == list(range(len(leaks)))
    assert flagged[0][2:] == (1, 1, 1.0, 1.0, 0) and flagged[3][2:] == (
        1,
        1,
        1.0,
        1.0,
        10,
    )
    assert flagged[5].coverage < 1 and flagged[6].n_items == 2

    clean_df = decontamination.drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert as_multiset(row[:2] for row in clean_df.collect()) == as_multiset(
        r for r in rows if r not in rows[:7]
    )


def test_flags_short_excerpts_but_not_shared_instructions(spark):
    instruction = generate_prose(5, 24)
    items = [(n, f"{instruction} {generate_prose(100 + n, 80)}") for n in range(50)]
    texts = [
        f"{instruction} 1 {generate_prose(9, 40)}",
        items[7][1],
        generate_prose(108, 13),
        generate_prose(108, 12),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    results = (
        decontamination.detect_contamination(docs_df, benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_items, row.item_id) for row in results] == [
        (0, None),
        (1, 7),
        (1, 8),
        (0, None),
    ]


def test_flags_variants_of_questions_with_many_names_and_numbers(spark):
    items = [
        (1, "Tom has 5 apples, Sue has 3 apples and Bob has 7 apples. Who has most?"),
        (2, "Sort 4, 8, 15, 16, 23, 42, 7 and 9"),
    ]
    expected = {
        "Ann has 8 pears, Raj has 2 pears and Max has 9 pears. Who has most?": 1,
        "Ann has 8 pears, Ann has 2 figs and Ann has 9 plums. Who has most?": None,
        items[1][1]: 2,
        "Pages 1, 2, 3, 5, 6, 10, 11 and 12": None,
    }
    docs_df = documents(spark, list(enumerate(expected)))
    results = (
        decontamination.detect_contamination(docs_df, benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_id for row in results] == list(expected.values())
    assert results[0][4:] == (1.0, 1.0, 9)


def test_items_shorter_than_ngram_size_require_full_verbatim_match(spark):
    items = [
        (1, "What is the capital of New South Wales?"),
        (2, "Name Peru's capital"),
        (3, "?"),
    ]
    expected = {
        f"{generate_prose(1, 30)} {items[0][1]} {generate_prose(2, 30)}": 1,
        items[0][1].upper(): 1,
        items[1][1]: 2,
        "Pub Quiz Name Peru's Capital Today": 2,
        "What is the capital of Western Australia?": None,
        "What is the capital of South New Wales?": None,
        "Name Peru's": None,
        "capital": None,
    }
    docs_df = documents(spark, list(enumerate(expected)))
    results = (
        decontamination.detect_contamination(docs_df, benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.item_id for row in results] == list(expected.values())
    assert results[0][2:] == (1, 1, 1.0, 1.0, 0)


def test_empty_benchmark_or_corpus_has_no_contamination(spark):
    result_df = decontamination.detect_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert [row.contaminated for row in result_df.collect()] == [False]
    assert decontamination.detect_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
