"""Test the corpus pipeline end to end with injected defects. All injected text is synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sunledger.llm.vocabularies import WORD_BPE, vocabulary_path
from tests.llm.corpus import make_edge_case_rows, as_multiset, documents, generate_prose

BENCHMARK_ITEM = generate_prose(900, 30)
CLEAN_TEXTS = [generate_prose(seed, 150) for seed in range(30)] + [
    generate_prose(30, 4000)
]
INJECTED_TEXTS = {
    100: generate_prose(100, 150).upper(),
    101: None,
    102: CLEAN_TEXTS[3],
    103: CLEAN_TEXTS[30] + " more",
    104: f"{generate_prose(104, 60)} {BENCHMARK_ITEM}",
    105: f"{generate_prose(105, 150)} a.b@example.org",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, [*enumerate(CLEAN_TEXTS), *INJECTED_TEXTS.items()], "lang", "source"
    )
    docs_df.withColumn("n_chars", F.length("text")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(WORD_BPE))


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, data_dir, library
):
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        105: INJECTED_TEXTS[105].replace("a.b@example.org", "[EMAIL]")
    }
    results = corpus_pipeline.run(spark, data_dir).collect()
    assert as_multiset((row.doc_id, row.ids) for row in results) == as_multiset(
        (doc_id, library.encode(text).ids) for doc_id, text in expected_texts.items()
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows(["call +1 555 010 0199"])], ids=["none", "odd"]
)
def test_stages_preserve_input_schema(spark, data_dir, rows):
    docs_df = documents(
        spark, rows, "row", "row_key", "spans", "sanitised", "kept", "a.b"
    )
    docs_df = docs_df.withColumns(
        {"lang": F.lit(None), "n_chars": F.length("text").cast("long")}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        for row in result_df.collect():
            assert row[2:-2] == ("extra",) * 6 and (row.n_chars or 0) == len(
                row.text or ""
            )
    assert corpus_pipeline.encode_tokens(spark, docs_df, data_dir).count() == len(rows)
