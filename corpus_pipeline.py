"""From raw documents to token ids: filter, de-duplicate, decontaminate, sanitise and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names, including null
values. Texts are never truncated, and empty input produces empty output. Duplicate rows are treated
identically, except that de-duplication keeps only one of them.

``sf_dir`` contains the Parquet tables ``documents`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import bpe, decontamination, pii, quality, simhash
from sunledger.llm.reports import read_table
from sunledger.llm.vocabularies import WORD_BPE, vocabulary_path
from sunledger.scratch import scratch_scope
from sunledger.session import build_session
from sunledger.sources.filesystem import write_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical for its language."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it. No rows are dropped, and null texts stay null.

    If present, ``n_chars`` is recomputed for rows whose text changed.
    """
    updated_row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        has_pii = F.size("spans") > 0
        updated_row = updated_row.withField(
            "n_chars", F.when(has_pii, length).otherwise(F.col("row.n_chars"))
        )
    sanitised = pii.sanitise(docs.select("text", F.struct("*").alias("row")))
    return sanitised.select(F.inline(F.array(updated_row)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and BPE ``ids`` per row. Null and empty texts have no ids."""
    encoded = bpe.encode(docs, vocabulary_path(WORD_BPE))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", sanitise_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as materialise_result:
        for _, stage in upstream_stages:
            with scratch_scope(spark) as materialise_stage:
                docs = materialise_stage(stage(spark, docs, sf_dir))
        return materialise_result(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        write_parquet(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
