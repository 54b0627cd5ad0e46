"""Entry points that run each operator on ``(spark, data_dir)`` with its production settings.

``data_dir`` contains the Parquet tables ``documents``, ``pages`` and ``benchmark``. Large outputs,
such as token ids, are reported as digests.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import (
    bpe,
    decontamination,
    language_model,
    licences,
    pii,
    quality,
    secret_scan,
    simhash,
    token_shards,
    warc,
)
from sunledger.llm.columns import format_spans
from sunledger.llm.vocabularies import BYTE_RANKS, WORD_BPE, vocabulary_path
from sunledger.scratch import new_folder

END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back. Duplicate payloads become revisit records."""
    output_dir = new_folder(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document. ``base_sha256`` hashes the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    secrets = secret_scan.find_secrets(docs, vocabulary_path(BYTE_RANKS))
    return secrets.select(
        "doc_id",
        *_span_summary(secret_scan.SECRET_PATTERNS),
        _count_spans(secret_scan.RANDOM_KIND),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary_path(WORD_BPE)
    )
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and sensitive terms, with a digest of the sanitised text."""
    return pii.sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *_span_summary(pii.BASE_RULES),
        _count_spans(pii.GENERALISED),
        _count_spans(pii.REMOVED),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on a 90% split. Null ids are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    )
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the minimum id in its near-duplicate group."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset and checksum."""
    shards = token_shards.write_token_shards(
        read_table(spark, data_dir, "documents"),
        new_folder(spark, "tokens"),
        vocabulary_path(WORD_BPE),
        END_OF_DOCUMENT,
    )
    return shards.documents(as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences. The base columns cover only mentions by name."""
    return licences.scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition counts, distances to its language and keep/drop flag."""
    return quality.assess(read_table(spark, data_dir, "documents"))


def _count_spans(kind: str) -> Column:
    matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
    return F.size(matching_spans).cast("long").alias(f"n_{kind}")


def _span_summary(base_kinds: Iterable[str]) -> list[Column]:
    """Return a count per base kind, a digest of the base spans, and all spans formatted as text."""
    kinds = list(base_kinds)
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return [
        *map(_count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
