"""Test distributed execution of the operators: task retries, data skew and physical plans."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sunledger.llm import (
    batches,
    bpe,
    licences,
    pii,
    quality,
    secret_scan,
    token_shards,
    warc,
)
from sunledger.llm.simhash import find_near_duplicates
from sunledger.llm.vocabularies import BYTE_RANKS, WORD_BPE, vocabulary_path
from sunledger.session import session_settings
from tests.llm.corpus import documents, generate_prose

ROWS = [(n, generate_prose(n, 40)) for n in range(30)]


def losing_first_attempts(rows, task, ddl):
    """Wrap ``map_batches`` so each task's first attempt fails after processing all its input."""

    def flaky_task(input_batches):
        yield from task(input_batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return batches.map_batches(rows, flaky_task, ddl)


def test_retried_writes_do_not_duplicate_records_on_read(spark, tmp_path, monkeypatch):
    for module in (warc, token_shards):
        monkeypatch.setattr(module, "map_batches", losing_first_attempts)
    docs_df = documents(spark, ROWS)
    warc_dir = tmp_path / "warc"
    tokens_dir = tmp_path / "tokens"

    pages_df = docs_df.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    assert 2 * warc.write_warc(pages_df, str(warc_dir)).count() == len(
        list(warc_dir.glob("*.gz"))
    )
    records = warc.read_warc(spark, str(warc_dir)).collect()
    assert sorted((row.page_id, row.payload.decode()) for row in records) == ROWS

    shards = token_shards.write_token_shards(
        docs_df, str(tokens_dir), vocabulary_path(WORD_BPE), 2
    )
    sorted_rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == list(range(30))


def test_handles_skewed_duplicates_without_broadcast_joins(spark, tmp_path):
    # The email address is synthetic.
    text = F.when(F.col("id") % 3 == 0, "ask Zebedee: z@example.org").otherwise(
        F.md5(F.hex("id"))
    )
    docs_df = spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"))
    pages_df = docs_df.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert find_near_duplicates(docs_df).where("component_id = 0").count() == 3000
        assert (
            pii.sanitise(docs_df).where("sanitised LIKE '%[REMOVED]%[EMAIL]'").count()
            == 3000
        )
        warc.write_warc(pages_df, str(tmp_path))
        assert (
            warc.read_warc(spark, str(tmp_path)).where("refers_to = 0").count() == 2999
        )


@pytest.fixture
def plans(spark):
    """Return a function that lists the physical plans of the queries the test has run so far."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def get_recent_executions(n_queries):
        bus.waitUntilEmpty()
        executions = store.executionsList().takeRight(n_queries)
        return [executions.apply(index) for index in range(executions.size())]

    baseline_id = max(
        (query.executionId() for query in get_recent_executions(1)), default=-1
    )
    return lambda: [
        q.physicalPlanDescription()
        for q in get_recent_executions(30)
        if q.executionId() > baseline_id
    ]


@pytest.mark.parametrize(
    "operator", [quality.assess, pii.sanitise, licences.scan_licences]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, plans, operator):
    docs_df = spark.range(5).selectExpr(
        "id AS doc_id", "concat('see a@b.c ', id) AS text"
    )
    operator(docs_df.withColumn("lang", F.hex(F.col("doc_id") % 2))).collect()
    assert len(plans()) >= 2
    for keyword in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian"):
        assert not any(keyword in plan for plan in plans())


def test_secret_scan_and_bpe_encoding_do_not_shuffle(spark, plans):
    docs_df = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    secret_scan.find_secrets(docs_df, vocabulary_path(BYTE_RANKS)).collect()
    bpe.encode(docs_df, vocabulary_path(WORD_BPE)).collect()
    assert ["Exchange" in plan for plan in plans()] == [False, False]
