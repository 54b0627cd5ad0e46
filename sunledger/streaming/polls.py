"""Streaming queries over landed polls: continuous ingestion and two live tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.times import MINUTE, add_micros, utc_date
from sunledger.jobs.merge import prepare_merge
from sunledger.jobs.publish import publish_archive
from sunledger.jobs.run import Run
from sunledger.operators.joins import first_per_key
from sunledger.operators.normalise import (
    keep_first_copies,
    parse_and_validate_polls,
    is_bad_payload,
    is_payload_row,
    is_rejected,
    is_valid,
    rejects,
    require_no_strict_failures,
    drop_future_readings,
)
from sunledger.operators.payloads import (
    explode_polls,
    poll_order,
    filter_timestamped_polls,
)
from sunledger.operators.spans import collect_daily_spans, within_spans
from sunledger.schema import KEY, POLLS, READINGS, extend_schema
from sunledger.scratch import materialise
from sunledger.sources.journal import get_journal
from sunledger.sources.landed import POLL_KEY, with_poll_date
from sunledger.sources.live import LiveTable
from sunledger.sources.partitioned import PartitionedTable
from sunledger.sources.quarantine import REJECTS
from sunledger.streaming.runner import read_parquet_stream, start_foreach_batch

WINDOW_MINUTES = 15
SLIDE_MINUTES = 5

_WINDOW_KEY = ["site_id", "window_start"]


def start_ingest(
    spark: SparkSession,
    polls_path: str,
    archive_path: str,
    checkpoint_path: str,
    every: str | None = None,
    target_path: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Normalise, validate, merge and publish polls as they land, e.g. ``every="15 minutes"``.

    Deduplication keeps the earliest landed record for each new key, so the archive is independent
    of batch boundaries. Rejects and batch metrics are stored exactly once. If ``strict``, a batch
    with invalid input fails the query instead, and fails it again after a restart.
    """

    def process_batch(polls: DataFrame, run: Run) -> None:
        is_replay = get_journal(run.spark, archive_path, "merges").has(run.name)
        # Count while parsing, or the merge would deduplicate the batch just to get a row count.
        metrics = Observation()
        n_valid = F.count_if(is_valid()).alias("n_valid")
        parsed = materialise(parse_and_validate_polls(polls).observe(metrics, n_valid))
        if strict:
            require_no_strict_failures(parsed)
        run.quarantine(REJECTS, rejects(parsed))

        valid = parsed.filter(is_valid()).withColumn(
            "landed_at", F.array_min("polls.landed_at")
        )
        earliest_polls = F.filter(
            "polls", lambda poll: poll.landed_at == F.col("landed_at")
        )
        readings = keep_first_copies(
            valid.withColumn("polls", earliest_polls), KEY, "landed_at"
        )
        merge_result = prepare_merge(
            archive_path, readings, n_rows=metrics.get["n_valid"]
        ).commit(run)
        # A replay has no new rows, but the original attempt may have failed before publishing.
        if target_path and (merge_result.changed or is_replay):
            publish_archive(run.spark, archive_path, target_path)

    # Retiring polls moves their files. Those polls are already archived or reappear in a new file.
    stream = read_parquet_stream(spark, polls_path, POLLS, ignoreMissingFiles=True)
    return start_foreach_batch(
        stream, process_batch, archive_path, checkpoint_path, every
    )


def latest_readings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of each inverter's latest reading and its source poll.

    It is partitioned by reading date, so rows for inactive inverters are not rewritten.
    """
    schema = extend_schema(
        READINGS,
        gateway_id=LongType(),
        poll_time=TimestampType(),
        source_file=StringType(),
        folder=StringType(),
        device_id=StringType(),
        channel=IntegerType(),
        reading_date=DateType(),
    )
    return LiveTable(spark, path, schema, ["serial_number"], ["reading_date"])


def start_latest_readings(
    spark: SparkSession,
    polls_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest reading for each inverter.

    Future-dated readings are dropped because they would block later updates.
    """

    def process_batch(polls: DataFrame, run: Run) -> None:
        table = latest_readings_table(run.spark, table_path)
        table.recover()
        latest_first = (-F.unix_micros("period_end_time")).alias("newest")
        incoming = keep_first_copies(
            drop_future_readings(
                parse_and_validate_polls(filter_timestamped_polls(polls))
            ),
            table.key,
            latest_first,
        )
        incoming = incoming.withColumn("reading_date", utc_date("period_end_time"))
        incoming = materialise(
            incoming.select(*table.schema.names, F.lit(True).alias("is_new"))
        )
        # The table has one row per inverter, so the cost of this lookup does not grow over time.
        existing = materialise(table.read().join(incoming, table.key, "left_semi"))
        candidates = incoming.unionByName(existing.withColumn("is_new", F.lit(False)))
        latest = first_per_key(
            candidates, table.key, [latest_first, *poll_order(), "is_new"]
        )
        updates = materialise(latest.filter("is_new"))
        table.exchange(existing.join(updates, table.key, "left_semi"), updates)

    stream = read_parquet_stream(spark, polls_path, POLLS)
    return start_foreach_batch(
        stream, process_batch, table_path, checkpoint_path, every
    )


def bad_payload_rate_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of poll counts and rejection rates per site and sliding window."""
    schema = """
        site_id bigint, window_start timestamp, n_polls bigint, n_bad bigint, n_invalid bigint,
        bad_share double, window_date date
    """
    return LiveTable(spark, path, schema, _WINDOW_KEY, ["window_date"])


def start_bad_payload_rate(
    spark: SparkSession,
    polls_path: str,
    table_path: str,
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track each site's rate of bad payloads and of payloads with an invalid inverter row.

    Each poll's validation result is stored once, and the windows affected by a batch are
    recomputed from the stored results.
    """

    def process_batch(polls: DataFrame, run: Run) -> None:
        classified = materialise(_classify_polls(polls))
        state_table = PartitionedTable(
            run.spark,
            f"{table_path}/_state/verdicts",
            classified.schema,
            POLL_KEY,
            ["poll_date"],
        )
        state_table.insert_new(classified)

        affected_windows = materialise(
            _assign_sliding_windows(classified).select(*_WINDOW_KEY).distinct()
        )
        end_offset_micros = WINDOW_MINUTES * MINUTE - 1
        bounds = F.array("window_start", add_micros("window_start", end_offset_micros))
        window_dates = with_poll_date(
            affected_windows.select(F.explode(bounds).alias("poll_time"))
        )
        in_range = within_spans(
            "poll_time",
            collect_daily_spans(affected_windows, "window_start"),
            end_offset_micros,
        )
        window_stats = (
            _assign_sliding_windows(
                state_table.read(state_table.partitions_of(window_dates)).filter(
                    in_range
                )
            )
            .join(affected_windows, _WINDOW_KEY, "left_semi")
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.count("*").alias("n_polls"),
                F.count_if("bad").alias("n_bad"),
                F.count_if(F.col("rejected") & ~F.col("bad")).alias("n_invalid"),
                (F.count_if("rejected") / F.count("*")).alias("bad_share"),
            )
            .withColumn("window_date", utc_date("window_start"))
        )
        bad_payload_rate_table(run.spark, table_path).upsert(window_stats)

    stream = read_parquet_stream(spark, polls_path, POLLS)
    return start_foreach_batch(
        stream, process_batch, table_path, checkpoint_path, every
    )


def _classify_polls(polls: DataFrame) -> DataFrame:
    payloads_and_rejects = parse_and_validate_polls(
        filter_timestamped_polls(polls)
    ).filter(is_payload_row() | is_rejected())
    return (
        with_poll_date(explode_polls(payloads_and_rejects))
        .groupBy(*POLL_KEY, "site_id", "poll_time", "poll_date")
        .agg(
            F.bool_or(is_bad_payload()).alias("bad"),
            F.bool_or(is_rejected()).alias("rejected"),
        )
    )


def _assign_sliding_windows(polls: DataFrame) -> DataFrame:
    window = F.window(
        "poll_time", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    return polls.withColumn("window_start", window.start)
