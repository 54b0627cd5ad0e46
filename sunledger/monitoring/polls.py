"""Polling quality reports: gaps, duplicates, latency and unreliable readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.readings import ends_after, clock_unset
from sunledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_time,
    time_bucket,
    elapsed_seconds,
)
from sunledger.functions.values import matching_condition_names
from sunledger.operators.joins import join_summary
from sunledger.operators.normalise import (
    REPORT_KEY,
    dedupe_polls,
    keep_first_copies,
    parse_and_validate_polls,
    is_payload_row,
    is_valid,
    drop_future_readings,
)
from sunledger.operators.payloads import (
    explode_polls,
    group_polls_by_body,
    split_payloads,
    filter_timestamped_polls,
)
from sunledger.operators.series import (
    max_before,
    with_neighbour,
    with_running_aggregates,
)
from sunledger.schema import KEY, LIFETIME_FIELD, VALUE_COLUMNS
from sunledger.scratch import materialise


def poll_gaps(polls: DataFrame, longer_than: int = 5 * MINUTE) -> DataFrame:
    """Find gaps between a gateway's valid payloads and count the invalid polls in each gap."""
    payloads = split_payloads(group_polls_by_body(filter_timestamped_polls(polls)))
    flagged_payloads = payloads.select(
        "gateway_id", "polls", F.col("devices").isNotNull().alias("good")
    )
    is_good = F.col("good")
    poll_status = (
        explode_polls(flagged_payloads)
        .groupBy("gateway_id", "poll_time")
        .agg(F.bool_or(is_good).alias("good"), F.count("*").alias("n_polls"))
    )
    with_gap_start = with_running_aggregates(
        materialise(poll_status),
        ["gateway_id"],
        ["poll_time"],
        time_bucket("poll_time", DAY),
        gap_start=max_before(F.when(is_good, F.col("poll_time"))),
    )
    return (
        with_gap_start.filter(
            ~is_good | (elapsed_micros("gap_start", "poll_time") > longer_than)
        )
        .groupBy("gateway_id", "gap_start")
        .agg(
            F.max(F.when(is_good, F.col("poll_time"))).alias("gap_end"),
            F.sum(F.when(is_good, 0).otherwise(F.col("n_polls"))).alias("n_bad_polls"),
        )
        .filter(F.col("gap_end").isNotNull())
        .withColumn("gap_seconds", elapsed_seconds("gap_start", "gap_end"))
        .select("gateway_id", "gap_start", "gap_end", "gap_seconds", "n_bad_polls")
    )


def poll_redundancy(polls: DataFrame) -> DataFrame:
    """Count, per gateway and hour, the polls and readings that added no new data from it."""
    columns = [
        "gateway_id",
        "folder",
        "polls",
        "device_id",
        "channel",
        "reasons",
        *REPORT_KEY,
    ]
    parsed = materialise(
        parse_and_validate_polls(filter_timestamped_polls(polls)).select(*columns)
    )
    hour = floor_time("poll_time", HOUR).alias("hour_start")

    poll_counts = (
        explode_polls(parsed)
        .groupBy("gateway_id", hour)
        .agg(
            F.count_if(is_payload_row()).alias("n_polls"),
            F.count_if(is_valid()).alias("n_copies"),
        )
    )
    deduped_counts = (
        dedupe_polls(parsed, ["gateway_id"])
        .groupBy("gateway_id", hour)
        .agg(
            F.count("*").alias("n_fresh"),
            F.count_distinct("source_file").alias("n_useful"),
        )
    )
    n_fresh = F.zeroifnull("n_fresh")
    return poll_counts.join(
        deduped_counts, ["gateway_id", "hour_start"], "left"
    ).select(
        *poll_counts.columns,
        n_fresh.alias("n_fresh"),
        (F.col("n_polls") - F.zeroifnull("n_useful")).alias("n_idle_polls"),
        F.try_divide(F.col("n_copies") - n_fresh, "n_copies").alias("repeat_share"),
    )


def reading_latency(polls: DataFrame) -> DataFrame:
    """Compute each reading's latency from period end to its first poll and first landing."""
    return (
        explode_polls(
            parse_and_validate_polls(filter_timestamped_polls(polls)).filter(is_valid())
        )
        .groupBy(*KEY)
        .agg(
            F.count_distinct("gateway_id", "source_file").alias("n_polls"),
            F.min("poll_time").alias("first_polled"),
            F.min("landed_at").alias("first_landed"),
        )
        .withColumn(
            "poll_delay_seconds", elapsed_seconds("period_end_time", "first_polled")
        )
        .withColumn(
            "landing_delay_seconds", elapsed_seconds("period_end_time", "first_landed")
        )
    )


def conflicting_copies(polls: DataFrame) -> DataFrame:
    """Find reports with conflicting duplicates, where the result depends on which is kept."""
    compare_columns = ["period_end_time", *VALUE_COLUMNS]
    differing_columns = matching_condition_names(
        {name: F.min(name) != F.max(name) for name in compare_columns}
    )
    return (
        parse_and_validate_polls(polls)
        .filter(is_valid())
        .groupBy(*REPORT_KEY, *compare_columns)
        .agg(F.sum(F.size("polls")).alias("n_copies"))
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_versions"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("n_versions") > 1)
    )


def clock_faults(polls: DataFrame) -> DataFrame:
    """Find readings with an ``unset`` clock, in the ``future``, or ``restamped`` after ending."""
    fault = (
        F.when(clock_unset(), "unset")
        .when(ends_after(F.col("poll_time")), "future")
        .when(F.col("created") != F.unix_seconds("period_end_time"), "restamped")
    )
    return (
        dedupe_polls(parse_and_validate_polls(polls))
        .select(
            *REPORT_KEY,
            "period_end_time",
            "gateway_id",
            "poll_time",
            fault.alias("fault"),
        )
        .dropna(subset="fault")
    )


def stale_inverters(polls: DataFrame, lag: int = HOUR) -> DataFrame:
    """Find inverters that are still listed but lag behind their gateway's latest reading."""
    inverters = materialise(
        drop_future_readings(parse_and_validate_polls(filter_timestamped_polls(polls)))
        .groupBy("gateway_id", "serial_number")
        .agg(
            F.max("period_end_time").alias("last_reading"),
            F.max(F.array_max("polls.poll_time")).alias("last_listed"),
        )
    )
    gateways = inverters.groupBy("gateway_id").agg(
        F.max("last_reading").alias("gateway_last_reading"),
        F.max("last_listed").alias("last_poll"),
    )
    return (
        join_summary(inverters, gateways, ["gateway_id"])
        .withColumn(
            "lag_seconds", elapsed_seconds("last_reading", "gateway_last_reading")
        )
        .filter(
            (F.col("last_listed") >= F.col("last_poll"))
            & (F.col("lag_seconds") > lag / SECOND)
        )
        .drop("last_poll")
    )


def lifetime_counter_check(polls: DataFrame) -> DataFrame:
    """Reconcile each inverter's lifetime counter increase with the energy its readings report."""
    has_counter = F.col("lifetime_joules") >= 0
    valid_rows = parse_and_validate_polls(polls, [LIFETIME_FIELD]).filter(
        is_valid() & has_counter
    )
    readings = keep_first_copies(valid_rows, KEY).select(
        *KEY, "lifetime_joules", "joules_produced"
    )
    with_previous = with_neighbour(
        readings,
        ["serial_number"],
        ["period_end_time"],
        ["lifetime_joules"],
        keep=F.col("previous").isNotNull(),
    )
    counter_delta = F.col("lifetime_joules") - F.col("previous.lifetime_joules")
    is_reset = counter_delta < 0
    return (
        with_previous.groupBy("serial_number")
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if(is_reset).alias("n_resets"),
            F.sum(F.when(is_reset, 0).otherwise(counter_delta)).alias("counter_joules"),
            F.sum(F.when(is_reset, 0).otherwise(F.col("joules_produced"))).alias(
                "reported_joules"
            ),
        )
        .withColumn(
            "unreported_joules", F.col("counter_joules") - F.col("reported_joules")
        )
    )
