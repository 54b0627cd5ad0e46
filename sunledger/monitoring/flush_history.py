"""Split each gateway's poll history into batches according to the flush rule.

Each batch's start depends on where the previous one ended, so this is a sequential scan, but it
can still be partitioned by day. A batch carried over into a day closes within that day's first
flush interval, so a day has only a few possible entry states. Each day is first summarised as a
transition table from entry state to exit state. A gateway's tables are then chained to resolve
the actual entry states, after which each day is split into batches independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import DAY, MINUTE, time_bucket
from sunledger.functions.values import with_columns_computed_once, let
from sunledger.monitoring.buffers import flush_interval
from sunledger.scratch import materialise

_DAY_KEY = ["gateway_id", "day"]
_CHAIN_STATE_SCHEMA = """struct<
    entries: array<struct<day: bigint, n_carried: int, n_batches: bigint>>,
    n_batches: bigint, open_since: bigint
>"""


def flush_batches(polls: DataFrame, gateways: DataFrame, width: int = DAY) -> DataFrame:
    """Return one row per batch, numbered from 1 per gateway. The last may not be ``flushed``."""
    poll_counts = (
        polls.filter(F.col("poll_time").isNotNull())
        .groupBy("gateway_id", "poll_time")
        .agg(F.count_distinct("source_file").alias("n_polls"))
    )
    time_and_count = F.struct(F.unix_micros("poll_time").alias("time"), "n_polls")
    days = with_columns_computed_once(
        poll_counts.groupBy("gateway_id", time_bucket("poll_time", width).alias("day"))
        .agg(F.sort_array(F.collect_list(time_and_count)).alias("moments"))
        .join(gateways, "gateway_id", "left"),
        time=F.col("moments.time"),
        reach=_flush_threshold_micros(),
    )
    # Exclusive end index of a batch starting at each time; exceeds the array size if it stays open.
    stop_indices = F.transform(
        "time", lambda time: _count_before(F.col("time"), time + F.col("reach")) + 1
    )
    days = materialise(
        days.select(
            *_DAY_KEY, "time", "moments.n_polls", "reach", stop_indices.alias("stops")
        )
    )

    entry_states = (
        days.groupBy("gateway_id", "reach")
        .agg(F.sort_array(F.collect_list(_day_transitions())).alias("summaries"))
        .select("gateway_id", F.inline(_chain_days(F.col("summaries"))))
    )
    batch_slices = days.join(entry_states, _DAY_KEY).select(
        "*",
        F.posexplode_outer(_split_day_into_batches(F.col("n_carried"))).alias(
            "piece_no", "piece"
        ),
    )
    start = F.col("piece.start")
    stop = F.col("piece.stop")
    size = F.size("time")
    counts = F.slice("n_polls", start + 1, stop - start)
    return (
        batch_slices.filter(stop > start)
        .groupBy(
            "gateway_id", (F.col("n_batches") + F.col("piece_no")).alias("batch_no")
        )
        .agg(
            F.timestamp_micros(F.min(F.get("time", start))).alias("first_poll"),
            F.timestamp_micros(F.max(F.get("time", F.least(stop, size) - 1))).alias(
                "last_poll"
            ),
            F.sum(
                F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
            ).alias("n_polls"),
            F.bool_or(stop <= size).alias("flushed"),
        )
    )


def _flush_threshold_micros() -> Column:
    """Return the minimum age in microseconds that exceeds the interval after half-even rounding."""
    minutes = flush_interval().cast("long")
    half_rounds_down = (F.pmod(minutes, F.lit(2)) == 0).cast("long")
    return F.greatest(minutes * MINUTE + MINUTE // 2 + half_rounds_down, F.lit(1))


def _count_before(times: Column, limit: Column) -> Column:
    """Count the ``times`` before ``limit`` by binary search. They must be sorted ascending."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(times, candidate - 1) < limit, candidate).otherwise(count)

    max_exponent = F.ceil(F.log2(F.size(times) + 1)).cast("int")
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), search_step)


def _batch_slice(start: Column, stop: Column, n_opened: Column) -> Column:
    """Build a struct of a batch's index range in a day and the day's running batch count."""
    return F.struct(
        start.alias("start"), stop.alias("stop"), n_opened.alias("n_opened")
    )


def _next_batch_slice(batch_slice: Column) -> Column:
    """Return the day's next batch slice, or null after the last one."""
    start = batch_slice["stop"]
    next_slice = _batch_slice(start, F.get("stops", start), batch_slice["n_opened"] + 1)
    return F.when(start < F.size("time"), next_slice)


def _batch_slots() -> Column:
    """Return a placeholder array with one element for each batch that can open in a day."""
    span = F.element_at("time", -1) - F.element_at("time", 1)
    max_batches = F.least(
        F.call_function("div", span, F.col("reach")) + 1, F.size("time")
    )
    return F.array_repeat(F.lit(0), max_batches.cast("int"))


def _split_day_into_batches(n_carried: Column) -> Column:
    """Return a day's batch slices, starting with the carried-over batch."""

    def append_next_slice(slices: Column, _: Column) -> Column:
        next_slice = _next_batch_slice(F.element_at(slices, -1))
        return F.when(next_slice.isNull(), slices).otherwise(
            F.array_append(slices, next_slice)
        )

    return F.aggregate(
        _batch_slots(),
        F.array(_batch_slice(F.lit(0), n_carried, F.lit(0))),
        append_next_slice,
    )


def _day_transitions() -> Column:
    """Return the timestamps in a day's first interval and its exit state for each ``n_carried``."""

    def compute_exit_state(n_carried: Column) -> Column:
        return F.aggregate(
            _batch_slots(),
            _batch_slice(F.lit(0), n_carried, F.lit(0)),
            lambda batch_slice, _: F.coalesce(
                _next_batch_slice(batch_slice), batch_slice
            ),
            lambda last_slice: F.struct(
                last_slice["n_opened"].alias("n_opened"),
                F.when(
                    last_slice["stop"] > F.size("time"),
                    F.get("time", last_slice["start"]),
                ).alias("open"),
            ),
        )

    first_stop = F.col("stops")[0]
    exit_states = F.transform(
        F.sequence(F.lit(0), F.least(first_stop, F.size("time"))), compute_exit_state
    )
    return F.struct(
        "day",
        F.slice("time", 1, first_stop - 1).alias("head"),
        exit_states.alias("exits"),
    )


def _chain_days(transitions: Column) -> Column:
    """Return, per day, the number of timestamps in the carried-over batch and of prior batches."""

    def process_day(state: Column, day: Column) -> Column:
        def apply_transition(n_carried: Column) -> Column:
            exit_state = F.get(day["exits"], n_carried)
            entry_state = F.struct(
                day["day"].alias("day"),
                n_carried.alias("n_carried"),
                state["n_batches"].alias("n_batches"),
            )
            return F.struct(
                F.array_append(state["entries"], entry_state),
                state["n_batches"] + F.coalesce(exit_state["n_opened"], F.lit(0)),
                F.when(exit_state.isNull(), state["open_since"]).otherwise(
                    exit_state["open"]
                ),
            ).cast(_CHAIN_STATE_SCHEMA)

        carried_stop = (
            _count_before(day["head"], state["open_since"] + F.col("reach")) + 1
        )
        return let(
            F.when(state["open_since"].isNull(), 0).otherwise(carried_stop),
            apply_transition,
        )

    initial_state = F.struct(F.array(), F.lit(0), F.lit(None)).cast(_CHAIN_STATE_SCHEMA)
    return F.aggregate(transitions, initial_state, process_day)["entries"]
