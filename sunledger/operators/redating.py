"""Infer the correct timestamps of readings with an impossible date.

Two kinds of evidence give an exact time:

* A retained poll. Besides the period end time, a channel has two other timestamps: ``created``
  and the inverter's commissioning time plus its age. One consistent with the poll time is used.
* A gap in the inverter's own series. Misdated readings leave a gap at their true time, and the
  daily energy counter keeps accumulating through them, so a run of them can be matched to a gap
  by its boundary counter values. Ambiguous matches are left unresolved.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.readings import (
    CLOCK_TOLERANCE,
    EARLIEST_PLAUSIBLE,
    JOULES_PER_WH,
    ends_after,
    clock_unset,
    period_span,
    period_start,
)
from sunledger.functions.times import (
    MINUTE,
    elapsed_micros,
    timestamp_literal,
    add_micros,
)
from sunledger.functions.values import epoch_to_timestamp
from sunledger.operators.joins import join_summary, first_per_key
from sunledger.operators.normalise import parse_and_validate_polls, is_valid
from sunledger.operators.payloads import with_first_poll
from sunledger.operators.series import label_periods, with_neighbour
from sunledger.schema import KEY, VALUE_COLUMNS, JsonField
from sunledger.scratch import materialise

# Periods at most this far apart are treated as contiguous.
TIME_TOLERANCE = MINUTE

_AGE_FIELDS = (
    JsonField("commissioned", "lifetime.createdTime"),
    JsonField("age", "lifetime.duration"),
)
_PERIOD_KEY = ["serial_number", "period_start"]
_COUNTER_JOIN_KEY = ["serial_number", "counter_before", "counter_after"]
# Sentinel for a gap or run boundary that a match ignores; real counters are never negative.
_COUNTER_WILDCARD = -1


def propose_repairs(
    archived: DataFrame, polls: DataFrame, as_of: datetime
) -> DataFrame:
    """Propose a repair for each archived reading dated before 2000 or after ``as_of``.

    ``action`` is ``moved`` (to ``repaired_time``), ``merged`` (an identical reading already has
    that time), ``conflict`` (a different reading does) or ``unresolved`` (there is no evidence).
    """
    is_misdated = clock_unset() | ends_after(timestamp_literal(as_of))
    misdated = materialise(archived.filter(is_misdated))
    candidates = _infer_times_from_polls(polls, is_misdated).unionByName(
        _infer_times_from_gaps(misdated, archived.filter(~is_misdated))
    )
    best_candidates = first_per_key(candidates, KEY, ["rank", "repaired_time"]).drop(
        "rank"
    )
    repairs = materialise(misdated.join(best_candidates, KEY, "left"))

    target_key = ["serial_number", "repaired_time"]
    values = F.struct(*VALUE_COLUMNS)
    existing = archived.select(
        "serial_number",
        F.col("period_end_time").alias("repaired_time"),
        values.alias("occupant"),
    ).join(repairs, target_key, "left_semi")
    first_per_target = repairs.groupBy(*target_key).agg(
        F.min("period_end_time").alias("first_claim")
    )
    has_collision = F.col("occupant").isNotNull() | (
        F.col("period_end_time") != F.col("first_claim")
    )
    action = (
        F.when(F.col("repaired_time").isNull(), "unresolved")
        .when(F.col("occupant") == values, "merged")
        .when(has_collision, "conflict")
        .otherwise("moved")
    )
    return join_summary(
        repairs, first_per_target.join(existing, target_key, "left"), target_key, "left"
    ).select(*repairs.columns, action.alias("action"))


def _infer_times_from_polls(polls: DataFrame, is_misdated: Column) -> DataFrame:
    def to_plausible_timestamp(epoch_seconds: Column) -> Column:
        timestamp = epoch_to_timestamp(epoch_seconds)
        upper_bound = add_micros("poll_time", CLOCK_TOLERANCE)
        return F.when(
            timestamp.between(timestamp_literal(EARLIEST_PLAUSIBLE), upper_bound),
            timestamp,
        )

    created_time = to_plausible_timestamp(F.col("created"))
    time_from_age = to_plausible_timestamp(F.try_add("commissioned", "age"))
    misdated = with_first_poll(
        parse_and_validate_polls(polls, _AGE_FIELDS).filter(is_valid() & is_misdated)
    )
    return misdated.select(
        *KEY,
        F.coalesce(created_time, time_from_age).alias("repaired_time"),
        F.when(created_time.isNotNull(), "created")
        .otherwise("inverter_age")
        .alias("evidence"),
        F.when(created_time.isNotNull(), 1).otherwise(2).alias("rank"),
    ).dropna(subset="repaired_time")


def _infer_times_from_gaps(
    misdated: DataFrame, correctly_dated: DataFrame
) -> DataFrame:
    spans = misdated.withColumns(period_span())
    labelled_spans = materialise(
        label_periods(spans, ["serial_number"], TIME_TOLERANCE)
    )
    runs = labelled_spans.groupBy(*_PERIOD_KEY).agg(
        F.max("end_time").alias("period_stop"),
        F.min_by(_start_counter_candidates(), "end_time").alias("before"),
        F.array(F.max_by("watt_hours_today", "end_time")).alias("after"),
    )
    gaps = _find_gaps(
        correctly_dated.join(
            misdated.select("serial_number").distinct(), "serial_number"
        )
    )

    # Signatures shared by several gaps are ambiguous. Drop them so each key joins at most one gap.
    gap_bounds = F.struct("hole_start", "hole_stop")
    gap_signatures = (
        _counter_signatures(gaps)
        .groupBy(*_COUNTER_JOIN_KEY)
        .agg(F.min(gap_bounds).alias("hole"), F.count("*").alias("n_holes"))
        .filter(F.col("n_holes") == 1)
        .select(*_COUNTER_JOIN_KEY, "hole.*")
    )
    slack = elapsed_micros("hole_start", "hole_stop") - elapsed_micros(
        "period_start", "period_stop"
    )
    matches_start = F.col("counter_before") != _COUNTER_WILDCARD
    matches_end = F.col("counter_after") != _COUNTER_WILDCARD
    shift = F.when(
        matches_start, elapsed_micros("period_start", "hole_start")
    ).otherwise(elapsed_micros("period_stop", "hole_stop"))
    fills_gap = matches_start & matches_end & (slack <= TIME_TOLERANCE)
    shifts = (
        join_summary(_counter_signatures(runs), gap_signatures, _COUNTER_JOIN_KEY)
        .filter(slack >= -TIME_TOLERANCE)
        .groupBy(*_PERIOD_KEY)
        .agg(
            _unanimous_shift(F.when(fills_gap, shift)).alias("filling"),
            _unanimous_shift(shift).alias("adjoining"),
        )
    )
    return (
        join_summary(labelled_spans, shifts, _PERIOD_KEY)
        .select(
            *KEY,
            add_micros("period_end_time", F.coalesce("filling", "adjoining")).alias(
                "repaired_time"
            ),
            F.nvl2("filling", F.lit("fills_hole"), F.lit("adjoins_hole")).alias(
                "evidence"
            ),
            F.lit(3).alias("rank"),
        )
        .dropna(subset="repaired_time")
    )


def _find_gaps(readings: DataFrame) -> DataFrame:
    series = readings.select(
        *KEY, "period_duration", "joules_produced", "watt_hours_today"
    )
    gap_start = F.col("previous.period_end_time")
    return with_neighbour(
        series,
        ["serial_number"],
        ["period_end_time"],
        ["period_end_time", "watt_hours_today"],
        keep=elapsed_micros(gap_start, period_start()) > TIME_TOLERANCE,
    ).select(
        "serial_number",
        gap_start.alias("hole_start"),
        period_start().alias("hole_stop"),
        F.array("previous.watt_hours_today").alias("before"),
        _start_counter_candidates().alias("after"),
    )


def _start_counter_candidates() -> Column:
    """Return the possible daily counter values, in whole watt-hours, at the period start."""
    exact_wh = F.col("watt_hours_today") - F.col("joules_produced") / JOULES_PER_WH
    return F.array_distinct(F.array(F.floor(exact_wh), F.ceil(exact_wh))).cast(
        "array<int>"
    )


def _counter_signatures(spans: DataFrame) -> DataFrame:
    """Explode spans into join keys from the counter values at both boundaries and at each alone.

    Zero is excluded as uninformative, because the counter starts every day at zero.
    """

    def explode_candidates(name: str) -> Column:
        return F.explode(
            F.array_append(
                F.filter(name, lambda counter: counter > 0), _COUNTER_WILDCARD
            )
        )

    return (
        spans.withColumn("counter_before", explode_candidates("before"))
        .withColumn("counter_after", explode_candidates("after"))
        .filter(F.greatest("counter_before", "counter_after") != _COUNTER_WILDCARD)
    )


def _unanimous_shift(shift: Column) -> Column:
    """Aggregate to the minimum shift if all matches agree within tolerance, otherwise null."""
    return F.when(F.max(shift) - F.min(shift) <= TIME_TOLERANCE, F.min(shift))
