"""Data-skipping predicates that prune files outside a batch's time ranges."""

import operator
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import DAY, time_bucket

# Maximum ranges per predicate. The cap can cause false positives, but never false negatives.
_MAX_RANGES = 32


def collect_daily_spans(df: DataFrame, time_col: str) -> list[tuple[int, int]]:
    """Collect the min and max timestamp, in epoch microseconds, of each UTC day with rows."""
    micros = F.unix_micros(time_col)
    daily_bounds = df.groupBy(time_bucket(time_col, DAY)).agg(
        F.min(micros), F.max(micros)
    )
    return [(start, end) for _, start, end in daily_bounds.collect()]


def within_spans(
    time_col: str, spans: Iterable[tuple[int, int]], end_padding: int = 0
) -> Column:
    """Build a predicate covering the given disjoint spans, each extended by ``end_padding``.

    A single min-to-max range would be correct, but one late-arriving row could widen it to a full
    table scan. Only the smallest gaps are merged instead, so some times outside the spans may
    still match.
    """
    spans = sorted(spans)
    if not spans:
        return F.lit(False)
    gaps = [(prev_span[1], next_span[0]) for prev_span, next_span in pairwise(spans)]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    starts = [spans[0][0], *(gap_end for _, gap_end in largest_gaps)]
    ends = [*(gap_start for gap_start, _ in largest_gaps), spans[-1][1]]
    predicates = (
        F.col(time_col).between(
            *(F.timestamp_micros(F.lit(bound)) for bound in (start, end + end_padding))
        )
        for start, end in zip(starts, ends)
    )
    return reduce(operator.or_, predicates)
