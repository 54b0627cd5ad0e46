"""Infer a reading's missing gateway and site from other readings of the same inverter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.times import DAY, elapsed_micros, time_bucket
from sunledger.operators.series import max_before, min_before, with_running_aggregates
from sunledger.schema import DEFAULT_ORIGIN, KEY
from sunledger.scratch import materialise

_SERIAL, _END = KEY
_ORIGIN_COLUMNS = ["gateway_id", "site_id"]


def find_nearest_origins(keys: DataFrame, reference: DataFrame) -> DataFrame:
    """For each distinct key, find the origin of its inverter's nearest ``reference`` reading.

    This is a bidirectional as-of join, bucketed by day, so it tracks an inverter across gateway
    changes. Ties go to the earlier reading. ``basis`` is ``archived`` for an exact key match,
    ``nearest`` for any other match, and ``default`` if the inverter has no reference readings.
    """
    origin = F.struct(_END, *_ORIGIN_COLUMNS).alias("origin")
    serials = materialise(keys.select(_SERIAL).distinct())
    candidates = reference.dropna(subset=_ORIGIN_COLUMNS).join(
        serials, _SERIAL, "left_semi"
    )
    combined = candidates.select(*KEY, origin).unionByName(
        keys.select(*KEY), allowMissingColumns=True
    )
    timeline = materialise(
        combined.groupBy(*KEY).agg(
            F.min("origin").alias("origin"),
            F.bool_or(F.col("origin").isNull()).alias("wanted"),
        )
    )
    day = time_bucket(_END, DAY)
    origin = F.col("origin")
    timeline = with_running_aggregates(
        timeline, [_SERIAL], [_END], day, earlier=max_before(origin)
    )
    timeline = with_running_aggregates(
        materialise(timeline), [_SERIAL], [F.desc(_END)], -day, later=min_before(origin)
    )

    later_is_nearer = elapsed_micros(_END, f"later.{_END}") < elapsed_micros(
        f"earlier.{_END}", _END
    )
    nearest = F.coalesce(
        origin, F.when(later_is_nearer, F.col("later")), "earlier", "later"
    )
    basis = F.when(origin.isNotNull(), "archived").when(nearest.isNotNull(), "nearest")
    origin_ids = [
        F.coalesce(nearest[name], F.lit(DEFAULT_ORIGIN)).alias(name)
        for name in _ORIGIN_COLUMNS
    ]
    return timeline.filter("wanted").select(
        *KEY, *origin_ids, basis.otherwise("default").alias("basis")
    )
