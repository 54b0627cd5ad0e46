"""Diagnose why an inverter underperforms its peers.

Normalising an inverter's hourly power by the site median controls for weather. Each fault type
then has a distinct signature:

===========  =======================================================================
hardware     conversion errors, or hours without output while the peers produce
shading      a dip at the same hours every day, with normal output before and after
soiling      a ratio that falls steadily from day to day
orientation  a ratio that rises or falls across the day: the panel faces another way
clipping     many readings at exactly the inverter's own peak power
===========  =======================================================================
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.analytics.energy import with_local_time
from sunledger.analytics.performance import with_site_median
from sunledger.functions.readings import (
    clock_unset,
    has_errors,
    has_positive_duration,
    mean_watts,
    watts,
)
from sunledger.functions.values import matching_condition_names
from sunledger.operators.joins import join_summary

_INVERTER_KEY = ["site_id", "serial_number"]
# Minimum site median power. Below this, at dawn and dusk, ratios are mostly noise.
_DAYLIGHT_MILLIWATTS = 30_000
# An hour with output below this fraction of the site median counts as an outage.
_DEAD_RATIO = 0.02
# A reading at or above this fraction of the inverter's peak power counts as clipped.
_CEILING_RATIO = 0.995


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for flagging underperformance and detecting each fault signature."""

    # Minimum yield relative to peers; explained_yield applies instead when a cause is detected.
    relative_yield: float = 0.9
    explained_yield: float = 0.95
    error_share: float = 0.05
    dead_share: float = 0.1
    dip_depth: float = 0.2
    daily_decline: float = 0.003
    decline_fit: float = 0.6
    decline_days: int = 5
    hourly_tilt: float = 0.05
    tilt_fit: float = 0.6
    ceiling_share: float = 0.1


DEFAULT_THRESHOLDS = Thresholds()


def diagnose_inverter_faults(
    readings: DataFrame,
    gateways: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return fault metrics, all ``findings`` and one ``diagnosis`` per site and inverter.

    An inverter is ``underperforming`` only if its relative yield is below the threshold. Its
    diagnosis is the first finding in the order of the module docstring (fixable causes first), or
    ``unexplained`` if there is none. Other inverters are ``healthy`` regardless of their findings,
    or ``no_peers`` if the site is too small for a comparison.
    """
    valid_readings = readings.filter(has_positive_duration() & ~clock_unset())
    hourly_power = (
        with_local_time(valid_readings, gateways)
        .groupBy(*_INVERTER_KEY, "local_date", "local_hour")
        .agg((mean_watts() * 1000).try_cast("long").alias("milliwatts"))
    )
    hourly_power = with_site_median(
        hourly_power, ["site_id", "local_date", "local_hour"], "milliwatts"
    )
    hourly_power = hourly_power.filter(F.col("median") >= _DAYLIGHT_MILLIWATTS)
    metrics = (
        _inverter_metrics(valid_readings)
        .join(_hourly_profile_metrics(hourly_power), _INVERTER_KEY, "left")
        .join(_yield_trend(hourly_power), _INVERTER_KEY, "left")
    )

    has_reliable_trend = (F.col("trend_fit") >= thresholds.decline_fit) & (
        F.col("n_days") >= thresholds.decline_days
    )
    fault_conditions = {
        "hardware": (F.col("error_share") >= thresholds.error_share)
        | (F.col("dead_share") >= thresholds.dead_share),
        "shading": F.col("dip_depth") >= thresholds.dip_depth,
        "soiling": has_reliable_trend
        & (F.col("daily_trend") <= -thresholds.daily_decline),
        "orientation": (F.abs("hourly_tilt") >= thresholds.hourly_tilt)
        & (F.col("tilt_fit") >= thresholds.tilt_fit),
        "clipping": F.col("ceiling_share") >= thresholds.ceiling_share,
    }
    cause = F.coalesce(
        *[F.when(condition, name) for name, condition in fault_conditions.items()]
    )
    min_yield = F.when(cause.isNull(), thresholds.relative_yield).otherwise(
        thresholds.explained_yield
    )
    is_low_yield = F.col("relative_yield") < min_yield
    cause_label = F.coalesce(cause, F.lit("unexplained"))
    diagnosis = (
        F.when(is_low_yield, cause_label)
        .when(~is_low_yield, "healthy")
        .otherwise("no_peers")
    )
    return metrics.select(
        *_INVERTER_KEY,
        is_low_yield.alias("underperforming"),
        diagnosis.alias("diagnosis"),
        matching_condition_names(fault_conditions).alias("findings"),
        *metrics.drop(*_INVERTER_KEY).columns,
    )


def _inverter_metrics(readings: DataFrame) -> DataFrame:
    """Compute error and clipping rates per inverter. The peak itself is not counted as clipped."""
    peaks = readings.groupBy(*_INVERTER_KEY).agg(F.max(watts()).alias("peak"))
    is_clipped = (watts() >= F.col("peak") * _CEILING_RATIO) & (F.col("peak") > 0)
    n_clipped = F.greatest(F.count_if(is_clipped) - 1, F.lit(0))
    return (
        join_summary(readings, peaks, _INVERTER_KEY)
        .groupBy(*_INVERTER_KEY)
        .agg(
            (F.count_if(has_errors()) / F.count("*")).alias("error_share"),
            (n_clipped / F.count("*")).alias("ceiling_share"),
        )
    )


def _relative_yield() -> Column:
    return F.sum("milliwatts") / F.sum("median")


def _hourly_profile_metrics(hourly_power: DataFrame) -> DataFrame:
    is_outage = F.col("milliwatts") < F.col("median") * _DEAD_RATIO
    profile = hourly_power.groupBy(*_INVERTER_KEY, "local_hour").agg(
        _relative_yield().alias("ratio"),
        F.sum("milliwatts").alias("milliwatts"),
        F.sum("median").alias("median"),
        F.count_if(is_outage).alias("n_dead"),
        F.count("*").alias("n_hours"),
    )
    window = Window.partitionBy(*_INVERTER_KEY).orderBy("local_hour")
    preceding_max, following_max = (
        F.max("ratio").over(window.rangeBetween(*bounds))
        for bounds in ((-2, -1), (1, 2))
    )
    # Cap the baseline at 1: shading lowers the ratio, so a value above 1 means peers are shaded.
    baseline = F.when(
        preceding_max.isNotNull() & following_max.isNotNull(),
        F.least(preceding_max, following_max, F.lit(1.0)),
    )
    dip = F.greatest(1 - F.try_divide("ratio", baseline), F.lit(0.0))
    relative_slope = F.try_divide(F.regr_slope("ratio", "local_hour"), F.avg("ratio"))
    return (
        profile.withColumn("dip", dip)
        .groupBy(*_INVERTER_KEY)
        .agg(
            _relative_yield().alias("relative_yield"),
            (F.sum("n_dead") / F.sum("n_hours")).alias("dead_share"),
            F.max("dip").alias("dip_depth"),
            F.max_by(F.when(F.col("dip") > 0, F.col("local_hour")), "dip").alias(
                "dip_hour"
            ),
            F.when(F.count("*") >= 4, relative_slope).alias("hourly_tilt"),
            F.regr_r2("ratio", "local_hour").alias("tilt_fit"),
        )
    )


def _yield_trend(hourly_power: DataFrame) -> DataFrame:
    """Fit the daily relative yield trend, excluding partial days, which bias tilted panels."""
    daily_yield = hourly_power.groupBy(*_INVERTER_KEY, "local_date").agg(
        _relative_yield().alias("ratio"), F.count("*").alias("n_hours")
    )
    epoch_day = F.unix_date("local_date")
    return (
        daily_yield.filter(F.col("n_hours") >= 6)
        .groupBy(*_INVERTER_KEY)
        .agg(
            F.count("*").alias("n_days"),
            F.try_divide(F.regr_slope("ratio", epoch_day), F.avg("ratio")).alias(
                "daily_trend"
            ),
            F.regr_r2("ratio", epoch_day).alias("trend_fit"),
        )
    )
