"""Compare inverters with their peers at the same site to control for weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.analytics.energy import site_inverter_days
from sunledger.functions.readings import EARLIEST_PLAUSIBLE
from sunledger.operators.joins import join_summary
from sunledger.operators.medians import exact_medians
from sunledger.scratch import materialise

# Minimum number of inverters needed to identify an outlier from the median.
MIN_PEERS = 3


def with_site_median(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Add each peer group's ``median``, dropping small groups and those with a median <= 0."""
    df = materialise(df)
    medians = exact_medians(df, keys, column)
    valid_medians = medians.filter(
        (F.col("n_values") >= MIN_PEERS) & (F.col("median") > 0)
    )
    return join_summary(df, valid_medians.drop("n_values"), keys)


def _daily_ratios(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    daily_energy = site_inverter_days(readings, gateways)
    return (
        with_site_median(daily_energy, ["site_id", "local_date"], "joules")
        .withColumn("ratio", F.col("joules") / F.col("median"))
        .withColumnRenamed("median", "site_median_joules")
    )


def underperforming_inverters(
    readings: DataFrame, gateways: DataFrame, threshold_percent: int = 80
) -> DataFrame:
    """Return days when an inverter's energy was below ``threshold_percent`` of the site median."""
    is_underperforming = (
        F.col("joules") * 100 < F.col("site_median_joules") * threshold_percent
    )
    return _daily_ratios(readings, gateways).filter(is_underperforming)


def yield_trend(
    readings: DataFrame, gateways: DataFrame, min_days: int = 5
) -> DataFrame:
    """Fit the trend of each inverter's yield relative to its site. Soiling makes it negative."""
    slope = F.regr_slope("ratio", F.unix_date("local_date"))
    return (
        _daily_ratios(readings, gateways)
        .filter(F.col("local_date") >= EARLIEST_PLAUSIBLE.date())
        .groupBy("site_id", "serial_number")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("ratio").alias("mean_ratio"),
            F.when(F.abs(slope) < 1e-9, 0.0).otherwise(slope).alias("slope_per_day"),
        )
        .filter(F.col("n_days") >= min_days)
    )
