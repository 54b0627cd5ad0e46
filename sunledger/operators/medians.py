"""Compute exact medians for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.times import floor_div

# Maximum number of distinct values from one group that a task processes.
BAND_WIDTH = 2**16


def exact_medians(
    rows: DataFrame, keys: list[str], column: str, band_width: int = BAND_WIDTH
) -> DataFrame:
    """Return the ``median`` and count (``n_values``) of a non-null integer column for each key.

    Spark's ``median`` holds all distinct values of a group in one task's memory. This function
    counts each value, sums the counts in fixed-width bands, and sorts only the one or two bands
    that contain the median. For an even count, the result is the mean of the two middle values.
    """
    value_counts = (
        rows.withColumns(
            {"value": F.col(column), "band": floor_div(F.col(column), band_width)}
        )
        .filter(
            " AND ".join(f"{name} IS NOT NULL" for name in [*keys, "value", "band"])
        )
        .groupBy(*keys, "band", "value")
        .agg(F.count("*").alias("n"))
    )
    group_window = Window.partitionBy(*keys)
    midpoint = F.col("n_values") / 2
    cumulative_count = F.col("n_through")
    contains_median = midpoint.between(cumulative_count - F.col("n"), cumulative_count)
    median_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_through", F.sum("n").over(group_window.orderBy("band")))
        .withColumn("n_values", F.sum("n").over(group_window))
        .filter(contains_median)
        .select(
            *keys, "band", "n_values", (cumulative_count - F.col("n")).alias("n_below")
        )
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        value_counts.join(median_bands, [*keys, "band"])
        .withColumn("n_through", F.col("n_below") + F.sum("n").over(band_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg("value").alias("median"), F.max("n_values").alias("n_values"))
    )
