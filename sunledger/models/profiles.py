"""Cluster inverters by daily power profile, which reveals orientation and shading."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.analytics.energy import with_local_time
from sunledger.functions.readings import has_positive_duration, watts
from sunledger.models.linear import JsonSerialisable

HOURS = range(24)
# Profiles with fewer productive hours than this cover only part of a day and are excluded.
MIN_ACTIVE_HOURS = 8


def build_day_profiles(readings: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return each inverter's mean power per local hour, normalised to sum to 1 to remove scale."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("local_hour", "watts")))
    shares = [
        F.zeroifnull(F.try_element_at("by_hour", F.lit(h))) / F.col("total")
        for h in HOURS
    ]
    return (
        with_local_time(readings.filter(has_positive_duration()), gateways)
        .groupBy("serial_number", "local_hour")
        .agg(F.avg(watts()).alias("watts"))
        .groupBy("serial_number")
        .agg(
            by_hour.alias("by_hour"),
            F.sum("watts").alias("total"),
            F.count_if(F.col("watts") > 0).alias("n_active"),
        )
        .filter((F.col("n_active") >= MIN_ACTIVE_HOURS) & (F.col("total") > 0))
        .select("serial_number", F.array(*shares).alias("profile"))
    )


@dataclass(frozen=True)
class ProfileClusters(JsonSerialisable):
    """Cluster centroids (mean profiles), ordered from early to late in the day."""

    means: list[list[float]]

    def nearest(self) -> Column:
        """Return the ``distance`` and ``cluster_no`` of the centroid nearest to ``profile``."""

        def score_centroid(centroid: Column, cluster_no: Column) -> Column:
            squared_diffs = F.zip_with(
                "profile", centroid, lambda a, b: (a - b) * (a - b)
            )
            distance = F.sqrt(
                F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
            )
            return F.struct(distance.alias("distance"), cluster_no.alias("cluster_no"))

        return F.array_min(
            F.transform(F.lit(self.means).cast("array<array<double>>"), score_centroid)
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Return each inverter's cluster and its distance from that cluster's centroid."""
        nearest = profiles.select("serial_number", self.nearest().alias("nearest"))
        return nearest.select("serial_number", "nearest.cluster_no", "nearest.distance")


def fit_profile_clusters(
    profiles: DataFrame, k: int = 4, n_starts: int = 3, trial_steps: int = 30
) -> ProfileClusters:
    """Run several short k-means trials, then iterate the best until assignments are stable.

    Each iteration lowers the sum of squared distances, so convergence is guaranteed. Each
    centroid is then exactly the mean of its cluster's members.
    """
    if profiles.isEmpty():
        return ProfileClusters([])
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    trials = (
        KMeans(k=k, seed=seed, tol=1e-12, maxIter=trial_steps)
        for seed in range(n_starts)
    )
    best_model = min(
        (trial.fit(vectors) for trial in trials),
        key=lambda model: model.summary.trainingCost,
    )
    clusters = ProfileClusters(
        [centroid.tolist() for centroid in best_model.clusterCenters()]
    )
    cost = math.inf
    while True:
        new_clusters, new_cost = _update_centroids(clusters, profiles)
        if new_cost >= cost:
            return clusters
        clusters, cost = new_clusters, new_cost


def _update_centroids(
    clusters: ProfileClusters, profiles: DataFrame
) -> tuple[ProfileClusters, float]:
    """Return recomputed centroids and the sum of squared distances to the current ones."""
    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS])
    rows = (
        profiles.withColumn("nearest", clusters.nearest())
        .groupBy("nearest.cluster_no")
        .agg(centroid.alias("mean"), F.sum(F.pow("nearest.distance", 2)).alias("cost"))
        .collect()
    )
    centroids = sorted(
        (row.mean for row in rows), key=lambda shares: math.sumprod(shares, HOURS)
    )
    return ProfileClusters(centroids), math.fsum(row.cost for row in rows)
