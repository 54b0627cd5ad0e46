"""Multivariate anomaly scoring for readings."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.readings import has_positive_duration, watts
from sunledger.models.linear import JsonSerialisable
from sunledger.schema import KEY

FEATURES = [
    "watts",
    "ac_voltage_mv",
    "dc_voltage_mv",
    "dc_current_ma",
    "inverter_temperature_celsius",
]
# A correlation matrix with an eigenvalue below this threshold is numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


def _select_features(readings_df: DataFrame) -> DataFrame:
    valid_df = readings_df.filter(has_positive_duration()).withColumn("watts", watts())
    return valid_df.select(*KEY, *[F.col(name).cast("double") for name in FEATURES])


@dataclass(frozen=True)
class AnomalyModel(JsonSerialisable):
    """Anomaly model defined by the feature means and population covariance matrix."""

    means: list[float]
    covariance: list[list[float]]

    def score(self, readings_df: DataFrame) -> DataFrame:
        """Score readings by squared Mahalanobis distance, or null if the covariance is singular."""
        features_df = _select_features(readings_df)
        whitening = self._whitening()
        if whitening is None:
            return features_df.select(*KEY, F.lit(None).cast("double").alias("score"))
        centred = [F.col(name) - mean for name, mean in zip(FEATURES, self.means)]
        whitened = [
            sum(x * weight for x, weight in zip(centred, row))
            for row in whitening.tolist()
        ]
        return features_df.select(*KEY, sum(z * z for z in whitened).alias("score"))

    def _whitening(self) -> np.ndarray | None:
        """Return the whitening matrix, or None if the covariance is singular.

        Its rows map centred features to uncorrelated components with unit variance. Using the
        correlation matrix makes the singularity check independent of the feature units.
        """
        stddevs = np.sqrt(np.diag(self.covariance))
        if np.any(stddevs <= _SINGULARITY_TOLERANCE * np.abs(self.means)):
            return None
        eigvals, eigvecs = np.linalg.eigh(self.covariance / np.outer(stddevs, stddevs))
        return (
            None
            if eigvals[0] < _SINGULARITY_TOLERANCE
            else (eigvecs / np.sqrt(eigvals)).T / stddevs
        )


def fit_anomaly_model(readings_df: DataFrame) -> AnomalyModel:
    """Estimate the feature means and covariances in one pass, without removing outliers."""
    means = F.array(*[F.zeroifnull(F.avg(name)) for name in FEATURES])
    covariance = F.array(
        *[
            F.array(
                *[
                    F.zeroifnull(F.covar_pop(*sorted((col_a, col_b))))
                    for col_b in FEATURES
                ]
            )
            for col_a in FEATURES
        ]
    )
    return AnomalyModel(*_select_features(readings_df).agg(means, covariance).first())
