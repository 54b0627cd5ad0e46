"""Plans that fit a model, save it, and score the snapshot with the saved copy.

Predictive models are trained on data before a cutoff and evaluated on data from the cutoff onward.
Evaluation metrics are logged and saved alongside the model. If ``model_path`` already contains a
model, the plan scores with it and skips training.
"""

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.times import timestamp_literal
from sunledger.models import anomalies, expected_energy, next_day, power, profiles
from sunledger.models.linear import LinearModel, JsonSerialisable
from sunledger.plans.snapshot import read_table, read_tables
from sunledger.scratch import materialise, new_folder
from sunledger.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

CUTOFF = datetime(2026, 1, 29, tzinfo=UTC)
N_SCORED_DAYS = 2


class _ModelStore:
    """Storage for a model and its latest evaluation metrics. Defaults to a new directory."""

    def __init__(self, spark: SparkSession, path: str | None):
        self._spark = spark
        self._path = path or new_folder(spark, "model")
        self._fs = FileSystem(spark, self._path)

    def model[Model: JsonSerialisable](
        self, kind: type[Model], fit_fn: Callable[[], Model]
    ) -> Model:
        """Load the saved model, fitting and saving one first if none exists."""
        model_file = f"{self._path}/model.json"
        if not self._fs.exists(model_file):
            fit_fn().save(self._spark, model_file)
        return kind.load(self._spark, model_file)

    def report(self, metrics: dict) -> None:
        log.info("Model in %s: %s", self._path, metrics)
        self._fs.write_text(
            f"{self._path}/quality.json", json.dumps(metrics), overwrite=True
        )


def _load_readings_and_gateways(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reading_archive", "gateways")


def _filter_evaluation_days(features: DataFrame, cutoff: datetime) -> DataFrame:
    first_day = cutoff.date()
    in_range = F.col("local_date").between(
        first_day, first_day + timedelta(N_SCORED_DAYS - 1)
    )
    return features.filter(in_range & F.col("energy_wh").isNotNull())


def power_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return actual and predicted AC power for each reading at or after the cutoff."""
    store = _ModelStore(spark, model_path)
    readings = read_table(spark, data_dir, "reading_archive")
    before_cutoff = F.col("period_end_time") < timestamp_literal(cutoff)
    model = store.model(
        LinearModel, lambda: power.fit_power_model(readings.filter(before_cutoff))
    )
    scored = power.predict_power(readings.filter(~before_cutoff), model)
    store.report(power.evaluate_power_model(scored).first().asDict())
    return scored


def energy_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Return forecast and actual energy per inverter for the two days starting at the cutoff."""
    store = _ModelStore(spark, model_path)
    features = next_day.build_next_day_features(
        *_load_readings_and_gateways(spark, data_dir)
    )
    model = store.model(
        LinearModel, lambda: next_day.fit_energy_forecast(features, cutoff.date())
    )
    forecasts = next_day.forecast_energy(
        _filter_evaluation_days(features, cutoff), model
    )
    store.report(next_day.evaluate_forecast(forecasts).first().asDict())
    return forecasts


def fault_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Score each inverter's conversion error risk for the two days starting at the cutoff."""
    store = _ModelStore(spark, model_path)
    features = next_day.build_next_day_features(
        *_load_readings_and_gateways(spark, data_dir)
    )
    model = store.model(
        LinearModel, lambda: next_day.fit_fault_risk(features, cutoff.date())
    )
    scored = next_day.score_fault_risk(_filter_evaluation_days(features, cutoff), model)
    store.report({"area_under_roc": next_day.risk_auc(scored)})
    return scored


def profile_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Group inverters into four clusters by daily production profile."""
    day_profiles = materialise(
        profiles.build_day_profiles(*_load_readings_and_gateways(spark, data_dir))
    )
    model = _ModelStore(spark, model_path).model(
        profiles.ProfileClusters, lambda: profiles.fit_profile_clusters(day_profiles)
    )
    return model.assign(day_profiles)


def reading_anomaly_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compute a multivariate anomaly score for each reading."""
    readings = read_table(spark, data_dir, "reading_archive")
    model = _ModelStore(spark, model_path).model(
        anomalies.AnomalyModel, lambda: anomalies.fit_anomaly_model(readings)
    )
    return model.score(readings)


def expected_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inverter's daily energy with that expected from its quality and site weather."""
    return expected_energy.expected_daily_energy(
        *_load_readings_and_gateways(spark, data_dir)
    )
