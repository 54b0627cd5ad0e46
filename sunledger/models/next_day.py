"""Forecast each inverter's next-day energy and risk of conversion errors."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.analytics.energy import with_local_time
from sunledger.functions.readings import JOULES_PER_WH, has_errors
from sunledger.models.linear import LinearModel, fit_linear, rmse
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise

HISTORY_DAYS = 14

_ENERGY_FEATURES = [
    "previous_wh",
    "counter_wh",
    "usual_wh",
    "best_wh",
    "site_weather_wh",
]
_RISK_FEATURES = ["error_before", "error_rate", "error_log_seconds", "site_error_rate"]

# Used only when no model can be fitted. Both assume that the next day resembles recent days.
_FALLBACK_ENERGY_MODEL = LinearModel(
    {"usual_wh": 1.0}, not_fitted="no day to learn from"
)
_FALLBACK_RISK_MODEL = LinearModel(
    {"error_before": 1.0, "error_rate": 4.0},
    -3.0,
    not_fitted="no days with and without errors",
)
# Regularisation strength as an equivalent sample size; limits overfitting on small training sets.
_PRIOR_EXAMPLES = 5
# Pseudocounts of error days and total days that smooth each inverter's error rate.
_PRIOR_ERRORS, _PRIOR_DAYS = 0.2, 2.0


def build_next_day_features(
    readings_df: DataFrame, gateways_df: DataFrame
) -> DataFrame:
    """Build next-day features for each inverter-day with readings, using data up to that day.

    ``energy_wh`` and ``had_error`` are the labels for ``local_date``, the day being predicted.
    They are null if that date has no readings (for example, tomorrow). Window partitions hold one
    row per day, so they stay small.
    """
    daily_df = (
        with_local_time(readings_df, gateways_df)
        .groupBy("serial_number", F.unix_date("local_date").alias("day"))
        .agg(
            F.max_by("site_id", "period_end_time").alias("site_id"),
            (F.sum("joules_produced") / JOULES_PER_WH).alias("previous_wh"),
            F.max("watt_hours_today").cast("double").alias("counter_wh"),
            F.bool_or(has_errors()).cast("double").alias("error_before"),
            F.sum(F.greatest("power_conversion_error_seconds", F.lit(0))).alias(
                "error_seconds"
            ),
        )
    )
    inverter_window = Window.partitionBy("serial_number").orderBy("day")
    history_window = inverter_window.rangeBetween(1 - HISTORY_DAYS, 0)
    next_day_window = inverter_window.rangeBetween(1, 1)
    error_days = F.sum("error_before").over(history_window)
    n_days = F.count("*").over(history_window)
    inverter_features_df = daily_df.withColumns(
        {
            # The inverter's own counter also covers readings missing from the archive.
            "usual_wh": F.avg("counter_wh").over(history_window),
            "best_wh": F.max("counter_wh").over(history_window),
            "error_rate": (error_days + _PRIOR_ERRORS) / (n_days + _PRIOR_DAYS),
            "error_log_seconds": F.log1p(F.avg("error_seconds").over(history_window)),
            "energy_wh": F.max("previous_wh").over(next_day_window),
            "had_error": F.max("error_before").over(next_day_window) > 0,
        }
    )
    inverter_features_df = materialise(inverter_features_df)
    site_features_df = inverter_features_df.groupBy("site_id", "day").agg(
        F.try_divide(F.sum("counter_wh"), F.sum("usual_wh")).alias("site_weather"),
        F.avg("error_rate").alias("site_error_rate"),
    )
    return join_summary(
        inverter_features_df, site_features_df, ["site_id", "day"]
    ).withColumns(
        {
            "local_date": F.date_from_unix_date(F.col("day") + 1),
            "site_weather_wh": F.col("usual_wh")
            * F.coalesce("site_weather", F.lit(1.0)),
        }
    )


def _filter_training_rows(features_df: DataFrame, cutoff: date) -> DataFrame:
    return features_df.filter(
        F.col("energy_wh").isNotNull() & (F.col("local_date") < cutoff)
    )


def fit_energy_forecast(features_df: DataFrame, cutoff: date) -> LinearModel:
    """Fit the energy forecast on lagged, rolling and site features for days before ``cutoff``.

    The target is the deviation from the rolling mean, so regularisation shrinks towards that mean.
    """
    deviation = F.col("energy_wh") - F.col("usual_wh")
    train_df = _filter_training_rows(features_df, cutoff).withColumn(
        "departure", deviation
    )
    n_examples, stddev = train_df.agg(F.count("*"), F.stddev_pop("departure")).first()
    if not n_examples:
        return _FALLBACK_ENERGY_MODEL
    estimator = LinearRegression(
        solver="normal", regParam=stddev * _PRIOR_EXAMPLES / n_examples
    )
    model = fit_linear(estimator, train_df, _ENERGY_FEATURES, "departure")
    baseline_weight = {"usual_wh": model.weights["usual_wh"] + 1}
    return LinearModel(model.weights | baseline_weight, model.intercept)


def forecast_energy(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each day's ``forecast_wh`` with the actual energy of that day and the previous day."""
    forecast = F.greatest(model.value(), F.lit(0.0)).alias("forecast_wh")
    return features_df.select(
        "serial_number", "local_date", "energy_wh", "previous_wh", forecast
    )


def evaluate_forecast(forecasts_df: DataFrame) -> DataFrame:
    """Return one row comparing the forecast's RMSE with that of a previous-day baseline."""
    return forecasts_df.agg(
        F.count("energy_wh").alias("n_days"),
        rmse("forecast_wh", "energy_wh").alias("rmse"),
        rmse("previous_wh", "energy_wh").alias("rmse_of_previous_day"),
    )


def fit_fault_risk(features_df: DataFrame, cutoff: date) -> LinearModel:
    """Fit a logistic regression for the log odds of conversion errors on days before ``cutoff``."""
    train_df = _filter_training_rows(features_df, cutoff)
    n_examples, n_errors = train_df.agg(F.count("*"), F.count_if("had_error")).first()
    if n_errors in (0, n_examples):
        return _FALLBACK_RISK_MODEL
    estimator = LogisticRegression(
        regParam=0.02 + _PRIOR_EXAMPLES / n_examples, tol=1e-4
    )
    return fit_linear(estimator, train_df, _RISK_FEATURES, "had_error")


def score_fault_risk(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return each day's probability of conversion errors as ``risk``, with the actual outcome."""
    risk = 1 / (1 + F.exp(-model.value()))
    return features_df.select(
        "serial_number", "local_date", "had_error", risk.alias("risk")
    )


def risk_auc(scored_df: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    labelled_df = scored_df.select(
        "risk", F.col("had_error").cast("double").alias("label")
    ).dropna()
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled_df
    )
