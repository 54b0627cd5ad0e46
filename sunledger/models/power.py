"""Predict AC power from a panel's DC measurements and the inverter's temperature."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.readings import has_positive_duration, watts
from sunledger.models.linear import LinearModel, fit_linear, rmse
from sunledger.schema import KEY

# Assume a typical conversion efficiency when there is no training data.
_FALLBACK_MODEL = LinearModel(
    {"dc_watts": 0.96}, not_fitted="no reading with a power to learn from"
)
# Linear spline knots in DC watts. The slope can change here because inverters clip their output.
_SPLINE_KNOTS = (200, 250, 300, 350, 400)


def _feature_columns() -> dict[str, Column]:
    volts = F.col("dc_voltage_mv") / 1000
    amps = F.col("dc_current_ma") / 1000
    dc_watts = volts * amps
    # Faulty sensors report their range limits, so clamp to avoid distorting the prediction.
    celsius = F.greatest(
        F.least(F.col("inverter_temperature_celsius"), F.lit(85)), F.lit(-40)
    )
    return {
        "dc_watts": dc_watts,
        "volts": volts,
        "amps": amps,
        "celsius": celsius,
        "dc_watts_by_celsius": dc_watts * celsius,
        **{
            f"above_{knot}": F.greatest(dc_watts - knot, F.lit(0.0))
            for knot in _SPLINE_KNOTS
        },
    }


def _build_examples(readings_df: DataFrame) -> DataFrame:
    return readings_df.filter(has_positive_duration()).withColumns(
        {"watts": watts(), **_feature_columns()}
    )


def fit_power_model(readings_df: DataFrame) -> LinearModel:
    """Fit the power response curve by least squares in one pass over the readings."""
    train_df = _build_examples(readings_df)
    if train_df.isEmpty():
        return _FALLBACK_MODEL
    estimator = LinearRegression(solver="normal", regParam=1e-6)
    return fit_linear(estimator, train_df, list(_feature_columns()), "watts")


def predict_power(readings_df: DataFrame, model: LinearModel) -> DataFrame:
    """Return the actual ``watts`` and ``predicted_watts`` for each reading."""
    predicted = F.greatest(model.value(), F.lit(0.0))
    return _build_examples(readings_df).select(
        *KEY, "watts", predicted.alias("predicted_watts")
    )


def evaluate_power_model(scored_df: DataFrame) -> DataFrame:
    """Return one row comparing the model's RMSE with that of always predicting the mean power."""
    return scored_df.agg(
        F.count("*").alias("n_readings"),
        rmse("predicted_watts", "watts").alias("rmse"),
        F.stddev_pop("watts").alias("rmse_of_mean"),
    )
