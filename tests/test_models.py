"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import json
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sunledger.analytics.energy import with_local_time
from sunledger.models import anomalies, next_day, power, profiles
from sunledger.models.expected_energy import expected_daily_energy
from sunledger.plans import models
from sunledger.plans.snapshot import read_tables, table_path
from sunledger.schema import FLEET_READINGS, GATEWAYS, KEY
from tests.builders import DAY, NOON, make_dataframe, reading, collect_sorted_rows
from tests.comparison import assert_same_rows


def as_pandas(df):
    return df.toArrow().to_pandas()


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def load_readings_with_power(snapshot):
    """Load snapshot readings with a positive duration, adding power in watts and local hour."""
    readings, gateways = (
        pd.read_parquet(table_path(snapshot, name))
        for name in ("reading_archive", "gateways")
    )
    joined = readings[readings.period_duration > 0].merge(
        gateways, on="gateway_id", how="left"
    )
    local_time = joined.period_end_time + pd.to_timedelta(
        joined.utc_offset_minutes.fillna(0), "min"
    )
    return joined.assign(
        watts=joined.joules_produced / joined.period_duration * 1e6,
        hour=local_time.dt.hour,
    )


def test_power_model_rmse_is_at_most_quarter_of_mean_baseline(spark, snapshot):
    readings = load_readings_with_power(snapshot)
    scored = as_pandas(models.power_model(spark, snapshot))
    train_mask = readings.period_end_time < models.CUTOFF
    assert len(scored) == (~train_mask).sum() and (scored.predicted_watts >= 0).all()
    baseline_rmse = rmse(scored.watts - readings.watts[train_mask].mean())
    assert rmse(scored.watts - scored.predicted_watts) <= 0.25 * baseline_rmse


def test_energy_forecast_outperforms_persistence_baseline(spark, snapshot):
    scored = as_pandas(models.energy_forecast(spark, snapshot))
    assert set(scored.local_date) == {date(2026, 1, 29), date(2026, 1, 30)}
    assert (scored.forecast_wh >= 0).all()
    assert rmse(scored.forecast_wh - scored.energy_wh) <= 0.95 * rmse(
        scored.previous_wh - scored.energy_wh
    )


def test_fault_risk_ranks_days_with_errors_higher(spark, snapshot):
    scored_df = models.fault_risk(spark, snapshot)
    scored = as_pandas(scored_df)
    n_positive = scored.had_error.sum()
    n_negative = (~scored.had_error).sum()
    auc = (
        scored.risk.rank()[scored.had_error].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert scored.risk.between(0, 1).all() and auc >= 0.72
    assert next_day.risk_auc(scored_df) == pytest.approx(auc)


def test_next_day_features_do_not_leak_same_day_or_future_data(spark, snapshot):
    readings_df, gateways_df = read_tables(
        spark, snapshot, "reading_archive", "gateways"
    )
    local_date = F.col("local_date")
    history_df = with_local_time(readings_df, gateways_df).where(
        local_date < models.CUTOFF.date()
    )
    full_features, history_features = (
        next_day.build_next_day_features(df, gateways_df)
        .where(local_date == models.CUTOFF.date())
        .drop("energy_wh", "had_error")
        .toArrow()
        for df in (readings_df, history_df)
    )
    assert history_features.num_rows
    assert_same_rows(full_features, history_features)


def test_profile_clusters_converge_with_low_inertia(spark, snapshot):
    readings = load_readings_with_power(snapshot)
    hourly = readings.pivot_table("watts", "serial_number", "hour", fill_value=0)
    hourly = hourly[(hourly > 0).sum(axis=1) >= 8]
    day_profiles = hourly.div(hourly.sum(axis=1), axis=0)
    assignments = as_pandas(models.profile_clusters(spark, snapshot)).set_index(
        "serial_number"
    )
    assignments = assignments.sort_index()
    assert list(assignments.index) == list(day_profiles.index)

    centroids = day_profiles.groupby(assignments.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        day_profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        assignments.distance, distances[range(len(assignments)), assignments.cluster_no]
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.97
    assert (assignments.distance**2).sum() <= 0.5 * (
        (day_profiles - day_profiles.mean()) ** 2
    ).to_numpy().sum()


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, tables):
    readings = load_readings_with_power(tables)
    scores = (
        as_pandas(models.reading_anomaly_scores(spark, tables)).sort_values(KEY).score
    )
    features = readings.sort_values(KEY)[anomalies.FEATURES].to_numpy(float)
    centred = features - features.mean(axis=0)
    expected = (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred).sum(
        axis=1
    )
    np.testing.assert_allclose(scores, expected, rtol=1e-7)


@pytest.mark.parametrize(
    "plan",
    [
        models.power_model,
        models.energy_forecast,
        models.fault_risk,
        models.profile_clusters,
    ],
)
def test_scores_are_finite_and_non_negative_on_edge_case_readings(spark, awkward, plan):
    scores = as_pandas(plan(spark, awkward)).iloc[:, -1]
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()


def test_models_handle_insufficient_training_data(spark):
    rows = [
        reading(
            end=NOON + n,
            joules=n**2,
            ac_voltage_mv=n**3,
            dc_voltage_mv=n,
            dc_current_ma=3 * n,
        )
        | {"inverter_temperature_celsius": n % 4}
        for n in range(20)
    ]
    collinear_df = make_dataframe(spark, rows, FLEET_READINGS)
    gateways_df = make_dataframe(spark, [], GATEWAYS)
    empty_df = collinear_df.limit(0)
    for train_df in (collinear_df, empty_df):
        scores_df = anomalies.fit_anomaly_model(train_df).score(collinear_df)
        assert collect_sorted_rows(scores_df, "score") == [(None,)] * 20
    assert (
        power.predict_power(collinear_df, power.fit_power_model(empty_df))
        .dropna()
        .count()
        == 20
    )
    profiles_df = profiles.build_day_profiles(collinear_df, gateways_df)
    assert profiles.fit_profile_clusters(profiles_df).assign(profiles_df).isEmpty()
    features_df = next_day.build_next_day_features(collinear_df, gateways_df)
    model = next_day.fit_fault_risk(features_df, models.CUTOFF.date())
    assert 0 < next_day.score_fault_risk(features_df, model).first().risk < 1


def assert_totals_are_reproduced(daily_energy):
    for group_column in ("serial_number", "local_date"):
        totals = daily_energy.groupby(["site_id", group_column])[
            ["energy_wh", "expected_wh"]
        ].sum()
        np.testing.assert_allclose(totals.expected_wh, totals.energy_wh, rtol=1e-4)


def test_expected_energy_preserves_marginal_totals(spark, tables):
    assert_totals_are_reproduced(as_pandas(models.expected_daily_energy(spark, tables)))


def test_expected_energy_matches_observed_for_long_chain_of_single_day_overlaps(spark):
    # Each inverter overlaps the next by one day, so the observed data is the only solution.
    rng = random.Random(9)
    rows = [
        reading(str(n), NOON + DAY * (n + day), rng.choice([5, 10**4, 10**7]))
        for n in [*range(40), 50]
        for day in (0, 1)
    ]
    fitted_df = expected_daily_energy(
        make_dataframe(spark, rows, FLEET_READINGS), make_dataframe(spark, [], GATEWAYS)
    )
    daily_energy = as_pandas(fitted_df)
    np.testing.assert_allclose(
        daily_energy.expected_wh, daily_energy.energy_wh, rtol=1e-2
    )


def test_expected_energy_converges_on_staggered_histories_regardless_of_block_size(
    spark,
):
    rng = random.Random(10)
    rows = [
        reading(
            str(n),
            NOON + DAY * (3 * n + day),
            rng.randrange(10**5, 10**7),
            site_id=n // 122,
        )
        for n in range(123)
        for day in range(7)
    ]
    inputs = make_dataframe(spark, rows, FLEET_READINGS), make_dataframe(
        spark, [], GATEWAYS
    )
    single_block, multi_block = (
        as_pandas(
            expected_daily_energy(*inputs, block_size).orderBy(
                "serial_number", "local_date"
            )
        )
        for block_size in (1000, 10)
    )
    assert_totals_are_reproduced(multi_block)
    np.testing.assert_allclose(
        multi_block.expected_wh, single_block.expected_wh, rtol=1e-6
    )


@pytest.mark.parametrize("n_days", [1, 2, 6])
def test_next_day_models_fit_or_fall_back_on_short_histories(spark, n_days):
    rows = [
        reading(
            end=NOON - DAY * (9 + n),
            joules=360_000,
            power_conversion_error_seconds=n % 2,
        )
        for n in range(n_days)
    ]
    inputs = make_dataframe(spark, rows, FLEET_READINGS), make_dataframe(
        spark, [], GATEWAYS
    )
    features_df = next_day.build_next_day_features(*inputs)
    energy_model = next_day.fit_energy_forecast(features_df, models.CUTOFF.date())
    risk_model = next_day.fit_fault_risk(features_df, models.CUTOFF.date())
    assert (bool(energy_model.not_fitted), bool(risk_model.not_fitted)) == (
        n_days < 2,
        n_days < 3,
    )
    forecast = next_day.forecast_energy(features_df, energy_model).first().forecast_wh
    assert forecast == pytest.approx(10 if energy_model.not_fitted else 100)


def test_profile_clusters_converge_with_zero_trial_steps(spark):
    vectors = np.random.default_rng(3).random((40, 24))
    rows = [
        {"serial_number": f"{n:02}", "profile": list(vector)}
        for n, vector in enumerate(vectors)
    ]
    profiles_df = make_dataframe(
        spark, rows, "serial_number string, profile array<double>"
    )
    model = profiles.fit_profile_clusters(profiles_df, n_starts=1, trial_steps=0)
    labels = np.array(
        [row[1] for row in collect_sorted_rows(model.assign(profiles_df))]
    )
    np.testing.assert_allclose(
        model.means, [vectors[labels == n].mean(axis=0) for n in range(4)]
    )


def test_saved_model_scores_without_refitting(spark, awkward, tmp_path):
    (tmp_path / "model.json").write_text(json.dumps({"weights": {}, "intercept": 7.0}))
    scored_df = models.power_model(spark, awkward, model_path=str(tmp_path))
    assert set(collect_sorted_rows(scored_df, "predicted_watts")) == {(7.0,)}
    assert json.loads((tmp_path / "quality.json").read_text())["rmse"] > 0
