"""Estimate expected daily energy by separating weather effects from panel quality.

An inverter's daily energy is modelled as an inverter factor times a site-day factor, fitted so
that the model reproduces every inverter's total and every day's total. Inverters have missing
days, so there is no closed-form solution.

Given the day factors, each inverter's total is allocated proportionally across its days. This
leaves a convex problem in the log day factors, which Newton's method solves for all sites at once.
Tasks compute the gradient and the day-by-day Hessian for blocks of inverters, and only their sum,
one small linear system per site, is solved in a single task. Inverters that report on the same
days can be treated as one, so they are first aggregated into a *cohort*.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.analytics.energy import site_inverter_days
from sunledger.functions.readings import JOULES_PER_WH
from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COHORTS_PER_BLOCK = 1024

_INVERTER_KEY = ["site_id", "serial_number"]
_SYSTEM_SCHEMA = (
    "site_id long, days array<int>, logs array<double>, system array<double>"
)
_FIT_SCHEMA = "site_id long, days array<int>, logs array<double>, settled boolean"
# A site has converged once the steps of any two connected days (days that share a cohort) differ
# by at most this tolerance, or once its daily totals are matched to within rounding error.
_STEP_TOLERANCE = 1e-5
_ROUNDING_TOLERANCE = 1e-13


def expected_daily_energy(
    readings_df: DataFrame, gateways_df: DataFrame, block_size: int = COHORTS_PER_BLOCK
) -> DataFrame:
    """Return actual and expected energy per site, inverter and local day with positive output."""
    # Each window partition has one row per day.
    inverter_window = Window.partitionBy(*_INVERTER_KEY)
    with scratch_scope(readings_df.sparkSession) as keep:
        daily_df = keep(
            site_inverter_days(readings_df, gateways_df)
            .filter(F.col("joules") > 0)
            .withColumn("energy_wh", F.col("joules") / JOULES_PER_WH)
            .withColumn("day", F.unix_date("local_date"))
            .withColumn("cohort", F.bit_xor(F.xxhash64("day")).over(inverter_window))
        )
        log_factors_df = keep(_fit_log_day_factors(daily_df, block_size))
    scale = F.sum("energy_wh").over(inverter_window) / F.sum("factor").over(
        inverter_window
    )
    return (
        daily_df.join(log_factors_df, ["site_id", "day"])
        .withColumn("factor", F.exp(F.col("log") - F.max("log").over(inverter_window)))
        .withColumn("expected_wh", F.col("factor") * scale)
        .select(*_INVERTER_KEY, "local_date", "energy_wh", "expected_wh")
    )


def _fit_log_day_factors(daily_df: DataFrame, block_size: int) -> DataFrame:
    cohort_energy_df = materialise(
        daily_df.groupBy("site_id", "cohort", "day").agg(
            F.sum("energy_wh").alias("energy")
        )
    )
    block_counts_df = cohort_energy_df.groupBy("site_id").agg(
        F.ceil(F.count_distinct("cohort") / block_size).alias("n_blocks")
    )
    blocks_df = materialise(
        join_summary(cohort_energy_df, block_counts_df, ["site_id"])
        .groupBy("site_id", F.pmod("cohort", "n_blocks").alias("block"))
        .agg(F.collect_list(F.struct("cohort", "day", "energy")).alias("cells"))
    )
    active_df = cohort_energy_df.groupBy("site_id").agg(
        F.sort_array(F.collect_set("day")).alias("days"),
        F.array().cast("array<double>").alias("logs"),
        F.lit(False).alias("settled"),
    )
    converged_df = active_df.limit(0)
    while not active_df.isEmpty():
        systems_df = blocks_df.join(active_df, "site_id").mapInArrow(
            _build_block_systems, _SYSTEM_SCHEMA
        )
        by_site_df = systems_df.repartition("site_id").sortWithinPartitions("site_id")
        updated_df = materialise(
            by_site_df.mapInArrow(_update_site_factors, _FIT_SCHEMA)
        )
        converged_df = converged_df.union(updated_df.filter("settled"))
        active_df = updated_df.filter("NOT settled")
    log_factors_df = converged_df.select(
        "site_id", F.inline(F.arrays_zip("days", "logs"))
    )
    return log_factors_df.toDF("site_id", "day", "log")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _build_single_row_batch(
    row: pa.StructScalar, log_factors: np.ndarray, **extra_columns: object
) -> pa.RecordBatch:
    values = {
        "site_id": row["site_id"],
        "days": row["days"],
        "logs": log_factors,
        **extra_columns,
    }
    return pa.record_batch({name: [value] for name, value in values.items()})


def _build_block_systems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build each block's linear system: edge weights between days, daily gradient and energy.

    While ``logs`` is still empty, build a least-squares system for the log energies instead,
    which initialises Newton's method close to the solution.
    """
    for row in _iter_rows(batches):
        days, log_factors = (row[name].values.to_numpy() for name in ("days", "logs"))
        cohort, day, values = (
            field.to_numpy() for field in row["cells"].values.flatten()
        )
        cohorts, cohort_index = np.unique(cohort, return_inverse=True)
        energy = np.zeros((len(cohorts), len(days)))
        energy[cohort_index, np.searchsorted(days, day)] = values
        is_observed = energy > 0
        totals = energy.sum(axis=1, keepdims=True)
        if len(log_factors):
            log_values = np.where(is_observed, log_factors, -np.inf)
            weights = np.exp(log_values - log_values.max(axis=1, keepdims=True))
            shares = weights / weights.sum(axis=1, keepdims=True)
            residuals = energy - totals * shares
        else:
            shares = energy / totals
            log_values = np.log(np.where(is_observed, energy, 1))
            residuals = energy * (
                log_values - (shares * log_values).sum(axis=1, keepdims=True)
            )
        adjacency = shares.T @ (totals * shares)
        system = np.column_stack([adjacency, residuals.sum(axis=0), energy.sum(axis=0)])
        yield _build_single_row_batch(row, log_factors, system=system.ravel())


def _update_site_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, site_rows in groupby(_iter_rows(batches), key=lambda row: row["site_id"]):
        system = 0
        for row in site_rows:
            system = system + row["system"].values.to_numpy()
        system = system.reshape(len(row["days"]), -1)
        adjacency = system[:, :-2]
        gradient = system[:, -2]
        totals = system[:, -1]
        log_factors = row["logs"].values.to_numpy()
        step = _solve_laplacian(adjacency, gradient)
        if not len(log_factors):
            yield _build_single_row_batch(row, step, settled=False)
            continue
        # The curvature changes by at most a factor of exp(max_step_diff) over the step, so this
        # damping always improves the fit and approaches the full Newton step near the solution.
        max_step_diff = np.abs(step[:, None] - step)[adjacency > 0].max(initial=0)
        step_size = np.log1p(max_step_diff) / max_step_diff if max_step_diff else 1
        should_continue = (
            max_step_diff > _STEP_TOLERANCE
            and (np.abs(gradient) > _ROUNDING_TOLERANCE * totals).any()
        )
        yield _build_single_row_batch(
            row, log_factors + step_size * step, settled=not should_continue
        )


def _solve_laplacian(adjacency: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the graph Laplacian system for ``adjacency`` by Gaussian elimination over the days.

    Each pivot is the sum of the remaining edge weights, which avoids subtractive cancellation and
    preserves the precision of small weights. The last day of each connected component has no
    remaining edges, so its value stays 0.
    """
    adjacency = adjacency.copy()
    gradient = gradient.copy()
    eliminated = []
    for day in range(len(adjacency)):
        weights = np.trim_zeros(adjacency[day, day + 1 :], "b")
        if len(weights):
            later_days = slice(day + 1, day + 1 + len(weights))
            pivot = weights.sum()
            adjacency[later_days, later_days] += np.outer(weights / pivot, weights)
            gradient[later_days] += weights / pivot * gradient[day]
            eliminated.append((day, later_days, weights, pivot))
    step = np.zeros(len(adjacency))
    for day, later_days, weights, pivot in reversed(eliminated):
        step[day] = (gradient[day] + weights @ step[later_days]) / pivot
    return step
