"""Find each inverter's most correlated peer by hourly power.

To avoid generating a row per pair, each gateway's inverters are hash-partitioned into blocks. Each
pair of blocks (a tile) is correlated by matrix multiplication within one task, which emits only
each inverter's best-match candidates. A typical gateway fits in a single block, while a very large
one is distributed across many tasks. The result is exact in both cases.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.readings import has_positive_duration, mean_watts
from sunledger.functions.times import HOUR, time_bucket
from sunledger.operators.joins import join_summary, repartition_for_parallelism
from sunledger.scratch import materialise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SHARED_HOURS = 12
# Correlations within this tolerance of the maximum are ties, broken by lowest serial number.
TIE_TOLERANCE = 1e-9
BLOCK_SIZE = 256

_INVERTER_KEY = ["gateway_id", "serial_number"]
_TILE_KEY = ["gateway_id", "low_block", "high_block"]
_CANDIDATE_SCHEMA = pa.schema(
    {
        "gateway_id": pa.int64(),
        "serial_number": pa.string(),
        "peer_serial": pa.string(),
        "n_hours": pa.int64(),
        "correlation": pa.float64(),
    }
)


def inverter_best_peer(readings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the peer with the highest correlation over shared hours, per gateway and inverter."""
    hourly_series = materialise(
        readings.filter(has_positive_duration())
        .groupBy(*_INVERTER_KEY, time_bucket("period_end_time", HOUR).alias("hour"))
        .agg(mean_watts().alias("watts"))
        .groupBy(*_INVERTER_KEY)
        .agg(F.collect_list(F.struct("hour", "watts")).alias("points"))
        .filter(F.size("points") >= MIN_SHARED_HOURS)
        .select(*_INVERTER_KEY, "points.hour", "points.watts")
    )
    block_counts = hourly_series.groupBy("gateway_id").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    tiles = (
        join_summary(hourly_series, block_counts, ["gateway_id"])
        .withColumn("block", F.pmod(F.xxhash64("serial_number"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
    )
    candidates = (
        repartition_for_parallelism(tiles, *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            _find_tile_candidates,
            "gateway_id long, serial_number string, peer_serial string, n_hours long,"
            " correlation double",
        )
    )
    max_correlation = F.max("correlation").over(Window.partitionBy(*_INVERTER_KEY))
    return (
        candidates.withColumn("best", max_correlation)
        .filter(F.col("correlation") >= F.col("best") - TIE_TOLERANCE)
        .groupBy(*_INVERTER_KEY)
        .agg(F.min(F.struct("peer_serial", "n_hours", "correlation")).alias("peer"))
        .select(*_INVERTER_KEY, "peer.*")
    )


def _find_tile_candidates(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("serial_number")
    gateway_id = tile["gateway_id"][0].as_py()
    serials = tile["serial_number"].to_pylist()
    hours, watts = (tile[name].combine_chunks() for name in ("hour", "watts"))
    distinct_hours, hour_idx = np.unique(
        hours.flatten().to_numpy(), return_inverse=True
    )
    power = np.full((len(serials), len(distinct_hours)), np.nan)
    power[hours.value_parent_indices().to_numpy(), hour_idx] = (
        watts.flatten().to_numpy()
    )

    block_ids = tile["block"].to_numpy()
    low_idx, high_idx = (
        np.flatnonzero(block_ids == tile[name][0].as_py()) for name in _TILE_KEY[1:]
    )
    n_hours, correlation = _correlations(power[low_idx], power[high_idx])
    correlation[low_idx[:, None] == high_idx] = -np.inf
    directions = [(low_idx, high_idx, n_hours, correlation)]
    if not np.array_equal(low_idx, high_idx):
        directions.append((high_idx, low_idx, n_hours.T, correlation.T))
    rows = [
        (
            gateway_id,
            serials[inverter_idx[i]],
            serials[peer_idx[j]],
            int(shared_hours[i, j]),
            scores[i, j],
        )
        for inverter_idx, peer_idx, shared_hours, scores in directions
        for i, j in _best_match_candidates(scores)
    ]
    return pa.Table.from_pylist(
        [dict(zip(_CANDIDATE_SCHEMA.names, row)) for row in rows], _CANDIDATE_SCHEMA
    )


def _best_match_candidates(scores: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return indices of scores that tie for the row maximum and exceed those of lower serials."""
    padded = np.pad(scores, ((0, 0), (1, 0)), constant_values=-np.inf)
    running_max = np.maximum.accumulate(padded, axis=1)
    return zip(
        *np.nonzero(
            (scores > running_max[:, :-1])
            & (scores >= running_max[:, -1:] - TIE_TOLERANCE)
        )
    )


def _correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return shared hour counts and Pearson's r (-inf if undefined) for each pair of rows."""
    mask_a = np.isfinite(a).astype(float)
    mask_b = np.isfinite(b).astype(float)
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (a, b))
    n = mask_a @ mask_b.T
    sum_x = x @ mask_b.T
    sum_y = mask_a @ y.T
    sum_xx = x**2 @ mask_b.T
    sum_yy = mask_a @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x = sum_xx - sum_x**2 / n
        var_y = sum_yy - sum_y**2 / n
        r = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)

    varies_a, varies_b = (np.nanmax(m, axis=1) > np.nanmin(m, axis=1) for m in (a, b))
    eligible = (n >= MIN_SHARED_HOURS) & varies_a[:, None] & varies_b
    r = np.where(eligible, np.clip(r, -1, 1), -np.inf)
    # Low variance over the shared hours causes catastrophic cancellation; re-centre those pairs.
    unstable = eligible & ((var_x <= 1e-4 * sum_xx) | (var_y <= 1e-4 * sum_yy))
    for row in np.flatnonzero(unstable.any(axis=1)):
        r[row, unstable[row]] = _stable_correlations(a[row], b[unstable[row]])
    return n, r


def _stable_correlations(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Return Pearson's r between a series and each peer, centred on their shared-hour means."""
    shared_mask = np.isfinite(series + peers)
    masked = np.where(shared_mask, series, np.nan), np.where(shared_mask, peers, np.nan)
    varies = np.all(
        [np.nanmax(m, axis=1) > np.nanmin(m, axis=1) for m in masked], axis=0
    )
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in masked)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(varies, np.clip(r, -1, 1), -np.inf)
