"""Hidden Markov models (HMMs) over integer symbols: Baum-Welch on Spark and exact likelihoods.

Uses the scaled forward-backward recursions from Rabiner's tutorial (1989). Each task vectorises
across sequences, so a time step takes only a few operations on one small, contiguous matrix.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import Batches, map_batches, split_batches, unpack_lists

SYMBOL_TYPE = "<u2"

_SYMBOL_BYTES_PER_SLICE = 1 << 20
_SELF_TRANSITION_WEIGHT = 0.9
# Forward probabilities are rescaled to sum to 1 before their sum can fall below this threshold.
_UNDERFLOW_THRESHOLD = 1e-100


@dataclass(frozen=True)
class Chain:
    """HMM parameters: initial state, transition and emission probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, smoothing: float) -> "Chain":
        """Estimate the parameters from a count matrix in the :meth:`expected_counts` layout."""
        n_states = len(counts)
        start, transition, emission = np.split(
            counts + smoothing, [1, 1 + n_states], axis=1
        )
        return cls(
            _normalise(start.ravel()), _normalise(transition), _normalise(emission)
        )

    @classmethod
    def at_random(cls, frequencies: np.ndarray, n_states: int, seed: int) -> "Chain":
        """Randomly initialise an HMM for training.

        Self-transitions are favoured, so the states quickly specialise by language.
        """
        noise = np.random.default_rng(seed).gamma(
            2.0, size=(n_states, len(frequencies))
        )
        uniform = np.full(n_states, 1 / n_states)
        transition = (
            _SELF_TRANSITION_WEIGHT * np.eye(n_states)
            + (1 - _SELF_TRANSITION_WEIGHT) * uniform
        )
        return cls(uniform, transition, _normalise(frequencies * noise))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalised over all state paths."""
        order, steps = _to_time_major(symbols, offsets)
        log_scale_sums = np.zeros(len(order))
        final_forward = np.tile(self.start, (len(order), 1))
        for forward, scales in self._forward(steps):
            final_forward[: len(forward)] = forward
            if scales is not None:
                log_scale_sums[: len(scales)] += np.log10(scales)
        return (log_scale_sums + np.log10(final_forward.sum(axis=1)))[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts, with one row per state."""
        steps = list(_to_time_major(symbols, offsets)[1])
        emission_t = self.emission.T.copy()
        transition_t = self.transition.T.copy()
        transitions = np.zeros_like(self.transition)
        emissions = np.zeros(emission_t.size)
        flat_indices = np.arange(emission_t.size).reshape(emission_t.shape)
        next_message = np.empty((0, len(self.start)))
        for step, (posterior, scales) in reversed(
            list(zip(steps, self._forward(steps)))
        ):
            n_continued = len(next_message)
            backward = np.empty_like(posterior)
            transitions += posterior[:n_continued].T @ next_message
            np.matmul(next_message, transition_t, out=backward[:n_continued])
            if n_continued < len(step):
                backward[n_continued:] = 1 / posterior[n_continued:].sum(
                    axis=1, keepdims=True
                )
            posterior *= backward
            # Unpickled arrays have a separate dtype instance, which makes ``np.add.at`` much slower.
            np.add.at(
                emissions,
                flat_indices.take(step, axis=0).ravel(),
                posterior.ravel().view(emissions.dtype),
            )
            next_message = np.multiply(
                backward, emission_t.take(step, axis=0), out=backward
            )
            if scales is not None:
                next_message /= scales[:, None]
        return np.column_stack(
            [
                posterior.sum(axis=0),
                transitions * self.transition,
                emissions[flat_indices].T,
            ]
        )

    def _forward(
        self, steps: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Yield each time step's forward probabilities and scaling factors (None if unscaled)."""
        emission_t = self.emission.T.copy()
        prior = self.start[None]
        # Each step multiplies the sum by at least the minimum emission probability.
        rescale_interval = int(
            math.log(
                _UNDERFLOW_THRESHOLD,
                np.clip(emission_t.min(), _UNDERFLOW_THRESHOLD, 0.5),
            )
        )
        for time, step in enumerate(steps):
            forward = emission_t.take(step, axis=0)
            scales = None
            forward *= prior[: len(step)]
            if time % rescale_interval == 0:
                scales = forward.sum(axis=1)
                forward /= scales[:, None]
            prior = forward @ self.transition
            yield forward, scales


def baum_welch(
    sequences: DataFrame, chain: Chain, iterations: int, smoothing: float
) -> Chain:
    """Train an HMM on a materialised DataFrame of ``symbols`` packed as :data:`SYMBOL_TYPE`.

    Each task sums the expected counts for its sequences, and Spark aggregates the partial sums by
    matrix column. Broadcast and collect sizes depend on the model size, not the data volume.
    """
    state_cols = [f"state_{state}" for state in range(len(chain.start))]
    schema = ", ".join(["column int", *[f"{state} double" for state in state_cols]])
    for _ in range(iterations):
        chain_bc = sequences.sparkSession.sparkContext.broadcast(chain)
        partial_counts = map_batches(
            sequences.select("symbols"), partial(_sum_expected_counts, chain_bc), schema
        )
        totals = (
            partial_counts.groupBy("column")
            .agg(*[F.sum(s).alias(s) for s in state_cols])
            .toArrow()
        )
        chain_bc.destroy()
        counts = np.zeros(
            (len(state_cols), 1 + len(state_cols) + chain.emission.shape[1])
        )
        counts[:, totals["column"].to_numpy()] = [
            totals[state].to_numpy() for state in state_cols
        ]
        chain = Chain.from_counts(counts, smoothing)
    return chain


def _sum_expected_counts(chain: Broadcast, batches: Batches) -> Iterator[Sequence]:
    counts = 0
    for batch in split_batches(batches, "symbols", _SYMBOL_BYTES_PER_SLICE):
        symbols, offsets = unpack_lists(batch["symbols"], SYMBOL_TYPE)
        if len(symbols):
            counts += chain.value.expected_counts(symbols, offsets)
    if np.any(counts):
        nonzero_cols = np.flatnonzero(counts.any(axis=0))
        yield nonzero_cols, *counts[:, nonzero_cols]


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _to_time_major(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the sequence indices by descending length, and their symbols at each time step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    batch_sizes = len(order) - np.cumsum(np.bincount(lengths))[:-1]
    return order, (
        symbols[time:].take(starts[:size]) for time, size in enumerate(batch_sizes)
    )
