"""Bootstrap resampling over runs of a frequency table, computed on executors using only NumPy and pandas.

A run is a row holding a contiguous chunk of a group's sorted ``amounts``, their ``weights``, the count of
the group's values ``below`` the chunk, and the group's size ``n``, ``resample_size`` and ``seed``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

_DRAWS_PER_BLOCK = 1 << 14
_RUNS_PER_PASS = 32
_MAX_EXPANDED_VALUES = 1 << 20


def _make_value_lookup(run) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps positions in the sorted group to their values, or to 0 outside the run."""
    end_positions = run.below + np.cumsum(run.weights)
    if end_positions[-1] - run.below == run.n <= _MAX_EXPANDED_VALUES:
        return np.repeat(run.amounts, run.weights).__getitem__
    if end_positions[-1] - run.below <= _MAX_EXPANDED_VALUES:
        padded = np.pad(np.repeat(run.amounts, run.weights), 1)
        return lambda positions: padded.take(positions - (run.below - 1), mode="clip")

    def binary_search(positions: np.ndarray) -> np.ndarray:
        in_run = (positions >= run.below) & (positions < end_positions[-1])
        values = np.zeros(positions.shape)
        values[in_run] = run.amounts[
            np.searchsorted(end_positions, positions[in_run], side="right")
        ]
        return values

    return binary_search


def _sums_in_one_pass(
    runs: list, resample_size: int, n_resamples: int, seed: int
) -> np.ndarray:
    rng = np.random.Generator(np.random.SFC64(seed % 2**64))
    lookups = list(map(_make_value_lookup, runs))
    sums = np.empty((len(runs), n_resamples))
    block_size = max(1, _DRAWS_PER_BLOCK // resample_size)
    ones = np.ones(resample_size)
    for start in range(0, n_resamples, block_size):
        uniform_draws = rng.random(
            (min(block_size, n_resamples - start), resample_size)
        )
        positions = np.empty(uniform_draws.shape, np.int64)
        for run, lookup, block_sums in zip(
            runs, lookups, sums[:, start : start + block_size]
        ):
            np.multiply(uniform_draws, run.n, out=positions, casting="unsafe")
            np.dot(lookup(positions), ones, out=block_sums)
    return sums


def resample_sums(
    runs: pd.DataFrame, n_resamples: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each run's index and its partial sum for each resample of its group.

    The uniform draws depend only on the seed and the resample size. All runs of a group therefore use the
    same resamples, and their partial sums add up regardless of how the group was split. Runs with the
    same seed and resample size also share the cost of generating the draws.
    """
    for (seed, resample_size), matching_runs in runs.groupby(["seed", "resample_size"]):
        for start in range(0, len(matching_runs), _RUNS_PER_PASS):
            batch = matching_runs.iloc[start : start + _RUNS_PER_PASS]
            yield from zip(
                batch.index,
                _sums_in_one_pass(
                    list(batch.itertuples()), int(resample_size), n_resamples, int(seed)
                ),
            )
