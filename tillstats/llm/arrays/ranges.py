"""Vectorised operations on half-open index ranges."""

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given lengths, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the containing range for each position below the last bound."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all ranges, concatenated in order."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every window of ``width`` items that fits within a single range."""
    return expand_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def owners_at(bounds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the index of the containing range for each of ``indices``. See also :func:`owners`."""
    return np.searchsorted(bounds, indices, "right") - 1


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always true."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices covered by any range."""
    edges = np.column_stack(merged(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )
