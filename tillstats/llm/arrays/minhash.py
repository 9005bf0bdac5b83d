"""Shingle sets, one-permutation MinHash signatures and exact Jaccard verification within a candidate group."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillstats.llm.arrays.hashing import mix64, window_hashes
from tillstats.llm.arrays.ranges import (
    lengths_to_bounds,
    count_between,
    expand_ranges,
    owners,
)
from tillstats.llm.arrays.texts import NON_SPACE, Texts

_EMPTY_BIN = np.iinfo(np.uint64).max


def _assign_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, stored contiguously in a flat array."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Hash each text's distinct lowercase ``width``-word shingles. A shorter non-empty text yields one shingle."""
        words = texts.lower().words(NON_SPACE)
        text_idx = np.arange(len(texts))
        padded = np.zeros(len(words) + len(texts) * (width - 1), np.uint64)
        text_starts = words.bounds[:-1] + text_idx * (width - 1)
        padded[expand_ranges(text_starts, words.per_text)] = words.hashes()
        counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
        shingles = window_hashes(padded, width)[expand_ranges(text_starts, counts)]
        is_first = (
            ~pd.Series(shingles + np.repeat(mix64(text_idx), counts))
            .duplicated()
            .to_numpy()
        )
        return cls(
            shingles[is_first],
            lengths_to_bounds(count_between(is_first, lengths_to_bounds(counts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint that identifies each set, made of two 64-bit sums."""
        prefix_sums = (
            np.append(np.uint64(0), np.cumsum(values))
            for values in (self.values, mix64(self.values))
        )
        return np.column_stack([np.diff(sums[self.bounds]) for sums in prefix_sums])

    def bin_minima(self, num_bins: int) -> np.ndarray:
        """Return each set's minimum hash per bin, using one-permutation hashing (Li et al., 2012)."""
        minima = np.full(len(self.sizes) * num_bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            minima,
            owners(self.bounds) * num_bins + _assign_bins(self.values, num_bins),
            self.values,
        )
        return minima.reshape(-1, num_bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins using optimal densification (Shrivastava, 2017).

    Each empty bin copies the first non-empty bin in its own pseudorandom probe sequence.
    """
    is_empty = minima == _EMPTY_BIN
    signatures = minima.copy()
    num_bins = minima.shape[1]
    rows, columns = np.nonzero(is_empty & ~is_empty.all(1, keepdims=True))
    probe_hashes = np.arange(num_bins)
    while len(rows):
        probe_hashes = mix64(probe_hashes)
        probed_values = minima[rows, _assign_bins(probe_hashes, num_bins)[columns]]
        signatures[rows, columns] = probed_values
        rows = rows[probed_values == _EMPTY_BIN]
        columns = columns[probed_values == _EMPTY_BIN]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature. Per-band seeds keep different bands' keys distinct."""
    keys = mix64(np.arange(num_bands))
    for row in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + row)
    return keys


def link_members(
    sets: ShingleSets, band_masks: np.ndarray, labels: np.ndarray, percent: int
) -> np.ndarray:
    """Return component ``labels`` after linking members that share a band and meet the ``percent`` Jaccard threshold.

    Each member in turn is the pivot and is compared only with later members outside its component. A group of
    duplicates is therefore resolved by its first pivot, without missing any connections.
    """
    shingle_ids, unique_shingles = pd.factorize(sets.values)
    labels = labels.copy()
    sizes = sets.sizes
    in_pivot = np.zeros(len(unique_shingles), bool)
    shared_counts = count_between(
        np.bincount(shingle_ids)[shingle_ids] > 1, sets.bounds
    )

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (total_size - overlap)

    for pivot in range(len(labels) - 1):
        can_match = meets_threshold(
            np.minimum(shared_counts, shared_counts[pivot]), sizes + sizes[pivot]
        )
        candidates = pivot + np.flatnonzero(
            (
                can_match
                & (labels != labels[pivot])
                & (band_masks & band_masks[pivot] != 0)
            )[pivot:]
        )
        if not len(candidates):
            continue
        pivot_shingles = shingle_ids[sets.bounds[pivot] : sets.bounds[pivot + 1]]
        in_pivot[pivot_shingles] = True
        overlap = count_between(
            in_pivot[
                shingle_ids[expand_ranges(sets.bounds[candidates], sizes[candidates])]
            ],
            lengths_to_bounds(sizes[candidates]),
        )
        in_pivot[pivot_shingles] = False
        labels_to_merge = np.append(
            labels[
                candidates[meets_threshold(overlap, sizes[candidates] + sizes[pivot])]
            ],
            labels[pivot],
        )
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
