"""Vectorised hashing and comparison of byte ranges, eight bytes at a time."""

import numpy as np

from tillstats.llm.arrays.ranges import lengths_to_bounds, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def uint64_windows(raw: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``raw``, zero-padded past the end."""
    return np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))


def hash_ranges(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte range."""
    windows = uint64_windows(raw)
    hashes = (
        mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    offsets = 8 * expand_ranges(1, extra_chunks)
    remaining_bytes = np.repeat(lengths[long_idx], extra_chunks) - offsets
    chunks = (
        windows[np.repeat(starts[long_idx], extra_chunks) + offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_bounds(extra_chunks)[:-1],
    )
    return hashes


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``width`` symbols."""
    hashes = symbols.astype(np.uint64)
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined = hashes[:-step] * _MULTIPLIERS[0]
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        hashed_width = hashed_width + step
    return mix64(hashes)


def common_prefix_lengths(
    raw: bytes,
    left_offsets: np.ndarray,
    right_offsets: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of offsets, capped at ``max_lengths``."""
    windows = uint64_windows(raw)
    lcp = np.zeros(len(left_offsets), np.int64)
    active, depth = np.flatnonzero(max_lengths > 0), 0
    while len(active):
        diff_bits = (
            windows[left_offsets[active] + depth]
            ^ windows[right_offsets[active] + depth]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[active] = depth + (trailing_zeros >> 3).astype(np.int64)
        depth += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > depth)]
    return np.minimum(lcp, max_lengths)
