"""The r-index (Gagie et al., 2018): a run-length encoded Burrows-Wheeler transform (BWT) sampled at run ends."""

from dataclasses import dataclass

import numpy as np

from tillstats.llm.arrays.hashing import common_prefix_lengths, uint64_windows
from tillstats.llm.arrays.ranges import lengths_to_bounds, run_start_mask

# Sized so that two ranks and a position fit in one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1

_FIRST_DEPTH = 5
_LANE_BYTES = 128


def suffix_array(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the rank array) by prefix doubling. The empty suffix sorts first."""
    if len(raw) > MAX_BYTES:
        raise ValueError(f"An index holds at most {MAX_BYTES} bytes, not {len(raw)}")
    rows = np.arange(len(raw) + 1)
    order = np.empty(len(rows), np.int32)
    rank = np.empty(len(rows), np.int32)
    prefixes = uint64_windows(raw).byteswap() >> 8 * (8 - _FIRST_DEPTH)
    keys = (
        prefixes << 3 | np.minimum(len(raw) - rows, _FIRST_DEPTH).view(np.uint64)
    ) << _BITS | rows.view(np.uint64)
    depth = _FIRST_DEPTH
    while len(rows):
        keys.sort()
        positions = (keys & MAX_BYTES).view(np.int64)
        is_group_start = run_start_mask(keys >> _BITS)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        order[rows], rank[positions] = positions, group_ranks
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows = rows[tied_idx]
        positions = positions[tied_idx]
        keys = (
            group_ranks[tied_idx] << _BITS | rank[positions + depth]
        ) << _BITS | positions
        depth *= 2
    return order, rank


@dataclass(frozen=True)
class RunIndex:
    """An index over the runs of equal bytes in the BWT of ``raw``. The full suffix array is not stored.

    ``head_bits`` is a bitmap of the rows where runs start. LF mapping (stepping back one byte in the text) adds the
    run's ``shift`` to a row. A run's first row maps to just after the mapped last row of another run, whose
    suffix array sample is stored in ``end_before``. ``entries`` holds sampled positions, their rows and their
    lexicographic predecessors' positions, so the text can be scanned in many lanes at once.
    """

    raw: bytes
    head_bits: np.ndarray
    heads_before: np.ndarray
    shift: np.ndarray
    end_before: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(cls, raw: bytes) -> "RunIndex":
        """Index a byte string."""
        order, rank = suffix_array(raw)
        bwt = np.append(np.int16(-1), np.frombuffer(raw, np.uint8))[order]
        is_run_start = run_start_mask(bwt)
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(order))
        symbol_order = np.argsort(bwt[run_starts], kind="stable")
        shift = np.empty(len(run_starts), np.int32)
        end_before = np.empty(len(run_starts), np.int32)
        run_starts = run_starts[symbol_order]
        run_lengths = run_lengths[symbol_order]
        shift[symbol_order] = lengths_to_bounds(run_lengths)[:-1] - run_starts
        end_before[symbol_order] = np.roll(order[run_starts + run_lengths - 1], 1)

        head_bits = np.packbits(
            np.append(is_run_start, np.zeros(-len(is_run_start) % 64, bool)),
            bitorder="little",
        ).view("<u8")
        positions = np.arange(len(raw), 0, -_LANE_BYTES)
        entries = (
            positions,
            rank[positions].astype(np.int64),
            order[rank[positions] - 1],
        )
        return cls(
            raw,
            head_bits,
            lengths_to_bounds(np.bitwise_count(head_bits)),
            shift,
            end_before,
            entries,
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs, which is small for repetitive text."""
        return len(self.shift)

    def _locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's run index and whether the row starts that run."""
        prefix_bits = self.head_bits[rows >> 6] << (~rows & 63).view(np.uint64)
        return (
            self.heads_before[rows >> 6] + np.bitwise_count(prefix_bits) - 1,
            prefix_bits.view(np.int64) < 0,
        )

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor position and their LCP length, capped at ``max_length``.

        The text is scanned backwards through the index. Within a run, each step extends the match by one byte. At
        the start of a run, the predecessor resets to a sampled run end; only these positions need byte comparisons.
        """
        size = len(self.raw)
        predecessors = np.empty(size, np.int64)
        needs_comparison = np.zeros(size, bool)
        position, row, predecessor = self.entries
        for _ in range(min(_LANE_BYTES, size)):
            if not position[-1]:
                position = position[:-1]
                row = row[:-1]
                predecessor = predecessor[:-1]
            run, is_run_start = self._locate(row)
            predecessor = np.where(is_run_start, self.end_before[run], predecessor) - 1
            position = position - 1
            row = row + self.shift[run]
            predecessors[position], needs_comparison[position] = (
                predecessor,
                is_run_start,
            )
        # The BWT is cyclic, so stepping back from the first byte wraps around to the empty suffix.
        predecessors[predecessors < 0] += size + 1

        needs_comparison[-1:] = True
        offsets = np.flatnonzero(needs_comparison)
        length_limits = np.minimum(
            size - np.maximum(offsets, predecessors[offsets]), max_length
        )
        ends = offsets + common_prefix_lengths(
            self.raw, offsets, predecessors[offsets], length_limits
        )
        return predecessors, np.minimum(
            np.repeat(ends, np.diff(offsets, prepend=-1)) - np.arange(size), max_length
        )
