"""Text spans stored as flat arrays, with conversion to and from Arrow list columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillstats.llm.arrays.ranges import lengths_to_bounds, coverage_mask, merged, owners
from tillstats.llm.arrays.texts import list_array, struct_array


def list_parent_indices(column: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each value in a list column. Null lists are treated as empty."""
    return owners(lengths_to_bounds(column.value_lengths().fill_null(0).to_numpy()))


def make_candidate_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    witnesses: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a record batch of candidate spans for :func:`tillstats.llm.frames.verify_candidate_spans`."""
    witnesses = pa.nulls(len(starts), pa.binary()) if witnesses is None else witnesses
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": ends, "witness": witnesses}
    )


@dataclass(frozen=True)
class Spans:
    """Half-open ranges with offsets relative to the start of the text at index ``owner``."""

    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> "Spans":
        """Build spans from a column containing one list of ``start``/``end`` structs per text."""
        flat = column.flatten()
        return cls(
            list_parent_indices(column),
            flat.field("start").to_numpy(),
            flat.field("end").to_numpy(),
        )

    def __add__(self, other: "Spans") -> "Spans":
        pairs = (
            (self.owner, other.owner),
            (self.starts, other.starts),
            (self.ends, other.ends),
        )
        return Spans(*map(np.concatenate, pairs))

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans within each text and return them in sorted order."""
        base_offsets = self.owner << 32
        starts, ends = merged(base_offsets + self.starts, base_offsets + self.ends)
        return Spans(starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF)

    def widened(self, padding: int) -> "Spans":
        """Return the spans with each end extended by ``padding``."""
        return Spans(self.owner, self.starts, self.ends + padding)

    def mask(self, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the covered items in a flat sequence where text ``i`` starts at ``bounds[i]``."""
        return coverage_mask(*self.placed(bounds), bounds[-1])

    def placed(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return absolute start and end offsets in a flat sequence where text ``i`` starts at ``bounds[i]``."""
        return bounds[self.owner] + self.starts, bounds[self.owner] + self.ends

    def column(self, num_texts: int) -> pa.Array:
        """Convert to an Arrow list column (the inverse of :meth:`of`). Spans must be sorted by ``owner``."""
        bounds = np.searchsorted(self.owner, np.arange(num_texts + 1))
        return list_array(struct_array(start=self.starts, end=self.ends), bounds)
