"""Batches of texts stored in one byte buffer for vectorized word splitting and counting."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstats.llm.arrays.hashing import hash_ranges
from tillstats.llm.arrays.ranges import (
    lengths_to_bounds,
    count_between,
    coverage_mask,
    expand_ranges,
    owners,
)

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19


def make_byte_class(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NON_SPACE = make_byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = make_byte_class(
    value for value in range(256) if value >= 0x80 or chr(value).isalnum()
)
UPPERCASE = make_byte_class(range(ord("A"), ord("Z") + 1))
UTF8_CONTINUATION = make_byte_class(range(0x80, 0xC0))


@dataclass(frozen=True)
class Tokens:
    """Tokens stored as byte ranges of a buffer. Text ``i`` contains tokens ``bounds[i]:bounds[i + 1]``."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        """Length of each token in bytes."""
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        """Number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each token."""
        return owners(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_ranges(self.raw, self.starts, self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``mask`` in each text."""
        return count_between(mask, self.bounds)

    def joined(self, mask: np.ndarray, separator: bytes) -> pa.Array:
        """Join each text's tokens selected by ``mask`` with a one-byte separator, returning a binary array."""
        data = self._ended_by(separator)
        starts = self.starts[mask]
        ends = self.ends[mask] + 1
        bounds = lengths_to_bounds(self.count(mask))
        ends[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        return binary_array(
            data[coverage_mask(starts, ends, len(data))],
            lengths_to_bounds(ends - starts)[bounds],
        )

    def spelt(self, token_starts: np.ndarray, token_ends: np.ndarray) -> pa.Array:
        """Return the text of each token range as a binary array, with exactly one space after every token."""
        data = self._ended_by(b" ")
        offsets = lengths_to_bounds(self.lengths + 1)
        spaced = data[coverage_mask(self.starts, self.ends + 1, len(data))]
        return extract_byte_ranges(
            spaced, offsets[token_starts], offsets[token_ends] - offsets[token_starts]
        )

    def _ended_by(self, separator: bytes) -> np.ndarray:
        data = np.frombuffer(self.raw, np.uint8).copy()
        data[self.ends] = ord(separator)
        return data


@dataclass(frozen=True)
class Texts:
    """Concatenated, newline-terminated UTF-8 texts. Text ``i`` starts at byte offset ``bounds[i]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary array, treating nulls as empty texts."""
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            column.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
        return cls(terminated.buffers()[2][: bounds[-1]].to_pybytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.raw, np.uint8)

    @property
    def sizes(self) -> np.ndarray:
        """Length of each text in bytes, excluding the terminating newline."""
        return np.diff(self.bounds) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def mask(self, kind: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the byte class ``kind``."""
        return np.frombuffer(self.raw.translate(kind), bool)

    def count(self, kind: bytes) -> np.ndarray:
        """Count the bytes of the byte class ``kind`` in each text."""
        return count_between(self.mask(kind), self.bounds)

    def words(self, kind: bytes) -> Tokens:
        """Tokenize into maximal runs of the byte class ``kind``, which must not include the newline."""
        edges = np.flatnonzero(np.diff(self.mask(kind), prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Tokens(self.raw, starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> Tokens:
        """Split each text on newlines, keeping empty lines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]
        return Tokens(self.raw, starts, ends, np.searchsorted(starts, self.bounds))

    def keep(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the bytes selected by ``mask``, returning a binary array."""
        mask = mask.copy()
        mask[self.bounds[1:] - 1] = False
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.bounds)
        return binary_array(self.data[mask], self.bounds - dropped_before)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data``, using ``bounds`` as offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract possibly overlapping ranges of ``data`` into a binary array."""
    return binary_array(
        data[expand_ranges(starts, lengths)], lengths_to_bounds(lengths) * data.itemsize
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, using ``bounds`` as offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield consecutive row slices and their texts in batches of about ``max_bytes``, never splitting a text."""
    ends = np.cumsum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    for start, stop in zip(slice_starts, [*slice_starts[1:], len(column)]):
        yield slice(start, stop), Texts.of(column[start:stop])
