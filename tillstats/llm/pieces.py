"""Prefilter a corpus to reduce the text that a substring index must process.

Each text window has an *anchor*: the shorter substring within it that has the smallest hash (winnowing; Schleimer
et al., 2003). Identical windows have identical anchors. Adjacent windows that share an anchor occurrence form a
*piece*, so a text has far fewer pieces than windows, and only their hashes are shuffled. It follows that:

- a piece that shares its anchor with no different piece can match only its exact duplicates;
- among identical pieces, the first is the representative and the rest are duplicates in full;
- when different pieces share an anchor, the first occurrence of each is a *candidate* and is indexed.

Each batch is classified locally where possible and contributes at most one unsalted row per anchor, so even an
anchor that appears in every document does not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, last, when

from tillstats.llm.arrays.hashing import hash_ranges, mix64, window_hashes
from tillstats.llm.arrays.ranges import expand_ranges, owners_at, run_start_mask
from tillstats.llm.arrays.texts import Texts, iter_text_slices
from tillstats.llm.frames import select_texts_with_ids, store

# Returns the concatenated symbols of the texts, plus each text's start offset and symbol count.
SymbolReader = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]

_PIECE_SCHEMA = "anchor bigint, salt int, fingerprint bigint, doc_id bigint, start bigint, end bigint, is_copy boolean"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class TextSplitter:
    """Splits texts into pieces using windows of ``window`` symbols and anchors of ``anchor`` symbols.

    Unless ``within_documents`` is set, duplicates in the same document as a piece's first occurrence are omitted.
    """

    read: SymbolReader
    window: int
    anchor: int
    within_documents: bool

    def cut(self, texts: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each piece's anchor, fingerprint, document id, and the start and end of its window positions."""
        symbols, text_starts, sizes = self.read(texts)
        hashes = window_hashes(symbols, self.anchor)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered_length = self.anchor
        while covered_length < self.window:
            step = min(covered_length - self.anchor + 1, self.window - covered_length)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered_length = covered_length + step

        window_positions = expand_ranges(
            text_starts, np.maximum(sizes - self.window + 1, 0)
        )
        run_starts = np.flatnonzero(run_start_mask(minimizers[window_positions]))
        piece_starts = window_positions[run_starts]
        window_counts = np.diff(run_starts, append=len(window_positions))
        symbol_bytes = symbols.itemsize
        fingerprints = hash_ranges(
            symbols.tobytes(),
            piece_starts * symbol_bytes,
            (window_counts + self.window - 1) * symbol_bytes,
        )
        doc_indices = owners_at(text_starts, piece_starts)
        starts = piece_starts - text_starts[doc_indices]
        return (
            hashes[minimizers[piece_starts] & _POSITION_MASK],
            fingerprints,
            doc_ids[doc_indices],
            starts,
            starts + window_counts,
        )

    def _settle(self, anchors, fingerprints, doc_ids, starts, ends) -> pa.RecordBatch:
        """Return pieces in corpus order, setting ``is_copy`` for duplicates and candidates found within the batch."""
        codes, unique_fingerprints = pd.factorize(fingerprints)
        indices = np.arange(len(codes))
        first_index_by_code = np.full(len(unique_fingerprints), len(codes))
        np.minimum.at(first_index_by_code, codes, indices)
        first_indices = first_index_by_code[codes]
        is_repeated = (first_indices < indices) & (anchors[first_indices] == anchors)
        is_copy = is_repeated & (
            self.within_documents | (doc_ids[first_indices] < doc_ids)
        )

        distinct_piece_anchors = pd.Series(anchors[~is_repeated])
        is_candidate = np.zeros_like(is_copy)
        is_first_for_anchor = np.zeros_like(is_copy)
        is_candidate[~is_repeated], is_first_for_anchor[~is_repeated] = (
            distinct_piece_anchors.duplicated(keep=False),
            ~distinct_piece_anchors.duplicated(),
        )
        # A candidate's fingerprint must differ from its duplicates' in other batches so they become candidates too.
        position_hashes = mix64(mix64(doc_ids) + starts.view(np.uint64))
        fingerprints = np.where(is_candidate, position_hashes, fingerprints)

        is_run_start = ~is_copy | run_start_mask(is_copy, doc_ids)
        ends = ends.copy()
        ends[is_run_start] = ends[np.roll(is_run_start, -1)]
        columns = {
            "anchor": anchors.view(np.int64),
            "salt": np.where(
                is_first_for_anchor, 0, position_hashes.astype(np.int32) | 1
            ),
            "fingerprint": fingerprints.view(np.int64),
            "doc_id": doc_ids,
            "start": starts,
            "end": ends,
            "is_copy": pa.array(is_copy, mask=~(is_copy | is_candidate)),
        }
        return pa.record_batch(columns).filter(is_run_start & (is_copy | ~is_repeated))

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the pieces of each batch. Documents must be sorted by id."""
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            parts = [
                self.cut(texts, doc_ids[rows])
                for rows, texts in iter_text_slices(batch["text"])
            ]
            yield self._settle(*map(np.concatenate, zip(*parts)))


def find_duplicate_and_candidate_pieces(
    documents: DataFrame, splitter: TextSplitter
) -> tuple[DataFrame, DataFrame]:
    """Return duplicate and candidate pieces as ``doc_id`` and the ``start`` and ``end`` of their window positions.

    Candidate pieces also include their ``anchor``.
    """
    # Sorting also makes task retries deterministic: they form the same batches and emit the same rows.
    pieces = (
        select_texts_with_ids(documents)
        .sortWithinPartitions("doc_id")
        .mapInArrow(splitter.pieces, _PIECE_SCHEMA)
    )
    anchor_window = Window.partitionBy("anchor", "salt").orderBy(
        "fingerprint", "doc_id", "start"
    )
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_as_previous = lag("fingerprint").over(anchor_window) == col("fingerprint")
    differs_from_last = last("fingerprint").over(unbounded_window) != col("fingerprint")
    is_copy = coalesce("is_copy", same_as_previous, when(differs_from_last, False))
    classified = pieces.select(
        "doc_id", "start", "end", "anchor", is_copy.alias("is_copy")
    ).where("is_copy IS NOT NULL")
    classified = store(
        classified.withColumn("anchor", expr("if(is_copy, NULL, anchor)"))
    )
    return classified.where("is_copy").drop("anchor", "is_copy"), classified.where(
        "NOT is_copy"
    ).drop("is_copy")
