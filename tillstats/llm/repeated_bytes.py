"""Suffix-array deduplication with a run-length index: remove long byte strings that also occur earlier.

The corpus is split into pieces, and identical pieces are deduplicated (see :mod:`tillstats.llm.pieces`). Candidate
pieces are sorted by anchor to colocate similar text, then partitioned into shards. For each shard, a task builds
a run-length compressed Burrows-Wheeler transform, streams the matching statistics through it, and flags long
matches. An anchor that is too frequent for one shard spans several. Each of those shards splits its locally new
text again using much longer anchors, which distinguish nearly all of it, and the resulting pieces are indexed
the same way. Individual windows are emitted for verification only where a long anchor also spans shards.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tillstats.llm.arrays.forests import find_roots
from tillstats.llm.arrays.hashing import hash_ranges
from tillstats.llm.arrays.ranges import coverage_mask, merged, owners_at
from tillstats.llm.arrays.run_index import MAX_BYTES, RunIndex
from tillstats.llm.arrays.spans import Spans, make_candidate_batch
from tillstats.llm.arrays.texts import (
    Texts,
    binary_array,
    extract_byte_ranges,
    iter_text_slices,
    struct_array,
)
from tillstats.llm.frames import (
    CANDIDATE_SPANS_SCHEMA,
    SPANS_TYPE,
    deduplicate_by_id,
    group_spans_by_document,
    store,
    store_outcome,
    select_texts,
    total_length,
    verify_candidate_spans,
)
from tillstats.llm.pieces import TextSplitter, find_duplicate_and_candidate_pieces

MIN_BYTES = 100

# Maximum number of windows that share one occurrence of a long anchor.
_FINE_WINDOWS = 16
# Holds both confirmed duplicates (null anchor) and unresolved pieces.
_CANDIDATE_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, anchor bigint, body binary"
)


def _read_byte_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return texts.data, texts.bounds[:-1], texts.sizes


def _flag_duplicate_windows(
    pieces: Texts, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions that start a duplicate of an earlier window in the shard."""
    match_positions, match_lengths = RunIndex.of(pieces.raw).matching_statistics(window)
    positions = np.arange(len(match_positions))
    # Full-length matches connect all occurrences of a window to the same root.
    roots = find_roots(np.where(match_lengths == window, match_positions, positions))
    first_position_by_root = np.full(len(roots), len(roots))
    np.minimum.at(
        first_position_by_root, roots[is_window_start], positions[is_window_start]
    )
    return is_window_start & (first_position_by_root[roots] < positions)


class _ShardIndex:
    """An index of one shard's pieces. ``repeated`` holds the start positions of windows seen earlier in the shard.

    ``undecided`` holds first occurrences with the shard's minimum or maximum anchor, which other shards may contain.
    """

    def __init__(self, rows: pa.RecordBatch, window: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        self.anchors, self.doc_ids, starts = (
            rows[name].to_numpy() for name in ("anchor", "doc_id", "start")
        )
        self.pieces = Texts.of(rows["body"])
        self.window = window
        self.firsts, ends, size = (
            self.pieces.bounds[:-1],
            self.pieces.bounds[1:] - window,
            len(self.pieces.raw),
        )
        self.offsets = starts - self.firsts
        is_duplicate = _flag_duplicate_windows(
            self.pieces, coverage_mask(self.firsts, ends, size), window
        )
        is_boundary_anchor = (self.anchors == self.anchors.min()) | (
            self.anchors == self.anchors.max()
        )
        self.repeated = np.flatnonzero(is_duplicate)
        self.undecided = np.flatnonzero(
            coverage_mask(
                self.firsts[is_boundary_anchor], ends[is_boundary_anchor], size
            )
            & ~is_duplicate
        )

    def _in_documents(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        piece_indices = owners_at(self.firsts, starts)
        return {
            "doc_id": self.doc_ids[piece_indices],
            "start": starts + self.offsets[piece_indices],
            "end": ends + self.offsets[piece_indices],
        }

    def _bodies(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return extract_byte_ranges(
            self.pieces.data, starts, ends - starts + self.window - 1
        )

    def sifted(self) -> Iterator[pa.RecordBatch]:
        """Yield runs of duplicate windows, then the unresolved windows split into pieces using long anchors."""
        starts, ends = merged(self.repeated, self.repeated + 1)
        null_columns = {
            "anchor": pa.nulls(len(starts), pa.int64()),
            "body": pa.nulls(len(starts), pa.binary()),
        }
        yield pa.record_batch(self._in_documents(starts, ends) | null_columns)

        starts, ends = merged(self.undecided, self.undecided + 1)
        if len(starts):
            anchor_length = self.window - min(_FINE_WINDOWS - 1, self.window // 4)
            splitter = TextSplitter(
                _read_byte_symbols, self.window, anchor_length, within_documents=True
            )
            anchors, _, base_offsets, relative_starts, relative_ends = splitter.cut(
                Texts.of(self._bodies(starts, ends)), starts
            )
            starts = base_offsets + relative_starts
            ends = base_offsets + relative_ends
            piece_columns = {
                "anchor": anchors.view(np.int64),
                "body": self._bodies(starts, ends),
            }
            yield pa.record_batch(self._in_documents(starts, ends) | piece_columns)

    def claimed(self) -> Iterator[pa.RecordBatch]:
        """Yield runs of duplicate windows, then each unresolved window with a content fingerprint for verification."""
        yield make_candidate_batch(
            *self._in_documents(*merged(self.repeated, self.repeated + 1)).values()
        )

        starts = self.undecided
        content_hashes = hash_ranges(
            self.pieces.raw, starts, np.full_like(starts, self.window)
        ).view(np.int64)
        hashes = np.column_stack(
            [self.anchors[owners_at(self.firsts, starts)], content_hashes]
        )
        fingerprints = binary_array(
            hashes.ravel(), np.arange(len(starts) + 1) * 2 * hashes.itemsize
        )
        yield make_candidate_batch(
            *self._in_documents(starts, starts + 1).values(), fingerprints
        )


def _map_indexed_shards(
    pieces: DataFrame,
    window: int,
    process_shard: Callable[[_ShardIndex], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Index each shard of the materialized ``pieces`` and apply ``process_shard`` to it."""

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in iter_text_slices(batch["body"], MAX_BYTES - 2 * window):
                yield from process_shard(_ShardIndex(batch[rows], window))

    sort_columns = ["anchor", "doc_id", "start"]
    return (
        pieces.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(index_shards, schema)
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for ranges of positions whose window also occurs earlier."""
    duplicate_pieces, candidate_pieces = find_duplicate_and_candidate_pieces(
        texts,
        TextSplitter(
            _read_byte_symbols, window, anchor=(window + 2) // 3, within_documents=True
        ),
    )
    encoded = texts.selectExpr("doc_id", "binary(text) AS bytes")
    candidates_with_bytes = encoded.join(
        group_spans_by_document(candidate_pieces, "anchor"), "doc_id"
    ).selectExpr("*", "inline(spans)")
    body = expr(f"substring(bytes, start + 1, end - start + {window - 1}) AS body")
    pieces = store(candidates_with_bytes.select("anchor", "doc_id", "start", body))
    first_pass = store(
        _map_indexed_shards(pieces, window, _ShardIndex.sifted, _CANDIDATE_SCHEMA)
    )
    candidate_spans = _map_indexed_shards(
        first_pass.where("anchor IS NOT NULL").drop("end"),
        window,
        _ShardIndex.claimed,
        CANDIDATE_SPANS_SCHEMA,
    )
    duplicate_spans = first_pass.where("anchor IS NULL").drop("anchor", "body")
    return duplicate_pieces.union(duplicate_spans).union(
        verify_candidate_spans(candidate_spans, "doc_id", "start")
    )


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and ``kept`` bytes per document.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs in a document with a smaller id,
    or earlier in the same document. Substrings are matched against the original input, may overlap, and never span
    documents. Removal can split a UTF-8 character, so ``kept`` is binary. Null texts are treated as empty. Rows are
    deduplicated by id first; rows with a null id are left intact.
    """

    def remove_spans(column: pa.Array, windows: pa.Array) -> pa.Array:
        parts = []
        for rows, texts in iter_text_slices(column):
            spans = Spans.of(windows[rows]).widened(min_bytes - 1).merged()
            remaining_bytes = texts.keep(~spans.mask(texts.bounds))
            parts.append(
                struct_array(
                    n_bytes=texts.sizes,
                    spans=spans.column(len(texts)),
                    kept=remaining_bytes,
                )
            )
        return pa.concat_arrays(parts)

    corpus = deduplicate_by_id(select_texts(documents))
    repeated_windows = store_outcome(
        documents.sparkSession, lambda: _find_repeated_windows(corpus, min_bytes)
    )
    corpus_with_spans = corpus.join(
        group_spans_by_document(repeated_windows), "doc_id", "left"
    )
    result = arrow_udf(
        remove_spans, f"n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    )("text", "spans")
    deduplicated = corpus_with_spans.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        "spans",
        "kept",
    )
