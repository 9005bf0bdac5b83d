"""Substring deduplication with prefix-partitioned suffix trees: remove runs of words found in an earlier document.

The corpus is split into pieces, which are deduplicated (see :mod:`tillstats.llm.pieces`). The suffixes of the
distinct candidate pieces are then grouped by their leading words, as in ERA (Mansour et al., 2011): a prefix is
extended while too many suffixes start with it. Each group is one subtree of the suffix tree, and its internal
nodes at least one window deep are the repeats. A prefix that is still skewed at the full window length is
salted, and the earliest documents of its salt buckets are compared afterwards.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, posexplode_outer, xxhash64

from tillstats.llm.arrays.hashing import common_prefix_lengths, mix64, window_hashes
from tillstats.llm.arrays.ranges import (
    lengths_to_bounds,
    coverage_mask,
    owners_at,
    window_starts,
)
from tillstats.llm.arrays.spans import Spans, make_candidate_batch
from tillstats.llm.arrays.subtrees import Subtree
from tillstats.llm.arrays.texts import (
    NON_SPACE,
    Texts,
    extract_byte_ranges,
    list_array,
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
from tillstats.settings import get_rows_per_task, task_count

MIN_WORDS = 13
# Groups are sized so that at most roughly this many prefixes are extended, which bounds the lookup table sent to
# tasks. A group that exceeds a task's memory is sorted on disk and read as several subtrees.
MAX_SPLIT_PREFIXES = 2_000_000

_SAMPLES_PER_GROUP = 32
_GROUPS_PER_TASK = 4
_SUBTREE_BYTES = 1 << 22


def _read_word_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = texts.words(NON_SPACE)
    return words.hashes(), words.bounds[:-1], words.per_text


def _extract_piece_bodies(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each piece's ``doc_id``, ``start`` and ``body`` (its words, each followed by one space)."""

    def extract_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                words = text_slice.words(NON_SPACE)
                spans = Spans.of(batch["spans"][row_slice]).widened(window - 1)
                doc_ids = batch["doc_id"][row_slice].take(spans.owner)
                bodies = words.spelt(*spans.placed(words.bounds))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": spans.starts, "body": bodies}
                )

    with_spans = texts.join(group_spans_by_document(candidates), "doc_id")
    return with_spans.mapInArrow(
        extract_bodies, "doc_id bigint, start bigint, body binary"
    )


def _find_skewed_prefixes(
    pieces: DataFrame, window: int, group_suffixes: int
) -> pd.Index:
    """Return the hashes of prefixes shared by more than ``group_suffixes`` suffixes, estimated from a sample.

    These only control how suffixes are partitioned, so sampling error does not affect the result.
    """
    sampling_factor = max(group_suffixes // _SAMPLES_PER_GROUP, 1)

    def hash_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Texts.of(batch["body"]).words(NON_SPACE)
            starts = window_starts(words.bounds, window)
            yield pa.record_batch(
                {
                    "hashes": extract_byte_ranges(
                        words.hashes(), starts, np.full_like(starts, window)
                    )
                }
            )

    def find_frequent_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = np.uint64(0)
            for hashes in (
                np.frombuffer(b"".join(batch["hashes"].to_pylist()), np.uint64)
                .reshape(-1, window)
                .T
            ):
                prefix = mix64(prefix + hashes)
                distinct, counts = np.unique(prefix.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {"prefix": distinct[counts * sampling_factor > group_suffixes]}
                )

    sample = pieces.where(
        pmod(xxhash64("doc_id", "start"), lit(sampling_factor)) == 0
    ).select("body")
    # Sorting makes suffixes with the same prefix adjacent, so every prefix length can be counted locally.
    sorted_suffixes = sample.mapInArrow(hash_suffixes, "hashes binary").orderBy(
        "hashes"
    )
    skewed_prefixes = sorted_suffixes.mapInArrow(
        find_frequent_prefixes, "prefix bigint"
    ).toArrow()
    return pd.Index(np.unique(skewed_prefixes["prefix"].to_numpy()).view(np.uint64))


def _partition_suffixes(
    pieces: DataFrame, skewed_prefixes: pd.Index, window: int
) -> DataFrame:
    """Partition suffixes of at least ``window`` words by their shortest non-skewed prefix, and sort each partition."""

    def assign_groups(bodies: pa.Array) -> pa.Array:
        texts = Texts.of(bodies)
        words = texts.words(NON_SPACE)
        hashes = words.hashes()
        starts = window_starts(words.bounds, window)
        counts = words.per_text - window + 1
        prefix = np.zeros(len(starts), np.uint64)
        skewed_idx = np.arange(len(starts))
        for depth in range(window):
            prefix[skewed_idx] = mix64(
                prefix[skewed_idx] + hashes[starts[skewed_idx] + depth]
            )
            skewed_idx = skewed_idx[
                skewed_prefixes.get_indexer(prefix[skewed_idx]) >= 0
            ]
        offsets = words.starts[starts] - np.repeat(texts.bounds[:-1], counts)
        is_salted = np.bincount(skewed_idx, minlength=len(starts)) > 0
        return list_array(
            struct_array(
                group=prefix.astype(np.int32), offset=offsets, salted=is_salted
            ),
            lengths_to_bounds(counts),
        )

    assignments = arrow_udf(
        assign_groups, "array<struct<group: int, offset: bigint, salted: boolean>>"
    )("body")
    suffixes = pieces.select(
        "*", posexplode_outer(assignments).alias("skipped", "route")
    ).selectExpr(
        "if(route.salted, hash(route.group, doc_id, start), route.group) AS group",
        "substring(body, route.offset + 1) AS suffix",
        "doc_id",
        "start + skipped AS start",
        "route.salted",
    )
    return (
        suffixes.repartition("group")
        .drop("group")
        .sortWithinPartitions("suffix", "doc_id", "start")
    )


def _find_subtree_matches(
    leaves: pa.RecordBatch, suffixes: Texts, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the window range of the longest repeat that each sorted suffix shares with an earlier document."""
    offsets = suffixes.bounds[:-1]
    spaces = np.flatnonzero(suffixes.data == ord(" "))
    lcp_bytes = common_prefix_lengths(
        suffixes.raw,
        offsets[1:],
        offsets[:-1],
        np.minimum(suffixes.sizes[1:], suffixes.sizes[:-1]),
    )
    first_space = np.searchsorted(spaces, offsets)
    tree = Subtree(
        np.searchsorted(spaces, offsets + np.append(0, lcp_bytes)) - first_space
    )
    doc_ids = leaves["doc_id"].to_numpy()
    starts = leaves["start"].to_numpy()
    match_lengths = tree.earlier_match(doc_ids, window)

    is_match = match_lengths > 0
    yield make_candidate_batch(
        doc_ids[is_match],
        starts[is_match],
        (starts + match_lengths - window + 1)[is_match],
    )
    unverified = ~is_match & (
        tree.at_edge(window) | leaves["salted"].to_numpy(zero_copy_only=False)
    )
    match_keys = extract_byte_ranges(
        suffixes.data,
        offsets[unverified],
        spaces[first_space[unverified] + window - 1] - offsets[unverified],
    )
    yield make_candidate_batch(
        doc_ids[unverified], starts[unverified], starts[unverified] + 1, match_keys
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return ranges of windows found in an earlier document, covering at least one occurrence of each per document."""

    def match_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, suffixes in iter_text_slices(
                batch["suffix"], _SUBTREE_BYTES
            ):
                yield from _find_subtree_matches(batch[row_slice], suffixes, window)

    spark = texts.sparkSession
    duplicates, candidates = find_duplicate_and_candidate_pieces(
        texts,
        TextSplitter(
            _read_word_symbols,
            window,
            anchor=max(window // 2, 1),
            within_documents=False,
        ),
    )
    n_suffixes = candidates.selectExpr("nvl(sum(end - start), 0)").first()[0]
    balanced_group_size = n_suffixes // (_GROUPS_PER_TASK * task_count(spark)) + 1
    group_suffixes = max(
        min(get_rows_per_task(spark), balanced_group_size),
        n_suffixes * window // MAX_SPLIT_PREFIXES,
    )
    pieces = store(_extract_piece_bodies(texts, candidates, window))
    suffixes = _partition_suffixes(
        pieces, _find_skewed_prefixes(pieces, window, group_suffixes), window
    )
    return duplicates.union(
        verify_candidate_spans(
            suffixes.mapInArrow(match_subtrees, CANDIDATE_SPANS_SCHEMA), "doc_id"
        )
    )


def _delete_words(texts: Texts, repeated_windows: Spans, window: int) -> pa.Array:
    words = texts.words(NON_SPACE)
    starts = window_starts(words.bounds, window)
    # If a repeated window occurs several times in a text, remove every occurrence.
    hashes = window_hashes(
        words.hashes() + mix64(np.arange(len(texts)))[words.owners()], window
    )[starts]
    starts = starts[
        pd.Series(hashes)
        .isin(hashes[repeated_windows.mask(words.bounds)[starts]])
        .to_numpy()
    ]
    text_idx = owners_at(words.bounds, starts)
    spans = (
        Spans(
            text_idx, starts - words.bounds[text_idx], starts - words.bounds[text_idx]
        )
        .widened(window)
        .merged()
    )
    span_starts, span_ends = spans.placed(words.bounds)
    return struct_array(
        n_words=words.per_text,
        spans=spans.column(len(texts)),
        text=texts.keep(
            ~coverage_mask(
                words.starts[span_starts], words.ends[span_ends - 1], len(texts.raw)
            )
        ).view(pa.string()),
        kept_words=words.joined(~spans.mask(words.bounds), b" ").view(pa.string()),
    )


def remove_repeated_words(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed``, maximal removed word ``spans`` and remaining text.

    ``text`` preserves the original whitespace; ``kept_words`` joins the words with single spaces. A word is removed
    if it is part of a run of ``min_words`` words that also appears in a document with a smaller id. Runs are
    detected on the original input, and words are split on ASCII whitespace. Null texts are treated as empty. Rows
    are deduplicated by id; rows with a null id are left intact.
    """

    def delete_windows(column: pa.Array, windows: pa.Array) -> pa.Array:
        chunks = [
            _delete_words(texts, Spans.of(windows[row_slice]), min_words)
            for row_slice, texts in iter_text_slices(column)
        ]
        return pa.concat_arrays(chunks)

    corpus = deduplicate_by_id(select_texts(documents))
    repeated_windows = store_outcome(
        documents.sparkSession, lambda: _find_repeated_windows(corpus, min_words)
    )
    with_spans = corpus.join(
        group_spans_by_document(repeated_windows), "doc_id", "left"
    )
    result = arrow_udf(
        delete_windows,
        f"n_words bigint, spans {SPANS_TYPE}, text string, kept_words string",
    )("text", "spans")
    cleaned = with_spans.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
    n_removed = total_length(col("spans")).alias("n_removed")
    return cleaned.select("doc_id", "n_words", n_removed, "spans", "text", "kept_words")
