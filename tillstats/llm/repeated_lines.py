"""Line-level deduplication using a suffix array over line ids, built by distributed prefix doubling.

A run of lines that also appears earlier in the corpus is deleted if it has at least ``min_lines`` lines or
``min_chars`` characters, or contains a *common* line: one of any length found in at least ``min_documents``
documents. Single-word lines recur by chance in any large corpus, so they count as common only if most occurrences
are also headers or footers (a text's first or last two lines). This removes boilerplate but keeps rare short lines.

Only lines that occur at least twice get an id; a unique line ends any run. Each round doubles the prefix length
used to rank the suffixes. Doubling stops once ``min_lines`` are covered: a longer run then appears as a chain of
overlapping matches that merge into the maximal run, so further rounds cannot change what is deleted. Suffixes
are deduplicated before each sort, and the joins that assign ranks salt the skewed keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    btrim,
    col,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
)

from tillstats.llm.arrays.hashing import common_prefix_lengths
from tillstats.llm.arrays.ranges import lengths_to_bounds
from tillstats.llm.arrays.spans import Spans, make_candidate_batch
from tillstats.llm.arrays.subtrees import Subtree
from tillstats.llm.arrays.texts import (
    extract_byte_ranges,
    iter_text_slices,
    struct_array,
)
from tillstats.llm.frames import (
    CANDIDATE_SPANS_SCHEMA,
    SPANS_TYPE,
    select_texts_with_ids,
    deduplicate_by_id,
    group_spans_by_document,
    store_outcome,
    store_with_size,
    select_texts,
    total_length,
    verify_candidate_spans,
    join_findings,
)
from tillstats.operators.aggregation import summarize
from tillstats.operators.joins import join_lookup

MIN_LINES = 8
MIN_CHARS = 40
MIN_DOCUMENTS = 10

_EDGE_LINES = 2
_WHITESPACE = " \t\n\v\f\r"


def _lead_within_run(value: str | Column, offset: int) -> Column:
    """Return ``value`` from ``offset`` lines ahead, or null if a unique line ends the run first."""
    window_spec = Window.partitionBy("doc_id").orderBy("place")
    is_contiguous = lead("place", offset).over(window_spec) == col("place") + offset
    return when(is_contiguous, lead(value, offset).over(window_spec))


def _find_repeated_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return repeated lines with ``line_no``, ``place`` (index among non-blank lines), ``chars``, ``common``, ``line_id``."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, line_no: struct(
            line_no.alias("line_no"), btrim(line, lit(_WHITESPACE)).alias("content")
        ),
    )
    non_blank = select_texts_with_ids(documents).withColumn(
        "lines", F.filter(numbered_lines, lambda line: line["content"] != "")
    )
    with_counts = non_blank.select("doc_id", "lines", size("lines").alias("places"))
    # A non-outer explode would add a filter on the array, which would split every text a second time.
    exploded = with_counts.select(
        "doc_id", "places", posexplode_outer("lines").alias("place", "line")
    )
    lines = store_with_size(
        exploded.where("place IS NOT NULL").selectExpr(
            "doc_id",
            "place",
            "bigint(line.line_no) AS line_no",
            "length(line.content) AS chars",
            r"line.content NOT RLIKE r'(?U)\s' AS one_word",
            f"place < {_EDGE_LINES} OR place >= places - {_EDGE_LINES} AS at_edge",
            "xxhash64(line.content) AS hash_a",
            "xxhash64(1, line.content) AS hash_b",
        )
    )
    join_keys = ["hash_a", "hash_b"]
    is_common_expr = f"count(DISTINCT doc_id) >= {min_documents} AND 2 * count_if(at_edge OR NOT one_word) > count(*)"
    repeated = summarize(
        lines.frame, join_keys, copies="count(*)", common=is_common_expr
    ).where("copies > 1")
    line_ids = store_with_size(
        repeated.withColumn("line_id", monotonically_increasing_id())
    )
    with_ids = join_lookup(lines, line_ids, join_keys, "copies", ["doc_id", "place"])
    return with_ids.where("line_id IS NOT NULL").drop(*join_keys, "one_word", "at_edge")


def _rerank_by_doubled_prefix(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Update each suffix's ``rank`` to cover its first ``2 * prefix_len`` lines instead of ``prefix_len``."""
    keys = ["rank", "next_rank"]
    rank_pairs = store_with_size(
        suffixes.withColumn("next_rank", _lead_within_run("rank", prefix_len))
    )
    sorted_pairs = summarize(rank_pairs.frame, keys, copies="count(*)").orderBy(*keys)
    ranks = store_with_size(
        sorted_pairs.withColumn("new_rank", monotonically_increasing_id())
    )
    return (
        join_lookup(rank_pairs, ranks, keys, "copies", ["doc_id", "place"])
        .drop(*keys)
        .withColumnRenamed("new_rank", "rank")
    )


def _rank_suffixes(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return suffixes that can start a run, with sort key, ``line_ids``, ``line_nos`` and minimum match length ``needed``."""
    suffixes, prefix_len = lines.withColumn("rank", col("line_id")), 1
    while 2 * prefix_len < min_lines:
        suffixes, prefix_len = (
            _rerank_by_doubled_prefix(suffixes, prefix_len),
            2 * prefix_len,
        )
    line = struct("line_id", "line_no", "chars", "common")
    run_lines = array_compact(
        array(*(_lead_within_run(line, offset) for offset in range(2 * prefix_len)))
    )
    with_lines = suffixes.select(
        "doc_id",
        "rank",
        _lead_within_run("rank", prefix_len).alias("next_rank"),
        run_lines.alias("lines"),
    )
    threshold_expr = f"n >= {min_lines} OR aggregate(slice(lines.chars, 1, n), 0L, (sum, chars) -> sum + chars) >= {min_chars}"
    return with_lines.selectExpr(
        "doc_id",
        "rank",
        "next_rank",
        "lines.line_id AS line_ids",
        "lines.line_no AS line_nos",
        f"array_min(filter(sequence(1, size(lines)), n -> lines[n - 1].common OR {threshold_expr})) AS needed",
    ).where("needed IS NOT NULL")


def _find_interval_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the longest run each suffix shares with an earlier one, within each batch of the suffix array."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        min_match_lengths = batch["needed"].to_numpy()
        line_ids = batch["line_ids"].flatten().to_numpy()
        line_nos = batch["line_nos"].flatten().to_numpy()
        lengths = batch["line_ids"].value_lengths().to_numpy()
        offsets = lengths_to_bounds(lengths)[:-1]
        width = line_ids.itemsize
        max_lcp = np.minimum(lengths[1:], lengths[:-1])
        lcp = (
            common_prefix_lengths(
                line_ids.tobytes(),
                offsets[1:] * width,
                offsets[:-1] * width,
                max_lcp * width,
            )
            // width
        )
        intervals = Subtree(np.append(0, lcp))
        match_lengths = intervals.earlier_match(
            np.argsort(np.lexsort((line_nos[offsets], doc_ids))), 1
        )

        is_match = match_lengths >= min_match_lengths
        yield make_candidate_batch(
            doc_ids[is_match],
            line_nos[offsets[is_match]],
            line_nos[(offsets + match_lengths - 1)[is_match]] + 1,
        )
        for depth in range(1, lengths.max() + 1):
            unverified = (
                intervals.at_edge(depth)
                & (match_lengths < depth)
                & (min_match_lengths <= depth)
                & (depth <= lengths)
            )
            starts = offsets[unverified]
            match_keys = extract_byte_ranges(
                line_ids, starts, np.full_like(starts, depth)
            )
            yield make_candidate_batch(
                doc_ids[unverified],
                line_nos[starts],
                line_nos[starts + depth - 1] + 1,
                match_keys,
            )


def _find_duplicate_runs(
    documents: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> DataFrame:
    """Return the overlapping ``spans`` of line numbers that duplicate an earlier run, per affected document."""
    keys = ["rank", "next_rank"]
    suffixes = store_with_size(
        _rank_suffixes(
            _find_repeated_lines(documents, min_documents), min_lines, min_chars
        )
    )
    earliest_expr = "min(struct(doc_id, line_nos, line_ids, needed))"
    earliest = summarize(suffixes.frame, keys, copies="count(*)", first=earliest_expr)
    distinct_suffixes = store_with_size(earliest.select(*keys, "copies", "first.*"))

    suffix_array = distinct_suffixes.frame.repartitionByRange(
        *keys
    ).sortWithinPartitions(*keys)
    interval_matches = verify_candidate_spans(
        suffix_array.mapInArrow(_find_interval_matches, CANDIDATE_SPANS_SCHEMA),
        "doc_id",
        "start",
    )
    first_occurrences = distinct_suffixes.frame.selectExpr(
        *keys, "copies", "doc_id AS first_doc", "line_nos[0] AS first_line"
    )
    suffix_spans = suffixes.frame.selectExpr(
        *keys, "doc_id", "line_nos[0] AS start", "array_max(line_nos) + 1 AS end"
    )
    joined = join_lookup(
        suffixes.derived(suffix_spans),
        distinct_suffixes.derived(first_occurrences),
        keys,
        "copies",
    )
    duplicates = joined.where("doc_id != first_doc OR start != first_line").select(
        "doc_id", "start", "end"
    )
    return group_spans_by_document(interval_matches.union(duplicates))


def _delete_lines(column: pa.Array, runs: pa.Array) -> pa.Array:
    chunks = []
    for row_slice, texts in iter_text_slices(column):
        lines = texts.lines()
        spans = Spans.of(runs[row_slice]).merged()
        text = lines.joined(~spans.mask(lines.bounds), b"\n").view(pa.string())
        chunks.append(
            struct_array(
                n_lines=lines.per_text, spans=spans.column(len(texts)), text=text
            )
        )
    return pa.concat_arrays(chunks)


def _with_line_deletions(
    documents: DataFrame, min_lines: int, min_chars: int, min_documents: int
) -> tuple[DataFrame, str]:
    documents = deduplicate_by_id(documents)
    runs = store_outcome(
        documents.sparkSession,
        lambda: _find_duplicate_runs(documents, min_lines, min_chars, min_documents),
    )
    joined, result_col = join_findings(documents, runs)
    # Mark the UDF nondeterministic to prevent filter pushdown, which would rewrite every text twice.
    delete_udf = arrow_udf(
        _delete_lines, f"n_lines bigint, spans {SPANS_TYPE}, text string"
    ).asNondeterministic()
    return (
        joined.withColumn(
            result_col, delete_udf(col("text").cast("string"), col(result_col)["spans"])
        ),
        result_col,
    )


def find_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_removed``, maximal deleted line ``spans`` and remaining ``text``.

    Occurrences are ordered by document id, then line number. Runs are detected on the original input and may
    overlap. Lines are trimmed before comparison. Blank lines are ignored when matching and deleted only inside
    a run. A null or empty text is one blank line. Rows are deduplicated by id; rows with a null id are left intact.
    """
    with_deletions, result_col = _with_line_deletions(
        select_texts(documents), min_lines, min_chars, min_documents
    )
    n_removed = total_length(col(result_col)["spans"]).alias("n_removed")
    return with_deletions.select(
        "doc_id",
        f"{result_col}.n_lines",
        n_removed,
        f"{result_col}.spans",
        f"{result_col}.text",
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Delete later occurrences of repeated runs from ``text`` and drop documents that become blank as a result."""
    with_deletions, result_col = _with_line_deletions(
        documents, min_lines, min_chars, min_documents
    )
    is_changed = size(col(result_col)["spans"]) > 0
    cleaned_text = col(result_col)["text"]
    remaining = with_deletions.where(
        ~is_changed | (btrim(cleaned_text, lit(_WHITESPACE)) != "")
    )
    return remaining.withColumn(
        "text", when(is_changed, cleaned_text).otherwise(col("text"))
    ).drop(result_col)
