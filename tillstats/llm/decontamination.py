"""Benchmark decontamination that scans training texts with a suffix automaton built from the test items.

Texts are normalised to lowercase alphanumeric words. A *window* is an n-gram of ``window`` words from an item,
or the whole item if it is shorter. Every document word inside a matching window counts as a *hit*. Hit spans
are removed, and documents whose hit percentage reaches the threshold are dropped.

The automaton is shipped in the task closure, which avoids shuffling the corpus. To bound its size, a benchmark
longer than ``max_automaton_chars`` characters is split into chunks, and the corpus is scanned once per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    nvl,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from tillstats.llm.arrays.automaton import Automaton
from tillstats.llm.arrays.ranges import coverage_mask, owners_at
from tillstats.llm.arrays.spans import Spans, list_parent_indices
from tillstats.llm.arrays.texts import (
    ALPHANUMERIC,
    Texts,
    list_array,
    iter_text_slices,
    struct_array,
)
from tillstats.llm.frames import (
    SPANS_TYPE,
    store,
    select_texts,
    total_length,
    unique_column_name,
)
from tillstats.operators.aggregation import union_all

WINDOW = 13
MAX_HIT_PERCENT = 5
MAX_AUTOMATON_CHARS = 4_000_000

_SCAN_SCHEMA = (
    f"n_words bigint, spans {SPANS_TYPE}, items array<string>, cleaned string"
)

BenchmarkItems = list[tuple[str, str]]


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_chars: int
) -> Iterator[BenchmarkItems]:
    """Yield at least one chunk of ``(item_id, text)`` pairs, buffering only one chunk at a time."""
    items = benchmark.selectExpr("nvl(string(item_id), '')", "string(text)").where(
        "text != ''"
    )
    chunk, chunk_chars = [], 0
    for item_id, text in items.toLocalIterator():
        if chunk and chunk_chars + len(text) > max_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((item_id, text))
        chunk_chars += len(text)
    yield chunk


def _scan_slice(
    texts: Texts, previous_spans: Spans, automaton: Automaton, item_ids: pa.Array
) -> pa.Array:
    words = texts.lower().words(ALPHANUMERIC)
    starts, ends, states = automaton.occurrences(words)
    text_idx = owners_at(words.bounds, starts)
    spans = (
        previous_spans
        + Spans(
            text_idx, starts - words.bounds[text_idx], ends - words.bounds[text_idx]
        )
    ).merged()

    text_state_pairs = np.unique(text_idx << 32 | states)
    state_items = automaton.items_of.take(text_state_pairs & 0xFFFFFFFF)
    text_item_pairs = np.unique(
        (text_state_pairs >> 32)[list_parent_indices(state_items)] << 32
        | state_items.flatten().to_numpy()
    )
    items = list_array(
        item_ids.take(text_item_pairs & 0xFFFFFFFF),
        np.searchsorted(text_item_pairs >> 32, np.arange(len(texts) + 1)),
    )

    span_starts, span_ends = spans.placed(words.bounds)
    cleaned = texts.keep(
        ~coverage_mask(
            words.starts[span_starts], words.ends[span_ends - 1], len(texts.raw)
        )
    )
    has_no_hits = np.bincount(spans.owner, minlength=len(texts)) == 0
    cleaned = cleaned.take(pa.array(np.arange(len(texts)), mask=has_no_hits)).view(
        pa.string()
    )
    return struct_array(
        n_words=words.per_text,
        spans=spans.column(len(texts)),
        items=items,
        cleaned=cleaned,
    )


def _scan_for_hits(
    items: BenchmarkItems, window: int, previous_spans: Column
) -> Column:
    """Scan ``text`` for ``items`` and merge hits with ``previous_spans``. ``cleaned`` is null if there are no hits."""
    item_ids, item_texts = (
        pa.array([item[field] for item in items], pa.string()) for field in (0, 1)
    )
    automaton = Automaton.of(Texts.of(item_texts).lower().words(ALPHANUMERIC), window)

    def scan(column: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _scan_slice(texts, Spans.of(spans[rows]), automaton, item_ids)
            for rows, texts in iter_text_slices(column)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic to prevent filter pushdown, which would scan every text twice.
    return arrow_udf(scan, _SCAN_SCHEMA).asNondeterministic()(
        col("text").cast("string"), previous_spans.cast(SPANS_TYPE)
    )


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, window: int, max_chars: int
) -> tuple[DataFrame, str]:
    """Add a column with the hits from all benchmark chunks; return the DataFrame and the column name."""
    hits_col = unique_column_name(documents, "hits")
    chunk_hits = []
    # Ids may be null or duplicated, so the join key includes a text hash. The id avoids skew from duplicate texts.
    join_key = struct(
        "doc_id", unhex(sha2(col("text").cast("string"), 256)).alias("digest")
    )
    chunks = _iter_benchmark_chunks(benchmark, max_chars)
    chunk = next(chunks)
    for next_chunk in chunks:
        scanned = documents.select(
            join_key.alias("key"),
            _scan_for_hits(chunk, window, lit(None)).alias(hits_col),
        )
        chunk_hits.append(
            store(
                scanned.select("key", f"{hits_col}.spans", f"{hits_col}.items").where(
                    "size(spans) > 0"
                )
            )
        )
        chunk = next_chunk
    if not chunk_hits:
        return (
            documents.withColumn(hits_col, _scan_for_hits(chunk, window, lit(None))),
            hits_col,
        )

    agg_exprs = (
        flatten(collect_list(field)).alias(field) for field in ("spans", "items")
    )
    hits_by_key = union_all(chunk_hits).distinct().groupBy("key").agg(*agg_exprs)
    previous_col = unique_column_name(documents, "earlier")
    # Use a sort-merge join: the hits grow with the corpus, so they are unsafe to broadcast.
    previous_hits = hits_by_key.select(struct("*").alias(previous_col)).hint("merge")
    joined = documents.join(
        previous_hits, join_key.eqNullSafe(col(previous_col)["key"]), "left"
    )
    scanned = joined.withColumn(
        hits_col, _scan_for_hits(chunk, window, col(f"{previous_col}.spans"))
    )
    items = expr(f"concat({hits_col}.items, nvl({previous_col}.items, array()))")
    return (
        scanned.withColumn(hits_col, col(hits_col).withField("items", items)).drop(
            previous_col
        ),
        hits_col,
    )


def _is_contaminated(hits: Column, max_hit_percent: float) -> Column:
    return (size(hits["spans"]) > 0) & (
        100 * total_length(hits["spans"]) >= max_hit_percent * hits["n_words"]
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_hit_percent: float = MAX_HIT_PERCENT,
    max_automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, which must have ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, hit ``spans`` in word offsets, ``items``, ``contaminated`` and
    ``text`` for each row. ``items`` holds the distinct ids of matching items, sorted as strings; a null id becomes
    an empty string. A document is contaminated if hits cover at least ``max_hit_percent`` of its words. ``text``
    has the hit spans removed. Texts and items without words never match.
    """
    scanned, hits_col = _with_hits(
        select_texts(documents), benchmark, window, max_automaton_chars
    )
    hits = col(hits_col)
    return scanned.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        total_length(hits["spans"]).alias("n_hit"),
        hits["spans"].alias("spans"),
        sort_array(array_distinct(hits["items"])).alias("items"),
        _is_contaminated(hits, max_hit_percent).alias("contaminated"),
        nvl(hits["cleaned"], col("text")).alias("text"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_hit_percent: float = MAX_HIT_PERCENT,
    max_automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Drop contaminated rows and remove hit spans from the ``text`` of the rest. Rows without hits are unchanged."""
    scanned, hits_col = _with_hits(documents, benchmark, window, max_automaton_chars)
    hits = col(hits_col)
    uncontaminated = scanned.where(~_is_contaminated(hits, max_hit_percent))
    return uncontaminated.withColumn("text", nvl(hits["cleaned"], col("text"))).drop(
        hits_col
    )
