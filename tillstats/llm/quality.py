"""Quality filtering with a decision list learned from labelled text statistics.

Statistics are computed over each full text in one pass. Sequential covering learns ordered, human-readable
rules from a bounded labelled sample, and the rules are compiled into one ``CASE WHEN`` expression.
Applying them requires no shuffle.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, when

from tillstats.llm.arrays.covering import Rule, learn_rules
from tillstats.llm.arrays.hashing import mix64, window_hashes
from tillstats.llm.arrays.ranges import (
    lengths_to_bounds,
    coverage_mask,
    expand_ranges,
    window_starts,
)
from tillstats.llm.arrays.texts import (
    UPPERCASE,
    UTF8_CONTINUATION,
    NON_SPACE,
    Texts,
    make_byte_class,
    iter_text_slices,
    struct_array,
)
from tillstats.llm.frames import sample_labelled_documents, select_texts
from tillstats.storage.scratch import scratch_scope

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = make_byte_class(b"#*$%&|<>")
_DIGITS = make_byte_class(b"0123456789")
_SENTENCE_MARKS = make_byte_class(b".!?")
_SHORT_WORD_BYTES = 3
# Count distinct words per chunk of this many words; otherwise their ratio would decrease with text length.
_DIVERSITY_SAMPLE_WORDS = 100

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_sentence_marks",
)

# Features available to rules in addition to the word count, as (numerator, denominator) statistics.
_RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def _compute_batch_statistics(texts: Texts) -> pa.Array:
    words = texts.words(NON_SPACE)
    lines = texts.lines()
    # Salt the hashes per text so identical words in different texts are not counted as duplicates.
    salts = mix64(np.arange(len(texts)))
    hashes = words.hashes() + salts[words.owners()]
    window_positions = window_starts(words.bounds, REPEAT_WINDOW)
    repeat_starts = window_positions[
        pd.Series(window_hashes(hashes, REPEAT_WINDOW)[window_positions])
        .duplicated(keep=False)
        .to_numpy()
    ]
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate_line = (
        pd.Series(lines.hashes() + salts[lines.owners()]).duplicated().to_numpy()
    )
    chunk_salts = mix64(
        expand_ranges(0, words.per_text) // _DIVERSITY_SAMPLE_WORDS + len(texts)
    )
    return struct_array(
        n_words=words.per_text,
        word_chars=np.diff(lengths_to_bounds(words.lengths)[words.bounds])
        - texts.count(UTF8_CONTINUATION),
        n_symbols=texts.count(_SYMBOLS),
        n_dup_lines=lines.count(has_words & is_duplicate_line),
        n_repeat_words=words.count(
            coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
        ),
        n_lines=lines.count(has_words),
        n_distinct_words=words.count(
            ~pd.Series(hashes + chunk_salts).duplicated().to_numpy()
        ),
        n_short_words=words.count(words.lengths <= _SHORT_WORD_BYTES),
        n_capitals=texts.count(UPPERCASE),
        n_digits=texts.count(_DIGITS),
        n_sentence_marks=texts.count(_SENTENCE_MARKS),
    )


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the counts in ``STATISTICS``; all are zero for a null or empty text.

    Words are split on ASCII whitespace, and lines without words are ignored. ``word_chars`` counts code points
    in words, ``n_dup_lines`` counts lines that duplicate an earlier one, and ``n_repeat_words`` counts words
    in any 8-gram that occurs more than once in the text.
    """

    def compute_statistics(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_batch_statistics(texts) for _, texts in iter_text_slices(column)]
        )

    return arrow_udf(
        compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(text.cast("string"))


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIO_FEATURES.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    max_rules: int = 20,
    max_conditions: int = 4,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Learn ordered rejection rules from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Uses at most ``max_training_rows`` labelled documents. Returns no rules unless both classes are present.
    """
    features = _build_features(col("counts"))
    with scratch_scope(documents.sparkSession):
        sample = sample_labelled_documents(
            documents, labels, "quality", max_training_rows
        )
        sample_stats = sample.select(
            "doc_id", "label", compute_text_statistics(col("text")).alias("counts")
        )
        training_table = (
            sample_stats.withColumns(features)
            .drop("counts")
            .toArrow()
            .sort_by("doc_id")
        )
    feature_values = {name: training_table[name].to_numpy() for name in features}
    return learn_rules(
        feature_values,
        ~training_table["label"].to_numpy(),
        max_rules,
        max_conditions,
        min_precision,
    )


def _get_base_rejection_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def get_rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    """Return the first rule rejecting a :func:`compute_text_statistics` struct, or null. The two base rules run first."""
    features = _build_features(counts)
    reason = _get_base_rejection_reason(counts)
    for rule in rules:
        reason = reason.when(
            reduce(
                operator.and_,
                (condition.holds(features) for condition in rule.conditions),
            ),
            str(rule),
        )
    return reason


def assess_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the text statistics, ``base_failed``, ``kept`` and the ``rejected_by`` rule per row.

    Null and empty texts are rejected as too short. Duplicate rows and rows with a null id are evaluated as usual.
    """
    counts = col("counts")
    reason = get_rejection_reason(counts, rules)
    document_stats = select_texts(documents).select(
        "doc_id", compute_text_statistics(col("text")).alias("counts")
    )
    return document_stats.select(
        "doc_id",
        "counts.*",
        _get_base_rejection_reason(counts).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def drop_rejected(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the input rows that pass :func:`assess_quality`, unchanged."""
    return documents.where(
        get_rejection_reason(compute_text_statistics(col("text")), rules).isNull()
    )
