"""Tests for detecting and removing benchmark contamination. The benchmark items are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, made_up
from tests.llm.made_up import collect_by_id
from tillstats.llm import queries
from tillstats.llm.arrays.automaton import Automaton
from tillstats.llm.arrays.texts import ALPHANUMERIC, Texts
from tillstats.llm.decontamination import (
    MAX_AUTOMATON_CHARS,
    decontaminate,
    find_contamination,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def _tokenize_sequences(sequences):
    return Texts.of(
        pa.array([" ".join(sequence) for sequence in sequences], pa.string())
    ).words(ALPHANUMERIC)


@given(
    st.lists(st.text("abc", max_size=12), max_size=6),
    st.lists(
        st.builds(str.__mul__, st.text("abcx", max_size=15), st.integers(1, 15)),
        max_size=4,
    ),
    st.integers(1, 6),
)
@settings(deadline=None, max_examples=300)
def test_automaton_finds_all_item_ngrams(items, texts, ngram_size):
    automaton = Automaton.of(_tokenize_sequences(items), ngram_size)
    actual = [
        (start, end, item)
        for start, end, state in zip(*automaton.occurrences(_tokenize_sequences(texts)))
        for item in automaton.items_of[state].as_py()
    ]
    expected, offset = [], 0
    for text in texts:
        for item_index, item in enumerate(items):
            size = min(ngram_size, len(item))
            starts = (
                start
                for start, ngram in enumerate(brute_force.sliding_windows(text, size))
                if item and ngram in item
            )
            expected += [
                (offset + start, offset + start + size, item_index) for start in starts
            ]
        offset += len(text)
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("max_chars", [MAX_AUTOMATON_CHARS, 700])
def test_hits_match_brute_force_with_single_or_sharded_automaton(
    documents, frame, max_chars
):
    rng = random.Random(0)
    passages = [made_up.random_text(rng, 30) for _ in range(4)]
    items = [
        *enumerate(passages, 8),
        (100, passages[0]),
        (8, "One"),
        (None, "ONE, two"),
        (3, None),
        (4, " ... "),
        (5, "k i"),
    ]
    texts = [
        f"{made_up.random_text(rng, size)} {text[size % 90 :].upper()}!"
        for size in (0, 40, 900)
        for text in passages
    ]
    corpus = made_up.assign_random_ids(
        rng,
        [
            *texts,
            *passages,
            " ".join(passages),
            passages[0].replace(" ", " - "),
            *made_up.EDGE_CASE_TEXTS,
        ],
    )
    actual = find_contamination(
        documents(corpus), frame(items, ITEMS_SCHEMA), max_automaton_chars=max_chars
    )
    assert collect_by_id(
        actual, "n_words", "n_hit", "items", "contaminated"
    ) == brute_force.contamination(corpus, items)


def test_sharded_automaton_keeps_hits_per_row_for_null_and_duplicate_ids(
    documents, frame
):
    texts = [" ".join(f"{letter}{i}" for i in range(13)) for letter in "pqr"]
    items = frame(list(enumerate(texts)), ITEMS_SCHEMA)
    clean_text = "x " * 20
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in (*texts, texts[0], " ".join(texts), clean_text, None)
    ]
    unsharded, sharded = (
        Counter(
            map(
                str,
                find_contamination(
                    documents(rows), items, max_automaton_chars=max_chars
                ).collect(),
            )
        )
        for max_chars in (MAX_AUTOMATON_CHARS, 1)
    )
    assert sharded == unsharded
    clean_rows = decontaminate(documents(rows), items, max_automaton_chars=1).collect()
    assert Counter(map(tuple, clean_rows)) == Counter(
        [(None, clean_text), (None, None), (1, clean_text), (1, None)]
    )


def test_removes_matched_spans_and_drops_contaminated_documents(documents, frame):
    item = " ".join(f"q{i}" for i in range(13))
    corpus = {
        1: f"{'x ' * 247}({item})",
        2: f"{'x ' * 248}({item.upper()})",
        3: item[:-4],
        4: None,
    }
    clean_df = decontaminate(documents(corpus), frame([(1, item)], ITEMS_SCHEMA))
    assert collect_by_id(clean_df, "text") == {
        2: f"{'x ' * 248}()",
        3: corpus[3],
        4: None,
    }
    assert (
        clean_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert (
        collect_by_id(decontaminate(documents(corpus), frame([], ITEMS_SCHEMA)), "text")
        == corpus
    )


def test_query_matches_brute_force(spark, data_dir):
    items = list(made_up.read_table_as_dict(data_dir, "benchmark", "item_id").items())
    expected = brute_force.contamination(
        made_up.read_table_as_dict(data_dir, "documents"), items
    )
    report = queries.benchmark_overlap(spark, data_dir)
    assert collect_by_id(
        report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            brute_force.sha256(",".join(ids)),
            contaminated,
        )
        for doc_id, (n_words, n_hit, ids, contaminated) in expected.items()
    }
