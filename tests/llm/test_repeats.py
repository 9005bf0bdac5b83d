"""Tests for byte-, word- and line-level deduplication."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm import brute_force, made_up
from tests.llm.made_up import collect_by_id
from tests.running import session_settings
from tillstats.llm import queries
from tillstats.llm.arrays.run_index import RunIndex, suffix_array
from tillstats.llm.arrays.subtrees import Subtree
from tillstats.llm.repeated_bytes import remove_repeated_bytes
from tillstats.llm.repeated_lines import drop_repeated_lines, find_repeated_lines
from tillstats.llm.repeated_words import (
    _partition_suffixes,
    _find_skewed_prefixes,
    remove_repeated_words,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abracadabra" * 5]), max_size=40
).map(b"".join)


@given(repetitive_bytes)
@settings(deadline=None)
def test_suffix_array_is_sorted(raw):
    order, rank = suffix_array(raw)
    assert order.tolist() == sorted(range(len(raw) + 1), key=lambda start: raw[start:])
    assert rank[order].tolist() == list(range(len(raw) + 1))


@given(repetitive_bytes, st.integers(1, 120))
@settings(deadline=None)
def test_matching_statistics_point_to_lexicographic_predecessor(raw, limit):
    predecessors, lengths = RunIndex.of(raw).matching_statistics(limit)
    order = sorted(range(len(raw) + 1), key=lambda start: raw[start:])
    for prev_start, start in zip(order, order[1:]):
        assert predecessors[start] == prev_start
        assert lengths[start] == len(
            os.path.commonprefix([raw[prev_start:], raw[start : start + limit]])
        )


def test_duplicate_text_adds_few_index_runs():
    text = made_up.random_text(random.Random(0), 200).encode()
    assert RunIndex.of(text * 50).runs <= RunIndex.of(text).runs + 10


def test_internal_nodes_are_branching_repeats():
    # LCP array for the sorted suffixes of "banana": a, ana, anana, banana, na, nana.
    tree = Subtree(np.array([0, 1, 3, 0, 0, 2]))
    assert sorted(zip(*tree.internal_nodes(1))) == [(1, 0, 3), (2, 4, 2), (3, 1, 2)]
    assert tree.earlier_match(np.array([5, 3, 1, 0, 4, 2]), 1).tolist() == [
        1,
        3,
        0,
        0,
        2,
        0,
    ]
    assert tree.earlier_match(np.array([5, 3, 1, 0, 4, 2]), 3).tolist() == [
        0,
        3,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("size", [100, 17])
def test_repeated_bytes_match_brute_force(documents, any_layout, size):
    corpus = made_up.repetitive_corpus(size)
    actual = collect_by_id(
        remove_repeated_bytes(documents(corpus), size),
        "n_bytes",
        "n_removed",
        "spans",
        "kept",
    )
    assert actual == brute_force.repeated_bytes(corpus, size)


def test_common_passage_does_not_emit_one_row_per_window(spark, documents, monkeypatch):
    # The passage and its surrounding text are synthetic test data.
    rng = random.Random(0)
    passage = rng.randbytes(150).hex()
    corpus = {
        doc_id: rng.randbytes(50).hex() + passage + rng.randbytes(50).hex()
        for doc_id in range(400)
    }
    docs, outputs = documents(corpus), []
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(*args):
        outputs.append(map_in_arrow(*args))
        return outputs[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(
        "tillstats.llm.repeated_bytes.store_outcome", lambda _, build: build()
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        actual = collect_by_id(
            remove_repeated_bytes(docs), "n_bytes", "n_removed", "spans", "kept"
        )
        intermediate_row_count = sum(output.count() for output in outputs[1:])
    assert actual == brute_force.repeated_bytes(corpus, 100)
    assert intermediate_row_count < 50 * len(corpus)


@pytest.mark.parametrize("size", [13, 4])
def test_repeated_words_match_brute_force(documents, any_layout, size):
    corpus = made_up.repetitive_corpus(size)
    actual = collect_by_id(
        remove_repeated_words(documents(corpus), size),
        "n_words",
        "n_removed",
        "spans",
        "kept_words",
        "text",
    )
    assert {
        doc_id: row[:4] for doc_id, row in actual.items()
    } == brute_force.repeated_words(corpus, size)
    for doc_id, (_, n_removed, _, kept_words, text) in actual.items():
        assert " ".join(brute_force.split_on_whitespace(text)) == kept_words
        assert n_removed or text == (corpus[doc_id] or "")


def test_skewed_prefixes_are_balanced_across_partitions(spark, frame, scattered):
    rng = random.Random(0)
    bodies = [
        f"{'the same words ' * 2}{' '.join(made_up.words(rng, 2))} ".encode()
        for _ in range(900)
    ]
    pieces = frame(
        [(doc_id, 0, body) for doc_id, body in enumerate(bodies)],
        "doc_id long, start long, body binary",
    )
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
    with session_settings(spark, overrides):
        suffixes = _partition_suffixes(
            pieces, _find_skewed_prefixes(pieces, 4, group_suffixes=100), 4
        )
        partition_sizes = Counter(
            row[0] for row in suffixes.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 4500 and max(partition_sizes.values()) < 700


def _corpus_of_lines(rng: random.Random) -> dict:
    line_pool = [
        "a",
        "b",
        " a\r",
        "",
        "twenty characters ok",
        "a line that is long enough to be deleted alone",
    ]
    texts = [
        "\n".join(rng.choices(line_pool, [9, 9, 1, 1, 2, 1], k=rng.randint(1, 40)))
        for _ in range(40)
    ]
    texts += [f"{text}\nonly here {i}\n{texts[0]}" for i, text in enumerate(texts[:8])]
    return made_up.assign_random_ids(rng, texts + made_up.EDGE_CASE_TEXTS * 2)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(8, 40), (11, 1000), (1, 40)])
def test_repeated_lines_match_brute_force(documents, scattered, min_lines, min_chars):
    corpus = _corpus_of_lines(random.Random(min_lines))
    actual = collect_by_id(
        find_repeated_lines(documents(corpus), min_lines, min_chars),
        "n_lines",
        "n_removed",
        "spans",
        "text",
    )
    assert actual == brute_force.repeated_lines(corpus, min_lines, min_chars)


def test_only_length_thresholds_apply_below_min_documents(documents, scattered):
    corpus = _corpus_of_lines(random.Random(8))
    actual = collect_by_id(
        find_repeated_lines(documents(corpus), min_documents=1000),
        "n_lines",
        "n_removed",
        "spans",
        "text",
    )
    assert (
        actual
        == brute_force.repeated_lines(corpus, min_documents=1000)
        != brute_force.repeated_lines(corpus)
    )


def test_short_lines_are_removed_only_within_repeated_runs(documents):
    footer = "Subscribe to our newsletter for more of this"
    corpus = {
        1: f"Yes.\nFirst.\n{footer}\nTop",
        2: f"Yes.\nSecond.\n{footer}\n\nTop",
        3: f"{footer}\n",
        4: None,
    }
    assert collect_by_id(drop_repeated_lines(documents(corpus)), "text") == {
        1: corpus[1],
        2: "Yes.\nSecond.",
        4: None,
    }


def test_frequent_short_footer_is_kept_only_in_first_document(documents, any_layout):
    corpus = {doc_id: f"Story {doc_id}\nAll rights reserved." for doc_id in range(300)}
    expected = {doc_id: f"Story {doc_id}" for doc_id in corpus} | {0: corpus[0]}
    assert collect_by_id(drop_repeated_lines(documents(corpus)), "text") == expected


def test_distinguishes_short_boilerplate_from_incidental_repeats(documents):
    def make_page(doc_id, header=(), middle=()):
        return "\n".join(
            [
                *header,
                f"a{doc_id}",
                f"b{doc_id}",
                "Yes.",
                f"c{doc_id}",
                *middle,
                f"d{doc_id}",
            ]
        )

    unchanged = {i: make_page(i, middle=["In nine texts"]) for i in range(9)}
    unchanged[9] = "\n".join(f"verse {i}\nIn one text" for i in range(30))
    with_header = {i: make_page(i, header=["Advertisement"]) for i in range(10, 20)}
    with_middle_line = {i: make_page(i, middle=["In ten texts"]) for i in range(20, 30)}
    expected = (
        unchanged
        | {i: make_page(i) for i in range(10, 30)}
        | {10: with_header[10], 20: with_middle_line[20]}
    )
    assert (
        collect_by_id(
            drop_repeated_lines(documents(unchanged | with_header | with_middle_line)),
            "text",
        )
        == expected
    )


def test_byte_query_matches_brute_force(spark, data_dir):
    expected = brute_force.repeated_bytes(
        made_up.read_table_as_dict(data_dir, "documents")
    )
    assert collect_by_id(
        queries.repeated_byte_spans(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (n_bytes, n_removed, len(spans), brute_force.sha256(kept_bytes))
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
    }


def test_word_query_matches_brute_force(spark, data_dir):
    expected = brute_force.repeated_words(
        made_up.read_table_as_dict(data_dir, "documents")
    )
    assert collect_by_id(
        queries.repeated_word_spans(spark, data_dir),
        "n_words",
        "n_removed",
        "kept_sha256",
    ) == {
        doc_id: (n_words, n_removed, brute_force.sha256(kept_words))
        for doc_id, (n_words, n_removed, _, kept_words) in expected.items()
    }


def test_line_query_matches_brute_force(spark, data_dir):
    actual = collect_by_id(
        queries.repeated_line_runs(spark, data_dir),
        "n_lines",
        "n_removed",
        "spans",
        "text",
    )
    assert actual == brute_force.repeated_lines(
        made_up.read_table_as_dict(data_dir, "documents")
    )
