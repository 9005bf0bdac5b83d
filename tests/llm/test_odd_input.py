"""Edge-case tests for every operator: empty input, duplicate and null IDs, very long text and column name conflicts."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_records
from tests.llm import made_up
from tillstats.llm import (
    licenses,
    near_duplicates,
    packing,
    queries,
    repeated_lines,
    toxicity,
)
from tillstats.llm.decontamination import decontaminate, find_contamination
from tillstats.llm.frames import sample_labelled_documents
from tillstats.llm.quality import assess_quality, drop_rejected, fit_rules
from tillstats.llm.repeated_bytes import remove_repeated_bytes
from tillstats.llm.repeated_words import remove_repeated_words
from tillstats.session import create_local_dataframe

TEXT = made_up.random_text(random.Random(0), 60)
LONG = made_up.random_text(random.Random(1), 200_000, kinds=10**6)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (None, TEXT),
    (2, None),
    (3, ""),
    (4, LONG),
    (5, LONG),
    (6, "a"),
    (6, "b"),
]
CONFLICTING_COLUMNS = (
    "finding hits spans result counts label rank hub kept score shard row a.b".split()
)

ALL_ROW_IDS = [1, 1, None, 2, 3, 4, 5, 6, 6]
DISTINCT_IDS = [1, None, 2, 3, 4, 5, 6]


def _make_labels(docs):
    rows = [(1, 1, 0), (1, 1, 0), (2, None, None)]
    return create_local_dataframe(
        docs.sparkSession, rows, "doc_id long, quality int, toxic int"
    )


def _make_benchmark(docs):
    return create_local_dataframe(
        docs.sparkSession,
        [(1, TEXT), (1, TEXT), (None, None)],
        "item_id long, text string",
    )


def _make_two_item_benchmark(docs):
    return create_local_dataframe(
        docs.sparkSession,
        [(1, TEXT), (2, "found in no document")],
        "item_id long, text string",
    )


# Each entry is (operator, expected output IDs for ROWS, flag column, IDs for which that column is truthy).
REPORTS = {
    "toxicity": (
        lambda docs: toxicity.fit_toxicity(docs, _make_labels(docs)).score(docs),
        ALL_ROW_IDS,
        "predicted",
        set(),
    ),
    "quality": (
        lambda docs: assess_quality(docs, fit_rules(docs, _make_labels(docs))),
        ALL_ROW_IDS,
        "kept",
        {1, None, 4, 5},
    ),
    "licenses": (licenses.scan_licenses, ALL_ROW_IDS, "n_words", {1, None, 4, 5, 6}),
    "contamination": (
        lambda docs: find_contamination(docs, _make_benchmark(docs)),
        ALL_ROW_IDS,
        "n_hit",
        {1, None},
    ),
    "contamination_in_parts": (
        lambda docs: find_contamination(
            docs, _make_two_item_benchmark(docs), max_automaton_chars=1
        ),
        ALL_ROW_IDS,
        "n_hit",
        {1, None},
    ),
    "bytes": (remove_repeated_bytes, DISTINCT_IDS, "n_removed", {5}),
    "words": (remove_repeated_words, DISTINCT_IDS, "n_removed", {5}),
    "lines": (repeated_lines.find_repeated_lines, DISTINCT_IDS, "n_removed", {5}),
    "near": (
        near_duplicates.near_duplicate_groups,
        DISTINCT_IDS,
        "kept",
        {1, None, 2, 3, 4, 6},
    ),
}
FILTERS = {
    "drop_rejected": (lambda docs: drop_rejected(docs, []), [0, 1, 2, 5, 6]),
    "decontaminate": (
        lambda docs: decontaminate(docs, _make_benchmark(docs)),
        [3, 4, 5, 6, 7, 8],
    ),
    "decontaminate_in_parts": (
        lambda docs: decontaminate(
            docs, _make_two_item_benchmark(docs), max_automaton_chars=1
        ),
        [3, 4, 5, 6, 7, 8],
    ),
    "drop_repeated_lines": (repeated_lines.drop_repeated_lines, [0, 2, 3, 4, 5, 8]),
    "drop_near_duplicates": (near_duplicates.drop_near_duplicates, [0, 2, 3, 4, 5, 8]),
}
OPERATORS = {name: entry[0] for name, entry in (REPORTS | FILTERS).items()} | {
    "packing": lambda docs: packing.explode_pieces(
        packing.pack_documents(docs, queries.get_default_tokenizer_path())
    )
}


def _run_all(docs):
    docs = docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda op: collect_records(op(docs)), op)
            for name, op in OPERATORS.items()
        }


@pytest.fixture(scope="module")
def on_odd_rows(documents):
    return _run_all(documents(ROWS))


@pytest.fixture(scope="module")
def on_no_rows(documents):
    return _run_all(documents([]))


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(on_no_rows, name):
    assert on_no_rows[name].result() == []


@pytest.mark.parametrize("name", REPORTS)
def test_reports_handle_edge_case_rows(on_odd_rows, name):
    rows, (_, expected_ids, flag_column, flagged_ids) = (
        on_odd_rows[name].result(),
        REPORTS[name],
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(expected_ids)
    assert {row["doc_id"] for row in rows if row[flag_column]} == flagged_ids


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_extra_columns(on_odd_rows, name):
    rows = on_odd_rows[name].result()
    assert list(rows[0]) == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [
        (*ROWS[row_index], *CONFLICTING_COLUMNS) for row_index in FILTERS[name][1]
    ]
    assert Counter(tuple(row.values()) for row in rows) == Counter(expected)


def test_training_sample_respects_max_rows_with_duplicate_ids(documents, frame):
    docs = documents([(i % 10, f"text {i:03d}") for i in range(300)])
    labels = frame(
        [(doc_id, doc_id % 2) for doc_id in range(10)], "doc_id long, toxic int"
    )
    sample = sample_labelled_documents(docs, labels, "toxic", max_rows=4).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 4
    assert all(
        (row.text, row.label) == (f"text {290 + row.doc_id}", row.doc_id % 2 == 1)
        for row in sample
    )


def test_packing_includes_every_row(on_odd_rows):
    pieces = on_odd_rows["packing"].result()
    first_pieces = [piece for piece in pieces if piece["start"] == 0]
    assert Counter(piece["doc_id"] for piece in first_pieces) == Counter(ALL_ROW_IDS)
    assert sum(piece["length"] for piece in pieces) == sum(
        piece["doc_tokens"] for piece in first_pieces
    )
    assert [
        piece["doc_tokens"] for piece in first_pieces if piece["doc_id"] in (2, 3)
    ] == [1, 1]
