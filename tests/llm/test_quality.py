"""Tests for text statistics and learned quality rules."""

import random

import numpy as np
import pytest

from tests.llm import brute_force, made_up
from tests.llm.made_up import collect_by_id
from tillstats.llm import quality, queries
from tillstats.llm.arrays.covering import Condition, Rule, learn_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force(documents, any_layout):
    corpus = made_up.repetitive_corpus()
    corpus |= {
        -100: "a#\n \na#\n \na# \n<|>",
        -101: "x " * 19,
        -102: "a b c d e f g h " * 2,
    }
    actual = collect_by_id(
        quality.assess_quality(documents(corpus), []), *COUNT_COLUMNS
    )
    assert actual == {
        doc_id: brute_force.quality_counts(text) for doc_id, text in corpus.items()
    }


def test_learn_rules_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_rules(
        features, true_labels ^ (rng.random(6000) < 0.02), 20, 4, min_precision=0.8
    )
    predicted = np.any(
        [
            np.all([cond.holds(features) for cond in rule.conditions], 0)
            for rule in rules
        ],
        0,
    )
    assert (predicted == true_labels).mean() > 0.99
    assert [sorted(cond.feature for cond in rule.conditions) for rule in rules[:2]] == [
        ["a"],
        ["b", "c"],
    ]


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_uninformative_labels_produce_no_rules(share):
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"a": rng.random(900)}, rng.random(900) < share, 20, 4, min_precision=0.8
        )
        == []
    )


def test_rejection_reason_is_first_matching_rule(documents):
    capitals = Condition("capital_share", True, 0.5)
    digits = Condition("digit_share", True, 0.1)
    rules = [Rule((capitals, digits), 1, 0), Rule((digits,), 1, 0)]
    words = [f"wor{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    corpus = {
        1: " ".join(words),
        2: "1 ".join(words).upper(),
        3: "1 ".join(words),
        4: "A1 B2",
    }
    assert collect_by_id(
        quality.assess_quality(documents(corpus), rules), "kept", "rejected_by"
    ) == {
        1: (True, None),
        2: (False, "capital_share > 0.5 AND digit_share > 0.1"),
        3: (False, "digit_share > 0.1"),
        4: (False, "too short"),
    }
    filtered_df = quality.drop_rejected(documents(corpus), rules)
    assert collect_by_id(filtered_df, "text") == {1: corpus[1]}
    assert (
        filtered_df._jdf.queryExecution().sparkPlan().toString().count("measure(") == 1
    )


def test_training_sample_is_bounded_and_order_independent(documents, frame):
    rng = random.Random(0)
    corpus = [
        (i, made_up.random_text(rng, 40) + " $" * (i % 2) * (5 + i % 9))
        for i in range(200)
    ]
    labels = frame(
        [(i, 1 - i % 2) for i in range(500)] + [(0, None), (None, 0)],
        "doc_id bigint, quality int",
    )
    input_dfs = documents(corpus), documents(corpus[::-1])
    first, second = (
        quality.fit_rules(df, labels, max_training_rows=60) for df in input_dfs
    )
    assert first == second and 15 < sum(rule.right for rule in first) < 45


def test_learned_rules_generalize_to_held_out_labels(spark, data_dir):
    documents, labels = (
        queries.table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assessed_df = quality.assess_quality(
        documents, quality.fit_rules(documents, labels.where("doc_id % 2 = 0"))
    )
    held_out = (
        assessed_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert sum(row.quality == 0 for row in held_out) >= 10
    assert np.mean([row.kept == row.quality for row in held_out]) >= 0.98


def test_query_matches_brute_force(spark, data_dir):
    expected = {
        doc_id: brute_force.quality_counts(text)
        for doc_id, text in made_up.read_table_as_dict(data_dir, "documents").items()
    }
    assert (
        collect_by_id(queries.quality_verdicts(spark, data_dir), *COUNT_COLUMNS)
        == expected
    )
