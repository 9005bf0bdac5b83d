"""Tests for boosted trees, calibration and the toxicity model. All insults and their contexts are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm import made_up
from tests.llm.made_up import collect_by_id
from tillstats.llm import queries
from tillstats.llm.arrays.boosting import fit_classifier, fit_isotonic
from tillstats.llm.toxicity import fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_isotonic_regression_pools_violators_and_ties():
    margins, positive_rates = fit_isotonic(
        np.array([5.0, 1, 2, 3, 3, 4]), np.array([1, 0, 1, 0, 0, 1], bool)
    )
    assert (list(margins), list(positive_rates)) == (
        pytest.approx([1, 8 / 3, 4.5]),
        pytest.approx([0, 1 / 3, 1]),
    )


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((9000, 3))
    true_probs = np.where((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7), 0.8, 0.1)
    classifier = fit_classifier(
        features[:6000], rng.random(6000) < true_probs[:6000], trees=20, depth=3
    )
    assert np.abs(classifier.predict(features[6000:]) - true_probs[6000:]).mean() < 0.05


def test_model_detects_new_stems_obfuscations_and_targeted_insults(documents, frame):
    rng = random.Random(0)

    def add_context(phrase, distant_word="you"):
        return f"{distant_word} {made_up.random_text(rng, 30, 300)} {phrase} {made_up.random_text(rng, 30, 300)}"

    def make_example(doc_id):
        variants = (
            add_context(f"grobnak{'abcdefg'[doc_id % 7]}"),
            add_context("you trash", "the"),
            add_context("the trash"),
            add_context(""),
        )
        return variants[doc_id % 4]

    labels = frame(
        [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(400)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents({doc_id: make_example(doc_id) for doc_id in range(400)}), labels
    )
    toxic_texts = [
        add_context("grobnakish"),
        add_context("GR0BN@Kz"),
        add_context("you tr4sh", "the"),
    ]
    scored_df = model.score(
        documents(
            dict(enumerate([*toxic_texts, add_context("the trash"), add_context("")]))
        )
    )
    assert collect_by_id(scored_df, "predicted") == {0: 1, 1: 1, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, None), (1, 0), (2, 0)], 0), ([(3, 1), (4, 1)], 1)],
)
def test_score_is_constant_for_empty_or_single_class_labels(
    documents, frame, labels, score
):
    docs = documents(dict(enumerate(made_up.EDGE_CASE_TEXTS)))
    assert set(
        collect_by_id(
            fit_toxicity(docs, frame(labels, LABELS_SCHEMA)).score(docs), "score"
        ).values()
    ) == {score}


def test_query_is_accurate_on_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    actual = collect_by_id(
        queries.toxicity_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    labels = made_up.read_table_as_dict(data_dir, "labels", value="toxic")
    held_out_pairs = [
        (toxic, actual[doc_id][2])
        for doc_id, toxic in labels.items()
        if actual[doc_id][0]
    ]
    assert np.mean([toxic == predicted for toxic, predicted in held_out_pairs]) >= 0.95

    flipped_labels = [
        (doc_id, 1 - toxic if actual[doc_id][0] else toxic)
        for doc_id, toxic in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_by_id(
            queries.toxicity_scores(spark, str(tmp_path)),
            "held_out",
            "score",
            "predicted",
        )
        == actual
    )
