"""Tests for MinHash signatures, connected components and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force, made_up
from tests.llm.made_up import collect_by_id
from tillstats.llm import queries
from tillstats.llm.arrays.minhash import ShingleSets, densify, link_members
from tillstats.llm.arrays.texts import Texts
from tillstats.llm.components import connected_components
from tillstats.llm.frames import store_with_size
from tillstats.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def _make_shingle_sets(*texts: str) -> ShingleSets:
    return ShingleSets.of(Texts.of(pa.array(texts)), 1)


@pytest.mark.parametrize("size", [3, 30, 900])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for trial in range(60):
        words = [f"w{trial}x{i}" for i in range(size * 4 // 3)]
        left, right = densify(
            _make_shingle_sets(
                " ".join(words[:size]), " ".join(words[-size:])
            ).bin_minima(192)
        )
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.03)


def test_links_similar_members_when_first_pivot_matches_none():
    shingle_sets = _make_shingle_sets(
        "a b c x y z", "a b c d e f", "a b c d e f g", "b c d e f g h", "p q"
    )
    labels = link_members(shingle_sets, np.ones(5, np.int64), np.arange(5), percent=75)
    assert labels.tolist() == [0, 1, 1, 1, 4]


def _make_near_duplicate_corpus(rng: random.Random) -> dict:
    """Build a corpus with a large cluster and outliers, isolated near-duplicate pairs, and a chain of edits."""
    base = made_up.random_text(rng, 150)
    texts = (
        [base] * 3
        + [base.swapcase()]
        + [
            made_up.replace_random_words(rng, base, rng.randint(1, 9))
            for _ in range(60)
        ]
    )
    for _ in range(12):
        outlier = made_up.replace_random_words(rng, base, 7)
        texts += [outlier, made_up.replace_random_words(rng, outlier, 1)]
    texts.append(made_up.random_text(rng, 100))
    for _ in range(20):
        texts.append(made_up.replace_random_words(rng, texts[-1], 2))
    return made_up.assign_random_ids(rng, texts + made_up.EDGE_CASE_TEXTS * 2)


def test_groups_match_brute_force(documents):
    corpus = _make_near_duplicate_corpus(random.Random(1))
    assert collect_by_id(
        near_duplicate_groups(documents(corpus)), *COLUMNS
    ) == brute_force.near_duplicates(corpus, 5, 80)


class _CoarseBands(SimilarityConfig):
    """Config with one row per LSH band, so near duplicates share almost all their buckets."""

    rows_per_band = 1


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 85, slice_members=6), _CoarseBands(3, 85, slice_members=3)],
)
def test_slicing_candidate_groups_preserves_all_edges(documents, scattered, similarity):
    corpus = _make_near_duplicate_corpus(random.Random(2))
    actual = collect_by_id(
        near_duplicate_groups(documents(corpus), similarity), *COLUMNS
    )
    assert actual == brute_force.near_duplicates(corpus, 3, 85)


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{i}" for i in range(24)]
    corpus = {
        1: " ".join(words),
        2: " ".join(words[:20]),
        3: " ".join(words[5:]),
        4: None,
        5: None,
    }
    assert collect_by_id(drop_near_duplicates(documents(corpus)), "text") == {
        key: corpus[key] for key in (1, 3, 4, 5)
    }


def test_connected_components_on_long_path_and_large_star_graphs(frame, scattered):
    nodes = random.Random(3).sample(range(-200, 200), 100)
    edges = [
        *zip(nodes[:50], nodes[1:51]),
        *((nodes[51], node) for node in nodes[51:]),
    ] * 2
    actual = collect_by_id(
        connected_components(store_with_size(frame(edges, "a bigint, b bigint"))),
        "component_id",
    )
    assert actual == {
        node: label
        for node, label in brute_force.components(nodes, edges).items()
        if label != node
    }


def test_query_matches_brute_force(spark, data_dir):
    actual = collect_by_id(queries.near_duplicate_clusters(spark, data_dir), *COLUMNS)
    assert actual == brute_force.near_duplicates(
        made_up.read_table_as_dict(data_dir, "documents"), 3, 85
    )
