"""Tests for license scanning. The license notices are synthetic."""

import random
import re

import pytest

from tests.llm import brute_force, made_up
from tests.llm.made_up import collect_by_id
from tillstats.llm import licenses, queries

NOTICES = {
    "Licensed under the Apache\nLicense, Version 2.0.": ["apache-2.0"],
    "Released under the Apache License, version 2.0": ["apache-2.0"],
    "Licensed under the Apache.\nLicense, Version 2.0.": [],
    "Released under the MIT License.\n\nAll\nrights.\nRESERVED": ["mit", "reserved"],
    "Released under the old license of MIT.": [],
    "cc cc BY-nc 4.0, and CC by": ["cc-by", "cc-by-nc"],
    "GNU Lesser General Public License": ["gpl", "lgpl"],
    "Tous droits réservés": ["reserved"],
    "ALL RİGHTS RESERVED, accby, écc by, all rights": [],
}


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_candidate_filters_preserve_all_matches(documents, percent):
    rng = random.Random(percent)
    separators = [" "] * 30 + [".\n", "\n", "\n\n"]

    def make_sentence(length):
        return "".join(
            word + rng.choice(separators) for word in rng.choices("aabcdEf", k=length)
        )

    templates = [(f"t{i}", make_sentence(i % 12)) for i in range(40)]
    corpus = made_up.assign_random_ids(
        rng,
        [make_sentence(rng.randrange(80)) for _ in range(150)]
        + made_up.EDGE_CASE_TEXTS,
    )
    actual = (
        licenses.find_matching_blocks(documents(corpus), templates, percent)
        .drop("label")
        .collect()
    )
    assert len(actual) > 100 and sorted(actual) == sorted(
        brute_force.template_matches(corpus, templates, percent)
    )


def test_assigns_labels_and_scores_to_notices(documents):
    corpus = dict(enumerate([*NOTICES, *made_up.EDGE_CASE_TEXTS]))
    actual = collect_by_id(
        licenses.scan_licenses(documents(corpus)),
        "n_words",
        "places",
        "phrase_labels",
        "labels",
        "score",
    )
    for doc_id, text in corpus.items():
        assert actual[doc_id][:4] == (
            *brute_force.key_phrases(text),
            NOTICES.get(text, []),
        )
        assert actual[doc_id][4] == (6 / 7 if doc_id == 1 else bool(NOTICES.get(text)))


def test_empty_templates_and_phrases_return_no_labels(documents):
    assert collect_by_id(
        licenses.scan_licenses(documents({1: "cc by"}), [], phrases={}),
        "labels",
        "score",
    ) == {1: ([], 0)}


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    corpus = made_up.read_table_as_dict(data_dir, "documents")
    report = queries.license_labels(spark, data_dir)
    matches = brute_force.template_matches(corpus, licenses.TEMPLATES, 80)
    actual = collect_by_id(
        report, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels"
    )
    for doc_id, text in corpus.items():
        n_words, positions, base_labels = brute_force.key_phrases(text)
        labels = {
            *base_labels,
            *(
                licenses.TEMPLATES[match[2]][0]
                for match in matches
                if match[0] == doc_id
            ),
        }
        bounds = min(positions, default=None), max(positions, default=None)
        assert actual[doc_id] == (
            n_words,
            len(positions),
            *bounds,
            ",".join(base_labels),
            ",".join(sorted(labels)),
        )
    assert not re.search(
        "Python|Pandas|Arrow", report._jdf.queryExecution().executedPlan().toString()
    )
