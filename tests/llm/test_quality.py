"""Tests for the quality rules, the CRF line labeller and the pairwise quality classifier."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import corr

from propensa.llm.crf import LinearChainCRF, fit_crf, negative_log_likelihood
from propensa.llm.quality_ranking import (
    fit_classifier,
    fit_strengths,
    preference_pairs,
    strength,
)
from propensa.llm.quality_rules import apply_quality_rules, fit_line_model
from propensa.runtime import create_local_df
from tests.llm import brute, made_up

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"


@pytest.fixture(scope="module")
def docs(spark):
    """Synthetic corpus in which every fourth document is junk."""
    return made_up.documents(
        spark,
        [
            (n, (made_up.generate_text if n % 4 else made_up.junk)(n, 30 + n))
            for n in range(200)
        ],
    )


@pytest.fixture(scope="module")
def labels(spark):
    """Labels for the first half of the corpus, plus null, conflicting and unmatched rows."""
    label_rows = [(n, int(n % 4 > 0)) for n in range(100)]
    return made_up.documents(
        spark, [*label_rows, (None, 0), (150, None), (4, 1), (9999, 0)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def line_model(docs, labels):
    return fit_line_model(docs, labels)


@pytest.fixture(scope="module")
def classifier(docs, labels):
    return fit_classifier(docs, labels)


def path_score(parameters, features, states):
    transitions = parameters[-4:].reshape(2, 2)
    return features @ parameters[:-4] @ np.array(states) + sum(
        transitions[step] for step in pairwise(states)
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    parameters = rng.normal(size=7)
    sequence_ids = np.repeat([0, 2, 3], [7, 1, 6])
    features = rng.normal(size=(len(sequence_ids), 3))
    decoded = LinearChainCRF(
        tuple(parameters[:3]), tuple(parameters[3:].reshape(2, 2))
    ).decode(features, sequence_ids)
    for mask in (sequence_ids == sequence_id for sequence_id in (0, 2, 3)):
        best = max(
            product((0, 1), repeat=mask.sum()),
            key=lambda states: path_score(parameters, features[mask], states),
        )
        assert tuple(decoded[mask]) == best


def test_likelihood_matches_brute_force_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(1, 6, 3))
    states = rng.integers(2, size=(1, 6))
    loss, gradient = negative_log_likelihood(parameters, features, states)
    all_scores = [
        path_score(parameters, features[0], path) for path in product((0, 1), repeat=6)
    ]
    assert loss == pytest.approx(
        np.logaddexp.reduce(all_scores) - path_score(parameters, features[0], states[0])
    )
    perturbed_losses = [
        negative_log_likelihood(parameters + step, features, states)[0]
        for step in 1e-7 * np.eye(7)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-4
    )


def test_crf_outperforms_per_item_baseline_on_held_out_data():
    rng = np.random.default_rng(0)
    states = np.repeat(rng.integers(2, size=300), 10).astype(bool)
    features = np.column_stack(
        [states + rng.normal(scale=0.8, size=3000), np.ones(3000)]
    )
    decoded = fit_crf(features[:2000], states[:2000]).decode(
        features[2000:], np.zeros(1000)
    )
    assert (decoded == states[2000:]).mean() > 0.1 + (
        (features[2000:, 0] > 0.5) == states[2000:]
    ).mean()


def test_base_counts_match_reference_on_edge_cases(spark, line_model):
    rng = random.Random(1)
    rows = made_up.make_edge_case_rows() + [
        (n, "".join(rng.choices("ab  \n", k=3 * n))) for n in range(100)
    ]
    input_df = made_up.documents(spark, rows)
    result_df = apply_quality_rules(input_df, line_model)
    made_up.assert_only_adds_columns(
        result_df,
        input_df,
        f"{BASE_COLUMNS} line_is_content content content_share kept",
    )
    actual = result_df.select("doc_id", *BASE_COLUMNS.split(), "kept").collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *brute.base_counts(text)) for doc_id, text in rows
    )
    assert {row.kept for row in actual if row.base_failed} == {False}


def test_rules_keep_unseen_prose_and_reject_unseen_junk(docs, line_model):
    rows = apply_quality_rules(docs.filter("doc_id >= 100"), line_model).collect()
    assert all(row.kept == (row.doc_id % 4 > 0) and not row.base_failed for row in rows)


def test_mixed_documents_are_filtered_by_content_share(spark, line_model):
    body = made_up.generate_text(500, 300)
    boilerplate = made_up.junk(501, 60)
    rows = [(1, f"{boilerplate}\n \n{body}"), (2, f"{made_up.junk(502, 900)}\n{body}")]
    mostly_prose, mostly_junk = apply_quality_rules(
        made_up.documents(spark, rows), line_model
    ).collect()
    assert mostly_prose.content == mostly_junk.content == body
    assert mostly_prose.line_is_content == [False] * len(boilerplate.split("\n")) + [
        True
    ] * len(body.split("\n"))
    assert mostly_prose.content_share == len(body.replace("\n", "")) / len(
        (boilerplate + body).replace("\n", "")
    )
    assert (mostly_prose.kept, mostly_junk.kept) == (True, False)


def test_classifier_generalises_to_unlabelled_documents_and_is_partition_invariant(
    docs, labels, classifier
):
    rows = classifier.classify(docs).collect()
    assert all(
        row.predicted == (row.doc_id % 4 > 0) == (row.score >= 0.7) for row in rows
    )
    assert classifier.reject_share == 0.25
    assert fit_classifier(docs.repartition(5), labels.repartition(2)) == classifier
    assert (
        classifier.keep_good(docs).collect() == docs.filter("doc_id % 4 > 0").collect()
    )


def test_explicit_reject_share_sets_threshold(docs, labels):
    assert (
        100
        <= fit_classifier(docs, labels, reject_share=0.5).keep_good(docs).count()
        <= 106
    )


def test_fit_strengths_learns_custom_preferences(spark, docs):
    prefer_shorter_df = create_local_df(
        spark,
        [(n, n + 40) for n in range(160)] + [(None, 1)],
        "winner long, loser long",
    )
    scored_df = docs.filter("doc_id % 4 > 0").select(
        "doc_id", strength(fit_strengths(docs, prefer_shorter_df)).alias("s")
    )
    assert scored_df.agg(corr("doc_id", "s")).first()[0] < -0.9


def test_preference_pairs_respects_max_pairs(labels):
    pairs = preference_pairs(labels, max_pairs=30).collect()
    assert len(pairs) == 30 and all(
        winner % 4 and (loser % 4 == 0 or loser == 9999) for winner, loser in pairs
    )


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    input_df = made_up.documents(spark, made_up.make_edge_case_rows())
    scored_df = classifier.classify(input_df)
    made_up.assert_only_adds_columns(scored_df, input_df, "score predicted")
    rows = scored_df.collect()
    assert len(rows) == len(made_up.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize("marks", [[], [(1, 1)]], ids=["no labels", "only good ones"])
def test_keeps_all_documents_when_labels_are_empty_or_all_positive(spark, docs, marks):
    labels = create_local_df(spark, marks, LABELS_SCHEMA)
    assert fit_classifier(docs, labels).keep_good(docs).count() == 200
    assert (
        apply_quality_rules(docs, fit_line_model(docs, labels)).filter("kept").count()
        == 200
    )


def test_empty_input(docs, labels):
    empty_df = docs.limit(0)
    assert fit_classifier(empty_df, labels).classify(empty_df).collect() == []
    assert (
        apply_quality_rules(empty_df, fit_line_model(empty_df, labels)).collect() == []
    )
