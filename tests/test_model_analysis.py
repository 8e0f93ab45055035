"""Tests for refitting, recalibration and feature ablation against row-by-row reference calculations."""

import math

import numpy as np
import pytest
from propensa.models.calibration import fit_corrections
from propensa.queries import inputs, scoring
from propensa.queries.inputs_sql import SCORED_CTE
from propensa.runtime import create_local_df
from propensa.schema import FEATURES
from tests.support import awkward, brute
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def trees(awkward_dir):
    return brute.load_trees(awkward_dir, awkward.LATEST_MODEL)


@pytest.fixture(scope="module")
def rows(awkward_dir):
    return [
        (brute.label(row), brute.extract_features(row))
        for row in brute.table(awkward_dir, "period_rows")
    ]


@pytest.fixture(scope="module")
def refitted_leaves(trees, rows):
    labels, features = zip(*(row for row in rows if row[0] is not None))
    margins, leaves = np.zeros(len(labels)), []
    for tree_no, nodes in trees.items():
        p = 1 / (1 + np.exp(-margins))
        leaf_indices = np.array([brute.find_leaf_index(nodes, row) for row in features])
        for leaf_index in (
            index for index, node in enumerate(nodes) if node["feature"] is None
        ):
            leaf_mask = leaf_indices == leaf_index
            leaf_value = (
                0.05
                * (labels - p)[leaf_mask].sum()
                / (1 + (p * (1 - p))[leaf_mask].sum())
            )
            margins[leaf_mask] += leaf_value
            leaves.append(
                (tree_no, leaf_index, int(leaf_mask.sum()), float(leaf_value))
            )
    return leaves


def test_missing_feature_impact_matches_reference(spark, awkward_dir, trees, rows):
    labels = [label for label, _ in rows]
    expected = []
    baseline = np.array(
        [brute.predict_probability(trees, features) for _, features in rows]
    )
    for name in FEATURES:
        ablated = np.array(
            [
                brute.predict_probability(trees, features | {name: -9999999})
                for _, features in rows
            ]
        )
        mean_abs_diff = float(np.abs(ablated - baseline).mean())
        n_flips = int(((ablated >= 0.5) != (baseline >= 0.5)).sum())
        expected.append(
            (
                name,
                mean_abs_diff,
                n_flips,
                brute.auc(labels, baseline),
                brute.auc(labels, ablated),
            )
        )
    assert_same_rows(
        scoring.missing_feature_impact(spark, awkward_dir).collect(), expected
    )


def assert_minimizes_loss(corrections, labelled_rows):
    """Assert that each correction is at the unique minimum of the regularized loss, where the gradient is zero."""
    rows_by_period = brute.grouped(labelled_rows, lambda row: row[0])
    assert sorted(row.period_no for row in corrections) == sorted(rows_by_period)
    for row in corrections:
        _, labels, scores = np.array(rows_by_period[row.period_no], float).T
        clipped = np.clip(scores, 0.000001, 0.999999)
        logits = np.log(clipped / (1 - clipped))
        calibrated_logits = row.intercept + row.slope * logits
        residuals = 1 / (1 + np.exp(-calibrated_logits)) - labels
        assert (
            math.hypot(
                residuals.sum() + row.intercept, residuals @ logits + row.slope - 1
            )
            < 1e-6
        )
        losses = [
            np.mean(np.logaddexp(0, z) - labels * z)
            for z in (logits, calibrated_logits)
        ]
        assert [row.n_rows, row.logloss_before, row.logloss_after] == pytest.approx(
            [len(logits), *losses]
        )


def test_recalibration_converges_on_confidently_wrong_scores(spark):
    labelled_rows = [(1, 0, 1.0), (1, 1, 0.0)] * 500 + [(2, 1, 0.0)] * 500
    corrections_df = fit_corrections(
        create_local_df(spark, labelled_rows, "period_no int, label int, score double")
    )
    assert_minimizes_loss(corrections_df.collect(), labelled_rows)
