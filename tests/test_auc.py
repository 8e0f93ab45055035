"""Tests for exact and estimated AUC against a brute-force pairwise reference."""

import random

import pytest

from propensa.operators.auc import decay_percent, estimated_auc, exact_auc
from propensa.runtime import create_local_df
from tests.support import brute

SPREAD, TIED, CROWDED, ONLY_BUYERS = range(4)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    samplers = {
        SPREAD: lambda label: rng.random() ** (2 - label),
        TIED: lambda label: rng.choice([0.5, 0.5, 0.5, label / 2, 1.0]),
        CROWDED: lambda label: 0.3 + (rng.random() + label / 2) * 1e-9,
    }
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    samples = [
        (period, label, sample_score(label))
        for period, sample_score in samplers.items()
        for label in labels
    ]
    return [*samples, (ONLY_BUYERS, 1, 0.9)]


@pytest.fixture(scope="module")
def labelled(spark, rows):
    return create_local_df(spark, rows, "period_no int, label int, score double")


@pytest.fixture(scope="module")
def expected(rows):
    rows_by_period = brute.grouped(rows, lambda row: row[0])
    return {
        period: brute.auc(*list(zip(*period_rows))[1:])
        for period, period_rows in rows_by_period.items()
    }


def test_exact_auc(labelled, expected):
    assert {
        row.period_no: row.auc for row in exact_auc(labelled, ["period_no"]).collect()
    } == pytest.approx(expected)


def test_estimated_auc_has_tight_bounds_even_for_clustered_scores(labelled, expected):
    estimates = {row.period_no: row for row in estimated_auc(labelled).collect()}
    assert estimates.pop(ONLY_BUYERS)[1:] == (1, 0, None, None, None)
    for period in (SPREAD, TIED, CROWDED):
        row = estimates[period]
        assert row.auc_low - 1e-12 <= expected[period] <= row.auc_high + 1e-12
        assert row.auc_high - row.auc_low <= 0.004
        assert row.auc == pytest.approx(expected[period], abs=0.002)


def test_decay_percent_requires_both_aucs_and_nonzero_baseline():
    assert decay_percent(0.8, 0.6) == pytest.approx(25)
    assert [
        decay_percent(0.0, 0.5),
        decay_percent(None, 0.5),
        decay_percent(0.8, None),
    ] == [None] * 3
