"""Recalibrate drifted scores with per-period logistic calibration (Platt scaling).

The correction is ``logistic(intercept + slope * logit(score))``, with a small L2 penalty towards the
identity correction. Newton's method fits all periods at once, with one aggregation per iteration.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, greatest, least, lit, log

from propensa.runtime import collect_small, create_local_df, materialize

# Scores are clipped to this range, which keeps their logit finite.
LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999

IDENTITY_CORRECTION = np.array([0.0, 1.0])
STEP_TOLERANCE = 1e-10
MAX_STEPS = 200

# Relative tolerance for comparing losses, which vary with floating-point summation order.
_LOSS_TOLERANCE = 1e-11

_RESULT_SCHEMA = "period_no int, n_rows bigint, intercept double, slope double, logloss_before double, logloss_after double"


@dataclass(frozen=True)
class _NewtonState:
    """A period's loss and Newton step at a given intercept and slope."""

    correction: np.ndarray
    n_rows: int
    loss: float
    step: np.ndarray

    @property
    def mean_loss(self) -> float:
        return self.loss / self.n_rows

    @property
    def objective(self) -> float:
        return self.loss + np.sum((self.correction - IDENTITY_CORRECTION) ** 2) / 2


def fit_corrections(labelled_df: DataFrame) -> DataFrame:
    """Fit each period's ``intercept`` and ``slope``, and report mean log loss before and after calibration."""
    clipped = least(greatest("score", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    counts_df = labelled_df.groupBy("period_no", "score", "label").agg(
        count("*").alias("n")
    )
    logits_df = materialize(
        counts_df.select(
            "period_no", log(clipped / (1 - clipped)).alias("x"), "label", "n"
        )
    )

    initial = _evaluate_loss(
        logits_df.selectExpr("*", "0D AS intercept", "1D AS slope")
    )
    best = dict(initial)
    steps = {period: state.step for period, state in initial.items()}
    for _ in range(MAX_STEPS):
        steps = {
            period: step
            for period, step in steps.items()
            if np.abs(step).max() > STEP_TOLERANCE
        }
        if not steps:
            break
        trials = [
            (period, *(best[period].correction + step))
            for period, step in steps.items()
        ]
        trials_df = create_local_df(
            labelled_df.sparkSession,
            trials,
            "period_no int, intercept double, slope double",
        )
        for period, state in _evaluate_loss(
            logits_df.join(broadcast(trials_df), "period_no")
        ).items():
            if state.objective <= best[period].objective * (1 + _LOSS_TOLERANCE):
                best[period], steps[period] = state, state.step
            else:
                steps[period] = steps[period] / 2
    else:
        raise RuntimeError(
            f"The corrections of periods {sorted(steps)} did not converge"
        )

    rows = [
        (
            period,
            state.n_rows,
            *state.correction,
            initial[period].mean_loss,
            min(state.mean_loss, initial[period].mean_loss),
        )
        for period, state in best.items()
    ]
    return create_local_df(labelled_df.sparkSession, rows, _RESULT_SCHEMA)


def _evaluate_loss(logits_df: DataFrame) -> dict[int, _NewtonState]:
    """Compute each period's loss and Newton step from its ``intercept`` and ``slope`` columns."""
    predictions_df = logits_df.selectExpr("*", "intercept + slope * x AS z").selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    sums_df = predictions_df.groupBy("period_no", "intercept", "slope").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n * (greatest(z, 0D) - label * z + log1p(exp(-abs(z))))) AS loss"),
        expr("array(sum(n * (p - label)), sum(n * (p - label) * x)) AS gradient"),
        expr(
            "array(sum(n * p * (1 - p)), sum(n * p * (1 - p) * x), sum(n * p * (1 - p) * x * x)) AS curvature"
        ),
    )
    states = {}
    for row in collect_small(sums_df):
        correction = np.array([row.intercept, row.slope])
        gradient = row.gradient + (correction - IDENTITY_CORRECTION)
        hessian = np.array([row.curvature[:2], row.curvature[1:]]) + np.eye(2)
        states[row.period_no] = _NewtonState(
            correction, row.n_rows, row.loss, -np.linalg.solve(hessian, gradient)
        )
    return states
