"""Shared utilities for fitting small quality models on a bounded sample of labelled documents."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``quality`` per ``doc_id``, ignoring null IDs and invalid labels. Conflicts resolve to 0."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def deterministic_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash. The result does not depend on the input partitioning."""
    return rows.orderBy(xxhash64(*rows.columns), *rows.columns).limit(max_rows)


def minimize(
    objective: Objective, n_weights: int, max_steps: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a strictly convex objective with BFGS from zero weights. ``objective`` returns (loss, gradient)."""
    weights = np.zeros(n_weights)
    inv_hessian = np.eye(n_weights)
    loss, gradient = objective(weights)
    for _ in range(max_steps):
        if np.abs(gradient).max() < tolerance:
            break
        step = -inv_hessian @ gradient
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        if step @ grad_delta <= 0:
            break
        projection = np.eye(n_weights) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        weights, (loss, gradient) = weights + step, trial
    return weights
