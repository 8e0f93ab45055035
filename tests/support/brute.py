"""Brute-force reference implementations of the library's calculations, using plain Python values."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow.parquet as pq

from propensa.schema import FEATURES, LENDER, LENDER_FLAGS

_NUMBER_PATTERN = re.compile(
    r" *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *", re.ASCII | re.IGNORECASE
)


def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of row dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def grouped(rows: Iterable, key: Callable) -> dict:
    """Group rows into lists by the ``key`` function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def number(cell: str | None) -> float | None:
    """Parse a cell as a float, returning None if it is missing or non-numeric."""
    return float(cell) if cell and _NUMBER_PATTERN.fullmatch(cell) else None


def label(row: dict) -> int | None:
    """Return the binary label of an extract row, or None if the target is not 0 or 1."""
    return {0: 0, 1: 1}.get(number(row["target"]))


def features(row: dict) -> list[float]:
    """Parse an extract row's features at float32 precision, replacing missing or invalid values with a sentinel."""
    parsed_values = (number(row[name]) for name in FEATURES)
    with np.errstate(over="ignore"):
        return np.array(
            [-9999999 if value is None else value for value in parsed_values],
            np.float32,
        ).tolist()


def extract_features(row: dict) -> dict[str, float]:
    """Return the model inputs for an extract row: rounded features and one-hot lender flags."""
    is_own_lender = int(row[LENDER] == "INTERBANK")
    return dict(
        zip(
            (*FEATURES, *LENDER_FLAGS),
            [*np.round(features(row), 4), is_own_lender, 1 - is_own_lender],
        )
    )


def load_trees(data_dir: str, folder_name: str) -> dict[int, list[dict]]:
    """Load a stored model's nodes, keyed by tree number in ascending order."""
    trees = (
        row
        for row in table(data_dir, "model_trees")
        if row["folder_name"] == folder_name
    )
    return dict(sorted((row["tree_no"], row["nodes"]) for row in trees))


def find_leaf_index(nodes: list[dict], feature_values: dict[str, float]) -> int:
    """Traverse a tree for one row and return the index of the leaf it reaches."""
    index = 0
    while (node := nodes[index])["feature"] is not None:
        value = feature_values.get(node["feature"], 0)
        branch = (
            "missing_pos"
            if math.isnan(value)
            else "yes_pos" if value < node["threshold"] else "no_pos"
        )
        index = node[branch]
    return index


def predict_probability(
    trees: dict[int, list[dict]], feature_values: dict[str, float]
) -> float:
    """Return the tree ensemble's predicted probability for one row."""
    return 1 / (
        1
        + math.exp(
            -sum(
                nodes[find_leaf_index(nodes, feature_values)]["leaf_value"]
                for nodes in trees.values()
            )
        )
    )


def auc(labels: Iterable[int | None], scores: Iterable[float]) -> float | None:
    """Compute AUC by comparing every positive-negative pair, or return None if either class is absent."""
    by_label = grouped(zip(labels, scores), lambda pair: pair[0])
    if 0 not in by_label or 1 not in by_label:
        return None
    positives, negatives = (
        np.array([score for _, score in by_label[class_label]])
        for class_label in (1, 0)
    )
    return float(
        np.mean(
            np.greater.outer(positives, negatives)
            + np.equal.outer(positives, negatives) / 2
        )
    )


def best_single_feature_auc(rows: list[dict]) -> float:
    """Return the highest AUC of any single feature on the extract rows, in either sort direction."""
    labels = [label(row) for row in rows]
    return (
        max(abs(auc(labels, column) - 0.5) for column in zip(*map(features, rows)))
        + 0.5
    )


def execution_group(rank: float, n_rows: int) -> int:
    """Map an ascending rank to its execution group, from 10 (lowest ranks) to 1 (highest)."""
    quantiles = (0.035, 0.087, 0.237, 0.393, 0.529, 0.664, 0.787, 0.862, 0.95)
    return 10 - sum(rank > 1 + (n_rows - 1) * quantile for quantile in quantiles)
