"""Reason codes: the features that raise a row's score, derived from its decision path in each tree.

A node's expected value is the mean leaf value of the training rows that pass through it. Each split
on a path attributes the change in expected value to its split feature. A path's contributions depend
only on its leaf, so they are precomputed per leaf and then looked up for each row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensa.models.scoring import labelled_inputs, model_inputs
from propensa.models.trees import Tree, as_inputs, margins, sigmoid, split_features
from propensa.operators.cleaning import ROW_KEYS, align_columns
from propensa.runtime import collect_small
from propensa.schema import MODEL_COLUMNS

N_REASONS = 3

# Smaller contributions are treated as rounding noise and not reported.
MIN_CONTRIBUTION = 0.000001

_REASON_SCHEMA = "row_id bigint, period_no int, score double, place int, feature string, contribution double"


def top_reasons(
    cleaned_df: DataFrame,
    train_df: DataFrame,
    trees: Sequence[Tree],
    top_n: int = N_REASONS,
) -> DataFrame:
    """Return each row's ``score`` and top positive contributions, breaking ties by feature name.

    The scored rows are not shuffled.
    """
    feature_names = split_features(trees)
    contributions = [
        _leaf_contributions(tree, counts)
        for tree, counts in zip(trees, _leaf_row_counts(train_df, trees))
    ]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = as_inputs(feature_names, batch.columns[len(ROW_KEYS) :])
            totals = np.zeros((len(feature_names), len(batch)))
            for tree, by_feature in zip(trees, contributions):
                leaves = tree.leaves(inputs).astype(np.intp)
                for name, by_leaf in by_feature.items():
                    totals[feature_names.index(name)] += by_leaf[leaves]
            top_features = np.argsort(-totals, axis=0, kind="stable")[:top_n]
            ranks, row_indices = np.nonzero(
                np.take_along_axis(totals, top_features, axis=0) > MIN_CONTRIBUTION
            )
            yield pa.record_batch(
                {
                    **{key: batch[key].take(row_indices) for key in ROW_KEYS},
                    "score": sigmoid(margins(trees, inputs, len(batch)))[row_indices],
                    "place": pa.array(ranks + 1, pa.int32()),
                    "feature": pa.array(feature_names, pa.string()).take(
                        top_features[ranks, row_indices]
                    ),
                    "contribution": totals[
                        top_features[ranks, row_indices], row_indices
                    ],
                }
            )

    inputs_df = align_columns(
        model_inputs(cleaned_df).select(*ROW_KEYS, *MODEL_COLUMNS),
        feature_names,
        ROW_KEYS,
    )
    return inputs_df.mapInArrow(explain_batches, _REASON_SCHEMA)


def _leaf_row_counts(train_df: DataFrame, trees: Sequence[Tree]) -> list[np.ndarray]:
    """Count the training rows in each leaf, returning one array per tree indexed by node position."""
    feature_names = split_features(trees)
    end_offsets = np.cumsum([len(tree.nodes) for tree in trees])

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_offsets[-1], np.int64)
        for batch in batches:
            inputs = as_inputs(feature_names, batch.columns[1:])
            for tree, node_counts in zip(trees, np.split(counts, end_offsets[:-1])):
                node_counts += np.bincount(
                    np.broadcast_to(tree.leaves(inputs), len(batch)),
                    minlength=len(node_counts),
                )
        yield pa.record_batch({"node": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = labelled_inputs(train_df, trees).mapInArrow(
        count_leaf_rows, "node long, n long"
    )
    totals = np.zeros(end_offsets[-1])
    for node, n_rows in collect_small(
        partial_counts_df.groupBy("node").agg(F.sum("n")), len(totals)
    ):
        totals[node] = n_rows
    return np.split(totals, end_offsets[:-1])


def _leaf_contributions(tree: Tree, leaf_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each split feature's cumulative contribution along the path to every node."""
    counts = leaf_counts.copy()
    value_sums = leaf_counts * [node.leaf_value or 0.0 for node in tree.nodes]
    edges = list(_iter_edges(tree, 0))
    for parent, child in reversed(edges):
        counts[parent] += counts[child]
        value_sums[parent] += value_sums[child]

    node_values = value_sums / np.maximum(counts, 1)
    feature_names = sorted(tree.features)
    contributions = np.zeros((len(feature_names), len(tree.nodes)))
    for parent, child in edges:
        if tree.nodes[child].feature is None:
            node_values[child] = tree.nodes[child].leaf_value
        elif counts[child] == 0:
            node_values[child] = node_values[parent]
        contributions[:, child] = contributions[:, parent]
        contributions[feature_names.index(tree.nodes[parent].feature), child] += (
            node_values[child] - node_values[parent]
        )
    return dict(zip(feature_names, contributions))


def _iter_edges(tree: Tree, position: int) -> Iterator[tuple[int, int]]:
    """Yield the (parent, child) edges of the subtree rooted at ``position``, in pre-order."""
    node = tree.nodes[position]
    if node.feature is not None:
        for child in dict.fromkeys((node.yes_pos, node.no_pos, node.missing_pos)):
            yield position, child
            yield from _iter_edges(tree, child)
