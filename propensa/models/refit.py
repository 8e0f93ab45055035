"""Lightweight retraining: keep a model's splits and refit its leaf values on new labels.

A tree's new values depend on those of all preceding trees, so each tree needs one pass over the data.
To keep those passes cheap, leaf assignments are computed once and packed into blocks of a few
thousand rows that hold only labels, margins and leaf positions: about one byte per row per tree.
Each pass shuffles three partial sums per leaf per task and collects their totals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propensa.models.scoring import labelled_inputs
from propensa.models.trees import Tree, as_inputs, sigmoid, split_features
from propensa.runtime import collect_small, materialize, register_pickle_by_value
from propensa.sources.tables import build_columns_ddl

LEARNING_RATE = 0.05

# Added to each leaf's Hessian sum, which shrinks the values of small leaves towards zero.
LEAF_L2_PENALTY = 1.0

# Margins are updated and checkpointed after this many trees.
TREES_PER_CHECKPOINT = 24

_BLOCK_SCHEMA = "labels binary, margins binary, leaves array<binary>"
_SUM_COLUMNS = ("n_rows", "residual", "weight")

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RefittedTree:
    """A tree with refitted leaf values and its leaf row counts, indexed by node position."""

    tree: Tree
    n_rows: Sequence[int]


def refit_leaves(
    cleaned_df: DataFrame, trees: Sequence[Tree], learning_rate: float = LEARNING_RATE
) -> list[RefittedTree]:
    """Refit the leaf values of ``trees`` in order, taking one Newton step per tree on the labelled rows."""
    blocks_df = materialize(_build_leaf_blocks(cleaned_df, trees))
    refitted, pending_values = [], []
    for tree in trees:
        if len(pending_values) == TREES_PER_CHECKPOINT:
            blocks_df = materialize(_update_margins(blocks_df, pending_values))
            pending_values = []
        n_rows, residual, hessian = _leaf_sums(
            blocks_df, pending_values, len(tree.nodes)
        )
        leaf_values = learning_rate * residual / (LEAF_L2_PENALTY + hessian)
        pending_values = [*pending_values, leaf_values]
        refitted.append(
            RefittedTree(
                tree.with_leaf_values(leaf_values.tolist()), n_rows.astype(int).tolist()
            )
        )
    return refitted


def _build_leaf_blocks(cleaned_df: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Pack the labelled rows into blocks with zero margins and one ``leaves`` entry per tree."""
    feature_names = split_features(trees)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs, n_rows = as_inputs(feature_names, batch.columns[1:]), batch.num_rows
            leaves = [np.broadcast_to(tree.leaves(inputs), n_rows) for tree in trees]
            yield _pack_block(
                batch["label"].to_numpy().astype(np.int8), np.zeros(n_rows), leaves
            )

    return labelled_inputs(cleaned_df.filter("label IS NOT NULL"), trees).mapInArrow(
        assign_leaves, _BLOCK_SCHEMA
    )


def _update_margins(
    blocks_df: DataFrame, pending_values: Sequence[np.ndarray]
) -> DataFrame:
    """Add the leading trees' ``pending_values`` to the margins and drop those trees from the blocks."""
    return blocks_df.mapInArrow(
        lambda batches: (
            _pack_block(*block) for block in _unpack_blocks(batches, pending_values)
        ),
        _BLOCK_SCHEMA,
    )


def _leaf_sums(
    blocks_df: DataFrame, pending_values: Sequence[np.ndarray], n_nodes: int
) -> np.ndarray:
    """Sum row counts, residuals and Hessians per node of the next tree, after applying ``pending_values``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUM_COLUMNS), n_nodes))
        for labels, margins, (leaf_positions,) in _unpack_blocks(
            batches, pending_values
        ):
            p = sigmoid(margins)
            sums += [
                np.bincount(leaf_positions, weights, n_nodes)
                for weights in (None, labels - p, p * (1 - p))
            ]
        yield pa.record_batch(
            {"node": np.arange(n_nodes), **dict(zip(_SUM_COLUMNS, sums))}
        )

    sliced_df = blocks_df.selectExpr(
        "labels", "margins", f"slice(leaves, 1, {len(pending_values) + 1}) AS leaves"
    )
    partial_sums_df = sliced_df.mapInArrow(
        sum_partition, f"node long, {build_columns_ddl(_SUM_COLUMNS, 'double')}"
    )
    totals = np.zeros((len(_SUM_COLUMNS), n_nodes))
    for node, *sums in collect_small(
        partial_sums_df.groupBy("node").sum(*_SUM_COLUMNS), n_nodes
    ):
        totals[:, node] = sums
    return totals


def _pack_block(
    labels: np.ndarray, margins: np.ndarray, leaves: Sequence[np.ndarray]
) -> pa.RecordBatch:
    packed = [leaf_positions.tobytes() for leaf_positions in leaves]
    return pa.record_batch(
        {
            "labels": [labels.tobytes()],
            "margins": [margins.tobytes()],
            "leaves": [packed],
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], pending_values: Sequence[np.ndarray]
) -> Iterator[tuple]:
    """Yield each block's labels, margins with ``pending_values`` applied, and remaining trees' leaf positions."""
    for batch in batches:
        for block in batch.to_pylist():
            labels, margins = np.frombuffer(block["labels"], np.int8), np.frombuffer(
                block["margins"]
            )
            leaves = [
                np.frombuffer(packed, f"i{len(packed) // len(labels)}")
                for packed in block["leaves"]
            ]
            for leaf_values, leaf_positions in zip(pending_values, leaves):
                margins = margins + leaf_values.take(leaf_positions)
            yield labels, margins, leaves[len(pending_values) :]
