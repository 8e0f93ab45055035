"""Boosted tree data structures and their vectorized evaluation on a batch of rows within a task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from propensa.runtime import register_pickle_by_value

# A batch of model inputs keyed by feature name. A scalar represents a constant column.
ModelInputs = Mapping[str, np.ndarray | np.float64]

register_pickle_by_value(__name__)


class Node(NamedTuple):
    """A leaf with only ``leaf_value`` set, or a split that routes each row to a child node."""

    feature: str | None = None
    threshold: float | None = None
    yes_pos: int | None = None
    no_pos: int | None = None
    missing_pos: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as a flat tuple of nodes; position 0 is the root."""

    tree_no: int
    nodes: tuple[Node, ...]

    @cached_property
    def features(self) -> frozenset[str]:
        """The features that the tree splits on."""
        return frozenset(
            node.feature for node in self.nodes if node.feature is not None
        )

    @cached_property
    def leaf_positions(self) -> tuple[int, ...]:
        """The positions of the leaves."""
        return tuple(
            position for position, node in enumerate(self.nodes) if node.feature is None
        )

    def with_leaf_values(self, values: Sequence[float]) -> "Tree":
        """Return a copy with new leaf values; ``values`` must have one entry per node."""
        nodes = (
            Node(leaf_value=value) if node.feature is None else node
            for node, value in zip(self.nodes, values)
        )
        return Tree(self.tree_no, tuple(nodes))

    def leaves(self, inputs: ModelInputs, position: int = 0) -> np.ndarray:
        """Return the position of the leaf that each row reaches.

        Each split is evaluated on a whole column and selects its branch arithmetically, which is
        several times faster in NumPy than traversing the tree per row.
        """
        node = self.nodes[position]
        if node.feature is None:
            return self._position_type(position)
        column = inputs[node.feature]
        yes_leaves = self.leaves(inputs, node.yes_pos)
        no_leaves = self.leaves(inputs, node.no_pos)
        # Both comparisons are false for NaN, so missing values take the branch in the sum's first term.
        if node.missing_pos == node.yes_pos:
            return yes_leaves + (column >= node.threshold) * (no_leaves - yes_leaves)
        selected_leaves = no_leaves + (column < node.threshold) * (
            yes_leaves - no_leaves
        )
        if node.missing_pos == node.no_pos:
            return selected_leaves
        return np.where(
            np.isnan(column), self.leaves(inputs, node.missing_pos), selected_leaves
        )

    def values(self, inputs: ModelInputs) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        return self._leaf_values.take(self.leaves(inputs))

    @cached_property
    def _leaf_values(self) -> np.ndarray:
        return np.array([node.leaf_value or 0.0 for node in self.nodes])

    @cached_property
    def _position_type(self) -> type:
        return np.min_scalar_type(-len(self.nodes)).type


def split_features(trees: Sequence[Tree]) -> list[str]:
    """Return the sorted names of all features that the trees split on."""
    return sorted(set().union(*(tree.features for tree in trees)))


def as_inputs(feature_names: Sequence[str], columns: Sequence[pa.Array]) -> ModelInputs:
    """Convert Arrow columns to float64 NumPy arrays, with NaN for null and 0/1 for booleans."""
    float_columns = (column.cast(pa.float64(), safe=False) for column in columns)
    return {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(feature_names, float_columns)
    }


def margins(trees: Sequence[Tree], inputs: ModelInputs, n_rows: int) -> np.ndarray:
    """Sum each row's leaf values in tree order, so identical inputs produce exactly equal margins."""
    total = np.zeros(n_rows)
    for tree in trees:
        total += tree.values(inputs)
    return total


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Apply the logistic function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))
