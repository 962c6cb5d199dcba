"""Gradient-boosted decision trees, trained on a bounded sample and evaluated as a column expression."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit

from powermarket.llm.support.calibration import sigmoid

LEARNING_RATE = 0.3
LEAF_PENALTY = 1.0
SPLITS_PER_FEATURE = 24

_TREES_SCHEMA = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree. Node n branches to 2n + 2 if its feature exceeds ``cuts[n]``, otherwise to 2n + 1."""

    features: tuple[int, ...]
    cuts: tuple[float, ...]
    leaves: tuple[float, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of equal-depth trees whose leaf values sum to a margin (raw score)."""

    depth: int
    trees: tuple[Tree, ...]

    def margin(self, features: Column) -> Column:
        """Return the margin for a feature array. The trees are one literal, so adding trees does not grow the plan."""

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["cuts"][node]).cast(
                        "int"
                    )
                )

            return tree["leaves"][
                aggregate(lit([0] * self.depth), lit(0), descend) - (2**self.depth - 1)
            ]

        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )
        return aggregate(trees, lit(0.0), lambda acc, tree: acc + get_leaf_value(tree))

    def margins_of(self, features: np.ndarray) -> np.ndarray:
        """Return the margin for each row of a feature matrix."""
        rows = np.arange(len(features))
        margins = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = (
                    2 * node
                    + 1
                    + (
                        features[rows, np.take(tree.features, node)]
                        > np.take(tree.cuts, node)
                    )
                )
            margins += np.take(tree.leaves, node - (2**self.depth - 1))
        return margins


def fit_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss, taking one Newton step per leaf (Friedman, 2001)."""
    splits = [
        (index, float(threshold))
        for index, column in enumerate(features.T)
        for threshold in _get_candidate_splits(column)
    ]
    goes_right = np.column_stack(
        [features[:, index] > threshold for index, threshold in splits]
    ).astype(float)
    margins, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        split_ids, leaf_ids = _grow_tree(
            goes_right, np.stack([residuals, hessians]), depth
        )
        steps = np.bincount(leaf_ids, residuals, 2**depth) / (
            np.bincount(leaf_ids, hessians, 2**depth) + LEAF_PENALTY
        )
        leaf_values = np.round(LEARNING_RATE * steps, 6)
        margins += leaf_values[leaf_ids]
        trees.append(
            Tree(
                *zip(*(splits[index] for index in split_ids), strict=True),
                tuple(leaf_values.tolist())
            )
        )
    return BoostedTrees(depth, tuple(trees))


def _get_candidate_splits(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    if len(distinct) > SPLITS_PER_FEATURE:
        return np.unique(
            np.quantile(
                values,
                np.linspace(0, 1, SPLITS_PER_FEATURE, endpoint=False),
                method="lower",
            )
        )
    return distinct[: max(len(distinct) - 1, 1)]


def _grow_tree(
    goes_right: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[list[int], np.ndarray]:
    """Grow a tree level by level, returning each node's best split index and each row's leaf index."""
    rows = np.arange(len(goes_right))
    split_ids, node = [], np.zeros(len(rows), int)
    for level in range(depth):
        node_derivatives = np.zeros((2, 2**level, len(rows)))
        node_derivatives[:, node, rows] = derivatives
        right_sums = node_derivatives @ goes_right
        left_sums = node_derivatives.sum(axis=2, keepdims=True) - right_sums
        gains = sum(
            residual**2 / (hessian + LEAF_PENALTY)
            for residual, hessian in (left_sums, right_sums)
        )
        # Round so that equally good splits tie regardless of floating-point summation order.
        best_splits = gains.round(8).argmax(axis=1)
        split_ids += best_splits.tolist()
        node = 2 * node + goes_right[rows, best_splits[node]].astype(int)
    return split_ids, node
