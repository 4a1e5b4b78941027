"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEARNING_RATE = 0.3
L2_PENALTY = 1.0
# Minimum loss reduction and minimum rows per child required to split a node.
MIN_GAIN = 0.05
MIN_LEAF_ROWS = 2

NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("value", "f8"),
    ]
)


class BoostedTrees(NamedTuple):
    """Tree ensemble stored in one node array. Leaves point to themselves to allow fixed-depth vectorised traversal."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds for each row of a ``(rows, features)`` matrix, traversing all trees at once."""
        nodes = self.nodes
        node_indices = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, nodes["feature"][node_indices], axis=1)
                <= nodes["threshold"][node_indices]
            )
            node_indices = np.where(
                left_mask, nodes["left"][node_indices], nodes["right"][node_indices]
            )
        return self.prior + nodes["value"][node_indices].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _sigmoid(self.log_odds(features))


class _Split(NamedTuple):
    feature: int
    threshold: float
    middle_value: float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int],
    num_trees: int = 40,
    max_depth: int = 4,
) -> BoostedTrees:
    """Fit trees by Newton steps on the logistic loss (Chen and Guestrin, 2016).

    The predicted probability is non-decreasing in a feature with constraint 1, non-increasing for -1
    and unconstrained for 0. With no training rows, the model always predicts 0.5.
    """
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), prior)
    sorted_indices = np.argsort(features.T, axis=1, kind="stable")
    nodes, roots = [], []
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        builder = _TreeBuilder(
            features.T.copy(),
            np.array(monotonic_constraints),
            labels - probs,
            probs * (1 - probs),
            nodes,
        )
        roots.append(builder.grow(sorted_indices, max_depth, -np.inf, np.inf))
        log_odds += BoostedTrees(
            np.array(nodes, NODE), np.array(roots[-1:]), max_depth, 0.0
        ).log_odds(features)
    return BoostedTrees(np.array(nodes, NODE), np.array(roots, int), max_depth, prior)


class _TreeBuilder(NamedTuple):
    """Appends one tree to ``nodes``. ``sorted_indices[i]`` holds a node's row indices sorted by feature ``i``."""

    columns: np.ndarray
    directions: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray
    nodes: list[tuple]

    def grow(
        self,
        sorted_indices: np.ndarray,
        max_depth: int,
        min_value: float,
        max_value: float,
    ) -> int:
        """Add a subtree with leaf weights clipped to ``[min_value, max_value]`` and return its root index."""
        node_index = len(self.nodes)
        newton_step = self.residuals[sorted_indices[0]].sum() / (
            self.curvatures[sorted_indices[0]].sum() + L2_PENALTY
        )
        self.nodes.append(
            (
                0,
                0.0,
                node_index,
                node_index,
                LEARNING_RATE * np.clip(newton_step, min_value, max_value),
            )
        )
        split = (
            self._best_split(sorted_indices, min_value, max_value)
            if max_depth and sorted_indices.shape[1] >= 2 * MIN_LEAF_ROWS
            else None
        )
        if split is None:
            return node_index

        # Enforce monotonicity on a constrained feature by bounding each subtree's leaf weights at the midpoint.
        lower_range = (min_value, split.middle_value)
        upper_range = (split.middle_value, max_value)
        full_range = (min_value, max_value)
        left_bounds, right_bounds = {
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
            0: (full_range, full_range),
        }[self.directions[split.feature]]
        left_mask = (self.columns[split.feature] <= split.threshold)[sorted_indices]
        left_child = self.grow(
            sorted_indices[left_mask].reshape(len(sorted_indices), -1),
            max_depth - 1,
            *left_bounds,
        )
        right_child = self.grow(
            sorted_indices[~left_mask].reshape(len(sorted_indices), -1),
            max_depth - 1,
            *right_bounds,
        )
        self.nodes[node_index] = (
            split.feature,
            split.threshold,
            left_child,
            right_child,
            0.0,
        )
        return node_index

    def _best_split(
        self, sorted_indices: np.ndarray, min_value: float, max_value: float
    ) -> _Split | None:
        def compute_weight_and_gain(
            residual_sum: np.ndarray, hessian_sum: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            weight = np.clip(
                residual_sum / (hessian_sum + L2_PENALTY), min_value, max_value
            )
            return weight, weight * (
                residual_sum - weight * (hessian_sum + L2_PENALTY) / 2
            )

        residual_sum = self.residuals[sorted_indices].cumsum(axis=1)
        hessian_sum = self.curvatures[sorted_indices].cumsum(axis=1)
        left_weight, left_gain = compute_weight_and_gain(residual_sum, hessian_sum)
        right_weight, right_gain = compute_weight_and_gain(
            residual_sum[:, -1:] - residual_sum, hessian_sum[:, -1:] - hessian_sum
        )
        sorted_values = np.take_along_axis(self.columns, sorted_indices, axis=1)
        is_valid = (sorted_values < np.roll(sorted_values, -1, axis=1)) & (
            self.directions[:, None] * (right_weight - left_weight) >= 0
        )
        is_valid[:, : MIN_LEAF_ROWS - 1] = is_valid[:, -MIN_LEAF_ROWS:] = False
        gain = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0.0)

        feature, split_index = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_index] < MIN_GAIN:
            return None
        midpoint = (
            left_weight[feature, split_index] + right_weight[feature, split_index]
        ) / 2
        return _Split(
            feature,
            sorted_values[feature, split_index : split_index + 2].mean(),
            midpoint,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
