"""Gradient-boosted trees for binary classification with monotonic constraints, stored in flat arrays.

Trees are built from gradient histograms of the logistic loss. A split on a constrained feature is allowed only if its
child values are ordered in the required direction, and the midpoint of those values then bounds both subtrees. This
makes every tree, and therefore the ensemble, monotonic in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with its nodes stored in parallel arrays.

    A row moves to node ``left`` if its ``feature`` value is at most ``threshold``, and to ``left + 1`` otherwise. A
    leaf's ``left`` points to itself and its threshold is infinite, so all rows can take the same number of steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of class 1. Traversal is vectorised over rows and trees, one level per step."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a boosted ensemble to 0/1 labels.

    ``constraints`` has one monotonic constraint per feature: 1 for non-decreasing probability, -1 for non-increasing
    and 0 for unconstrained. With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    nodes, roots = [], []
    if len(labels):
        builder = _TreeBuilder(features, np.array(constraints), settings)
        margins = np.full(len(labels), bias)
        for _ in range(settings.trees):
            probabilities = _sigmoid(margins)
            roots.append(len(nodes))
            margins += builder.add_tree(
                nodes, labels - probabilities, probabilities * (1 - probabilities)
            )
    feature, threshold, left, value = np.array(nodes, float).reshape(-1, 4).T
    return Forest(
        bias,
        settings.depth,
        np.array(roots, int),
        feature.astype(int),
        threshold,
        left.astype(int),
        value,
    )


class _TreeBuilder:
    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingParams
    ):
        self._settings = settings
        self._directions = constraints
        self._cuts = [
            _compute_bin_edges(column, settings.bins) for column in features.T
        ]
        self._bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )

    def add_tree(
        self, nodes: list[tuple], residuals: np.ndarray, hessians: np.ndarray
    ) -> np.ndarray:
        """Append a tree's ``(feature, threshold, left, value)`` nodes and return its prediction per training row."""
        predictions = np.empty(len(residuals))
        stack = [(len(nodes), np.arange(len(residuals)), 0, -np.inf, np.inf)]
        nodes.append(())
        while stack:
            node, rows, depth, low, high = stack.pop()
            residual = residuals[rows]
            hessian = hessians[rows]
            split = (
                self._best_split(rows, residual, hessian, low, high)
                if depth < self._settings.depth
                else None
            )
            if split is None:
                value = (
                    self._settings.learning_rate
                    * self._leaf(residual.sum(), hessian.sum(), low, high)[0]
                )
                nodes[node], predictions[rows] = (0, np.inf, node, value), value
                continue
            feature, split_bin, midpoint = split
            nodes[node] = (feature, self._cuts[feature][split_bin], len(nodes), 0.0)
            direction = self._directions[feature]
            child_bounds = (
                [(low, midpoint), (midpoint, high)][::direction]
                if direction
                else [(low, high)] * 2
            )
            left_mask = self._bins[rows, feature] <= split_bin
            for child_rows, bounds in zip(
                (rows[left_mask], rows[~left_mask]), child_bounds
            ):
                stack.append((len(nodes), child_rows, depth + 1, *bounds))
                nodes.append(())
        return predictions

    def _best_split(
        self,
        rows: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and child value midpoint of the highest-gain split, or None if no split has gain."""
        n_features = self._bins.shape[1]
        n_bins = self._settings.bins
        flat_bins = (self._bins[rows] + n_bins * np.arange(n_features)).ravel()
        left_count, left_residual, left_hessian = (
            np.bincount(flat_bins, weights, n_features * n_bins)
            .reshape(n_features, n_bins)
            .cumsum(axis=1)
            for weights in (
                None,
                np.repeat(residual, n_features),
                np.repeat(hessian, n_features),
            )
        )
        left_value, left_gain = self._leaf(left_residual, left_hessian, low, high)
        right_value, right_gain = self._leaf(
            residual.sum() - left_residual, hessian.sum() - left_hessian, low, high
        )
        gain = (
            left_gain
            + right_gain
            - self._leaf(residual.sum(), hessian.sum(), low, high)[1]
        )
        gain[
            np.minimum(left_count, len(rows) - left_count)
            < max(1, self._settings.min_leaf_rows)
        ] = 0
        gain[self._directions[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gain[best] > 1e-6
            else None
        )

    def _leaf(
        self, residual_sum: np.ndarray, hessian_sum: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf value clipped to ``[low, high]``, and its gain (twice the loss reduction)."""
        regularized_hessian = hessian_sum + self._settings.l2
        value = np.clip(residual_sum / regularized_hessian, low, high)
        return value, value * (2 * residual_sum - regularized_hessian * value)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` edges, each midway between two values: half at quantiles, half in the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, n_bins // 2, endpoint=False), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 2 - 1]
    edge_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
