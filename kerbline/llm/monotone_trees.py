"""Gradient-boosted classification trees with monotonic constraints, stored as flat node arrays.

Each tree is a complete binary tree in level order, so the children of node i are 2i + 1 and 2i + 2.
Prediction is vectorized across all rows and trees, with one step per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kerbline.llm.learning import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters.

    Split candidates come from `bins` quantile bins. A split requires a gain of at least `min_gain`
    and at least `min_leaf_rows` rows in each child.
    """

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    l2: float = 1.0
    bins: int = 256
    min_leaf_rows: int = 3
    min_gain: float = 0.5


@dataclass(frozen=True)
class MonotoneEnsemble:
    """Node arrays with one row per tree. Values above a node's threshold go to its right child."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int32)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[row, self.features[tree, node]] > self.thresholds[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return sigmoid(self.leaves[tree, node - num_internal_nodes].sum(axis=1))


def fit(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> MonotoneEnsemble:
    """Fit an ensemble by Newton boosting on the log loss. With no samples, it always predicts 0.5.

    `constraints` has one monotonic constraint per feature: 1 makes the predicted probability
    non-decreasing in that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    num_internal_nodes = (1 << config.depth) - 1
    ensemble = MonotoneEnsemble(
        np.zeros((config.trees, num_internal_nodes), np.int32),
        np.full((config.trees, num_internal_nodes), np.inf),
        np.zeros((config.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return ensemble
    bin_edges = np.quantile(samples, np.arange(1, config.bins) / config.bins, axis=0)
    binned = np.column_stack(
        [np.searchsorted(*feature) for feature in zip(bin_edges.T, samples.T)]
    )
    margins = np.zeros(len(samples))

    for tree in range(config.trees):
        predicted = sigmoid(margins)
        grad_stats = np.stack(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(samples))]
        )
        # Each node holds its sample indices and the value bounds imposed by its ancestors' splits.
        nodes = [(np.arange(len(samples)), (-np.inf, np.inf))]
        for node in range(num_internal_nodes):
            indices, bounds = nodes[node]
            split = _find_best_split(
                binned[indices], grad_stats[:, indices], bounds, constraints, config
            )
            if split is None:
                nodes += [(indices, bounds), (indices[:0], bounds)]
                continue
            feature, split_bin, midpoint = split
            goes_right = binned[indices, feature] > split_bin
            left = indices[~goes_right]
            right = indices[goes_right]
            threshold = (
                samples[left, feature].max() + samples[right, feature].min()
            ) / 2
            ensemble.features[tree, node], ensemble.thresholds[tree, node] = (
                feature,
                threshold,
            )
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {1: (lower, upper), 0: (bounds, bounds), -1: (upper, lower)}
            nodes += zip((left, right), child_bounds[constraints[feature]])
        for leaf, (indices, bounds) in enumerate(nodes[num_internal_nodes:]):
            value, _ = _leaf_value_and_gain(
                grad_stats[:, indices].sum(axis=1), bounds, config.l2
            )
            ensemble.leaves[tree, leaf] = config.rate * value
            margins[indices] += config.rate * value
    return ensemble


def _find_best_split(
    binned: np.ndarray,
    grad_stats: np.ndarray,
    bounds: tuple[float, float],
    constraints: Sequence[int],
    config: BoostingConfig,
) -> tuple[int, int, float] | None:
    """Return the best split's feature, last left bin and midpoint of the child values, or None."""
    histograms = [
        [np.bincount(bins, stat, config.bins) for bins in binned.T]
        for stat in grad_stats
    ]
    left = np.cumsum(histograms, axis=2)
    parent = left[:, :, -1:]
    right = parent - left
    left_value, left_gain = _leaf_value_and_gain(left, bounds, config.l2)
    right_value, right_gain = _leaf_value_and_gain(right, bounds, config.l2)
    gain = left_gain + right_gain - _leaf_value_and_gain(parent, bounds, config.l2)[1]
    gain[np.minimum(left[2], right[2]) < max(config.min_leaf_rows, 1)] = -np.inf
    gain[np.array(constraints)[:, None] * (right_value - left_value) < 0] = -np.inf
    best = np.unravel_index(gain.argmax(), gain.shape)
    if gain[best] < config.min_gain:
        return None
    return int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2


def _leaf_value_and_gain(
    grad_stats: np.ndarray, bounds: tuple[float, float], l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within `bounds` and the resulting loss reduction.

    The first two entries of `grad_stats` are the summed residuals (negative gradients) and Hessians.
    """
    residual = grad_stats[0]
    hessian = grad_stats[1] + l2
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - 0.5 * hessian * value)
