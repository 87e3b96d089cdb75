"""Gradient-boosted trees over small integer features, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# Features are integers in [0, NUM_BINS), so they serve directly as histogram bin indices.
NUM_BINS = 64

_L2_REGULARIZATION = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n+1``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's raw margin, the sum of its leaf values across all trees."""
        tree_ids = np.arange(len(self.leaves))
        n_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_ids)), dtype=np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_leaves].sum(axis=1)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each sample."""
        return _sigmoid(self.slope * self.margins(samples) + self.intercept)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out samples with Platt scaling (Platt, 1999)."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([self.margins(samples), np.ones(len(samples))])
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(inputs @ coefs)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
        return replace(self, slope=coefs[0], intercept=coefs[1])


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit a binary classifier, minimizing logistic loss with one Newton step per tree."""
    n_leaves = 2**depth
    features, thresholds = np.zeros((2, trees, n_leaves), dtype=np.intp)
    leaves = np.zeros((trees, n_leaves))
    margins = np.zeros(len(samples))
    for tree in range(trees):
        probs = _sigmoid(margins)
        derivatives = labels - probs, probs * (1 - probs)
        nodes = np.ones(len(samples), dtype=np.intp)
        for level_start in 2 ** np.arange(depth):
            level = np.s_[tree, level_start : 2 * level_start]
            features[level], thresholds[level] = _find_best_splits(
                samples, nodes - level_start, level_start, *derivatives
            )
            values = samples[np.arange(len(samples)), features[tree, nodes]]
            nodes = 2 * nodes + (values > thresholds[tree, nodes])
        gradient, hessian = (
            np.bincount(nodes - n_leaves, x, n_leaves) for x in derivatives
        )
        leaves[tree] = learning_rate * gradient / (hessian + _L2_REGULARIZATION)
        margins += leaves[tree, nodes - n_leaves]
    return BoostedTrees(features, thresholds, leaves)


def _find_best_splits(
    samples: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the feature and threshold with the highest gain for every node in a tree level."""
    n_features = samples.shape[1]
    bins = (
        (nodes[:, None] * n_features + np.arange(n_features)) * NUM_BINS + samples
    ).ravel()

    def sum_left_right(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bins, np.repeat(weights, n_features), n_nodes * n_features * NUM_BINS
        )
        left = histogram.reshape(n_nodes, n_features, NUM_BINS).cumsum(axis=2)
        return np.stack([left, left[..., -1:] - left])

    gains = (
        sum_left_right(gradients) ** 2 / (sum_left_right(hessians) + _L2_REGULARIZATION)
    ).sum(axis=0)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
