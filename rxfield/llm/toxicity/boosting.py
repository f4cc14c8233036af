"""Gradient-boosted trees for binary classification, with isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2 = 1.0
_FEATURE_FRACTION = 0.5
# Minimum log-likelihood gain for a split; prevents overfitting to individual examples.
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row; node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each feature row."""
        margins = np.full(len(examples), self.base)
        rows = np.arange(len(examples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(examples), np.int64)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (examples[rows, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return margins


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> TreeEnsemble:
    """Fit trees by Newton boosting on the logistic loss, sampling half the features per tree."""
    bin_edges = np.array([_cut_points(column) for column in examples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, examples.T)]
    )
    base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    margins = np.full(len(labels), base_margin)
    rng = np.random.default_rng(0)
    features = np.zeros((n_trees, 2**depth - 1), np.int64)
    thresholds = np.zeros(features.shape)
    leaves = np.zeros((n_trees, 2**depth))
    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(bins))[
            : int(np.ceil(_FEATURE_FRACTION * len(bins)))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for level in range(depth):
            best_index, split_bin = _best_splits(
                bins[sampled_features], nodes, 2**level, residuals, hessians
            )
            feature = sampled_features[best_index]
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            features[tree, level_slice], thresholds[tree, level_slice] = (
                feature,
                bin_edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        leaf_hessians = np.bincount(nodes, hessians, 2**depth) + _L2
        leaves[tree] = (
            learning_rate * np.bincount(nodes, residuals, 2**depth) / leaf_hessians
        )
        margins += leaves[tree, nodes]
    return TreeEnsemble(base_margin, features, thresholds, leaves)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators (PAVA) and return its knots."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for value, positives, count in zip(values, np.bincount(inverse, labels), counts):
        lower_bound = value
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            lower_bound, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((lower_bound, value, positives, count))
    knots = {
        bound: positives / count
        for *bounds, positives, count in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-margins))


def _cut_points(values: np.ndarray) -> np.ndarray:
    """Return split thresholds at the midpoints between distinct values.

    The last threshold is infinite and routes every example to the left child.
    """
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed left for each node in a level."""
    shape = n_nodes, len(bins), _NUM_BINS
    flat_indices = (
        (nodes * len(bins) + np.arange(len(bins))[:, None]) * _NUM_BINS + bins
    ).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_indices, np.tile(values, len(bins)), np.prod(shape)
        )
        return histogram.reshape(shape).cumsum(axis=2)

    left_residual = cumulative_histogram(residuals)
    left_hessian = cumulative_histogram(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_residual**2 / (left_hessian + _L2) + right_residual**2 / (
        right_hessian + _L2
    )
    gains = (scores - scores[..., -1:]).reshape(n_nodes, -1) / 2
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) >= _MIN_GAIN, split_bin, _NUM_BINS - 1)
