"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 256
_LEARNING_RATE = 0.2
_L2_REGULARISATION = 1.0
_MIN_LEAF_WEIGHT = 0.1


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, with nodes in breadth-first order.

    Node ``n`` sends a row to node ``2n + 2`` if its ``feature`` exceeds its ``threshold``, and to
    ``2n + 1`` otherwise. The log odds are ``prior`` plus the ``leaf`` value reached in each tree.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1, traversing all trees one level at a time."""
        num_trees, num_internal_nodes = self.feature.shape
        rows = np.arange(len(features))[:, None]
        trees = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = features[rows, self.feature[trees, node]]
            node = 2 * node + 1 + (values > self.threshold[trees, node])
        return _sigmoid(
            self.prior + self.leaf[trees, node - num_internal_nodes].sum(axis=1)
        )

    def probability_sql(self, columns: Sequence[str]) -> str:
        """Build a Spark SQL expression for the class 1 probability, given one column per feature."""
        num_trees, num_internal_nodes = self.feature.shape

        def subtree_sql(tree: int, node: int) -> str:
            if node >= num_internal_nodes:
                return f"{self.leaf[tree, node - num_internal_nodes]}D"
            left = subtree_sql(tree, 2 * node + 1)
            threshold = self.threshold[tree, node]
            if np.isinf(threshold):
                return left
            condition = f"{columns[self.feature[tree, node]]} > {threshold}D"
            return f"if({condition}, {subtree_sql(tree, 2 * node + 2)}, {left})"

        terms = [f"{self.prior}D", *(subtree_sql(tree, 0) for tree in range(num_trees))]
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    feature_fraction: float = 1.0,
) -> Forest:
    """Fit the ensemble by Newton boosting on the logistic loss. With no rows, it predicts 0.5.

    Each tree samples a random ``feature_fraction`` of the features, so the ensemble uses all of a
    group of correlated features instead of only the first.
    """
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    edges = np.array([_bin_edges(column) for column in features.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)], 1
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_internal_nodes = 2**depth - 1
    feature = np.zeros((trees, num_internal_nodes), np.intp)
    threshold = np.zeros((trees, num_internal_nodes))
    leaf = np.zeros((trees, num_internal_nodes + 1))
    log_odds = np.full(len(labels), prior)
    rows = np.arange(len(labels))
    for tree in range(trees):
        probability = _sigmoid(log_odds)
        residual, hessian = labels - probability, probability * (1 - probability)
        node_index = np.zeros(len(labels), np.intp)
        sampled_features = rng.permutation(num_features)[
            : max(round(feature_fraction * num_features), 1)
        ]
        for num_nodes in 2 ** np.arange(depth):
            best_features, last_left_bin = _find_best_splits(
                bins[:, sampled_features], node_index, num_nodes, residual, hessian
            )
            split_features = sampled_features[best_features]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            feature[tree, level], threshold[tree, level] = (
                split_features,
                edges[split_features, last_left_bin],
            )
            node_index = 2 * node_index + (
                bins[rows, split_features[node_index]] > last_left_bin[node_index]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_index, values, num_internal_nodes + 1)
            for values in (residual, hessian)
        )
        leaf[tree] = (
            _LEARNING_RATE * residual_sums / (hessian_sums + _L2_REGULARISATION)
        )
        log_odds += leaf[tree, node_index]
    return Forest(prior, feature, threshold, leaf)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin; the last is infinity.

    Each equal-frequency chunk of the sorted values gets one edge, at the midpoint of its widest
    gap. A split between two well-separated classes then has a margin on both sides.
    """
    sorted_values = np.sort(values)
    gaps = np.diff(sorted_values)
    chunks = np.array_split(np.arange(len(gaps)), _BINS - 1)
    max_gap_indices = np.array(
        [chunk[gaps[chunk].argmax()] for chunk in chunks if gaps[chunk].any()], int
    )
    edges = sorted_values[max_gap_indices] + gaps[max_gap_indices] / 2
    return np.pad(edges, (0, _BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_index: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left for each node in a level.

    If no split has a positive gain, all bins go left.
    """
    num_features = bins.shape[1]
    flat_index = (
        (node_index[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()

    def sum_left_and_right(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_index,
            np.repeat(values, num_features),
            num_nodes * num_features * _BINS,
        )
        left = histogram.reshape(num_nodes, num_features, _BINS).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    residual_sums = sum_left_and_right(residual)
    hessian_sums = sum_left_and_right(hessian)
    split_score = (residual_sums**2 / (hessian_sums + _L2_REGULARISATION)).sum(axis=0)
    gain = np.where(
        hessian_sums.min(axis=0) >= _MIN_LEAF_WEIGHT,
        split_score - split_score[:, :, -1:],
        0,
    )
    gain = gain.reshape(num_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), _BINS - 1), _BINS
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
