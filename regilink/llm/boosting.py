"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_weight: float = 0.2


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per row, in which node ``i`` has children ``2i + 1``, ``2i + 2``.

    A sample goes to the right child if its feature value exceeds the threshold. Nodes with no
    useful split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        n_trees, n_internal_nodes = self.features.shape
        tree_idx = np.arange(n_trees)
        sample_idx = np.arange(len(samples))[:, None]
        node_idx = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            go_right = (
                samples[sample_idx, self.features[tree_idx, node_idx]]
                > self.thresholds[tree_idx, node_idx]
            )
            node_idx = 2 * node_idx + 1 + go_right
        return logistic(
            self.prior + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the upper edges of quantile bins, each midway between two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    edge_idx = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins)
    )
    edge_idx = edge_idx[edge_idx < len(distinct) - 1]
    edges = (distinct[edge_idx] + distinct[edge_idx + 1]) / 2
    return np.pad(edges, (0, n_bins - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    grad_hess: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the left child's last bin for each node in a level.

    ``grad_hess`` holds the gradients and Hessians. The highest bin index means no split.
    """
    cells = node_idx * params.bins + binned
    histograms = np.array(
        [[np.bincount(c, w, n_nodes * params.bins) for c in cells] for w in grad_hess]
    )
    left = (
        histograms.reshape(2, len(binned), n_nodes, params.bins)
        .swapaxes(1, 2)
        .cumsum(axis=3)
    )
    total = left[..., -1:]
    right = total - left

    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.ridge)

    is_valid = np.minimum(left[1], right[1]) >= params.min_leaf_weight
    gains = np.where(
        is_valid, score_leaf(left) + score_leaf(right) - score_leaf(total), 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), params.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, params.bins - 1)


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> FlatTrees:
    """Fit trees by Newton boosting on the log loss. With no samples, the model predicts 0.5.

    Each tree is trained on a random half of the features, so the model does not rely on a single
    feature when several are predictive.
    """
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = params.trees, 2**params.depth - 1
    model = FlatTrees(
        np.zeros(shape, np.intp),
        np.zeros(shape),
        np.zeros((params.trees, 2**params.depth)),
        prior,
    )
    margins = np.full(len(labels), prior)
    sample_idx = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree_idx in range(params.trees):
        probs = logistic(margins)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        feature_subset = rng.permutation(len(edges))[: (len(edges) + 1) // 2]
        node_idx = np.zeros(len(labels), np.intp)
        for n_nodes in (2**level for level in range(params.depth)):
            subset_idx, split_bin = _find_best_splits(
                binned[feature_subset], node_idx, n_nodes, grad_hess, params
            )
            feature = feature_subset[subset_idx]
            model.features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = feature
            model.thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            node_idx = 2 * node_idx + (
                binned[feature[node_idx], sample_idx] > split_bin[node_idx]
            )
        gradient, hessian = (
            np.bincount(node_idx, weights, 2**params.depth) for weights in grad_hess
        )
        model.leaves[tree_idx] = (
            -params.learning_rate * gradient / (hessian + params.ridge)
        )
        margins += model.leaves[tree_idx, node_idx]
    return model
