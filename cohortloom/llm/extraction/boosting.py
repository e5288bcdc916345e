"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

BINS = 32
LEARNING_RATE = 0.25
REGULARIZATION = 3.0

# Fraction of the features sampled for each tree.
FEATURE_FRACTION = 0.6


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per row of each array.

    The root is node 1. A sample moves from node `n` to `2n + 1` if its value for `feature[n]`
    exceeds `threshold[n]`, and to `2n` otherwise. `leaves` holds the values of the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each sample (column) in `features`."""
        trees = zip(self.feature, self.threshold, self.leaves)
        return sum(
            leaves[_get_leaf_indices(features, *splits)] for *splits, leaves in trees
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rows_per_tree: int = 8_000,
    seed: int = 0,
) -> BoostedTrees:
    """Fit an ensemble by minimising the logistic loss with one Newton step per tree.

    Each tree is trained on about `rows_per_tree` rows, sampled in proportion to their current
    absolute error and weighted by inverse probability to correct for the sampling bias.
    """
    rng = np.random.default_rng(seed)
    bin_edges = np.array([_cuts(values) for values in features])
    binned = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(bin_edges, features)]
    )
    scores, fitted_trees = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = 1 / (1 + np.exp(-scores))
        error = probs - labels
        sampling_probs = np.minimum(
            np.abs(error) * rows_per_tree / np.abs(error).sum(), 1
        )
        rows = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_subset = rng.permutation(len(features))[
            : int(np.ceil(FEATURE_FRACTION * len(features)))
        ]
        derivatives = (
            np.array([error[rows], (probs * (1 - probs))[rows]]) / sampling_probs[rows]
        )
        subset_idx, split_bins, leaves = _grow_tree(
            binned[np.ix_(feature_subset, rows)], derivatives, depth
        )
        split_features = feature_subset[subset_idx]
        scores += leaves[_get_leaf_indices(binned, split_features, split_bins)]
        fitted_trees.append(
            (split_features, bin_edges[split_features, split_bins], leaves)
        )
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))


def _cuts(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: distinct values for low-cardinality features, else quantiles."""
    edges = np.unique(values)
    if len(edges) >= BINS:
        edges = np.sort(values)[np.arange(1, BINS) * len(values) // BINS]
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree to gradients and Hessians. Return split features, split bins and leaf values."""
    num_features, num_rows = binned.shape
    split_features, split_bins = np.zeros((2, 1 << depth), np.intp)
    flat_bins = binned + BINS * np.arange(num_features)[:, None]
    weights, node = np.tile(derivatives, num_features), np.zeros(num_rows, np.intp)
    for num_nodes in (1 << level for level in range(depth)):
        histogram_idx = (flat_bins + node * num_features * BINS).ravel()
        histograms = [
            np.bincount(histogram_idx, values, num_nodes * num_features * BINS)
            for values in weights
        ]
        left_sums = np.reshape(histograms, (2, num_nodes, num_features, BINS)).cumsum(
            axis=3
        )
        child_sums = (left_sums, left_sums[..., -1:] - left_sums)
        gain = sum(
            gradient**2 / (hessian + REGULARIZATION) for gradient, hessian in child_sums
        )
        best_split = np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), BINS)
        (
            split_features[num_nodes : 2 * num_nodes],
            split_bins[num_nodes : 2 * num_nodes],
        ) = best_split
        node = 2 * node + (
            binned[best_split[0][node], np.arange(num_rows)] > best_split[1][node]
        )
    gradient, hessian = (
        np.bincount(node, values, 1 << depth) for values in derivatives
    )
    return (
        split_features,
        split_bins,
        -LEARNING_RATE * gradient / (hessian + REGULARIZATION),
    )


def _get_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    sample_idx = np.arange(features.shape[1])
    feature_offsets = split_features * len(sample_idx)
    node = np.ones(len(sample_idx), np.intp)
    for _ in range(len(split_features).bit_length() - 1):
        node += node + (
            features.take(feature_offsets.take(node) + sample_idx)
            > thresholds.take(node)
        )
    return node - len(split_features)
