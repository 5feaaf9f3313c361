"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

from ratewise.llm.kernels.optimise import sigmoid

NUM_BINS = 32
LEAF_PENALTY = 1.0
ROWS_PER_TREE = 10_000


def _grow_tree(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Grow a full binary tree and return each split's feature and bin threshold (last left bin), in heap order."""
    leaf_indices, splits, row_indices = (
        np.zeros(len(gradient), np.int64),
        [],
        np.arange(len(gradient)),
    )
    for level in range(depth):
        bin_indices = [leaf_indices * NUM_BINS + column for column in binned]
        histograms = [
            [np.bincount(indices, values, NUM_BINS << level) for indices in bin_indices]
            for values in (gradient, hessian)
        ]
        cum_gradient, cum_hessian = (
            np.reshape(histograms, (2, len(bin_indices), -1, NUM_BINS))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        gain = cum_gradient**2 / (cum_hessian + LEAF_PENALTY)
        gain += (cum_gradient[..., -1:] - cum_gradient) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + LEAF_PENALTY
        )
        feature, split_bin = np.divmod(
            gain.reshape(1 << level, -1).argmax(axis=1), NUM_BINS
        )
        leaf_indices = 2 * leaf_indices + (
            binned[feature[leaf_indices], row_indices] > split_bin[leaf_indices]
        )
        splits.append([feature, split_bin])
    return np.concatenate(splits, axis=1)


def _find_leaf_indices(
    rows: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    node = np.zeros(len(rows), np.int64)
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    for _ in range(len(feature).bit_length()):
        node = (
            2 * node
            + 1
            + (rows.take(row_offsets + feature.take(node)) > threshold.take(node))
        )
    return node - len(feature)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble storing, per tree, each split's ``feature`` and ``threshold`` and each leaf's log-odds contribution."""

    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss.

        Splits are chosen on a weighted sample that favours rows with large gradients; leaf values use all rows.
        """
        bin_edges = np.full((rows.shape[1], NUM_BINS), np.inf, rows.dtype)
        for column, column_edges in zip(rows.T, bin_edges):
            quantiles = np.unique(
                np.quantile(
                    column, np.arange(NUM_BINS - 1) / (NUM_BINS - 1), method="lower"
                )
            )
            column_edges[: len(quantiles)] = quantiles
        binned = np.stack(
            [
                np.searchsorted(column_edges, column).astype(np.uint8)
                for column, column_edges in zip(rows.T, bin_edges)
            ],
            1,
        )
        log_odds = np.zeros(len(labels))
        fitted_trees = []
        rng = np.random.default_rng(0)
        for _ in range(trees):
            probability = sigmoid(log_odds)
            gradient, hessian = probability - labels, probability * (1 - probability)
            sample_prob = np.minimum(
                np.abs(gradient) * (ROWS_PER_TREE / np.abs(gradient).sum()), 1
            )
            sample_indices = np.flatnonzero(rng.random(len(sample_prob)) < sample_prob)
            weighted_stats = (
                values[sample_indices] / sample_prob[sample_indices]
                for values in (gradient, hessian)
            )
            feature, split_bin = _grow_tree(
                binned[sample_indices].T.copy(), *weighted_stats, depth
            )
            leaf_indices = _find_leaf_indices(binned, feature, split_bin)
            gradient_sum, hessian_sum = (
                np.bincount(leaf_indices, values, 1 << depth)
                for values in (gradient, hessian)
            )
            leaf_values = -rate * gradient_sum / (hessian_sum + LEAF_PENALTY)
            log_odds += leaf_values[leaf_indices]
            fitted_trees.append((feature, bin_edges[feature, split_bin], leaf_values))
        return cls(*map(np.stack, zip(*fitted_trees)))

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        trees = zip(self.feature, self.threshold, self.leaves)
        return sum(
            leaf_values[_find_leaf_indices(rows, feature, threshold)]
            for feature, threshold, leaf_values in trees
        )
