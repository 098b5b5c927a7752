"""Gradient-boosted trees for binary classification, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from liftlog.llm.training import sigmoid

_MAX_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 4


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    A sample at node n goes to child 2n + 2 if its feature exceeds the threshold, else to 2n + 1.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing mapping from logits to probabilities, clamped outside the fitted range."""

    logits: np.ndarray
    probabilities: np.ndarray

    def __call__(self, logits: np.ndarray) -> np.ndarray:
        return np.interp(logits, self.logits, self.probabilities)


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 3,
    learning_rate: float = 0.15,
) -> GradientBoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, finding splits with quantile histograms."""
    num_internal_nodes = 2**depth - 1
    model = GradientBoostedTrees(
        np.zeros((num_trees, num_internal_nodes), np.intp),
        np.zeros((num_trees, num_internal_nodes)),
        np.zeros((num_trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return model
    edges = np.array([_bin_edges(column) for column in samples.T])
    binned = np.column_stack(
        [np.searchsorted(e, column) for e, column in zip(edges, samples.T)]
    )
    logits = np.zeros(len(samples))
    for tree in range(num_trees):
        probabilities = sigmoid(logits)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, width, residuals, hessians
            )
            model.features[tree, width - 1 : 2 * width - 1] = feature
            model.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                binned[np.arange(len(samples)), feature[nodes]] > split_bin[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, stat, num_internal_nodes + 1)
            for stat in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        )
        logits += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at midpoints between observed values. The last bin is unbounded."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, _MAX_BINS), method="lower")
    return (
        quantiles + unique_values[np.searchsorted(unique_values, quantiles, "right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level.

    If no split has positive gain, all bins go to the left child.
    """
    shape = (width, binned.shape[1], _MAX_BINS)
    histogram_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * _MAX_BINS + binned
    ).ravel()
    left = np.array(
        [
            np.bincount(histogram_indices, np.repeat(stat, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for stat in (residuals, hessians, np.ones(len(nodes)))
        ]
    )
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    gain = score_node(left) + score_node(right) - score_node(parent)
    gain = np.where(np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS, gain, 0).reshape(
        width, -1
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), _MAX_BINS)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, _MAX_BINS - 1)


def fit_isotonic(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit an isotonic calibration with the pool adjacent violators algorithm (PAVA).

    The curve interpolates between pool centroids. Empty input gives a constant probability of 0.
    """
    unique_logits, group_indices = np.unique(logits, return_inverse=True)
    total_weights = np.bincount(group_indices, weights)
    positive_weights = np.bincount(group_indices, weights * labels)
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [total_weights, positive_weights, unique_logits * total_weights]
    ):
        while pools and pools[-1][1] * pool[0] > pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    total_weights, positive_weights, weighted_logit_sums = np.array(
        pools or [(1.0, 0.0, 0.0)]
    ).T
    return Calibration(
        weighted_logit_sums / total_weights,
        np.clip(positive_weights / total_weights, 0, 1),
    )
