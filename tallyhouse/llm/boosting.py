"""Histogram gradient-boosted trees for binary classification, with isotonic calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_BINS = 128


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    # L2 regularisation added to each leaf's Hessian sum, which shrinks the values of small leaves.
    l2: float = 1.0
    # Fraction of features sampled per tree, so that no single feature dominates.
    feature_share: float = 0.6


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees flattened into arrays, one row per tree.

    Node ``n`` routes a sample to ``2n + 2`` if its ``feature`` exceeds ``threshold``, and otherwise
    to ``2n + 1``. A node that does not split has an infinite threshold.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Minimise the logistic loss with Newton steps, splitting on gradient histograms."""
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        binned = np.array(
            [np.searchsorted(cuts, column) for cuts, column in zip(edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(labels), bias)
        rng = np.random.default_rng(0)
        trees = []
        for _ in range(params.trees):
            probs = sigmoid(margins)
            feature_subset = rng.permutation(len(edges))[
                : 1 + int(params.feature_share * len(edges))
            ]
            features, bins, values, leaves = _grow_tree(
                binned[feature_subset], probs - labels, probs * (1 - probs), params
            )
            margins += values[leaves]
            trees.append(
                (
                    feature_subset[features],
                    edges[feature_subset[features], bins],
                    values,
                )
            )
        return cls(bias, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1, vectorised over all samples and trees at each level."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return self.bias + self.leaf_value[trees, nodes - n_internal].sum(axis=1)


@dataclass(frozen=True)
class IsotonicCalibrator:
    """A non-decreasing, piecewise linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit using pool adjacent violators (PAVA). With no samples, every margin maps to 0."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools = []
        for margin, positives, count in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            min_margin = margin
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_margin, margin, positives, count))
        pool_stats = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(
            pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)
        )

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges that split the distinct values evenly, at midpoints between them."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, ...]:
    """Fit one tree and return its split features and bins, leaf values and each sample's leaf."""
    sample_idx = np.arange(len(gradient))
    node = np.zeros(len(gradient), np.intp)
    features, bins = [], []
    for level in range(params.depth):
        n_nodes = 1 << level
        histogram_idx = node * _BINS + binned
        # Left-child gradient and Hessian sums for each candidate split, by feature, node and bin.
        left_g, left_h = (
            np.array(
                [np.bincount(row, weights, n_nodes * _BINS) for row in histogram_idx]
            )
            .reshape(-1, n_nodes, _BINS)
            .cumsum(axis=2)
            for weights in (gradient, hessian)
        )
        right_g = left_g[..., -1:] - left_g
        right_h = left_h[..., -1:] - left_h
        gain = left_g**2 / (left_h + params.l2) + right_g**2 / (right_h + params.l2)
        # The last bin sends all samples left (no split). Prefer it unless a split has higher gain.
        gain[..., -1] += 1e-9
        feature, split_bin = np.divmod(
            gain.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), _BINS
        )
        features.append(feature)
        bins.append(split_bin)
        node = 2 * node + (binned[feature[node], sample_idx] > split_bin[node])
    n_leaves = 1 << params.depth
    leaf_g, leaf_h = (
        np.bincount(node, weights, n_leaves) for weights in (gradient, hessian)
    )
    leaf_values = -params.learning_rate * leaf_g / (leaf_h + params.l2)
    return np.concatenate(features), np.concatenate(bins), leaf_values, node
