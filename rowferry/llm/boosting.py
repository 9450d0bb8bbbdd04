"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.batches import register_pickle_by_value


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for training `GradientBoostedTrees`.

    A split requires at least ``min_rows`` rows in each child and a gain above ``min_gain``.
    """

    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    rate: float = 0.2
    l2: float = 1.0
    min_rows: int = 3
    min_gain: float = 0.01


@dataclass(frozen=True)
class GradientBoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per row of each array.

    Node ``i`` has children ``2i+1`` and ``2i+2``. A sample goes right if its ``feature`` value
    exceeds the ``threshold``, which is infinite for nodes that do not split.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-wise tree traversal."""
        n_trees, n_internal = self.feature.shape
        tree_ids = np.arange(n_trees)
        node_ids = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                features, self.feature[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.threshold[tree_ids, node_ids])
        return sigmoid(
            self.bias + self.leaf[tree_ids, node_ids - n_internal].sum(axis=1)
        )

    def as_column(self, feature_names: Sequence[str]) -> Column:
        """Express `probability` as nested Spark SQL conditionals over the feature columns."""
        n_trees, n_internal = self.feature.shape

        def subtree_to_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return f"{float(self.leaf[tree, node - n_internal])!r}D"
            threshold = float(self.threshold[tree, node])
            left_sql = subtree_to_sql(tree, 2 * node + 1)
            if threshold == np.inf:
                return left_sql
            condition = f"`{feature_names[self.feature[tree, node]]}` > {threshold!r}D"
            return f"if({condition}, {subtree_to_sql(tree, 2 * node + 2)}, {left_sql})"

        margin_sql = " + ".join(
            [f"{self.bias!r}D", *(subtree_to_sql(tree, 0) for tree in range(n_trees))]
        )
        return 1 / (1 + F.exp(-F.expr(margin_sql)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> GradientBoostedTrees:
    """Fit labels in [0, 1] by Newton boosting on log loss. With no data, the model predicts 0.5."""
    bin_edges = np.array([_bin_edges(column, config.n_bins) for column in features.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(features), bias)
    split_features = []
    thresholds = []
    leaf_values = []
    for _ in range(config.n_trees):
        probabilities = sigmoid(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        split_feature, split_bin, leaf_ids = _grow_tree(
            bins, residuals, hessians, config
        )
        leaf_sums = [
            np.bincount(leaf_ids, weights, 2**config.depth)
            for weights in (residuals, hessians)
        ]
        leaf_values.append(config.rate * leaf_sums[0] / (leaf_sums[1] + config.l2))
        split_features.append(split_feature)
        thresholds.append(bin_edges[split_feature, split_bin])
        margins += leaf_values[-1][leaf_ids]
    return GradientBoostedTrees(
        bias, np.array(split_features), np.array(thresholds), np.array(leaf_values)
    )


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    values = np.unique(column)
    lower_indices = np.arange(len(values) - 1)
    if len(values) > n_bins:
        quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
        lower_indices = np.intersect1d(
            lower_indices, np.searchsorted(values, quantiles)
        )
    midpoints = (values[lower_indices] + values[lower_indices + 1]) / 2
    return np.concatenate([midpoints, np.full(n_bins - len(midpoints), np.inf)])


def _grow_tree(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each node's split feature and last left bin, and each sample's leaf."""
    n_bins = config.n_bins
    node_ids = np.zeros(bins.shape[1], np.intp)
    split_features, split_bins = [], []
    for n_nodes in 2 ** np.arange(config.depth):
        histogram_indices = node_ids * n_bins + bins
        histograms = [
            [
                np.bincount(indices, weights, n_nodes * n_bins)
                for indices in histogram_indices
            ]
            for weights in (residuals, hessians, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), n_nodes, n_bins))
            .swapaxes(1, 2)
            .cumsum(axis=3)
        )
        parent = left[..., -1:]
        right = parent - left
        scores = [
            stats[0] ** 2 / (stats[1] + config.l2) for stats in (left, right, parent)
        ]
        is_valid_split = np.minimum(left[2], right[2]) >= config.min_rows
        gains = ((scores[0] + scores[1] - scores[2]) * is_valid_split).reshape(
            n_nodes, -1
        )
        split_feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
        split_bin[gains.max(axis=1) <= config.min_gain] = n_bins - 1
        node_ids = 2 * node_ids + (
            bins[split_feature[node_ids], np.arange(len(node_ids))]
            > split_bin[node_ids]
        )
        split_features.append(split_feature)
        split_bins.append(split_bin)
    return np.concatenate(split_features), np.concatenate(split_bins), node_ids


register_pickle_by_value(__name__)
