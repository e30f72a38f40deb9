"""Score document quality from text statistics using histogram-based gradient-boosted trees."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import lists_to_matrix
from keyatlas.llm.batches import bounded_sample
from keyatlas.llm.labels import with_quality_label
from keyatlas.llm.statistics import COUNTS, text_ratios, with_statistics
from keyatlas.llm.trees import Forest, with_score
from keyatlas.scratch import materialize


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Training uses at most ``max_rows`` labelled rows, sampled by hash."""

    max_rows: int = 200_000
    n_trees: int = 60
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_weight: float = 0.2


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier whose log odds for label 1 are ``prior`` plus the sum of the leaf values."""

    prior: float
    trees: Forest

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Minimize the logistic loss with Newton steps, building one histogram per feature at each tree level."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        trees = Forest.unsplit(config.n_trees, config.depth)
        if not len(samples):
            return cls(prior, trees)
        edges = np.stack([_bin_edges(values, config.n_bins) for values in samples.T])
        bins = np.stack(
            [
                np.searchsorted(cuts, values)
                for cuts, values in zip(edges, samples.T, strict=True)
            ]
        )

        log_odds = np.full(len(samples), prior)
        for tree in range(config.n_trees):
            probabilities = _sigmoid(log_odds)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for n_nodes in 2 ** np.arange(config.depth):
                features, split_bins = _best_splits(
                    bins, nodes, n_nodes, residuals, hessians, config
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                trees.features[tree, level], trees.thresholds[tree, level] = (
                    features,
                    edges[features, split_bins],
                )
                nodes = 2 * nodes + (
                    bins[features[nodes], np.arange(len(samples))] > split_bins[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, stat, 2**config.depth)
                for stat in (residuals, hessians)
            )
            trees.leaves[tree] = (
                config.learning_rate * residual_sum / (hessian_sum + config.l2_penalty)
            )
            log_odds += trees.leaves[tree, nodes]
        return cls(prior, trees)

    def probability(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.prior + self.trees.sum_of_leaves(samples))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges, each midway between a quantile and the next higher value. The last edge is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles
        + unique_values[np.searchsorted(unique_values, quantiles, side="right")]
    ) / 2


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-side bin for each node in a level. With no gain, all bins go left."""
    n_bins = config.n_bins
    left = np.empty((2, n_nodes, len(bins), n_bins))
    for feature, feature_bins in enumerate(bins):
        flat_bins = nodes * n_bins + feature_bins
        for sums, stat in zip(left, (residuals, hessians), strict=True):
            sums[:, feature] = (
                np.bincount(flat_bins, stat, n_nodes * n_bins)
                .reshape(n_nodes, n_bins)
                .cumsum(axis=1)
            )
    parent = left[..., -1:]
    right = parent - left

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2_penalty)

    is_valid = np.minimum(left[1], right[1]) >= config.min_leaf_weight
    gains = np.where(
        is_valid, node_score(left) + node_score(right) - node_score(parent), 0
    ).reshape(n_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), n_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, n_bins - 1)


def score_quality(
    documents: DataFrame, labels: DataFrame, config: BoostingConfig = BoostingConfig()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and score each row of ``documents`` from 0 to 1.

    Returns ``doc_id`` and ``score``, the predicted probability of quality 1 based only on ``text``.

    Null text is treated as empty. Duplicate rows are preserved, and rows with a null id are scored but match no
    label. Null labels and extra columns are ignored. With no labels, every score is 0.5.
    """
    stats_df = materialize(
        with_statistics(documents.select("doc_id", "text")).select("doc_id", *COUNTS)
    )
    features = [F.col("n_words").cast("double"), *text_ratios().values()]
    labelled_df = with_quality_label(
        stats_df.select("doc_id", F.array(*features).alias("features")), labels
    )
    sample = bounded_sample(labelled_df, config.max_rows)
    feature_matrix = lists_to_matrix(sample["features"].combine_chunks(), len(features))
    model = BoostedTrees.fit(feature_matrix, sample["quality"].to_numpy(), config)
    return with_score(stats_df, "score", features, model.probability).select(
        "doc_id", "score"
    )
