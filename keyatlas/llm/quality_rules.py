"""Quality filtering with two fixed thresholds and an isolation forest that detects outliers in text statistics.

Outliers take fewer random splits to isolate than other rows (Liu, Ting and Zhou, 2008). The forest is
unsupervised; labels are only used to calibrate the anomaly threshold.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import lists_to_matrix
from keyatlas.llm.batches import bounded_sample
from keyatlas.llm.labels import with_quality_label
from keyatlas.llm.statistics import COUNTS, text_ratios, with_statistics
from keyatlas.llm.trees import Forest, with_score
from keyatlas.scratch import materialize

# Isolation forest features and their scales, each the smallest difference a reader would notice. Without this
# scaling, a text with a single symbol would be an outlier among texts that have none.
RULE_STATISTICS = {
    "word_length": 0.5,
    "symbol_share": 0.02,
    "capital_share": 0.05,
    "short_word_share": 0.1,
    "repeat_word_share": 0.25,
}
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and forest hyperparameters. Training uses at most ``n_trees * rows_per_tree`` rows."""

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 200
    rows_per_tree: int = 256
    seed: int = 0

    def base_failed(self) -> Column:
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        return (F.col("n_words") < self.min_words) | too_repetitive


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest whose leaves store path lengths, normalized so that an average path sums to 1 across trees.

    Split features are sampled in proportion to their range, so large deviations are isolated before small ones.
    """

    trees: Forest

    @classmethod
    def grow(
        cls, samples: np.ndarray, n_trees: int, rows_per_tree: int, seed: int = 0
    ) -> Self:
        rng = np.random.default_rng(seed)
        subsample_size = min(rows_per_tree, len(samples))
        max_depth = max(subsample_size - 1, 1).bit_length()
        trees = Forest.unsplit(n_trees, max_depth)
        n_internal = 2**max_depth - 1

        def split_node(
            tree: int, node: int, node_samples: np.ndarray, depth: int
        ) -> None:
            if (
                depth == max_depth
                or len(node_samples) < 2
                or not (ranges := np.ptp(node_samples, axis=0)).any()
            ):
                leftmost_leaf = ((node + 1) << (max_depth - depth)) - 1 - n_internal
                trees.leaves[tree, leftmost_leaf] = depth + _average_path_length(
                    len(node_samples)
                )
                return
            feature = rng.choice(len(ranges), p=ranges / ranges.sum())
            values = node_samples[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            trees.features[tree, node], trees.thresholds[tree, node] = (
                feature,
                threshold,
            )
            split_node(tree, 2 * node + 1, node_samples[values <= threshold], depth + 1)
            split_node(tree, 2 * node + 2, node_samples[values > threshold], depth + 1)

        for tree in range(n_trees):
            split_node(
                tree,
                0,
                samples[rng.choice(len(samples), subsample_size, replace=False)],
                0,
            )
        trees.leaves[:] /= n_trees * max(_average_path_length(subsample_size), 1)
        return cls(trees)

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Inliers score below 0.5."""
        return 0.5 ** self.trees.sum_of_leaves(samples)


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` samples."""
    if n_samples <= 2:
        return max(n_samples - 1, 0)
    return (
        2 * (np.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )


def calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the maximum ``anomaly`` score to keep, chosen to minimize errors against the ``quality`` labels.

    Uses a histogram over all rows and breaks ties by taking the middle threshold. If filtering never improves
    accuracy, e.g. when there are no low-quality rows, returns 1 so that nothing is dropped.
    """
    score_bin = F.ceil(F.col("anomaly") * _SCORE_STEPS).alias("step")
    good_minus_bad = np.zeros(_SCORE_STEPS + 1)
    for bin_index, net_count in (
        labelled_df.groupBy(score_bin).agg(F.sum(2 * F.col("quality") - 1)).collect()
    ):
        good_minus_bad[bin_index] = net_count
    gains = np.cumsum(good_minus_bad)
    best_bins = np.flatnonzero(gains == gains.max())
    return (
        1.0
        if best_bins[-1] == _SCORE_STEPS
        else float(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
    )


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate ``documents`` (``doc_id``, ``text``), given ``labels`` (``doc_id``, ``quality``) for a subset.

    Returns ``doc_id``, the counts from ``with_statistics``, ``base_failed``, ``anomaly`` and ``kept``. A document is
    kept if it passes the fixed rules and its anomaly score is at most the calibrated threshold. Training and
    calibration use only documents that pass the fixed rules, since the others are rejected regardless of score.

    Null and empty texts have no words and fail. Duplicate rows are preserved, and rows with a null id are evaluated
    but match no label. Null labels and extra columns are ignored. Empty input produces an empty result.
    """
    stats_df = materialize(
        with_statistics(documents.select("doc_id", "text")).select("doc_id", *COUNTS)
    )
    stats_df = stats_df.withColumn("base_failed", rules.base_failed())
    features = [text_ratios()[name] / scale for name, scale in RULE_STATISTICS.items()]

    valid_df = stats_df.filter(~F.col("base_failed"))
    sample = bounded_sample(
        valid_df.select("doc_id", F.array(*features).alias("features")),
        rules.n_trees * rules.rows_per_tree,
    )
    feature_matrix = lists_to_matrix(sample["features"].combine_chunks(), len(features))
    forest = IsolationForest.grow(
        feature_matrix, rules.n_trees, rules.rows_per_tree, rules.seed
    )

    threshold = calibrate_threshold(
        with_score(
            with_quality_label(valid_df, labels), "anomaly", features, forest.anomaly
        )
    )
    scored_df = with_score(stats_df, "anomaly", features, forest.anomaly)
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )
