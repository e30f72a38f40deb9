"""Array-backed decision trees, with level-by-level traversal vectorized across all samples and trees."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import lists_to_matrix
from keyatlas.llm.batches import with_computed


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, stored one per array row. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> Self:
        internal_shape = (n_trees, 2**depth - 1)
        return cls(
            np.zeros(internal_shape, np.int64),
            np.full(internal_shape, np.inf),
            np.zeros((n_trees, 2**depth)),
        )

    def sum_of_leaves(self, samples: np.ndarray) -> np.ndarray:
        n_trees, n_internal = self.features.shape
        tree_indices = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            flat_indices = tree_indices * n_internal + nodes
            values = np.take_along_axis(
                samples, self.features.take(flat_indices), axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds.take(flat_indices))
        return self.leaves[tree_indices, nodes - n_internal].sum(axis=1)


def with_score(
    df: DataFrame,
    output_col: str,
    features: Sequence[Column],
    score_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add ``output_col`` by applying ``score_fn`` to the matrix built from ``features``."""
    n_features = len(features)

    def score_batch(vectors: pa.Array) -> dict[str, np.ndarray]:
        return {output_col: score_fn(lists_to_matrix(vectors, n_features))}

    return with_computed(df, F.array(*features), score_batch, f"{output_col} double")
