"""Compute shingle sets and MinHash signatures for a batch of texts, and merge posting lists within a single task."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from keyatlas.llm.arrays import (
    bounds_of,
    factorize,
    list_array,
    mix64,
    concat_ranges,
    row_sums,
    window_hashes,
)
from keyatlas.llm.texts import TextBatch

_FIRST_CONFIRMATIONS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. The false-negative probability is at most ``max_miss`` for a pair exactly at the threshold,
    and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 64
    max_miss: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )
        if not self.min_collisions:
            raise ValueError(
                f"{self.n_coordinates} coordinates are too few for {self.min_percent} percent."
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair, derived from the binomial CDF."""
        n, p = self.n_coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.max_miss for probability in cdf)

    @property
    def prefix_length(self) -> int:
        """Prefix size that guarantees a shared posting for pairs reaching ``min_collisions``, in any fixed order."""
        return self.n_coordinates - self.min_collisions + 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with offsets.

    A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    batch = TextBatch.of(texts).lower_ascii()
    words = batch.words()
    hashes = batch.hashes(words)
    windows = mix64(window_hashes(hashes, shingle_words))

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return mix64(window_hashes(hashes[start:end], max(end - start, 1)))
        sorted_hashes = np.sort(windows[start : end - shingle_words + 1])
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    sets = list(
        map(build_shingle_set, words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    )
    return np.concatenate(sets), bounds_of([len(shingle_set) for shingle_set in sets])


def minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return one signature row per set. Each entry encodes a coordinate and the set's minimum hash for it."""
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    multipliers = mix64(np.arange(1, n_coordinates + 1)) | np.uint64(1)
    min_hashes = np.zeros((len(bounds) - 1, n_coordinates), np.uint64)
    for coordinate, multiplier in enumerate(multipliers):
        min_hashes[non_empty_rows, coordinate] = np.minimum.reduceat(
            shingles * multiplier, bounds[non_empty_rows]
        )
    return min_hashes ^ multipliers


def sketch(
    similarity: SimilarityConfig, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return each shingle set's size, signature and 128-bit fingerprint (``set_id`` and ``checksum``)."""
    shingles, bounds = shingle_sets(texts, similarity.shingle_words)
    width = similarity.n_coordinates
    return {
        "n_shingles": np.diff(bounds),
        "set_id": row_sums(shingles.view(np.int64), bounds),
        "checksum": row_sums(mix64(shingles).view(np.int64), bounds),
        "signature": list_array(
            minhash_signatures(shingles, bounds, width).view(np.int64).ravel(),
            np.arange(len(bounds)) * width,
        ),
    }


def full_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    shingles, bounds = shingle_sets(texts, similarity.shingle_words)
    shingles = shingles.view(np.int64)
    return {
        "set_id": row_sums(shingles, bounds),
        "shingles": list_array(shingles, bounds),
    }


def label_components(
    shingles: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Assign each set the lowest label in its connected component. Sets with equal ``labels`` are already connected.

    Each set merges the posting lists of its prefix, skipping entries in its own component. Candidates with enough
    collisions are verified by exact Jaccard similarity in descending collision order: within a near-duplicate
    cluster, one verified match makes the remaining checks unnecessary.
    """
    labels, sizes = labels.copy(), np.diff(bounds)
    postings = factorize(
        minhash_signatures(shingles, bounds, similarity.n_coordinates).ravel()
    )[1].reshape(len(sizes), -1)
    members, list_starts, n_earlier = _build_prefix_index(
        postings, similarity.prefix_length
    )
    unique_shingles, shingles = factorize(shingles)
    last_probe = np.full(len(unique_shingles), -1, np.int32)
    min_collisions = similarity.min_collisions

    for probe in np.flatnonzero(n_earlier.any(axis=1)):
        is_candidate = np.zeros(len(sizes), bool)
        is_candidate[members[concat_ranges(list_starts[probe], n_earlier[probe])]] = (
            True
        )
        candidates = np.flatnonzero(is_candidate & (labels != labels[probe]))
        collisions = np.count_nonzero(postings[candidates] == postings[probe], axis=1)
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]

        last_probe[shingles[bounds[probe] : bounds[probe + 1]]] = probe
        batch_size = _FIRST_CONFIRMATIONS
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            is_shared = (
                last_probe[shingles[concat_ranges(bounds[batch], sizes[batch])]]
                == probe
            )
            overlap = row_sums(is_shared, bounds_of(sizes[batch]))
            matches = batch[
                100 * overlap
                >= similarity.min_percent * (sizes[probe] + sizes[batch] - overlap)
            ]
            if len(matches):
                merged_labels = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
                candidates = candidates[labels[candidates] != labels[probe]]
            batch_size *= _FIRST_CONFIRMATIONS
    return labels


def _build_prefix_index(
    postings: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index over each row's rarest postings.

    Returns the concatenated posting lists and, for each row and prefix posting, the list's start offset and the
    number of members that precede the row.
    """
    frequency_rank = np.argsort(
        np.argsort(np.bincount(postings.ravel()), kind="stable")
    )
    prefixes = np.sort(frequency_rank[postings], axis=1)[:, :prefix_length]
    order = np.argsort(prefixes.ravel(), kind="stable")
    list_starts = bounds_of(np.bincount(prefixes.ravel()))[prefixes]
    return (
        order // prefix_length,
        list_starts,
        np.argsort(order).reshape(prefixes.shape) - list_starts,
    )
