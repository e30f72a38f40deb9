"""NumPy utilities for ragged arrays: variable-length rows stored in one flat buffer.

``offsets`` always has one more entry than there are rows: row i is ``values[offsets[i] : offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair in ``starts`` and ``sizes``."""
    offsets = bounds_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the elements of each row. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty_rows], dtype=dtype
    )
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row. Faster than ``row_sums`` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Rabin-Karp rolling hash of each sliding window, in time independent of ``window_size``."""
    n_windows = len(hashes) - window_size + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    mod_inverse = np.uint64(pow(int(ODD_MULTIPLIER), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), ODD_MULTIPLIER)), out=prefix_sums[1:]
    )
    return (prefix_sums[window_size:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, mod_inverse)
    )


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of all sliding windows that fit within a row, and the per-row offsets into them."""
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), bounds_of(window_counts)


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or ``len(sorted_values)`` if it is not found."""
    if not len(sorted_values):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(
        sorted_values.take(indices, mode="clip") == keys, indices, len(sorted_values)
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values in order of appearance and each element's index into them. Uses hashing, not sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D array."""
    return lists.flatten().to_numpy().reshape(len(lists), width)
