"""Vectorized word tokenization and hashing for a batch of texts stored as a single UTF-8 byte array."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyatlas.llm.arrays import (
    ODD_MULTIPLIER,
    bounds_of,
    mix64,
    concat_ranges,
    row_sums,
    find_runs,
)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)
# UTF-8 lead byte and sequence length for U+0080 to U+00BF and U+2000 to U+2FFF: spaces, quotes, dashes and symbols.
_PUNCTUATION_BLOCKS = ((0xC2, 2), (0xE2, 3))


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive ASCII range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in characters.encode():
        mask |= data == byte
    return mask


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of ASCII alphanumerics and non-ASCII characters outside the punctuation blocks."""
    mask = between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    for lead_byte, length in _PUNCTUATION_BLOCKS:
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


@dataclass(frozen=True)
class ByteRanges:
    """Ordered byte ranges in a ``TextBatch``, such as its words. ``bounds`` groups the ranges by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts, each newline-terminated so no word or line spans two texts. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n", null_handling="replace"
        )
        bounds = bounds_of(pc.binary_length(terminated).to_numpy())
        return cls(np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds)

    def lower_ascii(self) -> Self:
        return type(self)(
            self.data | between(self.data, "A", "Z").view(np.uint8) * np.uint8(0x20),
            self.bounds,
        )

    def pieces(self, mask: np.ndarray) -> ByteRanges:
        """Return the maximal runs of bytes where ``mask`` is true. The mask must be false at line feeds."""
        starts, ends = find_runs(mask)
        return ByteRanges(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> ByteRanges:
        """Return word ranges, splitting on space, tab, line feed, vertical tab, form feed and carriage return."""
        return self.pieces(~is_whitespace(self.data))

    def hashes(self, ranges: ByteRanges) -> np.ndarray:
        return hash_ranges(self.data, ranges.starts, ranges.ends)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range in 8-byte chunks. Hashes are stable across processes."""
    padded = np.concatenate([data, np.zeros(_CHUNK_BYTES, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        chunk_view[starts] & _CHUNK_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)

    long_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_extra = (lengths[long_idx] - 1) // _CHUNK_BYTES
    offsets = concat_ranges(np.ones_like(n_extra), n_extra) * _CHUNK_BYTES
    chunks = chunk_view[np.repeat(starts[long_idx], n_extra) + offsets]
    chunks &= _CHUNK_MASKS.take(
        np.repeat(lengths[long_idx], n_extra) - offsets, mode="clip"
    )
    hashes[long_idx] += row_sums(
        mix64(chunks + offsets.astype(np.uint64) * ODD_MULTIPLIER),
        bounds_of(n_extra),
        np.uint64,
    )
    return mix64(hashes)
