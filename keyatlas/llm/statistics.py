"""Document-level text counts and the derived ratios used as features by the quality models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import (
    factorize,
    mix64,
    row_indices,
    row_counts,
    row_sums,
    window_hashes,
    window_starts,
)
from keyatlas.llm.batches import sanitize_text, with_computed
from keyatlas.llm.texts import (
    ByteRanges,
    TextBatch,
    between,
    hash_ranges,
    is_continuation,
    is_one_of,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_commas",
)


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``COUNTS`` columns, replacing existing columns with the same names. Null text is treated as empty.

    Words are delimited by ASCII whitespace and lines by line feeds. Blank lines are not counted.

    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``, ``n_commas``: characters in ``SYMBOLS``, A to Z,
      0 to 9, ``.!?`` and ``,;:``, respectively.
    - ``n_dup_lines``: lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    return with_computed(
        documents,
        sanitize_text(text_col),
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNTS),
    )


def text_ratios() -> dict[str, Column]:
    """Return length-normalized ratios of the ``with_statistics`` columns. All ratios are 0 for empty text."""
    ratio_cols = {
        "word_length": ("word_chars", "n_words"),
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "stops_per_word": ("n_stops", "n_words"),
        "commas_per_word": ("n_commas", "n_words"),
        "short_word_share": ("n_short_words", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "line_length": ("n_words", "n_lines"),
    }
    return {
        name: F.col(num) / F.greatest(F.col(denom), F.lit(1))
        for name, (num, denom) in ratio_cols.items()
    }


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    batch = TextBatch.of(texts)
    data, words = batch.data, batch.words()
    word_lengths = words.ends - words.starts
    word_hashes = _salt_hashes_by_text(batch.hashes(words), words.bounds)
    lines = _lines_with_words(batch, words)
    line_hashes = _salt_hashes_by_text(
        hash_ranges(data, lines.starts, lines.ends), lines.bounds
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths, words.bounds)
        - row_counts(is_continuation(data), batch.bounds),
        "n_symbols": row_counts(is_one_of(data, SYMBOLS), batch.bounds),
        "n_dup_lines": lines.counts - _count_distinct(line_hashes, lines.bounds),
        "n_repeat_words": row_counts(
            _in_repeated_window(word_hashes, words.bounds), words.bounds
        ),
        "n_lines": lines.counts,
        "n_distinct_words": _count_distinct(word_hashes, words.bounds),
        "n_short_words": row_sums(word_lengths <= SHORT_WORD_BYTES, words.bounds),
        "n_capitals": row_counts(between(data, "A", "Z"), batch.bounds),
        "n_digits": row_counts(between(data, "0", "9"), batch.bounds),
        "n_stops": row_counts(is_one_of(data, ".!?"), batch.bounds),
        "n_commas": row_counts(is_one_of(data, ",;:"), batch.bounds),
    }


def _salt_hashes_by_text(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index, so duplicates within each text can be found in one pass over the batch."""
    return mix64(hashes + row_indices(bounds).astype(np.uint64))


def _lines_with_words(batch: TextBatch, words: ByteRanges) -> ByteRanges:
    ends = np.flatnonzero(batch.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    return ByteRanges(
        starts[has_word],
        ends[has_word],
        np.searchsorted(starts[has_word], batch.bounds),
    )


def _count_distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    cumulative_distinct = np.concatenate(
        [[0], np.maximum.accumulate(factorize(hashes)[1]) + 1]
    )
    return np.diff(cumulative_distinct[bounds])


def _in_repeated_window(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, _ = window_starts(bounds, REPEAT_WINDOW)
    _, window_ids = factorize(window_hashes(hashes, REPEAT_WINDOW)[starts])
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(hashes), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
