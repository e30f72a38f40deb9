"""Vectorized tokenization and hashed word-shape features for batches of texts."""

import numpy as np

from keyatlas.llm.texts import (
    ByteRanges,
    TextBatch,
    between,
    hash_ranges,
    is_word_byte,
    is_one_of,
)

CONNECTORS = ".@_-+/:"
_MAX_SHAPE = 7
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 8, 12, 15, 16, 19, 23], np.arange(25)
).astype(np.uint64)

# Each template is an (attribute, offset) pair, with the offset relative to the current token.
FEATURE_TEMPLATES = (
    ("shape", 0),
    ("shape", -1),
    ("shape", 1),
    ("makeup", 0),
    ("kinds", 0),
    ("kinds", -1),
    ("kinds", 1),
    ("word", 0),
    ("word", -1),
    ("word", -2),
    ("word", 1),
    ("gap", 0),
    ("gap", -1),
)


def tokenize(batch: TextBatch) -> ByteRanges:
    """Split texts into alphanumeric tokens, keeping inner ``CONNECTORS`` and a number's plus sign and parentheses."""
    data = batch.data
    in_token = is_word_byte(data)
    is_digit = between(data, "0", "9")
    in_token[1:-1] |= is_one_of(data[1:-1], CONNECTORS) & in_token[:-2] & in_token[2:]
    in_token[:-1] |= is_one_of(data[:-1], "+(") & is_digit[1:]
    in_token[1:] |= (data[1:] == ord(")")) & is_digit[:-1]
    return batch.pieces(in_token)


def token_attributes(batch: TextBatch, tokens: ByteRanges) -> dict[str, np.ndarray]:
    """Compute five hashed attributes per token.

    - ``shape``: word-shape prefix, with one symbol per run of uppercase letters, other letters or digits (``Aa.9@a``).
    - ``kinds``: a bitmask of the character classes present.
    - ``makeup``: that bitmask combined with the bucketed token length and number of character-class runs.
    - ``word``: the lowercased text.
    - ``gap``: the separator between this token and the next.
    """
    data = batch.data
    starts = tokens.starts
    ends = tokens.ends
    all_bytes = np.arange(256, dtype=np.uint8)
    symbol_table = np.where(
        between(all_bytes, "a", "z") | (all_bytes >= 0x80),
        np.uint8(ord("a")),
        all_bytes,
    )
    (
        symbol_table[between(all_bytes, "A", "Z")],
        symbol_table[between(all_bytes, "0", "9")],
    ) = ord("A"), ord("9")
    class_bits = np.zeros(256, np.uint8)
    class_bits[list(b"aA9@.-_:")] = 1 << np.arange(8)

    symbols = np.frombuffer(data.tobytes().translate(symbol_table.tobytes()), np.uint8)
    run_starts = symbols != np.roll(symbols, 1)
    run_starts[starts] = run_starts[ends] = True
    is_token_boundary = np.zeros(len(data), bool)
    is_token_boundary[starts] = is_token_boundary[ends] = True
    run_starts = np.flatnonzero(run_starts)
    shape_bounds = np.flatnonzero(is_token_boundary[run_starts])
    shape_starts = shape_bounds[::2]
    n_runs = shape_bounds[1::2] - shape_bounds[::2]
    shapes = symbols[run_starts]
    class_masks = np.bitwise_or.reduceat(class_bits[shapes], shape_bounds)[::2].astype(
        np.uint64
    )
    length_buckets = _LENGTH_CLASSES.take(
        ends - starts, mode="clip"
    ) << 8 | _LENGTH_CLASSES.take(n_runs, mode="clip")

    gap_ends = np.minimum(
        np.append(starts[1:], len(data))[: len(ends)],
        np.repeat(batch.bounds[1:], tokens.counts),
    )
    return {
        "shape": hash_ranges(
            shapes, shape_starts, shape_starts + np.minimum(n_runs, _MAX_SHAPE)
        ),
        "kinds": class_masks,
        "makeup": length_buckets << 8 | class_masks,
        "word": batch.lower_ascii().hashes(tokens),
        "gap": hash_ranges(data, ends, gap_ends),
    }
