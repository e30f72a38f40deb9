"""Byte-level BPE tokenization, using DuckDB inside each Spark task for merging and decoding.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. A recursive CTE keeps one row per
token position, joins to the merge table, and merges each piece's leftmost lowest-rank pair until no merges remain.
Decoding is an ordered aggregation. No shuffle is required, and the token ids match tiktoken's.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, islice
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import (
    bounds_of,
    list_array,
    row_indices,
    concat_ranges,
    row_sums,
)
from keyatlas.llm.batches import Compute, slices, sanitize_text, with_computed_per_task

# GPT-2 pre-tokenization pattern, also used by its successors' rank files of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The `regex` package recognizes letters and digits added after Unicode 16, but tiktoken does not. Texts containing
# a character outside the known categories fall back to a slower regex engine that uses the Unicode 16 tables.
_RECENT_CHARACTER = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
# The query rescans all of a piece's rows for every merge, so longer pieces use an equivalent heap-based algorithm.
_MAX_QUERY_BYTES = 255
_MAX_KNOWN_PIECES = 400_000
_ENCODE_SLICE_BYTES = 2 << 20
_DECODE_SLICE_IDS = 1 << 17

# Each row holds a token spanning bytes [start, stop) and its left neighbour. A merge drops the right token's row and
# updates the adjacent rows. Each pair is bit-packed into one integer so that a plain min() selects the best one.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE tokens AS (
    SELECT piece, start - 1 AS left_start, start, start + 1 AS stop, left_id, id, false AS done FROM single_bytes
    UNION ALL (
        WITH best AS (
            SELECT piece, min(rank::BIGINT << 24 | (start << 16) | (left_start << 8) | stop) AS pair
            FROM tokens JOIN merges USING (left_id, id)
            WHERE NOT done
            GROUP BY piece
        ), merged AS (
            SELECT piece, (pair >> 24)::INT AS new_id, (pair >> 16 & 255)::INT AS seam,
                   (pair >> 8 & 255)::INT AS new_start, (pair & 255)::INT AS new_stop
            FROM best
        )
        SELECT piece,
               if(start = new_stop, new_start, left_start),
               start,
               if(start = new_start, new_stop, stop),
               if(start = new_stop, new_id, left_id),
               if(start = new_start, new_id, id),
               seam IS NULL
        FROM tokens LEFT JOIN merged USING (piece)
        WHERE NOT done AND start IS DISTINCT FROM seam
    )
)
SELECT piece, id FROM tokens WHERE done ORDER BY piece, start
"""

JOIN_TOKEN_BYTES = """
SELECT text, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY position)) END AS decoded
FROM positions LEFT JOIN vocabulary USING (id)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: the ``token`` bytes for each ``id`` and all valid merges. ``rank`` is the merged token's id."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        return cls(
            pa.table(
                {"token": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                names=["left_id", "id", "rank"],
            ),
            pattern,
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Read a ``.tiktoken`` file (one base64 token and its rank per line). Only the driver needs the file."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, replacing any existing one. No truncation or special tokens.

    Null and empty texts produce an empty list. All rows and other columns are preserved.
    """
    setup = partial(_open_encoder, vocabulary)
    return with_computed_per_task(
        documents,
        sanitize_text(text),
        setup,
        "token_ids array<int>",
        _ENCODE_SLICE_BYTES,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column, replacing any existing one.

    A null or empty list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    setup = partial(_open_decoder, vocabulary.tokens)
    return with_computed_per_task(
        encoded, F.col(token_ids), setup, "decoded binary", _DECODE_SLICE_IDS
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Encode and then decode each text for round-trip validation, using a single Python worker per task."""
    setup = partial(_open_round_trip, vocabulary)
    schema = "token_ids array<int>, decoded binary"
    return with_computed_per_task(
        documents, sanitize_text(text), setup, schema, _ENCODE_SLICE_BYTES
    )


def _connect() -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database limited to the task's single core, with spilling to disk disabled."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


@contextmanager
def _open_encoder(vocabulary: Vocabulary) -> Iterator[Compute]:
    with _connect() as database:
        database.from_arrow(vocabulary.merges).create("merges")
        yield _Encoder(database, vocabulary).encode


@contextmanager
def _open_decoder(tokens: pa.Table) -> Iterator[Compute]:
    with _connect() as database:
        database.from_arrow(tokens).select("id, hex(token) AS digits").create(
            "vocabulary"
        )
        yield partial(_decode, database)


@contextmanager
def _open_round_trip(vocabulary: Vocabulary) -> Iterator[Compute]:
    with _open_encoder(vocabulary) as encode_slice, _open_decoder(
        vocabulary.tokens
    ) as decode_slice:

        def round_trip_slice(texts: pa.Array) -> dict[str, Sequence]:
            ids = encode_slice(texts)["token_ids"]
            decoded_slices = (
                decode_slice(id_slice)["decoded"]
                for id_slice in slices(ids, _DECODE_SLICE_IDS)
            )
            return {
                "token_ids": ids,
                "decoded": list(chain.from_iterable(decoded_slices)),
            }

        yield round_trip_slice


def _decode(
    database: duckdb.DuckDBPyConnection, lists: pa.Array
) -> dict[str, list[bytes | None]]:
    ids = lists.flatten()
    text_indices = row_indices(
        bounds_of(pc.list_value_length(lists).fill_null(0).to_numpy())
    ).astype(np.int32)
    positions = pa.table(
        {
            "text": text_indices,
            "position": np.arange(len(ids), dtype=np.int32),
            "id": ids,
        }
    )
    decoded = dict(
        database.register("positions", positions).execute(JOIN_TOKEN_BYTES).fetchall()
    )
    return {
        "decoded": [decoded.get(text_index, b"") for text_index in range(len(lists))]
    }


class _Encoder:
    """Per-task BPE encoder with a bounded cache of token ids, keyed by piece."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._pattern = regex.compile(vocabulary.pattern)
        self._unicode_16 = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(vocabulary.pattern), "removed", invert=True
        )
        self._ranks = dict(zip(*vocabulary.tokens.to_pydict().values(), strict=True))
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = np.empty(0, np.int32)
        self._sizes = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        if max(len(self._numbers), len(self._ids) // 10) > _MAX_KNOWN_PIECES:
            self._forget()
        indices_by_text = [
            np.fromiter(map(self._numbers.__getitem__, pieces), np.int32)
            for pieces in self._split(texts)
        ]
        ids, sizes = self._merge(
            [piece.encode() for piece in islice(self._numbers, len(self._sizes), None)]
        )
        self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate(
            [self._sizes, sizes]
        )

        piece_indices = np.concatenate(indices_by_text)
        sizes = self._sizes[piece_indices]
        token_counts = row_sums(
            sizes, bounds_of([len(indices) for indices in indices_by_text])
        )
        return {
            "token_ids": list_array(
                self._ids[concat_ranges(bounds_of(self._sizes)[piece_indices], sizes)],
                bounds_of(token_counts),
            )
        }

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        for text, use_fallback in zip(
            texts,
            pc.match_substring_regex(texts, _RECENT_CHARACTER).to_pylist(),
            strict=True,
        ):
            if use_fallback:
                yield [
                    piece
                    for piece, _ in self._unicode_16.pre_tokenize_str(text.as_py())
                ]
            else:
                yield self._pattern.findall(text.as_py(), concurrent=False)

    def _merge(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece. In-vocabulary pieces skip merging."""
        vocab_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int32)
        is_long = np.array([len(piece) > _MAX_QUERY_BYTES for piece in pieces], bool)
        results = [
            (np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0]),
            self._merge_by_query(pieces, np.flatnonzero((vocab_ids < 0) & ~is_long)),
        ]
        for piece_index in np.flatnonzero((vocab_ids < 0) & is_long):
            ids = np.array(merge_by_heap(pieces[piece_index], self._ranks), np.int32)
            results.append((np.full(len(ids), piece_index), ids))
        piece_indices, ids = map(np.concatenate, zip(*results, strict=True))
        return ids[np.argsort(piece_indices, kind="stable")], np.bincount(
            piece_indices, minlength=len(pieces)
        )

    def _merge_by_query(
        self, pieces: Sequence[bytes], piece_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        selected_pieces = [
            pieces[piece_index] for piece_index in piece_indices.tolist()
        ]
        sizes = np.array([len(piece) for piece in selected_pieces], np.int64)
        ids = self._byte_ids[np.frombuffer(b"".join(selected_pieces), np.uint8)]
        starts = concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        single_bytes = {
            "piece": np.repeat(piece_indices.astype(np.int32), sizes),
            "start": starts,
            "left_id": np.where(starts > 0, np.roll(ids, 1), -1),
            "id": ids,
        }
        self._database.register("single_bytes", pa.table(single_bytes))
        merged = self._database.execute(MERGE_UNTIL_FIXPOINT).fetchnumpy()
        return merged["piece"], merged["id"]


def merge_by_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merges remain, in O(n log n) steps, and return the token ids."""
    size = len(piece)
    token_stops = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and token_stops[start] < size:
            stop = token_stops[token_stops[start]]
            if (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        right_start = token_stops[start]
        if right_start and token_stops[right_start] == stop:
            token_stops[start], token_stops[right_start], prev_starts[stop] = (
                stop,
                0,
                start,
            )
            push_pair(prev_starts[start])
            push_pair(start)
    return [
        ranks[piece[start:stop]]
        for start, stop in enumerate(token_stops[:size])
        if stop
    ]
