"""Detect benchmark items in documents using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Seeds are short token n-grams that a document shares with an item. If they could cover enough of the item, the
longest common run is marked as a tile, then the longest among the unmarked tokens, and so on. Tiles may appear in
any order, so an item is still detected when its sentences are reordered or other text is inserted between them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.llm.arrays import (
    bounds_of,
    find_sorted,
    row_indices,
    concat_ranges,
    window_hashes,
    window_starts,
)
from keyatlas.llm.batches import sanitize_text, with_computed
from keyatlas.llm.texts import TextBatch, is_word_byte
from keyatlas.operators.frames import union_all
from keyatlas.scratch import materialize, materialize_step

BLOCK_BYTES = 8 << 20
# Seeds in more items than this, such as boilerplate phrases, are not indexed when an item's other seeds suffice.
_COMMON_SEED_ITEMS = 16
_FILTER_BITS = 22
# Chinese and Japanese are written without spaces, so match their punctuation or capture a single ideograph.
_CJK_PATTERN = (
    r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]|(\p{Han})"
)
_MATCHES_SCHEMA = """matches array<struct<
    item_id long, coverage double, tiles array<struct<item_start int, text_start int, length int>>
>>"""


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds: tiles of at least ``min_tile`` tokens must cover ``min_percent`` of an item.

    Short matches can occur by chance, so the tiles must also total ``min_tokens`` or cover the whole item.
    """

    min_tile: int = 4
    min_percent: int = 50
    min_tokens: int = 8

    def needed(self, item_sizes: np.ndarray) -> np.ndarray:
        return np.maximum(
            -(-item_sizes * self.min_percent // 100),
            np.minimum(item_sizes, self.min_tokens),
        )


def greedy_tiles(
    item: np.ndarray, text: np.ndarray, min_tile: int
) -> list[tuple[int, int, int]]:
    """Tile two arrays of token hashes and return ``(item_start, text_start, length)`` for each tile.

    Ties in length are broken by the earliest position in the item, then the earliest in the text.
    """
    sequences = (item, text)
    unmarked = [np.ones(len(tokens), bool) for tokens in sequences]

    def find_first_match(length: int) -> tuple[int, int] | None:
        starts = [
            np.flatnonzero(sums[length:] - sums[:-length] == length)
            for sums in map(bounds_of, unmarked)
        ]
        left, right = (
            window_hashes(tokens, length)[idx]
            for tokens, idx in zip(sequences, starts, strict=True)
        )
        hits = np.flatnonzero(find_sorted(np.sort(right), left) < len(right))
        return (
            (int(starts[0][hits[0]]), int(starts[1][np.argmax(right == left[hits[0]])]))
            if len(hits)
            else None
        )

    tiles, max_length = [], min(len(item), len(text))
    while match := find_first_match(min_tile):
        length = min_tile
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if longer_match := find_first_match(mid):
                match, length = longer_match, mid
            else:
                max_length = mid - 1
        for mask, start in zip(unmarked, match, strict=True):
            mask[start : start + length] = False
        tiles.append((*match, length))
    return tiles


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text bounds. A token is one ideograph or a lowercased run of other alphanumerics."""
    batch = TextBatch.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _CJK_PATTERN, r" \1 ")
    )
    tokens = batch.pieces(is_word_byte(batch.data))
    return batch.hashes(tokens), tokens.bounds


@dataclass(frozen=True)
class SeedIndex:
    """Inverted index from sorted ``seeds`` to their start offsets (``places``) in a block's concatenated item tokens.

    ``unindexed`` counts each item's tokens covered by skipped common seeds, which are assumed to match every document.
    """

    tiling: TilingConfig
    item_ids: list[int | None]
    tokens: np.ndarray
    bounds: np.ndarray
    unindexed: np.ndarray
    seeds: np.ndarray
    seed_bounds: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, tiling: TilingConfig) -> Self:
        tokens, bounds = hash_tokens(items["text"].combine_chunks())
        starts, start_bounds = window_starts(bounds, tiling.min_tile)
        hashes = window_hashes(tokens, tiling.min_tile)[starts]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_common = counts[inverse] > _COMMON_SEED_ITEMS

        n_common_tokens = np.diff(
            np.searchsorted(
                _covered_positions(starts[is_common], tiling.min_tile), bounds
            )
        )
        can_skip = n_common_tokens < tiling.needed(np.diff(bounds))
        indexed = np.flatnonzero(~(is_common & can_skip[row_indices(start_bounds)]))
        seeds, seed_counts = np.unique(hashes[indexed], return_counts=True)
        offsets = starts[indexed[np.argsort(hashes[indexed])]]
        item_ids = items["item_id"].to_pylist()
        return cls(
            tiling,
            item_ids,
            tokens,
            bounds,
            n_common_tokens * can_skip,
            seeds,
            bounds_of(seed_counts),
            offsets,
        )

    def match(self, texts: pa.Array) -> dict[str, list]:
        tokens, bounds = hash_tokens(texts)
        starts, start_bounds = window_starts(bounds, self.tiling.min_tile)
        hashes = window_hashes(tokens, self.tiling.min_tile)[starts]
        hits, seeds = self._look_up(hashes)
        hit_bounds = np.searchsorted(hits, start_bounds)

        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_bounds)):
            candidates = self._candidates(
                np.unique(seeds[hit_bounds[row] : hit_bounds[row + 1]])
            )
            matches[row] = list(
                self._tile(candidates, tokens[bounds[row] : bounds[row + 1]])
            )
        return {"matches": matches}

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes and of their seeds. A leading-bits prefilter rejects most misses."""
        candidates = np.flatnonzero(self._seed_filter.take(_leading_bits(hashes)))
        seeds = find_sorted(self.seeds, hashes[candidates])
        return candidates[seeds < len(self.seeds)], seeds[seeds < len(self.seeds)]

    @cached_property
    def _seed_filter(self) -> np.ndarray:
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[_leading_bits(self.seeds)] = True
        return bitmap

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items that could reach the coverage threshold in a text containing these seeds."""
        starts = self.seed_bounds[seeds]
        covered = _covered_positions(
            self.places[concat_ranges(starts, self.seed_bounds[seeds + 1] - starts)],
            self.tiling.min_tile,
        )
        items, counts = np.unique(
            np.searchsorted(self.bounds, covered, side="right") - 1, return_counts=True
        )
        return items[
            counts + self.unindexed[items]
            >= self.tiling.needed(self.bounds[items + 1] - self.bounds[items])
        ]

    def _tile(self, items: np.ndarray, text: np.ndarray) -> Iterator[tuple]:
        for item in items:
            tokens = self.tokens[self.bounds[item] : self.bounds[item + 1]]
            tiles = greedy_tiles(tokens, text, self.tiling.min_tile)
            n_covered = sum(length for _, _, length in tiles)
            if n_covered >= self.tiling.needed(len(tokens)):
                yield self.item_ids[item], n_covered / len(tokens), tiles


def _covered_positions(starts: np.ndarray, width: int) -> np.ndarray:
    return np.unique(starts[:, None] + np.arange(width))


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _iter_seed_indexes(
    benchmark: DataFrame, tiling: TilingConfig, block_bytes: int
) -> Iterator[SeedIndex]:
    """Yield an index per block of deduplicated items (at least one), collecting each block lazily."""
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("long"), sanitize_text("text").alias("text")
        ).distinct()
    )
    n_blocks = (
        items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0] // block_bytes
        + 1
    )
    for block in range(n_blocks):
        yield SeedIndex.of(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
            ).toArrow(),
            tiling,
        )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per match of a document (``doc_id``, ``text``) with a benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, ``coverage`` (the fraction of the item covered) and ``tiles`` (in tokens).
    Case and punctuation are ignored. Documents are never shuffled: items are sent to the executors in blocks of about
    ``block_bytes`` of text, and the documents are scanned once per block.

    Null texts, empty texts and items shorter than a tile never match. Duplicate items count once, while duplicate
    documents produce duplicate matches. Null ids are passed through, and other columns are ignored.
    """
    documents = documents.select("doc_id", "text")

    def match_block(index: SeedIndex) -> DataFrame:
        matched = with_computed(
            documents, sanitize_text("text"), index.match, _MATCHES_SCHEMA
        )
        return materialize(matched.select("doc_id", F.inline("matches")))

    return union_all(
        map(match_block, _iter_seed_indexes(benchmark, tiling, block_bytes))
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the number of matched items (``n_items``) for each input row.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, breaking ties by lowest id.
    Clean documents get a null ``item_id`` and zeros. Rows with the same ``doc_id`` get the same result.
    See ``find_benchmark_matches`` for the matching rules.
    """
    sort_key = F.struct(
        -F.col("coverage"), "item_id", "coverage", F.size("tiles").alias("n_tiles")
    )
    summary = (
        find_benchmark_matches(documents, benchmark, tiling)
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min(sort_key).alias("best"),
        )
    )
    return (
        documents.select("doc_id")
        .join(summary, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            F.zeroifnull("best.coverage").alias("coverage"),
            F.zeroifnull("best.n_tiles").alias("n_tiles"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tiling: TilingConfig = TilingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that match a benchmark item (see ``find_benchmark_matches``), preserving all columns.

    Rows are evaluated by text alone, so a clean row is kept even if its id is null or shared with a contaminated row.
    Rows are filtered during the scan, without a shuffle. The remaining rows are materialized between item blocks.
    """

    def drop_matches(df: DataFrame, index: SeedIndex) -> DataFrame:
        matched = with_computed(
            df.select(F.struct("*").alias("row")),
            sanitize_text("row.text"),
            index.match,
            _MATCHES_SCHEMA,
        )
        return matched.filter(F.size("matches") == 0).select("row.*")

    indexes = _iter_seed_indexes(benchmark, tiling, block_bytes)
    index, materialized = next(indexes), []
    for next_index in indexes:
        documents = materialize_step(drop_matches, documents, index, spent=materialized)
        index, materialized = next_index, [documents]
    return drop_matches(documents, index)
