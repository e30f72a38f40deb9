"""Test that BPE token IDs match tiktoken and decode back to the original text."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from keyatlas.llm import bpe
from keyatlas.llm.queries import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, create_documents_df, prose
from tests.support import assert_rows, get_executed_plan, create_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = dict(zip(*vocabulary.tokens.to_pydict().values(), strict=True))
    return tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(
    spark, vocabulary: bpe.Vocabulary, texts: list[str | None]
) -> None:
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    documents = create_documents_df(spark, texts).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(0)}
    )
    round_trip_df = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).select(
        "doc_id", "token_ids", "decoded"
    )
    assert_rows(
        round_trip_df,
        [
            (n, encode(text or ""), (text or "").encode())
            for n, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return read_vocabulary()


def test_matches_tiktoken_on_prose_and_edge_cases(spark, vocabulary):
    rng = random.Random(0)
    texts = [prose(rng, 200, language) for language in SYLLABLES] + [
        "<|endoftext|>",
        "one",
        "one",
    ]
    assert_matches_tiktoken(
        spark,
        vocabulary,
        texts + EDGE_CASE_TEXTS + ["ab" * 127 + "c" * extra for extra in range(4)],
    )


def test_pretokenization_matches_tiktoken_across_unicode_ranges(spark, vocabulary):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x34000, 7),
    ]
    texts = [f"a{c}'s {c}1{c}'t  {c}\n" for c in map(chr, code_points)]
    assert_matches_tiktoken(
        spark,
        vocabulary,
        ["".join(texts[start : start + 50]) for start in range(0, len(texts), 50)],
    )


def test_ties_merge_leftmost_and_exact_token_matches_skip_merging(spark):
    small_vocab = bpe.Vocabulary.of(
        {**BYTE_RANKS, b"aab": 256, b"aa": 257, b"ab": 258, b"aaaa": 259, b"xyz": 260}
    )
    assert_rows(
        bpe.encode(
            create_documents_df(spark, ["aaa", "xyz", "xyzz"]), small_vocab
        ).select("token_ids"),
        [([257, 97],), ([260],), ([120, 121, 122, 122],)],
    )
    rng = random.Random(1)
    assert_matches_tiktoken(
        spark,
        small_vocab,
        ["".join(rng.choices("aab", k=rng.randint(1, 400))) for _ in range(60)],
    )


def test_piece_cache_eviction_does_not_change_token_ids(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_MAX_KNOWN_PIECES", 50)
    monkeypatch.setattr(bpe, "_ENCODE_SLICE_BYTES", 1000)
    rng = random.Random(2)
    assert_matches_tiktoken(spark, vocabulary, [prose(rng, 60) for _ in range(20)])


def test_decode_handles_null_empty_and_invalid_token_ids(spark, vocabulary):
    token_ids_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([10**6],), ([64, None],), ([64, 65],)],
    )
    assert_rows(
        bpe.decode(token_ids_df, vocabulary).select("decoded"),
        [(b"",), (b"",), (None,), (None,), (b"ab",)],
    )


def test_avoids_shuffle_and_handles_empty_input(spark, vocabulary):
    documents = create_df(spark, "text string", [("",)])
    assert "Exchange" not in get_executed_plan(
        bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    )
    assert bpe.encode(documents.limit(0), vocabulary).isEmpty()


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary.of({b"a": 0})
