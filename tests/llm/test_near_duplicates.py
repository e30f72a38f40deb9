"""Test that near-duplicate groups match an all-pairs comparison, however posting lists are split into blocks."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyatlas.llm import near_duplicates
from keyatlas.llm.minhash import SimilarityConfig
from keyatlas.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, words
from tests.support import assert_rows, create_df


def compute_reference_groups(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            - {()}
        )
    groups = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            groups[i] != groups[j]
            and a
            and 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, group == n, 1)
        for n, group in enumerate(groups)
    ]


def apply_random_edits(rng: random.Random, original: list[str], n_edits: int) -> str:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = rng.choice(["the", "", *words(rng, 2, "south")])
    return " ".join(edited)


def make_numbered_words(first: int, last: int, prefix: str) -> str:
    return " ".join(f"{prefix}{n}" for n in range(first, last + 1))


def test_groups_match_reference_on_threshold_boundaries_chains_and_edge_cases(spark):
    rng = random.Random(0)
    boundary_texts = [
        make_numbered_words(1, 103, "a"),
        make_numbered_words(1, 83, "a"),
        make_numbered_words(1, 103, "b"),
        make_numbered_words(1, 82, "b"),
    ]
    chain = [
        make_numbered_words(10 * step, 10 * step + 102, "c")
        for step in rng.sample(range(30), 30)
    ]
    normalization_texts = ["TWO\twords", "words two", "É a", "é a"]
    originals = (words(rng, 120) for _ in range(15))
    edited_texts = [
        apply_random_edits(rng, original, rng.randrange(5))
        for original in originals
        for _ in range(6)
    ]
    texts = (
        boundary_texts
        + chain
        + normalization_texts
        + edited_texts
        + EDGE_CASE_TEXTS * 2
        + [f"{EDGE_CASE_TEXTS[-1]} and more"]
    )
    documents = create_documents_df(spark, texts).withColumns(
        {"kept": F.lit(0), "set_id": F.lit(0), "component_id": F.lit(0)}
    )
    assert_rows(
        find_near_duplicates(documents, SimilarityConfig(4)),
        compute_reference_groups(texts, 4),
    )


def test_groups_match_reference_with_oversized_posting_lists(spark, monkeypatch):
    rng = random.Random(1)
    original = words(rng, 150)
    boilerplate = words(rng, 100)
    texts = [apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(300)]
    texts += [
        " ".join(boilerplate + words(rng, rng.randint(8, 40))) for _ in range(200)
    ]
    second_pass_calls = []
    original_fn = near_duplicates._within_reach
    monkeypatch.setattr(
        near_duplicates,
        "_within_reach",
        lambda *args: second_pass_calls.append(args) or original_fn(*args),
    )
    assert_rows(
        find_near_duplicates(create_documents_df(spark, texts), block_sets=8),
        compute_reference_groups(texts, 5),
    )
    assert second_pass_calls


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, no_broadcasts
):
    expected = [
        (3, "A  B"),
        (None, "a b"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "d e"),
    ]
    rows = [(5, "a b"), (3, "A  B"), (9, "c"), *expected]
    documents = create_df(spark, "doc_id long, text string", rows).select(
        F.lit("own").alias("kept"), "*"
    )
    assert_rows(drop_near_duplicates(documents), [("own", *row) for row in expected])


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_collision_threshold_is_derived_from_allowed_false_negative_rate():
    assert (SimilarityConfig().min_collisions, SimilarityConfig().prefix_length) == (
        36,
        29,
    )
    assert SimilarityConfig(min_percent=100).min_collisions == 64
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(min_percent=10, n_coordinates=8)
