"""Test PII patterns against reference regexes, the CRF against brute force, and the tagger on held-out sentences.

All names, addresses, numbers and secrets in this file are synthetic.
"""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyatlas.llm.arrays import bounds_of
from keyatlas.llm.crf import LinearChainCRF
from keyatlas.llm.pii import find_pii, train_pii_tagger
from keyatlas.llm.pii_examples import generate_examples
from keyatlas.llm.pii_patterns import pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    junk,
    prose,
)
from tests.support import assert_rows, create_df


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_digits = "".join(
            str(digit * (1 + i % 2))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def compute_path_scores(
    crf: LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    emissions = crf.emissions(features)
    return {
        path: emissions[range(len(path)), list(path)].sum()
        + sum(crf.transitions[pair] for pair in pairwise([0, *path, 0]))
        for path in product(range(3), repeat=len(features))
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_examples(spark))


def test_pattern_spans_match_reference():
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "_",
        "é",
        " ",
        "-",
        "+1",
        "1.",
        "25",
        "6",
        "007",
        "4111 1111 1111 1111",
        "(555)",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    actual = list(map(pattern_spans, texts))
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_patterns_avoid_quadratic_time_on_long_runs():
    assert (
        pattern_spans(
            f"{'a' * 10**6} @ {'1' * 10**6}. +{' ' * 10**6} {'9' * 5000}.1.1.1"
        )
        == []
    )


@pytest.mark.parametrize("outside_bias", [0, 4])
def test_crf_decode_returns_highest_scoring_path(outside_bias):
    rng = np.random.default_rng(outside_bias)
    crf = LinearChainCRF(
        rng.normal(size=(12, 3)) * 2 + [outside_bias / 2, 0, 0], rng.normal(size=(3, 3))
    )
    bounds = bounds_of(rng.integers(0, 7, 60))
    features = rng.integers(0, 12, (bounds[-1], 2))
    labels = crf.decode(features, bounds)
    for start, end in pairwise(bounds):
        scores = compute_path_scores(crf, features[start:end])
        assert scores[tuple(labels[start:end])] == pytest.approx(max(scores.values()))


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    crf = LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    bounds = bounds_of([3, 0, 1, 4])
    features = rng.integers(0, 4, (8, 2))
    labels = rng.integers(0, 3, 8)

    def compute_log_likelihood() -> float:
        sequences = [
            (compute_path_scores(crf, features[a:b]), tuple(labels[a:b]))
            for a, b in pairwise(bounds)
        ]
        return sum(
            scores[true_path] - np.logaddexp.reduce(list(scores.values()))
            for scores, true_path in sequences
        )

    gradients = crf.gradients(features, bounds, labels)
    for params, gradient in zip((crf.weights, crf.transitions), gradients, strict=True):
        for index in np.ndindex(params.shape):
            baseline = compute_log_likelihood()
            params[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = find_pii(
        generate_examples(spark, rows_per_sentence=6, seed=1), tagger
    ).collect()
    true_spans = {
        (index, *span) for index, row in enumerate(rows) for span in row.spans
    }
    predicted_spans = {
        (index, *span[:3]) for index, row in enumerate(rows) for span in row.pii_spans
    }
    assert len(true_spans & predicted_spans) >= 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_crf_detects_pii_missed_by_patterns(spark, tagger):
    redactions = {
        "😀 Hello, my name is Ann Smith and I use ann@example.org.": "😀 Hello, my name is [NAME] and I use [EMAIL].",
        "Ring (212) 555-0187 or mail jo [at] example [dot] org": "Ring [PHONE] or mail [EMAIL]",
        'so token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8" works': 'so token = "[SECRET]" works',
        "at +1 (826) 555-4081 192.0.2.204 now": "at [PHONE] [IP] now",
        "valid 4111111111111111, invalid 4111111111111112": "valid [CARD], invalid 4111111111111112",
    }
    assert_rows(
        find_pii(create_documents_df(spark, list(redactions)), tagger).select(
            "text", "redacted"
        ),
        redactions.items(),
    )


def test_clean_and_edge_case_texts_are_unchanged(spark, tagger):
    rng = random.Random(0)
    texts = [prose(rng, 300, language) for language in [*SYLLABLES] * 10] + [
        junk(rng, 100) for _ in range(9)
    ]
    texts += EDGE_CASE_TEXTS * 2
    redacted_df = find_pii(
        create_documents_df(spark, texts).withColumn("redacted", F.lit(0)), tagger
    )
    assert_rows(
        redacted_df.select("redacted", F.size("pii_spans")),
        [(text, 0) for text in texts],
    )
    assert find_pii(create_documents_df(spark, []), tagger).isEmpty()


def test_spans_use_code_point_offsets_at_end_of_long_text(spark, tagger):
    (row,) = find_pii(
        create_documents_df(spark, ["é😀 " * 200_000 + "10.0.0.1 SSN 912-34-5678"]),
        tagger,
    ).collect()
    assert row.pii_spans == [
        ("ip", 600_000, 600_008, True),
        ("ssn", 600_013, 600_024, False),
    ]


def test_falls_back_to_patterns_without_valid_training_examples(spark):
    invalid_df = create_df(
        spark,
        generate_examples(spark, 1).schema,
        [(None, None), ("a b", [(None, 0, 1)])],
    )
    for examples in (invalid_df, invalid_df.limit(0)):
        redacted_df = find_pii(
            create_documents_df(spark, ["My name is Ann, a@b.c"]),
            train_pii_tagger(examples),
        )
        assert_rows(redacted_df.select("redacted"), [("My name is Ann, [EMAIL]",)])
