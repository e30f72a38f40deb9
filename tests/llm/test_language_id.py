"""Test the language models against a reference Kneser-Ney formula, and their predictions on synthetic languages."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyatlas.llm.language_id import (
    character_ngrams,
    cross_entropies,
    identify_languages,
    ngram_probabilities,
    train_language_identifier,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import assert_rows, create_df, collect_rows

LABELLED_SCHEMA = "lang string, text string"
TRAINED_LANGUAGES = ["east", "north", "south"]


def extract_ngrams(text: str) -> list[str]:
    padded = "   " + re.sub(r"[\W\d_]+", " ", f"{text} ".lower()).lstrip()
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def compute_reference_entropy(
    training: list[str], text: str, discount: float = 0.75
) -> float:
    counts = {
        4: Counter(
            ngram
            for training_text in training
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        successor_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (language, prose(rng, 40, language))
        for language in TRAINED_LANGUAGES
        for _ in range(30)
    ]
    return [
        *rows,
        rows[0],
        (None, prose(rng, 40, "west")),
        ("north", None),
        ("digits", "12 34"),
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    return train_language_identifier(create_df(spark, LABELLED_SCHEMA, training))


def test_cross_entropies_match_reference(identifier, training):
    texts = ["Skal, 12 vingtor!", "ø", "¿Malo que?", "al al"]
    actual, _ = cross_entropies(identifier.models, pa.array(texts))
    assert identifier.languages == TRAINED_LANGUAGES
    for language, entropies in zip(TRAINED_LANGUAGES, actual.T, strict=True):
        training_texts = [text for lang, text in training if lang == language and text]
        assert entropies == pytest.approx(
            [compute_reference_entropy(training_texts, text) for text in texts]
        )


def test_ngram_probabilities_sum_to_one(identifier):
    context = character_ngrams(pa.array(["tor"]))[0][2] << np.uint64(16)
    continuations = context + np.arange(1, 2**16, dtype=np.uint64)
    assert ngram_probabilities(identifier.models, continuations).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(("task_entries", "broadcasts"), [(300, False), (1, True)])
def test_join_based_scoring_matches_in_memory_scoring(
    spark, request, identifier, training, task_entries, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    join_identifier = train_language_identifier(
        create_df(spark, LABELLED_SCHEMA, training), 0.75, task_entries
    )
    assert join_identifier.languages == identifier.languages
    assert join_identifier.thresholds == pytest.approx(identifier.thresholds)

    rng = random.Random(3)
    texts = [
        *(prose(rng, 30, language) for language in [*TRAINED_LANGUAGES, "west"]),
        "한국어로 tor",
        *EDGE_CASE_TEXTS,
    ]
    documents = create_documents_df(spark, texts).withColumns(
        {"score": F.lit("old"), "id": F.lit("own")}
    )
    actual_df, expected_df = (
        identify_languages(documents.union(documents), model)
        for model in (join_identifier, identifier)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, collect_rows(expected_df, *expected_df.columns))


def test_classifies_held_out_texts_and_rejects_unknown_language(spark, identifier):
    rng = random.Random(1)
    rows = [
        (language, prose(rng, rng.randint(8, 200), language))
        for language in [*TRAINED_LANGUAGES, "west"] * 25
    ]
    predictions_df = identify_languages(
        create_df(spark, LABELLED_SCHEMA, rows), identifier
    )
    outcomes_df = predictions_df.select(
        "lang", F.col("lang") == F.col("lang_pred"), "rejected", F.col("score") > 0.5
    ).distinct()
    assert_rows(
        outcomes_df,
        [
            *((language, True, False, True) for language in TRAINED_LANGUAGES),
            ("west", False, True, False),
        ],
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(identifier):
    rng = random.Random(2)
    texts = [
        f"{prose(rng, 2000, 'north')} {prose(rng, 60_000, 'south')}",
        "tor",
        "",
        "ма ло",
    ]
    batch_result = identifier.decide(pa.array(texts))
    assert batch_result["lang_pred"][0].as_py() == "south"
    assert list(batch_result["score"]) == pytest.approx(
        [identifier.decide(pa.array([text]))["score"][0] for text in texts]
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, identifier):
    documents = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "score", F.lit("old")
    )
    rows = collect_rows(
        identify_languages(documents, identifier),
        "text",
        "lang_pred",
        "score",
        "rejected",
    )
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for text, language, score, rejected in rows:
        if any(map(str.isalpha, text or "")):
            assert language in TRAINED_LANGUAGES and 0 <= score <= 1
        else:
            assert (language, score, rejected) == ("und", 0, True)


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    documents = create_documents_df(spark, ["skal"])
    tied_training_df = create_df(
        spark, LABELLED_SCHEMA, [("b", "skal vi"), ("a", "skal vi")]
    )
    assert_rows(
        identify_languages(
            documents, train_language_identifier(tied_training_df)
        ).select("lang_pred"),
        [("a",)],
    )
    untrained = train_language_identifier(tied_training_df.limit(0))
    assert_rows(
        identify_languages(documents, untrained).select("lang_pred", "rejected"),
        [("und", True)],
    )
    assert identify_languages(documents.limit(0), untrained).isEmpty()
