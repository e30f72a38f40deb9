"""Test document statistics against reference counts, and both quality models on synthetic prose and junk text."""

import random
import re
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyatlas.functions.compare import hash_fraction
from keyatlas.llm.batches import bounded_sample
from keyatlas.llm.quality_classifier import BoostedTrees, BoostingConfig, score_quality
from keyatlas.llm.quality_rules import (
    IsolationForest,
    QualityRules,
    apply_quality_rules,
    calibrate_threshold,
)
from keyatlas.llm.statistics import with_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, junk, prose
from tests.support import assert_rows, create_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def graded(spark):
    """Return 600 documents (every eighth is low quality) and quality labels for the first 300."""
    rng = random.Random(1)
    texts = [
        (prose if doc_id % 8 else junk)(rng, rng.randint(120, 300))
        for doc_id in range(600)
    ]
    return create_documents_df(spark, texts), create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 8 > 0)) for n in range(300)]
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices("ab é#\n\n\t ", k=rng.randrange(60))) for _ in range(300)
    ]
    stats_df = with_statistics(
        create_documents_df(spark, texts).withColumns(
            {"n_words": F.lit("old"), "_record": F.lit(1)}
        )
    )
    expected = [
        (doc_id, 1, *compute_reference_counts(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(stats_df.select("doc_id", "_record", *BASE_COUNTS), expected)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        F.lit(b"ab \xff\xe2").cast("string").alias("text")
    )
    assert_rows(with_statistics(malformed_df).select("n_words", "word_chars"), [(2, 4)])


def test_base_rule_threshold_boundaries(spark):
    counts = create_df(
        spark, "n_words long, n_repeat_words long", [(49, 0), (50, 25), (50, 26)]
    )
    assert collect_rows(counts.select(QualityRules().base_failed())) == [
        (True,),
        (False,),
        (True,),
    ]


def test_isolation_forest_drops_unlabelled_junk_and_keeps_prose(graded):
    kept_by_id = dict(
        collect_rows(
            apply_quality_rules(*graded).filter("doc_id >= 300"), "doc_id", "kept"
        )
    )
    assert mean(kept_by_id[n] for n in kept_by_id if n % 8) >= 0.98
    assert mean(kept_by_id[n] for n in kept_by_id if not n % 8) <= 0.1


def test_outlier_has_highest_anomaly_score():
    rows = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [9, 9, 9]])
    scores = IsolationForest.grow(rows, 100, 256).anomaly(rows)
    assert scores.argmax() == 255 and scores[255] > 0.75 > 0.5 > np.median(scores)


def test_calibrated_threshold_is_midpoint_of_best_split(spark):
    def compute_threshold(*rows: tuple[float, int]) -> float:
        return calibrate_threshold(
            create_df(spark, "anomaly double, quality int", rows)
        )

    assert (
        compute_threshold((0.25, 1), (0.5, 1), (0.75, 0), (0.75, 0), (0.875, 1))
        == 0.625
    )
    assert compute_threshold((0.4, 1), (0.9, 1)) == compute_threshold() == 1.0


def test_classifier_accuracy_on_unlabelled_texts(graded):
    scores = dict(
        collect_rows(
            score_quality(*graded, BoostingConfig(max_rows=200)).filter("doc_id >= 300")
        )
    )
    assert mean((score >= 0.7) == bool(n % 8) for n, score in scores.items()) >= 0.98


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).uniform(size=(3000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)
    model = BoostedTrees.fit(rows[:2000], labels[:2000].astype(int))
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse_tree(
        row: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        leaves: np.ndarray,
    ) -> float:
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(
        zip(
            model.trees.features,
            model.trees.thresholds,
            model.trees.leaves,
            strict=True,
        )
    )
    expected = [sum(traverse_tree(row, *tree) for tree in trees) for row in rows[:20]]
    assert model.trees.sum_of_leaves(rows[:20]) == pytest.approx(expected)


def test_bounded_sample_returns_lowest_hash_rows_for_any_sample_size(spark):
    df = spark.range(5000)
    expected = collect_rows(df.orderBy(hash_fraction("id")).limit(100))
    assert (
        collect_rows(bounded_sample(df, 100))
        == collect_rows(bounded_sample(df.repartition(3), 3000))[:100]
        == expected
    )


def test_handles_edge_case_rows_and_missing_labels(spark):
    text = prose(random.Random(0), 80)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, EDGE_CASE_TEXTS[-1]),
    ]
    documents = create_df(spark, "doc_id long, text string", rows).withColumns(
        {name: F.lit("clash") for name in ("quality", "kept", "score", "features")}
    )
    labels = create_df(spark, LABELS_SCHEMA, [(None, 0), (1, None), (9, 0)])
    expected = [(None, True), (1, True), (1, True), (2, False), (3, False), (4, False)]
    assert_rows(
        apply_quality_rules(documents, labels).select("doc_id", "kept"), expected
    )
    assert_rows(score_quality(documents, labels), [(doc_id, 0.5) for doc_id, _ in rows])
    assert apply_quality_rules(documents.limit(0), labels).isEmpty()
    assert score_quality(documents.limit(0), labels).isEmpty()
