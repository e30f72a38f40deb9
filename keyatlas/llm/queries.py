"""Predefined jobs over a folder containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Jobs that fit a model exclude held-out documents from training, but return results for all documents.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.llm import bpe
from keyatlas.llm.decontamination import flag_contaminated
from keyatlas.llm.labels import is_held_out
from keyatlas.llm.language_id import identify_languages, train_language_identifier
from keyatlas.llm.minhash import SimilarityConfig
from keyatlas.llm.near_duplicates import find_near_duplicates
from keyatlas.llm.pii import find_pii, train_pii_tagger
from keyatlas.llm.pii_examples import generate_examples
from keyatlas.llm.pii_patterns import PATTERNS
from keyatlas.llm.quality_classifier import score_quality
from keyatlas.llm.quality_rules import apply_quality_rules

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Load a ``.tiktoken`` vocabulary, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def near_duplicate_groups(
    spark: SparkSession, folder: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document the lowest id in its near-duplicate group, and flag one document per group to keep."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words)
    )


def pii_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count PII pattern matches per document, and list all detected spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    regex_spans = F.filter("pii_spans", lambda span: span.by_pattern)
    return find_pii(
        read_table(spark, folder, "documents"),
        train_pii_tagger(generate_examples(spark)),
    ).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        F.sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of the token ids and decoded text."""
    decoded_df = bpe.encode_and_decode(
        read_table(spark, folder, "documents"), read_vocabulary(rank_file)
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text, and flag documents that match no known language."""
    documents = read_table(spark, folder, "documents")
    predictions_df = identify_languages(
        documents, train_language_identifier(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that pass the fixed quality rules and are not outliers."""
    decisions_df = apply_quality_rules(
        read_table(spark, folder, "documents"), _training_labels(spark, folder)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return decisions_df.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def quality_scores(spark: SparkSession, folder: str, cutoff: float = 0.7) -> DataFrame:
    """Score documents with a classifier trained on the quality labels, predicting 1 when ``score >= cutoff``."""
    scored_df = score_quality(
        read_table(spark, folder, "documents"), _training_labels(spark, folder)
    )
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even if reordered, and report the item with highest coverage."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
