"""Corpus preprocessing pipeline: language ID, near-deduplication, decontamination, PII redaction, tokenization.

``sf_dir`` contains the ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and ``benchmark``
tables. Each stage consumes the full output of the previous stage, and all but the last preserve the input columns.
Every stage accepts an empty table.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.llm import bpe
from keyatlas.llm.decontamination import drop_contaminated
from keyatlas.llm.language_id import identify_languages, train_language_identifier
from keyatlas.llm.near_duplicates import drop_near_duplicates
from keyatlas.llm.pii import find_pii, train_pii_tagger
from keyatlas.llm.pii_examples import generate_examples
from keyatlas.llm.queries import read_table, read_vocabulary
from keyatlas.scratch import materialize
from keyatlas.session import build_session


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the input columns in a ``row`` struct so that operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on rows with a ``lang`` label and drop documents that match no known language.

    Texts that are null or contain no letters are dropped. A null ``lang`` does not exclude a row, but if no row is
    labeled, no language is learned and all rows are dropped. Duplicate rows get the same result.
    """
    identified_df = identify_languages(
        _pack_row_with_text(docs), train_language_identifier(docs)
    )
    return identified_df.filter(~F.col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates (5-word shingles, similarity 0.8), keeping the lowest id in each group.

    Exact duplicate rows are reduced to one. Rows with a null id, null text or no words never count as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null or empty texts and duplicates are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    tagged_df = find_pii(
        _pack_row_with_text(docs), train_pii_tagger(generate_examples(spark))
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return tagged_df.select(
        F.when(F.size("pii_spans") > 0, row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Null text yields no tokens. No rows are dropped, and existing columns with these names are overwritten.
    """
    encoded_df = bpe.encode_and_decode(_pack_row_with_text(docs), read_vocabulary())
    row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField(
            "round_trip",
            F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
        )
    )
    return encoded_df.select(row.dropFields("text").alias("row")).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("input")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
