"""Test each pipeline stage on a small corpus. All data, including the email address, is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyatlas.llm.queries import read_table, read_vocabulary
from keyatlas.scratch import materialize
from tests.llm.corpus import prose
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.support import create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "rejected",
    "kept",
    "matches",
    "redacted",
    "decoded",
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    benchmark_text = prose(rng, 30)
    labelled = [
        (prose(rng, 150, language), language) for language in ["north", "south"] * 20
    ]
    labelled += [
        (None, "north"),
        ("", None),
        (prose(rng, 100, "west"), None),
        (labelled[0][0].replace(" ", "  "), "north"),
        (f"{labelled[1][0]} malo", "south"),
        (f"{prose(rng, 50)} {benchmark_text}", "north"),
        (f"{prose(rng, 80)} ann@example.org", "north"),
        (prose(rng, 60_000), None),
    ]
    rows = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, (text, lang) in enumerate(labelled)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[2]]).withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS}
    )
    documents.write.parquet(str(corpus_dir / "documents.parquet"))
    create_df(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_rows(spark, corpus):
    docs = input_df = read_table(spark, corpus, "documents")
    remaining_ids = sorted(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))
    dropped_ids_by_stage = {
        "language_id": [40, 41, 42],
        "near_dedup": [2, 43, 44],
        "decontamination": [45],
        "pii": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        for doc_id in dropped_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert sorted(collect_rows(docs, "doc_id", *CONFLICTING_COLUMNS)) == [
            (doc_id, *["own"] * len(CONFLICTING_COLUMNS)) for doc_id in remaining_ids
        ]

    texts = dict(collect_rows(docs, "doc_id", "text"))
    assert (
        texts[46].endswith(" [EMAIL]")
        and docs.filter(F.length("text") != F.col("n_chars")).isEmpty()
    )
    encode = build_tiktoken_encoding(read_vocabulary()).encode_ordinary
    encoded = collect_rows(
        corpus_pipeline.encode_texts(spark, docs, corpus),
        "doc_id",
        "token_ids",
        "round_trip",
        "decoded",
    )
    assert sorted(encoded) == [
        (doc_id, tuple(encode(texts[doc_id])), True, "own") for doc_id in remaining_ids
    ]


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, corpus, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
