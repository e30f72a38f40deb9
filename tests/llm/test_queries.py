"""Test the built-in LLM jobs on the sample tables against reference implementations and held-out labels."""

import hashlib
import zlib
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyatlas.llm import queries
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_near_duplicates import compute_reference_groups
from tests.llm.test_pii import plain_spans
from tests.llm.test_quality import compute_reference_counts
from tests.support import assert_rows, collect_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def column(folder: str, table: str, column_name: str) -> dict[int, object]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(
        sorted(collect_rows(arrow_table, arrow_table.column_names[0], column_name))
    )


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in column(folder, "documents", "text").items()
    }


def test_near_duplicate_groups(spark, folder, texts):
    assert_rows(
        queries.near_duplicate_groups(spark, folder),
        compute_reference_groups(list(texts.values()), 4),
    )


def test_pii_summary(spark, folder, texts):
    rows = collect_rows(queries.pii_summary(spark, folder))
    assert sorted(row[0] for row in rows) == list(texts)
    for doc_id, *counts, base_sha256, spans in rows:
        base_spans = [":".join(map(str, span)) for span in plain_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert base_sha256 == sha256(",".join(base_spans)) and set(base_spans) <= set(
            spans.split(",")
        )
        assert not spans or any(map(str.isdigit, texts[doc_id]))


def test_token_digests(spark, folder, texts):
    encode = build_tiktoken_encoding(queries.read_vocabulary()).encode_ordinary
    encoded = ((doc_id, encode(text), text) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows(queries.token_digests(spark, folder), expected)


def test_quality_decisions(spark, folder, texts):
    rows = collect_rows(queries.quality_decisions(spark, folder))
    labels = column(folder, "labels", "quality")
    assert_rows(
        [row[:6] for row in rows],
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in texts.items()],
    )
    assert not any(failed and accepted for *_, failed, accepted, _ in rows)
    decisions = [
        (doc_id, accepted)
        for doc_id, *_, failed, accepted, _ in rows
        if doc_id in labels and held_out(doc_id) and not failed
    ]
    assert mean(accepted == labels[doc_id] for doc_id, accepted in decisions) > 0.93


@pytest.mark.parametrize(
    ("job", "table", "label", "predicted", "spoiled"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", "xx"),
        (queries.quality_scores, "labels", "quality", "predicted", 0),
    ],
    ids=["language", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, folder, tmp_path, job, table, label, predicted, spoiled
):
    labels = column(folder, table, label)
    result = job(spark, folder).toArrow()
    rows = collect_rows(result, "doc_id", "held_out", "score", predicted)
    assert all(
        is_held_out == held_out(doc_id) and 0 <= score <= 1
        for doc_id, is_held_out, score, _ in rows
    )
    assert (
        mean(
            pred == labels[doc_id]
            for doc_id, is_held_out, _, pred in rows
            if is_held_out and doc_id in labels
        )
        > 0.95
    )

    for name in ("documents", "labels"):
        rows = pq.read_table(f"{folder}/{name}.parquet")
        relabeled = [
            {**r, label: spoiled} if name == table and held_out(r["doc_id"]) else r
            for r in rows.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(relabeled[::-1], rows.schema),
            tmp_path / f"{name}.parquet",
        )
    assert_rows(job(spark, tmp_path), collect_rows(result))


def test_benchmark_contamination(spark, folder, texts):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, column(folder, "benchmark", "text").values())
    )
    result_df = queries.benchmark_contamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert_rows(
        result_df,
        [
            (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
            for doc_id, text in texts.items()
        ],
    )
