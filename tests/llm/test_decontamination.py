"""Test greedy string tiling against a brute-force reference, and detection of reordered synthetic benchmark items."""

import random

import numpy as np
from pyspark.sql import functions as F

from keyatlas.llm.arrays import mix64
from keyatlas.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
    greedy_tiles,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, words
from tests.support import assert_rows, get_executed_plan, create_df

ITEMS_SCHEMA = "item_id long, text string"


def compute_reference_tiles(
    item: list, text: list, min_tile: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(i: int, j: int) -> int:
        n = 0
        while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]:
            n += 1
        return n

    while True:
        matches = (
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        )
        i, j, n = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if n < min_tile:
            return tiles
        tiles.append((i, j, n))
        item[i : i + n], text[j : j + n] = ["marked in item"] * n, [
            "marked in text"
        ] * n


def test_greedy_tiles_match_reference():
    rng = np.random.default_rng(0)
    for _ in range(150):
        item, text = (
            rng.integers(1, rng.integers(2, 5), rng.integers(0, size))
            for size in (25, 60)
        )
        assert greedy_tiles(mix64(item), mix64(text), 3) == compute_reference_tiles(
            item, text, 3
        )


def test_flags_reordered_and_partial_items(spark):
    item = [f"q{n}" for n in range(20)]
    filler = words(random.Random(0), 30)
    texts = [
        [*filler, *item, *filler],
        [*item[15:], "and", *item[5:15], *filler, *item[:5]],
        [f"“{word.upper()}”," for word in item],
        item[:10],
        item[:9],
        item[:5] * 4,
        item[::-1],
        [EDGE_CASE_TEXTS[-1], *item],
    ]
    benchmark = create_df(
        spark,
        ITEMS_SCHEMA,
        [(2, " ".join(item)), (1, " ".join(item)), (1, " ".join(item))],
    )
    expected = {0: (1.0, 1), 1: (1.0, 3), 2: (1.0, 1), 3: (0.5, 1), 7: (1.0, 1)}
    assert_rows(
        flag_contaminated(
            create_documents_df(spark, [" ".join(text) for text in texts]), benchmark
        ),
        [
            (
                (n, True, 2, 1, *expected[n])
                if n in expected
                else (n, False, 0, None, 0.0, 0)
            )
            for n in range(len(texts))
        ],
    )


def test_finds_all_matches_with_small_blocks_and_unindexed_common_phrases(spark):
    rng = random.Random(1)
    common_prefix = "which of the following is true of".split()
    items = [common_prefix + words(rng, rng.randint(0, 16)) for _ in range(70)]
    texts = [
        [*words(rng, 5), *rng.choice(items)[: rng.randint(5, 20)], *words(rng, 5)]
        for _ in range(25)
    ]
    expected = [
        (doc_id, item_id, covered / len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (covered := sum(tile[2] for tile in compute_reference_tiles(item, text, 4)))
        >= max(len(item) / 2, min(len(item), 8))
    ]
    benchmark = create_df(spark, ITEMS_SCHEMA, list(enumerate(map(" ".join, items))))
    documents = create_documents_df(spark, list(map(" ".join, texts)))
    assert_rows(
        find_benchmark_matches(documents, benchmark, block_bytes=3000).drop("tiles"),
        expected,
    )
    clean_ids = set(range(len(texts))) - {doc_id for doc_id, _, _ in expected}
    assert_rows(
        drop_contaminated(documents, benchmark, block_bytes=3000).select("doc_id"),
        zip(clean_ids),
    )


def test_flags_cjk_items_without_spaces(spark):
    question = "下列哪一项是光合作用的产物"
    instruction = "请选择正确答案并说明理由"
    texts = [
        f"今天的练习：{question}？{instruction}谢谢",
        f"{instruction}, {question}",
        "光合作用是植物生长的基础。",
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, [(1, f"{question}。{instruction}。")]),
    )
    assert_rows(
        flagged_df.select("doc_id", "coverage", "n_tiles"),
        [(0, 1.0, 1), (1, 1.0, 2), (2, 0.0, 0)],
    )


def test_drop_contaminated_filters_per_row_without_shuffle(spark, no_broadcasts):
    leaked_text = "one two three four five"
    documents = create_df(
        spark,
        "doc_id long, text string",
        [(1, leaked_text), (1, "clean"), (None, leaked_text), (None, "clean")],
    )
    clean_df = drop_contaminated(
        documents, create_df(spark, ITEMS_SCHEMA, [(1, leaked_text)])
    )
    assert_rows(clean_df, [(1, "clean"), (None, "clean")])
    plan = get_executed_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_empty_inputs(spark):
    leaked_text = "one two three four five"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (50, leaked_text),
        (50, leaked_text),
        (None, leaked_text),
    ]
    documents = create_df(spark, "doc_id long, text string", rows).withColumn(
        "matches", F.lit("own")
    )
    benchmark = create_df(
        spark, ITEMS_SCHEMA, [(None, leaked_text), (1, None), (2, ""), (3, "one")]
    )
    assert_rows(
        drop_contaminated(documents, benchmark), [(*row, "own") for row in rows[:-3]]
    )
    flagged_df = flag_contaminated(documents, benchmark).filter("contaminated")
    assert_rows(flagged_df.select("doc_id", "n_items"), [(50, 1), (50, 1), (None, 1)])
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)
    assert flag_contaminated(documents.limit(0), benchmark).isEmpty()
