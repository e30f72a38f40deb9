"""Tests comparing packed value sets with Python sets, using synthetic values that could collide when encoded."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyatlas.functions.blocks import split_mask_bits
from keyatlas.operators import landed, references
from keyatlas.operators.inclusions import ValueSets
from keyatlas.schemas import LANDED_ROWS, COLUMN_ID_SCHEMA
from tests.support import LINKS_SCHEMA, assert_rows, day, create_df, collect_rows

BLOCK_BOUNDARY_VALUES = [
    str(base + offset)
    for base in (0, 64, 2**32, 10**18, 2**63)
    for offset in (-2, -1, 0, 1, 31, 32)
]
NON_CANONICAL_VALUES = [
    "",
    " ",
    "01",
    "1 ",
    " 1",
    "+1",
    "1.0",
    "1e0",
    "1\n",
    "١",
    "-0",
    "1a",
    "a1",
    "A1",
    "a1 ",
    "😀",
]
LONG_TEXTS = [
    "x" * 64,
    "x" * 65,
    "X" * 65,
    "x" * 64 + " ",
    "é" * 40,
    "x" * 20_000,
    "x" * 19_999 + "y",
]
VALUES = [None, *BLOCK_BOUNDARY_VALUES, *NON_CANONICAL_VALUES, *LONG_TEXTS]
VALUES_BY_TABLE = {
    table: random.Random(table).choices(VALUES, k=12 * table) for table in range(1, 13)
}
VALUE_SETS_BY_TABLE = {
    table: set(values) - {None} for table, values in VALUES_BY_TABLE.items()
}


@pytest.fixture
def rows(spark):
    cells = [
        (table, value) for table, values in VALUES_BY_TABLE.items() for value in values
    ]
    return create_df(
        spark,
        LANDED_ROWS,
        [(i, table, [value], None, day(1)) for i, (table, value) in enumerate(cells)],
    )


@pytest.fixture
def columns(spark):
    return create_df(spark, COLUMN_ID_SCHEMA, [(table, 1) for table in VALUES_BY_TABLE])


def test_exact_counts(rows, columns):
    assert_rows(
        landed.exact_counts(rows, columns),
        [
            (t, 1, len(VALUES_BY_TABLE[t]), len(VALUE_SETS_BY_TABLE[t]))
            for t in VALUES_BY_TABLE
        ],
    )


def test_collated_distinct_counts_ignore_case_and_trailing_spaces(rows, columns):
    expected = [
        (t, 1, len(values), len({value.lower().rstrip(" ") for value in values}))
        for t, values in VALUE_SETS_BY_TABLE.items()
    ]
    assert_rows(landed.collated_distinct_counts(rows, columns), expected)


def test_column_stats_preserve_length_and_frequency_of_long_values(rows, columns):
    stats_df = landed.column_stats(rows, columns).drop("column_id", "n_rows", "n_null")
    expected = [
        (
            t,
            len(values),
            min(map(len, values)),
            max(map(len, values)),
            max(map(VALUES_BY_TABLE[t].count, values)),
        )
        for t, values in VALUE_SETS_BY_TABLE.items()
    ]
    assert_rows(stats_df, expected)


def test_orphans_match_set_difference_with_referenced_key(spark, rows):
    links_df = create_df(
        spark,
        LINKS_SCHEMA,
        [(table, 1, 5, 1) for table in VALUES_BY_TABLE if table != 5],
    )
    orphans = {
        t: Counter(
            v
            for v in VALUES_BY_TABLE[t]
            if v in VALUE_SETS_BY_TABLE[t] - VALUE_SETS_BY_TABLE[5]
        )
        for t in VALUES_BY_TABLE
        if t != 5
    }
    containment_df = references.link_containment(links_df, rows).select(
        "object_id", "n_orphan_values", "n_orphan_rows"
    )
    assert_rows(
        containment_df,
        [(table, len(counts), counts.total()) for table, counts in orphans.items()],
    )
    orphan_rows_df = references.mark_orphan_rows(links_df, rows).filter(
        F.isnotnull("broken_column_ids")
    )
    assert_rows(
        orphan_rows_df.select("object_id", "cells"),
        [(t, [v]) for t in orphans for v in orphans[t].elements()],
    )


def test_values_absent_from_all_keys_are_counted_but_not_joined(spark):
    schema = "object_id long, column_id int, database_name string, schema_id long, is_whole_key boolean"
    columns_df = create_df(
        spark, schema, [(1, 1, "db", 1, True), (2, 1, "db", 1, False)]
    )
    cells = [
        (1, "A"),
        (1, "7"),
        (2, "A"),
        (2, "7"),
        *((2, f"note {i}") for i in range(200)),
    ]
    landed_df = create_df(
        spark,
        LANDED_ROWS,
        [(i, table, [value], None, day(1)) for i, (table, value) in enumerate(cells)],
    )
    value_sets = ValueSets(columns_df, landed_df)
    assert value_sets.source_sets.count() == 2
    pairs_df = create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1)]).drop("target_column_id")
    assert_rows(value_sets.overlap(pairs_df), [(2, 1, 1, 202, 2, 2)])


def test_sequential_keys_pack_64_values_per_bitmask(spark):
    keys_df = spark.range(6400, 12_800).select(
        F.col("id").cast("string").alias("value")
    )
    assert (
        collect_rows(landed.value_sets(keys_df), "mask", "n_rows") == [(-1, 64)] * 100
    )


def test_split_mask_bits_returns_each_set_bit(spark):
    masks_df = create_df(spark, "mask long", [(0,), (8,), (5,), (1 - 2**63,)])
    assert collect_rows(masks_df.select(split_mask_bits(F.col("mask")))) == [
        ((),),
        ((8,),),
        ((1, 4),),
        ((1, -(2**63)),),
    ]
