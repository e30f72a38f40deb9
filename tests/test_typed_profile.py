"""Tests for profiling typed tables: edge-case names and types, empty tables, and unreadable columns."""

import pytest
from pyspark.sql import functions as F

from keyatlas.jvm import SPARK_ERRORS
from keyatlas.operators.typed_profile import profile_tables
from keyatlas.schemas import MEASURES, COLUMN_NAME_SCHEMA
from keyatlas.sources.files import TableName, catalog_resolver, folder_resolver
from tests.support import assert_rows, make_failing_df, create_df


def run_profile_tables(spark, primary_keys=(), **tables):
    primary_keys_df = create_df(
        spark, COLUMN_NAME_SCHEMA, [("db", "s", *key) for key in primary_keys]
    )
    dfs_by_table = {TableName("db", "s", name): df for name, df in tables.items()}
    return profile_tables(dfs_by_table, primary_keys_df).select(
        "table_name", "column_name", *MEASURES
    )


def test_values_are_compared_using_native_types(spark):
    schema = (
        "`a.b``Id` string, NullId int, FloatId double, MapId map<int, int>, Name string"
    )
    nan = float("nan")
    df = create_df(
        spark,
        schema,
        [
            ("x", None, nan, None, "n"),
            ("X", None, nan, [], "n"),
            ("x", None, 0.0, [], "n"),
        ],
    )
    profile_df = run_profile_tables(
        spark,
        [("t", "a.b`Id")] * 2,
        t=df,
        empty=spark.range(0),
        keyless=df.select("Name"),
    )
    expected_counts = [
        ("t", "a.b`Id", 1, 3, 2),
        ("t", "NullId", 0, 3, 0),
        ("t", "FloatId", 0, 3, 2),
    ]
    assert_rows(
        profile_df,
        [*expected_counts, ("t", "MapId", 0, 3, None), ("empty", "id", 0, 0, 0)],
    )


def test_distinct_counts_are_exact_across_full_integer_range(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 63, 64, 2**32, 2**63 - 1]
    df = create_df(
        spark,
        "BigId long, TinyId byte",
        [(n, n % 3 - 1) for n in numbers * 2] + [(None, None)],
    )
    assert_rows(
        run_profile_tables(spark, t=df),
        [("t", "BigId", 0, 19, 9), ("t", "TinyId", 0, 19, 3)],
    )


def test_profile_is_empty_without_tables(spark):
    assert run_profile_tables(spark).isEmpty()


def test_unreadable_column_does_not_affect_other_columns(spark, caplog):
    valid_df = spark.range(0, 4, numPartitions=1)
    profile_df = run_profile_tables(
        spark, good=valid_df, mixed=valid_df.withColumn("BadId", 1 / (F.col("id") - 2))
    )
    assert_rows(
        profile_df,
        [
            ("good", "id", 0, 4, 4),
            ("mixed", "id", 0, 4, 4),
            ("mixed", "BadId", 0, 4, None),
        ],
    )
    assert "db.s.mixed.BadId" in caplog.text


def test_unreadable_table_raises(spark):
    with pytest.raises(SPARK_ERRORS):
        run_profile_tables(spark, broken=make_failing_df(spark.range(1)))


def test_tables_are_resolved_by_three_part_name(spark, tmp_path):
    spark.range(2).write.saveAsTable(
        "resolved_docks", path=str(tmp_path / "db" / "s" / "docks")
    )
    assert (
        catalog_resolver(spark)(
            TableName("spark_catalog", "default", "resolved_docks")
        ).count()
        == 2
    )
    assert folder_resolver(spark, tmp_path)(TableName("db", "s", "docks")).count() == 2
