"""Test that ``join_lookup`` matches a plain join, whether broadcast or salted, and mitigates key skew."""

import pytest
from pyspark.sql import functions as F

from keyatlas.jvm import input_bytes
from keyatlas.operators.frames import repeat_rows, union_results
from keyatlas.operators.joins import join_sparse_lookup, join_lookup
from keyatlas.schemas import PROFILE
from keyatlas.scratch import materialize
from tests.support import (
    assert_rows,
    get_executed_plan,
    create_df,
    collect_rows,
    session_settings,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which 50% of the keys are 0 and 10% are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(4000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3000, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(no_broadcasts, rows, lookup, how):
    assert_rows(
        join_lookup(rows, lookup, ["key"], how, spread_by=["id"]),
        collect_rows(rows.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("key_type", ["int", "decimal(9,2)", "double"])
def test_salted_join_matches_hot_key_across_numeric_types(
    no_broadcasts, rows, lookup, key_type
):
    rows = rows.withColumn("key", (F.col("key") + 3).cast(key_type))
    assert_rows(
        join_lookup(rows, lookup, ["key"], spread_by=["id"]),
        collect_rows(rows.join(lookup, "key")),
    )


def test_joining_string_key_to_numeric_key_raises(rows, lookup):
    with pytest.raises(TypeError, match="key"):
        join_lookup(
            rows.withColumn("key", F.col("key").cast("string")), lookup, ["key"]
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_lookup_join_matches_plain_join(no_broadcasts, rows, lookup, how):
    rows = rows.withColumn("key", F.col("key").cast("int"))
    assert_rows(
        join_sparse_lookup(rows, lookup, "key", how),
        collect_rows(rows.join(lookup, "key", how)),
    )


@pytest.mark.parametrize("spread_by", [["id"], []], ids=["by_id", "exact_copies"])
def test_hot_key_is_spread_across_partitions(
    spark, no_broadcasts, rows, lookup, spread_by
):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(
            rows.select("key", *spread_by), lookup, ["key"], "left", spread_by=spread_by
        )
        partition_sizes = [
            n
            for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1000


def test_join_lookup_respects_broadcast_threshold(spark, rows, lookup):
    assert "SortMergeJoin" not in get_executed_plan(join_lookup(rows, lookup, ["key"]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "SortMergeJoin" in get_executed_plan(
            join_lookup(rows, lookup, ["key"], spread_by=["id"])
        )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, rows, lookup):
    small_df, large_df = (
        materialize(lookup.coalesce(1).withColumn("payload", F.lit("x" * n)))
        for n in (1, 5000)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        assert 2048 < input_bytes(small_df) < input_bytes(large_df) < 20_000
        assert "SortMergeJoin" not in get_executed_plan(
            join_lookup(rows, small_df, ["key"], spread_by=["id"])
        )
        assert "SortMergeJoin" in get_executed_plan(
            join_lookup(rows, large_df, ["key"], spread_by=["id"])
        )


def test_repeat_rows_handles_counts_above_array_limit(spark):
    df = create_df(
        spark, "name string, times long", [("none", 0), ("one", 1), ("many", 20_001)]
    )
    assert_rows(
        repeat_rows(df, "times").groupBy("name").count(), [("one", 1), ("many", 20_001)]
    )


def test_empty_union_preserves_schema(spark):
    empty_df = union_results(spark, [], PROFILE)
    assert empty_df.schema == PROFILE
    assert empty_df.isEmpty()
