"""Test that windows computed in chunks match unchunked windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyatlas.operators import ordering
from keyatlas.operators.ordering import Timelines, with_row_numbers
from keyatlas.queries.index import JOBS
from tests.support import assert_rows, collect_rows, session_settings


@pytest.fixture
def many_stretches(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which most rows have key 0."""
    return spark.range(60).select(
        F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 3).alias("key"), "id"
    )


@pytest.mark.parametrize("reach", [1, 2, 7])
def test_chunk_overlap_covers_window_frame(many_stretches, rows, reach):
    def with_neighbours(df, window):
        return df.withColumn(
            "near", F.collect_list("id").over(window.rowsBetween(-reach, reach))
        )

    unchunked_df, chunked_df = (
        Timelines("id", use_chunks).over(rows, ["key"], with_neighbours, reach)
        for use_chunks in (False, True)
    )
    assert_rows(chunked_df, collect_rows(unchunked_df))


def test_row_numbers_are_consecutive_across_chunks(many_stretches, rows):
    expected_df = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(
        with_row_numbers(rows, ["key"], "id", "number"), collect_rows(expected_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "profile_change_history",
        "profile_drift",
        "lookup_class_changes",
        "detect_profile_anomalies",
    ],
)
def test_jobs_return_same_rows_with_chunked_windows(
    spark, odd_folder, many_stretches, monkeypatch, name
):
    expected = collect_rows(JOBS[name](spark, odd_folder))
    monkeypatch.setattr(ordering, "MAX_TIMES_PER_WINDOW", 0)
    monkeypatch.setattr(ordering, "SMALL_FILES_BYTES", 0)
    assert_rows(JOBS[name](spark, odd_folder), expected)
