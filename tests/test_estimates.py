"""Test that the approximate jobs match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyatlas.operators import sketches
from keyatlas.operators.frames import union_all
from keyatlas.operators.similarity import find_nearest_columns
from keyatlas.queries import estimates, estimates_sql, references_sql
from keyatlas.schemas import COLUMN_ID_SCHEMA
from keyatlas.scratch import materialize
from tests.support import LINKS_SCHEMA, create_df, collect_rows, run_sql


@pytest.fixture(params=["sample", "odd"])
def folder(request, folder, odd_folder) -> str:
    return folder if request.param == "sample" else odd_folder


def index_by_key(rows: list[tuple], n_key_columns: int) -> dict[tuple, tuple]:
    result = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(result) == len(rows)
    return result


def assert_counts_close(pairs: list[tuple[int, int]]) -> None:
    assert (
        mean(abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs)
        >= 0.99
    )
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_distinct_counts(spark, folder):
    estimated = index_by_key(
        collect_rows(estimates.approx_key_profile(spark, folder)), 3
    )
    exact = index_by_key(
        collect_rows(run_sql(folder, estimates_sql.EXACT_KEY_PROFILE)), 3
    )
    assert estimated.keys() == exact.keys()
    assert_counts_close([(estimated[key][0], exact[key][0]) for key in exact])
    assert all(
        n_distinct <= total_rows
        for (_, _, total_rows), (n_distinct,) in estimated.items()
    )


def test_weekly_and_cumulative_distinct_counts(spark, folder):
    estimated = index_by_key(
        collect_rows(estimates.approx_distinct_growth(spark, folder)), 3
    )
    exact = index_by_key(
        collect_rows(run_sql(folder, estimates_sql.EXACT_DISTINCT_GROWTH)), 3
    )
    assert estimated.keys() == exact.keys()
    for metric_index in (0, 1):
        assert_counts_close(
            [(estimated[key][metric_index], exact[key][metric_index]) for key in exact]
        )


def test_containment(spark, folder):
    estimated = index_by_key(
        collect_rows(estimates.approx_link_containment(spark, folder)), 3
    )
    verified_links = run_sql(folder, references_sql.VERIFY_LINKS_BY_VALUE)
    exact = collect_rows(
        verified_links, "object_id", "column_id", "target_object_id", "containment"
    )
    exact = index_by_key([row for row in exact if row[3] is not None], 3)
    assert estimated.keys() == exact.keys()
    errors = [abs(estimated[key][0] - exact[key][0]) for key in exact]
    assert mean(error <= 0.05 for error in errors) >= 0.95
    assert mean(errors) <= 0.02


def test_heavy_hitters(spark, folder):
    estimated = index_by_key(
        collect_rows(estimates.approx_heavy_key_values(spark, folder)), 4
    )
    exact = index_by_key(
        collect_rows(run_sql(folder, estimates_sql.EXACT_VALUE_SHARES)), 4
    )
    assert {
        key for key, (exact_count,) in exact.items() if exact_count > 0.2 * key[3]
    } <= estimated.keys()
    for key, (estimate,) in estimated.items():
        (exact_count,), n_values = exact[key], key[3]
        assert exact_count >= 0.18 * n_values
        assert abs(estimate - exact_count) <= 0.02 * n_values


def test_size_quantiles(spark, folder):
    estimated = index_by_key(
        collect_rows(estimates.approx_table_size_quantiles(spark, folder)), 2
    )
    sizes = dict(collect_rows(run_sql(folder, estimates_sql.SORTED_TABLE_SIZES)))
    percentiles = (10, 25, 50, 75, 90, 99)
    assert estimated.keys() == {
        (database, percentile) for database in sizes for percentile in percentiles
    }
    for (database, percentile), (n_tables, size) in estimated.items():
        assert n_tables == len(sizes[database])
        ranks = range(
            bisect_left(sizes[database], size) + 1,
            bisect_right(sizes[database], size) + 1,
        )
        assert any(
            abs(rank - percentile / 100 * n_tables) <= 0.01 * n_tables + 1
            for rank in ranks
        )
    for database in sizes:
        quantiles = [estimated[database, percentile][1] for percentile in percentiles]
        assert quantiles == sorted(quantiles)


def test_nearest_columns(spark, folder):
    nearest = index_by_key(
        collect_rows(estimates.approx_nearest_key_column(spark, folder)), 2
    )
    exact_scores = defaultdict(dict)
    for row in collect_rows(run_sql(folder, estimates_sql.EXACT_SIMILARITIES)):
        exact_scores[row[:2]][row[2:4]] = row[4]
    match_scores = {
        column: exact_scores[column][row[:2]] for column, row in nearest.items()
    }
    assert all(
        abs(nearest[column][2] - exact) <= 0.1 for column, exact in match_scores.items()
    )
    best_scores = {
        column: max(neighbors.values()) for column, neighbors in exact_scores.items()
    }
    recall = mean(
        match_scores.get(column, 0) >= best - 0.1
        for column, best in best_scores.items()
        if best >= 0.6
    )
    assert recall >= 0.95


def create_skewed_rows(spark, object_id: int, ids: range):
    """Create source rows with ``ids`` in the first column and the hot key "hot" in 21% of the second."""
    id_string = F.col("id").cast("string")
    bucket = F.col("id") % 100
    cells = F.array(
        id_string,
        F.when(bucket < 21, "hot").when(bucket < 38, "warm").otherwise(id_string),
    )
    df = spark.range(ids.start, ids.stop, ids.step)
    return df.select("id", F.lit(object_id).cast("long"), cells).toDF(
        "row_id", "object_id", "cells"
    )


def test_accuracy_when_cardinality_far_exceeds_sketch_size(spark):
    tables = {1: range(200_000), 2: range(30_000, 210_000), 3: range(199_970, 200_010)}
    rows_df = union_all(create_skewed_rows(spark, *table) for table in tables.items())
    columns_df = create_df(
        spark, COLUMN_ID_SCHEMA, [(object_id, 1) for object_id in tables]
    )

    counts = collect_rows(
        sketches.estimate_profile(rows_df, columns_df), "object_id", "approx_distinct"
    )
    assert_counts_close(
        [(estimate, len(tables[object_id])) for object_id, estimate in counts]
    )

    links_df = create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1), (3, 1, 1, 1)])
    containment = dict(
        collect_rows(
            sketches.estimate_containment(links_df, rows_df),
            "object_id",
            "approx_containment",
        )
    )
    assert containment == {2: pytest.approx(17 / 18, abs=0.05), 3: 0.75}

    heavy_hitters_df = sketches.find_heavy_hitters(
        rows_df,
        create_df(spark, COLUMN_ID_SCHEMA, [(1, 2)]),
        min_share=0.2,
        tolerance=0.02,
    )
    assert collect_rows(heavy_hitters_df, "key_value", "approx_count") == [
        ("hot", pytest.approx(42_000, abs=4000))
    ]

    neighbors = sorted(
        collect_rows(
            find_nearest_columns(rows_df, columns_df, 20),
            "object_id",
            "partner_object_id",
            "similarity",
        )
    )
    assert neighbors == [
        (1, 2, pytest.approx(17 / 21, abs=0.05)),
        (2, 1, pytest.approx(17 / 21, abs=0.05)),
    ]


def test_nearest_neighbor_recall_with_many_similar_columns(spark):
    rng, n_columns = np.random.default_rng(0), 10_000
    membership = rng.random((n_columns, 100)) < 0.75
    membership[1::2] = membership[::2] ^ (
        rng.random((n_columns // 2, 100)) < rng.uniform(0, 0.2, (n_columns // 2, 1))
    )
    object_ids, values = np.nonzero(membership)
    cells_df = spark.createDataFrame(
        pa.table(
            {
                "row_id": np.arange(len(object_ids)),
                "object_id": object_ids,
                "value": values,
            }
        )
    )
    rows_df = materialize(
        cells_df.withColumn("cells", F.array(F.col("value").cast("string")))
    )
    columns_df = create_df(
        spark, COLUMN_ID_SCHEMA, [(object_id, 1) for object_id in range(n_columns)]
    )
    estimated = dict(
        collect_rows(
            find_nearest_columns(rows_df, columns_df, 20), "object_id", "similarity"
        )
    )

    query_ids = np.arange(0, n_columns, 7)
    sizes = membership.sum(axis=1)
    intersections = membership[query_ids].astype(np.float32) @ membership.T.astype(
        np.float32
    )
    best_jaccard = np.partition(
        intersections / (sizes[query_ids, None] + sizes - intersections), -2, axis=1
    )[:, -2]
    assert (
        np.mean(
            [estimated.get(column, 0) for column in query_ids] >= best_jaccard - 0.1
        )
        >= 0.95
    )
