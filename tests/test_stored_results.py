"""Tests for rerunning jobs against their stored results, and for the layout of published output."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyatlas.operators.checks import InsufficientRowsError
from keyatlas.plans.publishing import PublishedLookups, Quarantine
from keyatlas.plans.refresh import GrowthSketches, refresh_counts
from keyatlas.queries import registry, stored, values
from keyatlas.schemas import LANDED_ROWS, COLUMN_ID_SCHEMA, REGISTRY
from tests.support import (
    LINKS_SCHEMA,
    assert_rows,
    day,
    get_executed_plan,
    create_df,
    collect_rows,
)


def create_landed_rows(spark, *rows):
    """Create a DataFrame of landed rows from ``(object_id, cells, landing day)`` tuples."""
    return create_df(
        spark,
        LANDED_ROWS,
        [
            (i, object_id, cells, None, day(n))
            for i, (object_id, cells, n) in enumerate(rows)
        ],
    )


def test_refresh_counts_only_tables_with_new_rows_and_new_columns(spark, tmp_path):
    columns = [(1, 1), (2, 1), (3, 1)]
    rows = [(1, ["a", "x"], 1), (2, ["a"], 1), (2, ["b"], 5)]
    refresh_counts(
        create_df(spark, COLUMN_ID_SCHEMA, columns),
        create_landed_rows(spark, *rows),
        tmp_path,
        cutoff=day(5),
    )

    # A row backdated to before the cutoff reveals which columns are recounted.
    updated_rows_df = create_landed_rows(spark, *rows, (1, ["b", "y"], 2))
    updated_columns_df = create_df(spark, COLUMN_ID_SCHEMA, [*columns, (1, 2)])
    unchanged = [(1, 1, 1, 1, False), (1, 2, 2, 2, False), (3, 1, 0, 0, False)]
    for recounted in (True, False):
        counts_df = refresh_counts(updated_columns_df, updated_rows_df, tmp_path).drop(
            "counted_before"
        )
        assert_rows(counts_df, [*unchanged, (2, 1, 2, 2, recounted)])


def test_growth_sketches_accumulate_across_arbitrary_batches(spark, tmp_path):
    columns_df = create_df(spark, COLUMN_ID_SCHEMA, [(1, 1)])
    GrowthSketches(spark, tmp_path).add(
        create_landed_rows(spark, (1, ["a"], 13), (1, [""], 6)), columns_df
    )
    GrowthSketches(spark, tmp_path).add(
        create_landed_rows(spark, (1, ["a"], 12), (1, [""], 6), (1, [], 20)), columns_df
    )
    assert_rows(
        GrowthSketches(spark, tmp_path).growth(),
        [(1, 1, day(6).date(), 2, 2), (1, 1, day(13).date(), 1, 2)],
    )


def test_every_row_is_either_clean_or_quarantined(spark, tmp_path):
    landed_df = create_landed_rows(
        spark,
        (1, ["k"], 9),
        (2, ["k", None], 1),
        (2, ["K", ""], 1),
        (2, [], 1),
        (3, ["unlinked"], 1),
    )
    Quarantine(spark, tmp_path).split(
        landed_df, create_df(spark, LINKS_SCHEMA, [(2, 2, 1, 1), (2, 1, 1, 1)])
    )
    assert_rows(
        Quarantine(spark, tmp_path).clean(),
        collect_rows(landed_df.filter("row_id != 2")),
    )
    assert_rows(
        Quarantine(spark, tmp_path).quarantined(),
        [(2, 2, ["K", ""], None, day(1), [1, 2])],
    )


def test_reading_one_published_lookup_prunes_partitions(spark, tmp_path):
    columns_df = create_df(
        spark, COLUMN_ID_SCHEMA, [(object_id, 1) for object_id in range(9)]
    )
    PublishedLookups(spark, tmp_path).publish(
        create_landed_rows(spark, (3, ["earlier"], 1)), columns_df
    )
    PublishedLookups(spark, tmp_path).publish(
        create_landed_rows(spark, *[(object_id, ["a"], 1) for object_id in range(9)]),
        columns_df,
    )
    lookup_df = PublishedLookups(spark, tmp_path).read(3)
    assert_rows(lookup_df, [(3, 1, "a", 3, ["a"])])
    assert "PartitionFilters: [isnotnull(bucket" in get_executed_plan(lookup_df)


def test_sync_register_rerun_inserts_no_rows(spark, odd_folder, tmp_path):
    first_run_df = stored.sync_register(spark, odd_folder, tmp_path)
    assert not first_run_df.filter("is_new").isEmpty()
    assert_rows(
        stored.sync_register(spark, odd_folder, tmp_path),
        collect_rows(first_run_df.withColumn("is_new", F.lit(False))),
    )


def test_classify_lookups_is_idempotent(spark, odd_folder, tmp_path):
    first_run_rows = collect_rows(stored.classify_lookups(spark, odd_folder, tmp_path))
    assert_rows(stored.classify_lookups(spark, odd_folder, tmp_path), first_run_rows)


def test_proposed_entries_are_written_with_registry_schema(spark, odd_folder, tmp_path):
    proposals_df = registry.propose_registry_entries(spark, odd_folder, tmp_path)
    written_df = spark.read.parquet(str(tmp_path))
    assert written_df.schema == REGISTRY
    assert_rows(written_df, collect_rows(proposals_df, *REGISTRY.names))


def test_strict_min_rows_check_raises_with_table_names(spark, odd_folder):
    with pytest.raises(InsufficientRowsError, match=r"DepotOps\..+ \(\d rows\)"):
        registry.check_min_rows(spark, odd_folder, strict=True)


def test_rerun_does_not_duplicate_lookups_or_export(spark, odd_folder, tmp_path):
    for _ in range(2):
        n_rows = values.extract_lookup_tables(
            spark, odd_folder, tmp_path / "lookups"
        ).count()
        n_lines = stored.export_lookup_names(
            spark, odd_folder, tmp_path / "names"
        ).count()
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == n_rows
        > 0
    )
    (export_file,) = tmp_path.rglob("*.txt")
    assert len(export_file.read_text("utf-8").splitlines()) == n_lines > 0
