"""Test that jobs avoid redundant scans and shuffles, and handle edge cases with both broadcast and shuffle joins."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from keyatlas.operators.linking import links_by_column_name
from keyatlas.operators.references import mark_orphan_rows
from keyatlas.queries.loads import lookup_class_changes
from keyatlas.schemas import LANDED_ROWS
from keyatlas.sources.inputs import Inputs
from keyatlas.streaming.alerts import UnmatchedReferences
from tests.odd_site import write_site
from tests.support import LINKS_SCHEMA, assert_rows, day, create_df, session_settings


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture the DataFrames that are written or collected during a test."""
    dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: dfs.append(df) or original_collect(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or DataFrameWriter(df))
    )
    return dfs


def find_frames_reading_table(dfs, table: str) -> list:
    return [
        df for df in dfs if any(f"/{table}.parquet" in file for file in df.inputFiles())
    ]


def sum_stage_metric(spark, job_group: str, metric: str) -> int:
    """Sum a Spark metric over all stages of a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def count_shuffled_rows(spark, action) -> int:
    job_group = uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum_stage_metric(spark, job_group, "shuffleWriteRecords")


def record(
    table: str | None, column: str | None, measures: tuple, number: int | None
) -> tuple:
    """Build a raw profile record from ``is_pk``, ``total_rows`` and ``distinct_values``, loaded on day ``number``."""
    return (
        "db",
        "s",
        table,
        column,
        *(None if m is None else str(m) for m in measures),
        number and day(number),
    )


def test_link_discovery_evaluates_catalog_join_once(
    spark, odd_folder, no_broadcasts, computed
):
    assert links_by_column_name(Inputs(spark, odd_folder).catalog).collect()
    assert len(find_frames_reading_table(computed, "cat_columns")) == 1


def test_reference_stream_scans_files_once_and_cells_twice(
    spark, tmp_path, no_broadcasts
):
    source_rows = [(0, 1, ["k"], None, day(1)), (1, 2, ["x"], None, day(1))]
    source_rows += [(row_id, 2, ["k"], None, day(1)) for row_id in range(2, 2000)]
    stream_df = Inputs(
        spark, write_site(tmp_path / "site", {"source_rows": source_rows})
    ).stream("source_rows")
    job = UnmatchedReferences(spark, tmp_path / "out")
    query = job.start(stream_df, create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1)]))
    query.awaitTermination()
    assert_rows(job.read(), [(1, 1, 2, "x")])
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(source_rows)
    assert (
        len(source_rows)
        < sum_stage_metric(spark, str(query.runId), "inputRecords")
        < 3.1 * len(source_rows)
    )


def test_reference_stream_with_nulls_and_duplicates(spark, tmp_path, either_join):
    parent_rows = [
        (1, 1, ["k"], None, day(5)),
        (1, 1, ["k"], None, day(5)),
        (2, 1, ["undated"], None, None),
    ]
    matched = [
        (3, 2, ["k"], None, day(4)),
        (None, 2, ["k"], None, day(9)),
        (4, 2, ["k"], None, None),
    ]
    null_fk_rows = [
        (5, 2, [None], None, day(1)),
        (6, 2, [], None, day(1)),
        (7, 2, None, None, day(1)),
    ]
    unmatched = [(8, "k"), (8, "k"), (9, ""), (None, "x"), (10, "undated")]
    source_rows = [
        *parent_rows,
        *matched,
        *null_fk_rows,
        *((row_id, 2, [value], None, day(1)) for row_id, value in unmatched),
    ]
    stream_df = Inputs(
        spark, write_site(tmp_path / "site", {"source_rows": source_rows})
    ).stream("source_rows")
    job = UnmatchedReferences(spark, tmp_path / "out")
    job.start(
        stream_df, create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1)])
    ).awaitTermination()
    assert_rows(job.read(), [(row_id, 1, 2, value) for row_id, value in unmatched])


def test_class_changes_do_not_replay_irrelevant_records(spark, tmp_path, no_broadcasts):
    records = [
        record("DockType", "TypeId", (1, size, size), load_day)
        for load_day, size in ((1, 5), (2, 2_000_000))
    ]
    for table in range(50):
        records += [
            record(f"T{table}", "TypeId", (0, 10 + load_day, 5), load_day)
            for load_day in range(1, 21)
        ]
        records += [
            record(f"T{table}", "RowGuid", (0, load_day, load_day), load_day)
            for load_day in range(1, 21)
        ]
    site = write_site(tmp_path, {"profile_loads": records})
    expected = [("db", "s", "DockType", "TypeId", day(2), "STRONG", "OTHER")]
    n_shuffled = count_shuffled_rows(
        spark, lambda: assert_rows(lookup_class_changes(spark, site), expected)
    )
    assert 0 < n_shuffled < 2 * len(records)


@pytest.mark.parametrize("first_load", [1, None], ids=["dated", "undated"])
def test_class_changes_with_nulls_and_duplicates(spark, tmp_path, first_load):
    # A medium-sized key with a lookup-like name becomes a candidate once three columns reference it.
    pk_records = [record("DockType", "TypeId", (1, 20_000, 20_000), 1)] * 2
    fk_records = [
        record("A", "TYPEID", (None, None, None), 1),
        record("B", "typeid", (2, 7, 20_000), 2),
    ]
    growing = [
        record("C", "TypeId", (0, 30_000, 20_000), first_load),
        record("C", "TypeId", (0, 40_000, 20_000), 3),
    ]
    ignored = [
        record(None, "TypeId", (0, 1, 20_000), 1),
        record("D", None, (1, 1, 1), 1),
    ]
    conflicting = [record("E", "TypeId", (0, size, 20_000), 1) for size in (1, 2)]
    site = write_site(
        tmp_path,
        {"profile_loads": [*pk_records, *fk_records, *growing, *ignored, *conflicting]},
    )
    changed_at = day(2 if first_load else 3)
    assert_rows(
        lookup_class_changes(spark, site),
        [("db", "s", "DockType", "TypeId", changed_at, "OTHER", "CANDIDATE")],
    )


def test_orphan_detection_scans_twice_without_shuffling_valid_references(
    spark, tmp_path, no_broadcasts, computed
):
    source_rows = [(0, 1, ["1"], None, day(1)), (1, 2, ["2"], None, day(1))]
    source_rows += [(row_id, 2, ["1"], None, day(1)) for row_id in range(2, 2000)]
    source_df = Inputs(spark, write_site(tmp_path, {"source_rows": source_rows}))[
        "source_rows"
    ]
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: mark_orphan_rows(
            create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1)]), source_df
        ),
    )
    assert len(find_frames_reading_table(computed, "source_rows")) == 2
    assert 0 < n_shuffled < len(source_rows) / 10


def test_orphan_rows_with_nulls_and_duplicates(spark, either_join):
    valid_keys = ["7", "k", "long" * 20]
    orphan_keys = [
        "",
        "0",
        "07",
        "-1",
        "1",
        "63",
        "64",
        "9" * 18,
        "9" * 19,
        "K",
        "long" * 21,
    ]
    expected = [
        (row_id, table, [value], None)
        for table in (1, 2)
        for row_id, value in enumerate(valid_keys, 10 * table)
    ]
    expected += [
        (row_id, 2, [value], [1]) for row_id, value in enumerate(orphan_keys, 30)
    ]
    expected += [
        (1, 2, [None], None),
        (2, 2, [], None),
        (3, 2, None, None),
        (4, None, ["x"], None),
    ]
    expected += [
        (None, 2, ["x"], None),
        *[(5, 2, ["x"], [1, 1])] * 2,
        (5, 2, ["k"], [1, 1]),
    ]
    source_df = create_df(
        spark, LANDED_ROWS, [(*row[:3], None, day(1)) for row in expected]
    )
    result_df = mark_orphan_rows(
        create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1)]), source_df
    )
    assert_rows(
        result_df.select("row_id", "object_id", "cells", "broken_column_ids"), expected
    )
