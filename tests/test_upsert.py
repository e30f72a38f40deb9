"""Tests for the single-pass upsert: equivalence to sequential merges, and the stored tables it maintains."""

import random
from collections import defaultdict

import pytest

from keyatlas.jvm import SPARK_ERRORS
from keyatlas.operators.upsert import MergeSpec, upsert_changed
from keyatlas.plans import merging
from keyatlas.plans.merging import ProfileStore, merge_extractions
from keyatlas.schemas import INPUT_SCHEMAS
from tests.support import (
    assert_rows,
    day,
    make_failing_df,
    get_executed_plan,
    create_df,
    collect_rows,
    session_settings,
)

MERGE_SPEC = MergeSpec(("key",), ("a", "b"), "time", counter="n_updates")
SOURCE_SCHEMA = "key string, a int, b string, time int"
NAMES = ("db", "dbo", "Dock", "DockId")


def compute_reference_merge(target: list[tuple], source: list[tuple]) -> list[tuple]:
    rows_by_key = {row[0]: row for row in target if row[0] is not None}
    loads = defaultdict(set)
    for key, a, b, time in source:
        loads[time, key].add((a, b))
    for (time, key), values in sorted(loads.items(), key=lambda item: item[0][0]):
        if (
            key is not None
            and len(values) == 1
            and (key not in rows_by_key or rows_by_key[key][1:3] not in values)
        ):
            rows_by_key[key] = (
                key,
                *values.pop(),
                time,
                rows_by_key[key][4] + 1 if key in rows_by_key else 0,
            )
    null_key_rows = [
        row for row in target + [(*row, 0) for row in source] if row[0] is None
    ]
    return [*rows_by_key.values(), *null_key_rows]


@pytest.mark.parametrize("seed", range(3))
def test_single_pass_upsert_matches_sequential_merges(spark, seed):
    choice = random.Random(seed).choice
    keys = [None, "", "k", "K", *map(str, range(30))]
    target = [
        (key, choice([1, None]), "x", choice([0, 9]), choice([0, 5]))
        for key in [None, *keys[::2], "only stored"]
    ]
    source = [
        (
            choice(keys),
            choice([1, 1, None]),
            choice(["x", "x", "x", ""]),
            choice(range(1, 8)),
        )
        for _ in range(300)
    ]
    merged_df = upsert_changed(
        create_df(spark, f"{SOURCE_SCHEMA}, n_updates long", target),
        create_df(spark, SOURCE_SCHEMA, source),
        MERGE_SPEC,
    )
    assert_rows(merged_df, compute_reference_merge(target, source))


def test_skewed_key_is_merged_with_range_partitioning(spark):
    choice = random.Random(0).choice
    keys = ["hot"] * 6 + ["steady"] * 3 + [None, *map(str, range(5))]
    source = [
        (key := choice(keys), 1 if key == "steady" else choice([1, 1, 1, None]), "x", t)
        for t in range(1, 15_000)
    ]
    target = [("hot", 1, "x", 0, 5), ("steady", 1, "x", 0, 2)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        target_df = create_df(spark, f"{SOURCE_SCHEMA}, n_updates long", target)
        merged_df = upsert_changed(
            target_df, create_df(spark, SOURCE_SCHEMA, source), MERGE_SPEC
        )
        assert "rangepartitioning" in get_executed_plan(merged_df)
        assert_rows(merged_df, compute_reference_merge(target, source))


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    initial_rows = [("same", 1, "x", 1), ("back", 1, "x", 1), ("gone", 1, "x", 1)]
    incremental_rows = [
        ("same", 1, "x", 2),
        ("back", None, "x", 2),
        ("back", 1, "x", 3),
        ("new", 2, "x", 3),
        ("new", 2, "x", 3),
    ]
    changed_rows = [("back", 1, "x", 3, 2), ("new", 2, "x", 3, 0)]
    merge_extractions(
        create_df(spark, SOURCE_SCHEMA, initial_rows), tmp_path, MERGE_SPEC
    )
    for extractions, expected_written in (
        (incremental_rows, changed_rows),
        (initial_rows + incremental_rows, []),
    ):
        merged_df = merge_extractions(
            create_df(spark, SOURCE_SCHEMA, extractions), tmp_path, MERGE_SPEC
        )
        assert_rows(
            merged_df, [("same", 1, "x", 1, 0), ("gone", 1, "x", 1, 0), *changed_rows]
        )
        assert_rows(spark.read.parquet(str(max(tmp_path.iterdir()))), expected_written)


def test_staging_accepts_column_mapping_and_missing_measures(spark, tmp_path):
    external_schema = "Database string, Schema string, Table string, `column id` string, total_rows double, load_ts timestamp"
    column_mapping = {
        "Database": "database_name",
        "Schema": "schema_name",
        "Table": "table_name",
        "column id": "column_name",
    }
    for _ in range(2):
        ProfileStore(spark, tmp_path).stage(
            create_df(spark, external_schema, [(*NAMES, 12.0, day(1))]), column_mapping
        )
    assert_rows(
        ProfileStore(spark, tmp_path).staging.read(),
        [(*NAMES, None, 12, None, day(1))] * 2,
    )


def test_profile_merge_recovers_from_failure_and_rejects_conflicts(
    spark, tmp_path, monkeypatch, caplog
):
    def create_loads_df(*loads):
        return create_df(
            spark,
            INPUT_SCHEMAS["profile_loads"],
            [(*NAMES, "1", total_rows, "5", day(n)) for total_rows, n in loads],
        )

    store = ProfileStore(spark, tmp_path)
    store.stage(create_loads_df(("5", 1), ("5.0", 1), ("5", 2)))
    initial_rows = collect_rows(store.merge())
    assert initial_rows == [(*NAMES, 1, 5, 5, day(1))]

    store.stage(create_loads_df(("6", 3), ("7", 4), ("7", 4), ("8", 4)))
    with monkeypatch.context() as patch, pytest.raises(SPARK_ERRORS):
        patch.setattr(
            merging, "upsert_changed", lambda target_df, *_: make_failing_df(target_df)
        )
        store.merge()
    assert_rows(ProfileStore(spark, tmp_path).profile.read(), initial_rows)

    assert_rows(store.merge(), [(*NAMES, 1, 6, 5, day(3))])
    conflicts = [
        (*NAMES, 1, 7, 5, day(4), 2, "conflict"),
        (*NAMES, 1, 8, 5, day(4), 1, "conflict"),
    ]
    assert_rows(store.rejected.read(), conflicts)
    assert "Rejected 2 records" in caplog.text
    assert not store.staging.exists()


def test_merged_records_left_in_staging_are_not_reprocessed(
    spark, tmp_path, monkeypatch
):
    null_key_df = create_df(
        spark, INPUT_SCHEMAS["profile_loads"], [{"load_ts": day(1)}]
    )
    interrupted_store = ProfileStore(spark, tmp_path)
    interrupted_store.stage(null_key_df)
    monkeypatch.setattr(interrupted_store.staging, "drop", lambda: None)
    assert interrupted_store.merge().count() == 1

    restarted_store = ProfileStore(spark, tmp_path)
    restarted_store.stage(null_key_df)
    assert restarted_store.merge().count() == 2


def test_late_load_is_reported_and_does_not_overwrite_newer_rows(spark, tmp_path):
    def stage_and_merge(*records: tuple):
        store = ProfileStore(spark, tmp_path)
        store.stage(create_df(spark, INPUT_SCHEMAS["profile_loads"], records))
        return store.merge()

    new_key = (*NAMES[:3], "NewId")
    null_key = (*NAMES[:3], None)
    stage_and_merge(
        (*NAMES, "0", "900", "9", day(9)), (*null_key, "0", "900", "9", day(9))
    )
    profile_df = stage_and_merge(
        *((*key, "0", "100", "1", day(1)) for key in (NAMES, NAMES, new_key, null_key))
    )
    existing_rows = [(*key, 0, 900, 9, day(9)) for key in (NAMES, null_key)]
    assert_rows(
        profile_df,
        existing_rows + [(*key, 0, 100, 1, day(1)) for key in (new_key, null_key)],
    )
    assert_rows(
        ProfileStore(spark, tmp_path).rejected.read(),
        [(*NAMES, 0, 100, 1, day(1), 2, "outdated")],
    )
