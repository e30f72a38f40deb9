"""Tests for stored tables and exports: state after failed writes, and file cleanup."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyatlas.jvm import SPARK_ERRORS
from keyatlas.schemas import BIGINT, STRING, build_schema
from keyatlas.scratch import (
    materialize,
    materialize_step,
    scratch_scope,
    get_scratch_root,
)
from keyatlas.sources.exports import (
    read_numbered_lines,
    write_json_lines,
    write_sorted_lines,
)
from keyatlas.sources.published import PublishedTable
from keyatlas.sources.tables import StoredTable, keyed_table
from tests.support import (
    assert_rows,
    make_failing_df,
    create_df,
    collect_rows,
    session_settings,
)

SCHEMA = build_schema(id=BIGINT, name=STRING)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, SCHEMA, records).coalesce(1)


def test_missing_table_is_readable_only_with_explicit_schema(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "absent", SCHEMA)
    assert not table.exists()
    assert table.read().schema == SCHEMA
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "absent").read()


def test_append_accumulates_rows_and_replace_overwrites_them(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.append(rows((1, "a")))
    table.append(rows((1, "a"), (2, None)))
    assert_rows(table.read(), [(1, "a"), (1, "a"), (2, None)])
    table.replace(table.read().filter("id = 2"))
    assert_rows(StoredTable(spark, tmp_path).read(), [(2, None)])


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, write):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.replace(rows((1, "a")))
    with pytest.raises(SPARK_ERRORS):
        write(table, make_failing_df(table.read()))
    assert_rows(StoredTable(spark, tmp_path).read(), [(1, "a")])
    table.append(rows((2, "b")))
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_files_without_success_marker_are_ignored(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    table.replace(rows((1, "a")))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows((2, "b")).write.options(**no_marker_options).parquet(
        str(tmp_path / "00000002-full-crashed")
    )
    assert_rows(table.read(), [(1, "a")])


def test_run_deletes_its_own_superseded_versions(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path, SCHEMA)
    for i in range(3):
        table.replace(rows((i, "a")))
    assert len(list(tmp_path.iterdir())) == 2
    table.drop()
    assert not list(tmp_path.iterdir())


def test_files_from_other_runs_are_never_deleted(spark, tmp_path, rows):
    StoredTable(spark, tmp_path, SCHEMA).replace(rows((1, "a")))
    (tmp_path / "notes.txt").write_text("not ours")
    existing_paths = set(tmp_path.rglob("*"))

    table = StoredTable(spark, tmp_path, SCHEMA)
    (first_folder,) = table.folders()
    table.replace(rows((2, "b")))
    table.drop()
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert not StoredTable(spark, tmp_path).exists()
    assert table.superseded() == [first_folder]
    table.append(rows((3, "c")))
    assert_rows(table.read(), [(3, "c")])


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path, rows
):
    table = keyed_table(spark, tmp_path, SCHEMA, ["id"])
    table.update(rows((1, "a"), (2, "b")))
    table.update(rows((2, None), (3, "c")), label="second")
    assert_rows(table.read(), [(1, "a"), (2, None), (3, "c")])
    table.compact(max_folders=2)
    assert (len(table.folders()), table.last_label()) == (1, "second")
    assert_rows(table.read(), [(1, "a"), (2, None), (3, "c")])


@pytest.mark.parametrize("partition_by", [[], ["name"]])
def test_publishing_smaller_result_leaves_no_stale_rows_for_any_reader(
    spark, tmp_path, rows, partition_by
):
    larger_df = rows((1, "a"), (2, "b"), (3, "b c"), (4, "a")).repartition(3)
    for df in (larger_df, rows((5, "a"))):
        written_df = PublishedTable(spark, tmp_path, SCHEMA).replace(
            df, partition_by=partition_by
        )
    for result in (
        written_df,
        spark.read.parquet(str(tmp_path)),
        pq.read_table(tmp_path),
    ):
        assert collect_rows(result) == [(5, "a")]
    assert (
        PublishedTable(spark, tmp_path, SCHEMA)
        .replace(rows(), partition_by=partition_by)
        .isEmpty()
    )


def test_publish_changes_no_files_on_failure_and_preserves_unrelated_files(
    spark, tmp_path, rows
):
    table = PublishedTable(spark, tmp_path, SCHEMA)
    (tmp_path / "notes.txt").write_text("not ours")
    assert not table.exists() and table.read().isEmpty()
    table.replace(rows((1, "a")))
    original_contents = {file: file.read_bytes() for file in tmp_path.rglob("*")}
    with pytest.raises(SPARK_ERRORS):
        table.replace(make_failing_df(table.read()))
    assert {
        file: file.read_bytes() for file in tmp_path.rglob("*")
    } == original_contents
    assert_rows(table.replace(table.read().withColumn("id", F.lit(2))), [(2, "a")])
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_single_text_shard_is_sorted_by_code_point(spark, tmp_path):
    lines = ["é", "Z", "😀", "\N{FULLWIDTH TILDE}", "a.b", "a b"]
    write_sorted_lines(create_df(spark, "line string", [("earlier",)]), tmp_path)
    table = write_sorted_lines(
        create_df(spark, "line string", [(line,) for line in lines]), tmp_path
    )
    (shard,) = Path(table.path).rglob("*.txt")
    assert shard.read_text("utf-8").splitlines() == sorted(lines)


def test_lines_are_numbered_across_shards_and_splits(spark, tmp_path):
    lines_df = spark.range(3000).select(F.col("id").cast("string").alias("line"))
    table = write_sorted_lines(lines_df, tmp_path, shards=3)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows(
            read_numbered_lines(table), enumerate(sorted(map(str, range(3000))), 1)
        )


def test_json_lines_export_is_valid_json(tmp_path, rows):
    assert_rows(write_json_lines(rows((1, 'say "é"\n')), tmp_path), [(1, 'say "é"\n')])
    (file,) = tmp_path.rglob("*.json")
    assert json.loads(file.read_text("utf-8")) == {"id": 1, "name": 'say "é"\n'}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    before_scope = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        in_scope = get_first_input_file(materialize(spark.range(1)))
        assert in_scope.exists()
    after_scope = get_first_input_file(materialize(spark.range(1)))
    assert [file.exists() for file in (before_scope, in_scope, after_scope)] == [
        True,
        False,
        True,
    ]


def test_materialize_step_retains_only_latest_state(spark):
    scratch_dir = Path(get_scratch_root(spark), "keyatlas")
    existing_paths = set(scratch_dir.glob("*"))
    state_df = materialize(spark.range(1))
    for _ in range(3):
        state_df = materialize_step(
            lambda df: materialize(df).withColumn("id", F.col("id") + 1),
            state_df,
            spent=[state_df],
        )
    assert (
        collect_rows(state_df) == [(3,)]
        and len(set(scratch_dir.glob("*")) - existing_paths) == 1
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
