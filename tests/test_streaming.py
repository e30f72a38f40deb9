"""Tests that each stream matches its batch result after several micro-batches, a pre-checkpoint failure and a restart."""

import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from keyatlas.queries import streams, streams_sql
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.tables import StoredTable
from keyatlas.streaming import runner
from keyatlas.streaming.alerts import UnmatchedReferences
from tests.odd_site import write_site, write_table
from tests.support import (
    LINKS_SCHEMA,
    assert_matches_sql,
    assert_rows,
    day,
    create_df,
    collect_rows,
)

STREAMED_TABLE = {
    "stream_profile_upsert": "profile_loads",
    "stream_key_profile": "source_rows",
    "stream_landing_counts": "source_rows",
    "stream_new_lookup_codes": "source_rows",
    "stream_unmatched_references": "source_rows",
    "stream_gap_alerts": "stored_catalog",
}


def write_batch_file(site: Path, table: str, batch_id: int, rows: list[tuple]) -> Path:
    path = site / f"{table}.parquet" / f"{batch_id}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    write_table(path, table, rows)
    return path


def run_with_interruption(
    spark, name: str, tables: dict[str, list[tuple]], base_dir: Path
) -> None:
    site = base_dir / "site"
    output_dir = base_dir / "output"
    streamed_table = STREAMED_TABLE[name]
    for batch_id in (0, 1):
        write_batch_file(
            site, streamed_table, batch_id, tables[streamed_table][batch_id::3]
        )
    write_site(site, tables, skip=streamed_table)
    job = getattr(streams, name)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job(spark, site, output_dir, files_per_batch=1)

    # Backdate the last file's modification time so it appears years older than the others.
    os.utime(
        write_batch_file(site, streamed_table, 2, tables[streamed_table][2::3]),
        (10**9, 10**9),
    )
    assert_matches_sql(
        job(spark, site, output_dir, files_per_batch=1),
        site,
        getattr(streams_sql, name.upper()),
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, odd_tables, tmp_path_factory):
    """Run all streams concurrently, failing each after its second batch is written but before it is checkpointed."""
    original_save = StoredTable._save
    failed_paths = set()

    def save_then_fail(table, writer, version):
        original_save(table, writer, version)
        if version.label == "batch1" and table.path not in failed_paths:
            failed_paths.add(table.path)
            raise RuntimeError("made-up failure")

    def run_stream(name: str) -> None:
        run_with_interruption(
            spark.newSession(), name, odd_tables, tmp_path_factory.mktemp(name)
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(3) as pool:
        patch.setattr(StoredTable, "_save", save_then_fail)
        return {name: pool.submit(run_stream, name) for name in STREAMED_TABLE}


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_restart_does_not_lose_or_duplicate_records(interrupted_runs, name):
    interrupted_runs[name].result()


def test_late_records_can_invalidate_a_load_or_split_unchanged_loads(spark, tmp_path):
    def make_record(column: str, total_rows: str, load_day: int) -> tuple:
        return ("db", "s", "t", column, "0", total_rows, "1", day(load_day))

    def run_profile_upsert():
        profile_df = streams.stream_profile_upsert(spark, tmp_path, tmp_path / "out")
        return profile_df.select("column_name", "total_rows", "load_ts")

    initial_records = [
        make_record("voided", "5", 1),
        make_record("reverted", "5", 1),
        make_record("reverted", "6", 2),
    ]
    write_batch_file(
        tmp_path,
        "profile_loads",
        0,
        [
            *initial_records,
            make_record("broken", "5", 1),
            make_record("broken", "5", 3),
        ],
    )
    assert_rows(
        run_profile_upsert(),
        [("voided", 5, day(1)), ("reverted", 6, day(2)), ("broken", 5, day(1))],
    )
    late_records = [
        make_record("voided", "9", 1),
        make_record("reverted", "9", 2),
        make_record("broken", "9", 2),
    ]
    write_batch_file(tmp_path, "profile_loads", 1, late_records)
    assert_rows(run_profile_upsert(), [("reverted", 5, day(1)), ("broken", 5, day(3))])


def test_pending_reference_resolution_depends_only_on_landing_times(spark, tmp_path):
    job = UnmatchedReferences(spark, tmp_path / "out")
    row_ids = count()

    def ingest_and_get_unmatched(*rows: tuple[int, str, int]) -> set[str]:
        """Ingest ``(object_id, value, landing day)`` rows and return unmatched values. Table 2 references table 1."""
        landed_rows = [
            (next(row_ids), object_id, [value], None, day(landing_day))
            for object_id, value, landing_day in rows
        ]
        write_batch_file(tmp_path, "source_rows", next(row_ids), landed_rows)
        stream_df = Inputs(spark, tmp_path).stream("source_rows")
        job.start(
            stream_df, create_df(spark, LINKS_SCHEMA, [(2, 1, 1, 1)])
        ).awaitTermination()
        return {value for (value,) in collect_rows(job.read(), "key_value")}

    assert ingest_and_get_unmatched((2, "in time", 2), (2, "too late", 2)) == {
        "in time",
        "too late",
    }
    assert ingest_and_get_unmatched((1, "in time", 3), (1, "too late", 4)) == {
        "too late"
    }
    job.table.compact(max_folders=2)
    assert ingest_and_get_unmatched((1, "too late", 1), (2, "in time", 1)) == {
        "in time"
    }


def test_micro_batch_reads_only_buckets_containing_its_keys(
    spark, tmp_path, monkeypatch
):
    records = [
        ("db", "s", "t", f"Column{i}Id", "0", "5", "1", day(1)) for i in range(40)
    ]
    write_batch_file(tmp_path, "profile_loads", 0, records)
    streams.stream_profile_upsert(spark, tmp_path, tmp_path / "out", buckets=4)

    read_paths, original_read = [], StoredTable.read
    monkeypatch.setattr(
        StoredTable,
        "read",
        lambda table: read_paths.append(table.path) or original_read(table),
    )
    write_batch_file(tmp_path, "profile_loads", 1, records[:1])
    assert (
        streams.stream_profile_upsert(
            spark, tmp_path, tmp_path / "out", buckets=4
        ).count()
        == 40
    )
    assert len(list((tmp_path / "out" / "profile_records").iterdir())) == 4
    assert sum("profile_records" in path for path in read_paths) == 1


def test_state_partitions_are_configurable_with_cluster_minimum(
    spark, tmp_path, monkeypatch
):
    write_batch_file(tmp_path, "source_rows", 0, [(1, 1, [], None, day(1))])
    streams.stream_landing_counts(spark, tmp_path, tmp_path / "out", state_partitions=3)
    assert (
        len(list((tmp_path / "out" / "_checkpoint" / "state" / "0").glob("[0-9]*")))
        == 3
    )

    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.unset(conf_key)
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    with runner.state_partitions(session):
        assert int(session.conf.get(conf_key)) >= runner.MIN_STATE_PARTITIONS
    assert session.conf.get(conf_key, None) is None
