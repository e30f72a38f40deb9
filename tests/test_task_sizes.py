"""Tests that jobs with per-value state scale to more landed rows by increasing task count, not task size."""

import re

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from keyatlas import scratch, tasks
from keyatlas.queries import (
    integrity,
    integrity_sql,
    models,
    models_sql,
    references,
    references_sql,
    streams,
    streams_sql,
    values,
    values_sql,
)
from keyatlas.sources.inputs import Inputs
from tests.learnable_site import LearnableSite
from tests.odd_site import write_site, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    collect_rows,
    run_sql,
    session_settings,
)

N_FILES = 12
TABLES = LearnableSite(seed=1).tables


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    """Write synthetic landed rows to task-sized files, and fail any job whose task reads more than one file's rows."""
    landed_rows = TABLES["source_rows"]
    source_dir = tmp_path / "site" / "source_rows.parquet"
    source_dir.mkdir(parents=True)
    for i in range(N_FILES):
        write_table(source_dir / f"{i}.parquet", "source_rows", landed_rows[i::N_FILES])
    write_site(source_dir.parent, TABLES, skip="source_rows")
    monkeypatch.setattr(
        tasks, "TASK_BYTES", max(file.stat().st_size for file in source_dir.iterdir())
    )

    partition_row_index = F.monotonically_increasing_id() % 2**33
    within_row_limit = F.assert_true(
        partition_row_index <= len(landed_rows) // N_FILES, "a task read too many rows"
    ).isNull()
    original_getitem = Inputs.__getitem__
    monkeypatch.setattr(
        Inputs,
        "__getitem__",
        lambda *args: (
            original_getitem(*args).filter(within_row_limit)
            if args[1] == "source_rows"
            else original_getitem(*args)
        ),
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(source_dir.parent)


def test_shuffle_partitions_scale_with_input_and_conf_is_restored_on_failure(
    spark, site
):
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with session_settings(spark, {advisory_size_key: "1k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError), tasks.small_tasks(
            spark, Inputs(spark, site)["source_rows"]
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(N_FILES)
            assert spark.conf.get(advisory_size_key) == "1k"
            raise RuntimeError("made-up failure")
        assert spark.conf.getAll == original_conf


def test_unknown_input_size_leaves_shuffle_partitions_unchanged(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with tasks.small_tasks(
        spark, spark.createDataFrame(spark.sparkContext.emptyRDD(), "row_id long")
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_link_cardinality_shuffles_each_row_once_for_all_links(
    spark, site, monkeypatch
):
    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, scope: plans.append(get_executed_plan(df))
        or original_store(df, scope),
    )
    classified_df = references.classify_link_cardinality(spark, site)
    assert assert_matches_sql(
        classified_df, site, references_sql.CLASSIFY_LINK_CARDINALITY
    )
    (scan_plan,) = (
        plan for plan in [*plans, get_executed_plan(classified_df)] if "cells#" in plan
    )
    map_stage = re.split(r"FileScan parquet \[[^\]]*cells#", scan_plan)[0].rpartition(
        "Exchange"
    )[2]
    assert (
        "Generate" not in map_stage and "cells#" not in map_stage.rpartition("Sort ")[0]
    )


def test_find_hidden_lookups_uses_small_tasks(spark, site):
    assert_matches_sql(
        integrity.find_hidden_lookups(spark, site),
        site,
        integrity_sql.FIND_HIDDEN_LOOKUPS,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("name", ["column_value_stats", "top_key_values"])
def test_value_counts_use_small_tasks(spark, site, name, broadcast_limit):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert assert_matches_sql(
            getattr(values, name)(spark, site), site, getattr(values_sql, name.upper())
        )


def test_key_column_feature_extraction_uses_small_tasks(spark, site):
    scored_df = models.learn_key_columns(spark, site)
    assert_rows(
        scored_df.dropna().drop("probability"),
        collect_rows(run_sql(site, models_sql.DECLARED_KEYS)),
    )


def test_key_profile_backlog_uses_micro_batches_of_small_tasks(
    spark, site, tmp_path, monkeypatch
):
    queries, original_start = [], streams.runner.start
    monkeypatch.setattr(
        streams.runner,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[0],
    )
    profile_df = streams.stream_key_profile(
        spark, site, tmp_path / "out", state_partitions=4
    )
    assert assert_matches_sql(profile_df, site, streams_sql.STREAM_KEY_PROFILE)
    assert (
        len([batch for batch in queries[0].recentProgress if batch.numInputRows])
        == N_FILES // 4
    )
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(queries[0].runId)))
    scan_stage_ids = [min(job.stageIds) for job in jobs if len(job.stageIds) > 1]
    assert [
        tracker.getStageInfo(stage_id).numTasks for stage_id in scan_stage_ids
    ].count(4) == N_FILES // 4


def test_clustering_feature_extraction_uses_small_tasks(spark, site):
    clustered_df = models.cluster_column_profiles(spark, site)
    assert_rows(
        clustered_df.dropna().drop("cluster_id"),
        collect_rows(run_sql(site, models_sql.VALUE_DISTRIBUTION_FEATURES)),
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_kmeans_fit_uses_small_tasks(spark, site, monkeypatch, broadcast_limit):
    task_sizes, original_fit = [], KMeans.fit

    def record_task_sizes_and_fit(estimator, features_df):
        task_sizes.append(
            [
                n
                for (n,) in collect_rows(
                    features_df.groupBy(F.spark_partition_id()).count(), "count"
                )
            ]
        )
        return original_fit(estimator, features_df)

    monkeypatch.setattr(KMeans, "fit", record_task_sizes_and_fit)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        # AQE would coalesce partitions this small regardless of the advisory size.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        clustered_df = models.cluster_column_profiles(spark, site)
    expected = collect_rows(run_sql(site, models_sql.VALUE_DISTRIBUTION_FEATURES))
    assert_rows(clustered_df.dropna().drop("cluster_id"), expected)
    assert {sum(sizes) for sizes in task_sizes} == {len(expected)}
    assert max(map(max, task_sizes)) <= 2 * len(expected) / N_FILES


def test_find_inclusion_dependencies_uses_small_tasks(spark, site):
    dependencies_df = references.find_inclusion_dependencies(spark, site)
    assert assert_matches_sql(
        dependencies_df, site, references_sql.FIND_INCLUSION_DEPENDENCIES
    )


def test_learn_link_targets_uses_small_tasks(spark, site):
    predicted = {
        row[:3]: row[3] for row in collect_rows(models.learn_link_targets(spark, site))
    }
    declared = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(site, models_sql.DECLARED_TARGETS))
    }
    matches = [
        predicted[column] == target
        for column, target in declared.items()
        if column[2] and target is not None
    ]
    assert predicted.keys() == declared.keys() and sum(matches) / len(matches) >= 0.85
