"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from keyatlas import scratch
from keyatlas.queries.index import JOBS
from tests.support import get_executed_plan, session_settings


@pytest.fixture
def plan(spark, odd_folder):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_executed_plan(JOBS[name](spark, odd_folder))


def get_landed_scan_columns(plan_text: str) -> list[list[str]]:
    """Return the columns read by each scan of ``source_rows``."""
    scans = re.findall(r"FileScan parquet \[(.*?)\].*source_rows", plan_text)
    return [re.findall(r"(\w+)#", columns) for columns in scans]


@pytest.mark.parametrize(
    "name",
    [
        "profile_key_columns",
        "top_key_values",
        "check_primary_keys",
        "lookup_value_usage",
    ],
)
def test_landed_rows_are_scanned_once_and_stay_in_the_jvm(plan, name):
    plan_text = plan(name)
    assert get_landed_scan_columns(plan_text) == [["object_id", "cells"]]
    assert not re.search(r"Python|Cartesian|NestedLoop|SinglePartition", plan_text)


@pytest.mark.parametrize(
    "name", ["profile_key_columns", "column_value_stats", "approx_key_profile"]
)
def test_cells_are_aggregated_before_shuffle_without_broadcasts(
    plan, no_broadcasts, monkeypatch, name
):
    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, scope: plans.append(get_executed_plan(df))
        or original_store(df, scope),
    )
    plans.append(plan(name))
    (scan_plan,) = (
        plan_text for plan_text in plans if get_landed_scan_columns(plan_text)
    )
    map_stage = scan_plan[: scan_plan.index("source_rows")].rpartition("Exchange")[2]
    assert (
        "partial_" in map_stage
        and "cells#" not in scan_plan[: scan_plan.index(map_stage)]
    )


def test_row_count_prunes_cells_column(plan):
    assert get_landed_scan_columns(plan("check_min_rows")) == [["object_id"]]


def test_registry_filters_are_pushed_down_and_json_is_parsed_once(plan):
    plan_text = plan("extract_work_list")
    assert re.search(
        r"PushedFilters: \[.*source_type,sqlserver.*enabled,true", plan_text
    )
    assert plan_text.count("from_json") == 1


def test_preview_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan("preview_table_rows"), re.DOTALL
    )


def test_approximate_jobs_do_not_shuffle_by_value(plan):
    for name in ("approx_key_profile", "approx_heavy_key_values"):
        assert not re.search(r"hashpartitioning\([^)]*value", plan(name))
