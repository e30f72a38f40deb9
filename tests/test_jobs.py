"""Test that every job with an exact expected result matches its reference SQL.

Small jobs leave most cores idle, so the selected cases run concurrently and each test waits for its own result.
"""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from keyatlas.queries.index import JOBS
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}
TABLE_FILE_JOBS = {"discover_lookups_in_files", "scan_table", "table_row_counts"}
EMPTY_INPUT_JOBS = {
    "discover_lookups",
    "count_rows_per_step",
    "merge_profile_loads",
    "profile_typed_columns",
    "gap_alert_message",
    "export_lookup_names",
    "lookup_cutoff_sweep",
    "extract_lookup_tables",
    "publish_discovery_runs",
    "conform_lookup_copies",
    "link_composite_keys",
}
# Jobs that read landed rows also run without broadcast joins, as on a cluster. One discovery variant is excluded.
NO_BROADCAST_JOBS = {
    "score_lookup_catalog",
    "propagate_pk_info",
    "discover_lookups",
} | {
    name
    for name, job in JOBS.items()
    if re.search(r"source_rows|branch|_copies", inspect.getsource(job))
} - {
    "discover_lookups_restart"
}


def pytest_generate_tests(metafunc):
    if "case" not in metafunc.fixturenames:
        return
    input_jobs = SQL_BY_JOB.keys() - TABLE_FILE_JOBS
    thorough = metafunc.config.getoption("--thorough")
    jobs_by_scenario = {
        "sample": SQL_BY_JOB,
        "odd": input_jobs,
        "empty": input_jobs if thorough else EMPTY_INPUT_JOBS,
        "salted": input_jobs if thorough else NO_BROADCAST_JOBS,
    }
    cases = [
        (scenario, name)
        for scenario, names in jobs_by_scenario.items()
        for name in SQL_BY_JOB
        if name in names
    ]
    metafunc.parametrize("case", cases, ids="-".join)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder, odd_folder, empty_folder):
    folders = {
        "sample": folder,
        "odd": odd_folder,
        "empty": empty_folder,
        "salted": odd_folder,
    }
    # The edge-case tables are also tested with non-default session settings.
    settings = {
        "odd": {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        },
        "salted": {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.ansi.enabled": "false",
        },
    }

    def compare(scenario: str, name: str) -> None:
        session = spark.newSession()
        for setting in settings.get(scenario, {}).items():
            session.conf.set(*setting)
        n_rows = assert_matches_sql(
            JOBS[name](session, folders[scenario]), folders[scenario], SQL_BY_JOB[name]
        )
        assert (
            n_rows or scenario != "odd"
        ), "the odd tables give this job nothing to find"

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_BY_JOB])
def test_approximate_and_ml_jobs_return_no_rows_for_empty_input(
    spark, empty_folder, name
):
    assert JOBS[name](spark, empty_folder).isEmpty()
