"""Test the output tables, logging and cleanup of discovery runs."""

import json
import logging
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyatlas.cli import main
from keyatlas.jvm import SPARK_ERRORS
from keyatlas.operators.checks import InsufficientRowsError
from keyatlas.operators.register import log_alert
from keyatlas.plans import discovery as discovery_module
from keyatlas.plans.discovery import LOGGED_STEPS, Discovery, DiscoveryOptions
from keyatlas.plans.measuring import TypedTables
from keyatlas.queries.discovery import discover_lookups_restart, publish_discovery_runs
from keyatlas.queries.registry import check_min_rows, profile_key_columns
from keyatlas.schemas import (
    GAPS,
    MEASURES,
    COLUMN_NAME_SCHEMA,
    PROFILE,
    REGISTER,
    REGISTER_NAMES,
)
from keyatlas.sources.files import folder_resolver
from keyatlas.sources.inputs import Inputs
from tests.odd_site import write_site
from tests.support import assert_rows, day, make_failing_df, create_df

DOCK_KEY = ("Port", "dbo", "Dock", "DockId")
TRIP_DOCK_FK = ("Port", "dbo", "Trip", "DockId")


def entry(table: str) -> tuple:
    config = {"database_name": "Port", "schema_name": "DBO", "table_name": table}
    return ("sqlserver", "extraction", True, json.dumps(config))


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    tables = {
        "ingest_registry": [entry("Dock"), entry("Trip"), entry(" trip")],
        "cat_schemas": [(1, "Port", "dbo")],
        "cat_tables": [(1, 1, "Dock"), (2, 1, "Trip")],
        "cat_columns": [
            (1, 1, "DockId", "int", None),
            (2, 1, "DockId", "int", None),
            (2, 2, "XmlId", "xml", None),
        ],
        "cat_key_constraints": [(9, 1, "PK", 1)],
        "cat_index_columns": [(1, 1, 1, 1)],
        "cat_partitions": [(1, 1, 1, 2)],
        "source_rows": [
            (n, table, [value], None, day(1))
            for n, (table, value) in enumerate([(1, "a"), (2, "a")])
        ],
    }
    return write_site(tmp_path_factory.mktemp("site"), tables)


def messages(caplog, level: int) -> list[str]:
    return [
        r.getMessage()
        for r in caplog.records
        if r.levelno == level and r.name.startswith("keyatlas")
    ]


def list_stored_tables(spark, output_dir) -> set[str]:
    run = Discovery(spark, output_dir)
    return {
        name
        for name in ("staging", "profile", "linked", "catalog", "gaps")
        if getattr(run, name).exists()
    }


def test_discover_command_writes_catalog_and_alerts_once(spark, site, tmp_path, caplog):
    args = [
        "discover",
        "--input",
        site,
        "--output",
        str(tmp_path),
        "--databases",
        "Port",
    ]
    assert main([*args, "--load-time", "2025-01-02"]) == 0
    assert list_stored_tables(spark, tmp_path) == {
        "profile",
        "linked",
        "catalog",
        "gaps",
    }
    assert_rows(
        Discovery(spark, tmp_path)
        .catalog.read()
        .select("column_name", "distinct_values", "lookup_class", "load_ts"),
        [("DockId", 1, "CANDIDATE", day(2))] * 2 + [("XmlId", None, "OTHER", day(2))],
    )
    (alert,) = messages(caplog, logging.ERROR)
    assert (
        alert
        == "LOOKUP_CANDIDATES_MISSING_DATA: Port.dbo.Dock.DockId, Port.dbo.Dock.DockId"
    )
    (warning,) = messages(caplog, logging.WARNING)
    assert "Port.dbo.Trip.XmlId" in warning


def test_runs_with_custom_payload_column_and_no_intermediates(
    spark, site, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "keyatlas")
    payload_column = "WHAT TO. INGEST"
    register_df = create_df(
        spark, REGISTER, [("port", "DBO", "dock", "DOCKID", "")]
    ).toDF(*REGISTER_NAMES, payload_column)
    options = DiscoveryOptions(
        register_payload=payload_column, keep_intermediates=False
    )
    result = Discovery(spark, tmp_path, options).run(
        Inputs(spark, site, lookup_register=register_df)
    )
    assert (result.catalog.count(), result.gaps.count()) == (3, 0)
    tables = {
        file.relative_to(tmp_path).parts[0] for file in tmp_path.rglob("*.parquet")
    }
    assert tables == {"lookup_catalog", "register_gaps"}
    assert not messages(caplog, logging.ERROR)
    assert messages(caplog, logging.INFO)[-1].startswith("LOOKUP_CANDIDATES_CHECK")


def test_reads_register_file_with_custom_payload_column(spark, tmp_path):
    register_df = create_df(spark, REGISTER, [(*DOCK_KEY, "Name")]).toDF(
        *REGISTER_NAMES, "TO ADD"
    )
    register_df.write.parquet(str(tmp_path / "lookup_register.parquet"))
    assert_rows(Inputs(spark, tmp_path).register("TO ADD"), [(*DOCK_KEY, "Name")])
    with pytest.raises(SPARK_ERRORS, match="MISSPELLED"):
        Inputs(spark, tmp_path).register("MISSPELLED")


def test_restart_after_interrupted_and_failed_runs(spark, tmp_path, monkeypatch):
    def create_profile_df(*rows):
        return create_df(spark, PROFILE, [(*row, None) for row in rows]).drop("load_ts")

    stale_row = ("Port", "dbo", "Gone", "DockId", 0, 1, 1)
    Discovery(spark, tmp_path).merge_profile(
        create_profile_df((*DOCK_KEY, 1, None, 2), (*TRIP_DOCK_FK, 0, 5, 1), stale_row),
        day(1),
    )
    assert list_stored_tables(spark, tmp_path) == {"staging", "profile"}

    second_run = Discovery(spark, tmp_path)
    second_run.merge_profile(
        create_profile_df((*DOCK_KEY, 1, None, 2), (*TRIP_DOCK_FK, 0, 5, 2)), day(2)
    )
    expected = [("Dock", day(1), day(1)), ("Trip", day(2), day(1))]
    assert_rows(
        second_run.build_catalog().select("table_name", "load_ts", "load_ts_pk"),
        expected,
    )
    assert list_stored_tables(spark, tmp_path) == {"profile", "linked", "catalog"}
    assert_rows(
        second_run.profile.read().select("table_name"),
        [("Dock",), ("Trip",), ("Gone",)],
    )
    assert (second_run.steps["merged"], second_run.steps["stored_profile"]) == (1, 3)

    monkeypatch.setattr(
        discovery_module, "propagate", lambda scored_df, **_: make_failing_df(scored_df)
    )
    with pytest.raises(SPARK_ERRORS):
        Discovery(spark, tmp_path).build_catalog()
    assert_rows(
        Discovery(spark, tmp_path)
        .catalog.read()
        .select("table_name", "load_ts", "load_ts_pk"),
        expected,
    )


def test_restart_job_leaves_no_staging_table(spark, site, tmp_path):
    assert (
        discover_lookups_restart(spark, site, tmp_path, databases=["Port"]).count() == 3
    )
    assert list_stored_tables(spark, tmp_path) == {"profile", "linked", "catalog"}
    # The second run must not delete the interrupted run's staging files. They are listed for the retention job.
    staged_folders = {
        str(file.parent) for file in (tmp_path / "profile_staging").rglob("*.parquet")
    }
    assert staged_folders == set(Discovery(spark, tmp_path).staging.superseded())
    assert len(staged_folders) == 1


def test_older_run_does_not_overwrite_newer_profile(spark, tmp_path):
    for total_rows, load_day in ((900, 9), (100, 1)):
        profile_df = create_df(
            spark, PROFILE, [(*DOCK_KEY, 1, total_rows, 2, None)]
        ).drop("load_ts")
        Discovery(spark, tmp_path).merge_profile(profile_df, day(load_day))
    assert_rows(
        Discovery(spark, tmp_path).profile.read(), [(*DOCK_KEY, 1, 900, 2, day(9))]
    )


def test_publishes_plain_files_and_logs_step_counts(spark, site, tmp_path, caplog):
    caplog.set_level(logging.INFO, "keyatlas")
    (tmp_path / "notes.txt").write_text("not ours")
    run_log_df = publish_discovery_runs(
        spark, site, tmp_path, [["Port"], ["Nowhere"], ["Port"]], day(1), 1
    )
    counts = {
        1: (3, 3, 3, 1, 3, 3, 3, 2, 3, 1),
        2: (3, 3, 0, 0, 0, 0, 3, 0, 0, 0),
        3: (3, 3, 3, 1, 3, 0, 3, 2, 3, 1),
    }
    assert_rows(
        run_log_df,
        [
            (day(run), *step)
            for run in counts
            for step in zip(LOGGED_STEPS, counts[run], strict=True)
        ],
    )
    assert "Step tables_with_counts: 1 rows" in messages(caplog, logging.INFO)

    assert pq.read_table(tmp_path / "lookup_catalog").num_rows == 3
    assert spark.read.parquet(str(tmp_path / "lookup_catalog")).count() == 3
    assert_rows(
        spark.read.text(str(tmp_path / "lookup_names")), [("Port.dbo.Dock.DockId",)]
    )
    assert sorted(file.name for file in tmp_path.rglob("*.txt")) == [
        "data-00000.txt",
        "notes.txt",
    ]
    assert not list((tmp_path / "profile_staging").iterdir())


def test_empty_profile_logs_warning(spark, tmp_path, caplog):
    Discovery(spark, tmp_path).merge_profile(
        create_df(spark, PROFILE, []).drop("load_ts")
    )
    (warning,) = messages(caplog, logging.WARNING)
    assert "catalog will be empty" in warning


def test_logs_long_alert_without_truncation(spark, caplog):
    name_columns = [F.lit("x" * 200)] * 3
    gaps_df = (
        spark.range(30_000)
        .select(*name_columns, F.col("id").cast("string"), F.lit(None))
        .toDF(*GAPS.names)
    )
    alert_df = log_alert(gaps_df)
    (alert,) = messages(caplog, logging.ERROR)
    assert (
        len(alert) > 18_000_000
        and alert.count(", ") == 29_999
        and alert == alert_df.first().message
    )
    caplog.clear()


def test_reports_all_unsupported_columns_and_min_row_violations(
    spark, tmp_path, caplog
):
    tables = {
        "ingest_registry": [entry(f"T{n}") for n in range(450)],
        "cat_schemas": [(1, "Port", "dbo")],
        "cat_tables": [(n, 1, f"T{n}") for n in range(450)],
        "cat_columns": [(n, 1, "XmlId", "xml", None) for n in range(450)],
    }
    site = write_site(tmp_path / "site", tables)
    profile_key_columns(spark, site, ["Port"])
    with pytest.raises(InsufficientRowsError) as exc_info:
        check_min_rows(spark, site, tmp_path / "checks", ["Port"], strict=True)
    for text in (
        *(
            " ".join(messages(caplog, level))
            for level in (logging.WARNING, logging.ERROR)
        ),
        str(exc_info.value),
    ):
        assert sorted(map(int, re.findall(r"Port\.dbo\.T(\d+)", text))) == list(
            range(450)
        )
    assert pq.read_table(tmp_path / "checks").num_rows == 450


def test_logs_and_skips_missing_and_undeclared_typed_tables(
    spark, site, tmp_path, caplog
):
    source = TypedTables(
        folder_resolver(spark, tmp_path),
        create_df(spark, COLUMN_NAME_SCHEMA, [DOCK_KEY]),
    )
    assert Discovery(spark, tmp_path).measure(Inputs(spark, site), source).isEmpty()
    undeclared_warning, missing_warning = messages(caplog, logging.WARNING)
    assert (
        "Port.DBO.Trip" in undeclared_warning
        and "Port.dbo.Dock does not exist" in missing_warning
    )


def test_discovers_typed_tables_listed_in_registry(spark, site, tmp_path):
    for table, n_docks in (("Dock", 3), ("Trip", 2), ("Unlisted", 1)):
        df = spark.range(3).select((F.col("id") % n_docks).alias("DockId"))
        df.write.parquet(str(tmp_path / "lake" / "Port" / "dbo" / table))
    declared_keys = [
        DOCK_KEY,
        ("Port", "dbo", "Trip", None),
        ("Port", "dbo", "Unlisted", "DockId"),
    ]
    create_df(spark, COLUMN_NAME_SCHEMA, declared_keys).write.json(
        str(tmp_path / "keys")
    )

    source_args = [
        f"--declared-keys={tmp_path}/keys",
        f"--table-folder={tmp_path}/lake",
    ]
    assert (
        main(
            [
                "discover",
                f"--input={site}",
                f"--output={tmp_path}/out",
                *source_args,
                "--no-register-check",
            ]
        )
        == 0
    )
    catalog_df = Discovery(spark, tmp_path / "out").catalog.read()
    assert_rows(
        catalog_df.select("table_name", *MEASURES, "table_name_pk", "lookup_class"),
        [
            ("Dock", 1, 3, 3, "Dock", "CANDIDATE"),
            ("Trip", 0, 3, 2, "Dock", "CANDIDATE"),
        ],
    )
