"""Test the CLI commands that run and describe the built-in jobs."""

from pathlib import Path

import pytest

from keyatlas.cli import main
from keyatlas.plans.source_checks import Check
from keyatlas.queries.index import JOBS, SettingError, parse_settings
from keyatlas.rules import LabelRules
from keyatlas.sources.tables import StoredTable
from tests.support import day, collect_rows


def test_run_applies_setting_and_writes_plain_parquet(
    spark, odd_folder, tmp_path, capsys
):
    for database in ("DepotOps", "Sandbox"):
        path_args = [f"--input={odd_folder}", f"--output={tmp_path}"]
        assert (
            main(
                [
                    "run",
                    "extract_work_list",
                    *path_args,
                    "--set",
                    f'databases=["{database}"]',
                ]
            )
            == 0
        )
        assert f"Stored in {tmp_path}/result" in capsys.readouterr().out
        assert set(
            collect_rows(spark.read.parquet(f"{tmp_path}/result"), "database_name")
        ) == {(database,)}


def test_lists_current_and_superseded_table_folders(spark, tmp_path, capsys):
    for version in (1, 2):
        StoredTable(spark, tmp_path).replace(spark.range(version, version + 1))
    for flags, version in (([], 2), (["--superseded"], 1)):
        assert main(["folders", str(tmp_path), *flags]) == 0
        assert collect_rows(
            spark.read.parquet(*capsys.readouterr().out.splitlines())
        ) == [(version,)]


def test_lists_and_describes_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert main(["jobs", "find_candidate_keys"]) == 0
    assert "max_columns=...  (default: 3)" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        ("run_source_checks", "run_id=7", "7"),
        ("run_source_checks", "strict=true", True),
        (
            "run_source_checks",
            'checks=[{"name": "n", "query": "a = b"}]',
            [Check("n", "a = b")],
        ),
        ("classify_lookups", 'rules={"flag_score": 0.7}', LabelRules(flag_score=0.7)),
        (
            "stage_profile_records",
            'renames={"Table": "table_name"}',
            {"Table": "table_name"},
        ),
        ("forecast_table_growth", "days_ahead=7", 7),
        (
            "refresh_changed_tables",
            "first_cutoff=2025-01-02T03:00+01:00",
            day(2, hour=2),
        ),
        ("refresh_changed_tables", "first_cutoff=null", None),
    ],
)
def test_parses_settings_by_declared_type(job, assignment, value):
    assert list(parse_settings(JOBS[job], [assignment]).values()) == [value]


@pytest.mark.parametrize(
    "assignment",
    ["rows=3", "min_rows=many", "min_rows=0.5", 'databases="Port"', "strict"],
)
def test_rejects_invalid_setting(assignment):
    with pytest.raises(SettingError, match=assignment.partition("=")[0]):
        parse_settings(JOBS["check_min_rows"], [assignment])
