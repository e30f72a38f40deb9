"""Command-line interface for running discovery, relational source checks and built-in jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from keyatlas.operators.checks import InsufficientRowsError
from keyatlas.plans.discovery import Discovery, DiscoveryOptions
from keyatlas.plans.measuring import SourceTables, SqlServerTables, TypedTables
from keyatlas.plans.source_checks import CATALOG_CHECK, Check, run_checks
from keyatlas.queries.index import (
    JOBS,
    SettingError,
    parse_instant,
    parse_settings,
    get_job_settings,
)
from keyatlas.rules import KEY_SUFFIXES, ProfileRules, RegistryRules
from keyatlas.schemas import COLUMN_NAME_SCHEMA
from keyatlas.session import build_session
from keyatlas.sources.files import catalog_resolver, folder_resolver
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable
from keyatlas.sources.sql import JdbcSource
from keyatlas.sources.tables import StoredTable


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("keyatlas").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingError as error:
        parser.error(str(error))
    except InsufficientRowsError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keyatlas", description="Key profiling and lookup-table discovery."
    )
    subparsers = parser.add_subparsers(required=True)

    discover = subparsers.add_parser(
        "discover", help="write the lookup catalog and report unregistered lookups"
    )
    discover.set_defaults(command=_discover)
    discover.add_argument("--input", required=True, help="folder of the input tables")
    discover.add_argument(
        "--output",
        required=True,
        help="folder for the profile, the catalog and the gaps",
    )
    source = discover.add_mutually_exclusive_group()
    source.add_argument(
        "--connection",
        type=Path,
        help="as for 'check': measure the tables in this SQL Server",
    )
    source.add_argument(
        "--declared-keys",
        help="JSON lines with the four names of primary keys: measure typed tables",
    )
    discover.add_argument(
        "--table-folder",
        help="where typed tables lie (default: in the session's catalogs)",
    )
    discover.add_argument(
        "--databases",
        nargs="+",
        help="profile only these (default: all, or the connection's own)",
    )
    discover.add_argument(
        "--key-suffixes",
        nargs="+",
        default=KEY_SUFFIXES,
        help="name endings of key columns",
    )
    discover.add_argument(
        "--load-time",
        type=parse_instant,
        help="ISO time, by default in UTC (default: now)",
    )
    discover.add_argument(
        "--include-disabled",
        action="store_true",
        help="profile disabled registry entries too",
    )
    discover.add_argument(
        "--no-propagation",
        action="store_true",
        help="do not copy key information to referrers",
    )
    discover.add_argument(
        "--fill-owner",
        choices=["table", "column"],
        help="fill unlinked rows from their own table",
    )
    discover.add_argument(
        "--exact-register-names",
        action="store_true",
        help="register names must match in case",
    )
    discover.add_argument(
        "--register-payload",
        default="data_to_add",
        help="the register's payload column",
    )
    discover.add_argument(
        "--no-register-check",
        action="store_true",
        help="stop once the catalog is written",
    )
    discover.add_argument(
        "--drop-intermediates", action="store_true", help="keep neither profile table"
    )

    check = subparsers.add_parser(
        "check", help="run SQL checks against a JDBC source and write the results"
    )
    check.set_defaults(command=_check)
    check.add_argument(
        "--connection",
        required=True,
        type=Path,
        help="JSON file with url, database and options",
    )
    check.add_argument(
        "--checks",
        type=Path,
        help="JSON list of name, query, min_rows, database (default: any table)",
    )
    check.add_argument("--output", required=True, help="folder for the results")
    check.add_argument("--run-id", required=True)
    check.add_argument("--quiet", action="store_true", help="do not log each result")
    check.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 if a check gets too few rows",
    )

    run = subparsers.add_parser(
        "run", help="run a ready-made job and store what it returns"
    )
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command 'jobs'")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", required=True, help="folder for the job's own tables and its result"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting: text, time or JSON",
    )

    jobs = subparsers.add_parser(
        "jobs", help="list the ready-made jobs, or describe one with its settings"
    )
    jobs.set_defaults(command=_describe_jobs)
    jobs.add_argument("job", choices=JOBS, metavar="job", nargs="?")

    folders = subparsers.add_parser(
        "folders", help="print the subfolders that hold a stored table, for other tools"
    )
    folders.set_defaults(command=_print_folders)
    folders.add_argument("table", help="the table's folder")
    folders.add_argument(
        "--superseded",
        action="store_true",
        help="print those that are no longer needed instead",
    )
    return parser


def _create_jdbc_source(spark: SparkSession, config_path: Path) -> JdbcSource:
    """Create a JDBC source from a JSON config file, which keeps credentials out of the process list."""
    return JdbcSource(spark, **json.loads(config_path.read_text()))


def _source_tables(
    spark: SparkSession, options: argparse.Namespace
) -> SourceTables | None:
    if options.declared_keys:
        resolver = (
            folder_resolver(spark, options.table_folder)
            if options.table_folder
            else catalog_resolver(spark)
        )
        return TypedTables(
            resolver,
            spark.read.json(options.declared_keys, COLUMN_NAME_SCHEMA, mode="FAILFAST"),
        )
    if options.table_folder:
        raise SettingError("--table-folder needs --declared-keys")
    if options.connection:
        source = _create_jdbc_source(spark, options.connection)
        return SqlServerTables(source, options.databases or [source.database])
    return None


def _discover(options: argparse.Namespace) -> None:
    databases = tuple(options.databases) if options.databases else None
    discovery_options = DiscoveryOptions(
        registry=RegistryRules(databases, enabled_only=not options.include_disabled),
        profile=ProfileRules(tuple(options.key_suffixes)),
        propagate=not options.no_propagation,
        fill_owner=options.fill_owner,
        exact_register_names=options.exact_register_names,
        register_payload=options.register_payload,
        keep_intermediates=not options.drop_intermediates,
    )
    spark = build_session()
    Discovery(spark, options.output, discovery_options).run_and_publish(
        Inputs(spark, options.input),
        options.load_time,
        source=_source_tables(spark, options),
        check_register=not options.no_register_check,
    )


def _check(options: argparse.Namespace) -> None:
    source = _create_jdbc_source(build_session(), options.connection)
    checks = (
        [Check(**check) for check in json.loads(options.checks.read_text())]
        if options.checks
        else [CATALOG_CHECK]
    )
    run_checks(
        source,
        checks,
        options.output,
        options.run_id,
        log_results=not options.quiet,
        strict=options.strict,
    )


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = parse_settings(job, options.set)
    if "output" in inspect.signature(job).parameters:
        settings["output"] = f"{options.output}/tables"
    spark = build_session()
    result_table = PublishedTable(spark, f"{options.output}/result")
    result_table.replace(job(spark, options.input, **settings)).show()
    print(f"Stored in {result_table.path}")


def _describe_jobs(options: argparse.Namespace) -> None:
    if options.job:
        print(inspect.getdoc(JOBS[options.job]))
        for name, setting in get_job_settings(JOBS[options.job]).items():
            print(f"  --set {name}=...  (default: {setting.default})")
        return
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _print_folders(options: argparse.Namespace) -> None:
    table = StoredTable(build_session(), options.table)
    for folder in table.superseded() if options.superseded else table.folders():
        print(folder)
