"""Named SQL checks that verify a source is reachable and contains the expected rows."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from keyatlas.operators.checks import require_passed
from keyatlas.operators.frames import literal_frame
from keyatlas.schemas import BIGINT, BOOLEAN, STRING, build_schema
from keyatlas.session import run_concurrently
from keyatlas.sources.exports import write_json_lines
from keyatlas.sources.sql import SqlSource

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = build_schema(
    name=STRING,
    query=STRING,
    rows_returned=BIGINT,
    database_name=STRING,
    passed=BOOLEAN,
)
_MAX_CONCURRENT_CHECKS = 4


@dataclass(frozen=True)
class Check:
    """A check that ``query`` returns at least ``min_rows`` rows. At least one row is always required.

    The query runs as a subquery in ``database``, or in the source's default database if unset. ``prepare`` is
    sent verbatim before it, for example a WITH clause or a statement that populates a temporary table.
    """

    name: str
    query: str
    min_rows: int = 1
    database: str | None = None
    prepare: str = ""


# Passes for any reachable database with at least one visible table.
CATALOG_CHECK = Check(
    "catalog_readable", "SELECT TABLE_NAME FROM INFORMATION_SCHEMA.TABLES"
)


class CheckResult(NamedTuple):
    name: str
    query: str
    rows_returned: int
    database_name: str
    passed: bool


def run_check(source: SqlSource, check: Check) -> CheckResult:
    """Run one check, fetching no more rows than it requires."""
    min_rows = max(check.min_rows, 1)
    database = check.database or source.database
    n_rows = source.query(check.query, database, check.prepare).limit(min_rows).count()
    return CheckResult(check.name, check.query, n_rows, database, n_rows == min_rows)


def run_checks(
    source: SqlSource,
    checks: Sequence[Check],
    output: str,
    run_id: str,
    *,
    log_results: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Run ``checks``, write the results as JSON Lines under ``connection_test_<run_id>``, and read them back.

    With ``strict``, a failed check raises ``InsufficientRowsError`` after the results are written. Results
    and logs contain no connection details other than the database name.
    """
    if not re.fullmatch(r"[\w.+-]+", run_id):
        raise ValueError(f"The run id must be usable as a folder name: {run_id!r}")
    results = run_concurrently(
        source.spark,
        (partial(run_check, source, check) for check in checks),
        _MAX_CONCURRENT_CHECKS,
    )
    for result in results if log_results else ():
        log.log(logging.INFO if result.passed else logging.WARNING, "%s", result)
    results_df = literal_frame(source.spark, results, _RESULTS_SCHEMA).coalesce(1)
    written_df = write_json_lines(results_df, f"{output}/connection_test_{run_id}")
    if strict:
        require_passed(written_df)
    return written_df
