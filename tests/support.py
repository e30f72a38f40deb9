"""Test helpers for comparing results against DuckDB and building small inputs."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from keyatlas.operators.frames import literal_frame

LINKS_SCHEMA = (
    "object_id long, column_id int, target_object_id long, target_column_id int"
)


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day_of_month, hour, tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return literal_frame(
        spark,
        [tuple(map(r.get, schema.names)) if isinstance(r, dict) else r for r in rows],
        schema,
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as hashable tuples. Row order is not guaranteed."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame | list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_row_sort_key
    )
    pairs = zip(actual, expected, strict=False)
    if len(actual) != len(expected) or not all(
        len(a) == len(e) and all(map(_values_match, a, e)) for a, e in pairs
    ):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}\nsurplus: {list(unexpected)[:5]}\nmissing: {list(missing)[:5]}"
        )


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, folder: Path | str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB output of ``sql``, and return the row count."""
    expected = run_sql(folder, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result, collect_rows(expected))
    return expected.num_rows


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when its first row is evaluated."""
    return df.where(F.raise_error(F.lit("made-up failure")).isNull())
