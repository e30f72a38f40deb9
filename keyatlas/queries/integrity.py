"""Jobs that validate tables and their keys against the landed rows, and discover undeclared keys."""

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators import dependencies, integrity, numbering
from keyatlas.operators.linking import links_by_column_name
from keyatlas.sources.inputs import Inputs


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile landed row counts with the source's table statistics.

    Size classes are derived from these statistics, so stale statistics misclassify tables. ``status`` compares
    them with the distinct landed row count, so a redelivered row counts once.
    """
    inputs = Inputs(spark, folder)
    return integrity.reconcile_sizes(inputs.catalog, inputs["source_rows"])


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, duplicate and conflicting values of every declared primary key in the landed rows.

    Joining on a key whose ``is_valid`` is false drops or fans out rows. A duplicate key is also conflicting if
    its rows differ, which redelivery cannot explain.
    """
    inputs = Inputs(spark, folder)
    return integrity.primary_key_violations(inputs.catalog, inputs["source_rows"])


def find_key_gaps(
    spark: SparkSession, folder: str, min_density: float = 0.5
) -> DataFrame:
    """List the missing ranges in sequential primary keys to identify rows to re-extract."""
    inputs = Inputs(spark, folder)
    return numbering.find_missing_ranges(
        inputs.catalog, inputs["source_rows"], min_density
    )


def check_key_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how close each integer primary key is to overflowing its own type or that of a referencing column."""
    inputs = Inputs(spark, folder)
    return numbering.compute_key_headroom(
        inputs.catalog, links_by_column_name(inputs.catalog), inputs["source_rows"]
    )


def find_duplicate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Group tables with identical rows, ignoring names, row order and redelivered duplicates.

    Lookup tables are often copied across schemas. ``group_id`` is the lowest ``object_id`` in the group and
    identifies the only copy that needs to be ingested.
    """
    return integrity.duplicate_tables(Inputs(spark, folder)["source_rows"])


def find_candidate_keys(
    spark: SparkSession, folder: str, max_columns: int = 3
) -> DataFrame:
    """Find candidate keys for tables without a primary key, so that they can be merged and linked.

    A candidate key has up to ``max_columns`` columns and is non-null, unique across the table's distinct rows,
    and minimal (no column can be removed without losing uniqueness).
    """
    inputs = Inputs(spark, folder)
    return dependencies.candidate_keys(
        inputs.catalog, inputs["source_rows"], max_columns
    )


def find_hidden_lookups(
    spark: SparkSession, folder: str, min_repeats: float = 5
) -> DataFrame:
    """Detect denormalized lookups, stored as column pairs such as ``StatusId`` and ``StatusName``.

    The key-like column must functionally determine the other column, and its values must occur at least
    ``min_repeats`` times on average. Rows where either column is null are ignored.
    """
    inputs = Inputs(spark, folder)
    return dependencies.find_embedded_lookups(
        inputs["cat_columns"], inputs["source_rows"], min_repeats
    )
