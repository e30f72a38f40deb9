"""Individual steps of the discovery pipeline, runnable in isolation to inspect their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.functions import json_text
from keyatlas.functions.names import backticked
from keyatlas.operators import catalog, pointers, profile, registry, scoring
from keyatlas.operators.checks import count_rows
from keyatlas.operators.register import find_gaps
from keyatlas.queries.common import (
    DATABASES,
    FILE_TABLES,
    key_columns,
    load_linked_profile,
    load_listed_tables,
    load_stored_candidates,
    read_table_files,
)
from keyatlas.rules import RegistryRules
from keyatlas.schemas import COLUMN_NAMES, TABLE_NAMES
from keyatlas.sources.inputs import Inputs


def filter_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the enabled registry entries that extract a SQL Server table."""
    return registry.filter_registry(
        Inputs(spark, folder)["ingest_registry"], RegistryRules()
    )


def json_scalar(
    spark: SparkSession, folder: str, members: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    """Extract scalar fields from each registry entry's JSON config, preserving their original text."""
    scalar_cols = (
        json_text.json_scalar(F.col("source_config"), member).alias(member)
        for member in members
    )
    return Inputs(spark, folder)["ingest_registry"].select(
        "source_config", *scalar_cols
    )


def drop_incomplete_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trimmed database, schema and table names of selected entries that have all three, with duplicates."""
    return registry.select_complete_table_names(
        Inputs(spark, folder)["ingest_registry"], RegistryRules()
    )


def distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct tables selected from the registry, across all databases."""
    return drop_incomplete_ids(spark, folder).distinct()


def restrict_to_work_list(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Return the catalog tables on the work list, with names as they appear in the catalog."""
    return load_listed_tables(Inputs(spark, folder), databases)


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of all declared primary keys, sorted by table and column name."""
    inventory_df = catalog.column_inventory(Inputs(spark, folder).catalog)
    return (
        inventory_df.filter(F.isnotnull("pk_ordinal"))
        .select(*COLUMN_NAMES, "pk_ordinal")
        .orderBy(*COLUMN_NAMES)
    )


def row_counts_from_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's row count from partition statistics, without double-counting secondary indexes."""
    views = Inputs(spark, folder).catalog
    return views.tables.join(views.sizes, "object_id").select(
        *TABLE_NAMES, "total_rows"
    )


def select_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key-like columns of all catalog tables with their primary key flag and row count."""
    views = Inputs(spark, folder).catalog
    return profile.key_columns_of(views.tables, views)


def column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts for all key-like columns, including those of tables not on the work list."""
    inputs = Inputs(spark, folder)
    return profile.distinct_counts(inputs["source_rows"], key_columns(inputs))


def scan_table(
    spark: SparkSession,
    folder: str,
    table: str = "orders",
    columns: Sequence[str] = ("o_orderkey", "o_custkey"),
) -> DataFrame:
    """Read the named columns from a typed table file, pruning the rest from the scan."""
    (df,) = read_table_files(spark, folder, [table]).values()
    return df.select(*map(backticked, columns))


def table_row_counts(
    spark: SparkSession, folder: str, tables: Sequence[str] = FILE_TABLES
) -> DataFrame:
    """Count the rows of typed table files, which have no row count statistics."""
    return count_rows(
        {
            name.table: df
            for name, df in read_table_files(spark, folder, tables).items()
        },
        "table_name",
    )


def pk_lookup_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per primary key in the merged loads: fan-in, size class, name score, ratio and lookup score."""
    return scoring.key_metrics(load_linked_profile(Inputs(spark, folder)))


def seed_pk_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored catalog with a self-reference set on each primary key that has no pointer."""
    return pointers.seed_pk_pointers(Inputs(spark, folder)["stored_catalog"])


def fill_owner_table(
    spark: SparkSession, folder: str, include_column: bool = False
) -> DataFrame:
    """Return the stored catalog with each unlinked column's table pointer filled from its own table's key."""
    return pointers.fill_owner_table(
        Inputs(spark, folder)["stored_catalog"], include_column
    )


def select_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key referenced by each stored catalog row labelled CANDIDATE."""
    return load_stored_candidates(Inputs(spark, folder))


def unregistered_candidates_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored catalog's candidates that have no filled register entry, matching names exactly."""
    inputs = Inputs(spark, folder)
    return find_gaps(
        load_stored_candidates(inputs), inputs["lookup_register"], exact=True
    )
