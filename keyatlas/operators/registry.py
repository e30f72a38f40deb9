"""Validate the manually maintained ingestion registry and derive the list of tables to profile from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import all_present
from keyatlas.functions.json_text import member_text, parse_object
from keyatlas.functions.names import strip_identifier
from keyatlas.operators.catalog import CatalogViews, small_tables
from keyatlas.operators.frames import with_column_computed_once
from keyatlas.operators.joins import join_lookup
from keyatlas.rules import RegistryRules
from keyatlas.schemas import REGISTRY, TABLE_NAMES

_JOIN_KEYS = ["database_name", "lower_schema", "lower_table"]


def _matches_type_tags(rules: RegistryRules) -> Column:
    return F.col("source_type").eqNullSafe(rules.source_type) & F.col(
        "table_type"
    ).eqNullSafe(rules.table_type)


def _is_enabled(rules: RegistryRules) -> Column:
    return F.col("enabled").eqNullSafe(True) if rules.enabled_only else F.lit(True)


def _in_allowed_database(rules: RegistryRules) -> Column:
    return (
        F.lit(True)
        if rules.databases is None
        else F.col("database_name").isin(*rules.databases)
    )


def _with_join_keys(tables: DataFrame) -> DataFrame:
    """Add lowercase join keys. Source schema and table names are case-insensitive, but database names are not."""
    return tables.withColumns(
        {"lower_schema": F.lower("schema_name"), "lower_table": F.lower("table_name")}
    )


def filter_registry(registry: DataFrame, rules: RegistryRules) -> DataFrame:
    """Keep the enabled entries with the configured source and table type. A null ``enabled`` means disabled."""
    return registry.filter(_matches_type_tags(rules) & _is_enabled(rules))


def parse_table_names(registry: DataFrame) -> DataFrame:
    """Add ``is_valid_config`` and the trimmed database, schema and table names parsed from ``source_config``."""
    parsed = with_column_computed_once(
        registry, "config", parse_object(F.col("source_config"), TABLE_NAMES)
    )
    names = {
        name: strip_identifier(member_text(F.col("config"), name))
        for name in TABLE_NAMES
    }
    return parsed.withColumns({"is_valid_config": F.isnotnull("config"), **names}).drop(
        "config"
    )


def select_complete_table_names(registry: DataFrame, rules: RegistryRules) -> DataFrame:
    """Return the complete three-part names of the selected entries, keeping duplicates."""
    return (
        parse_table_names(filter_registry(registry, rules))
        .filter(all_present(TABLE_NAMES))
        .select(*TABLE_NAMES)
    )


def work_list(registry: DataFrame, rules: RegistryRules) -> DataFrame:
    """Return the distinct three-part names of the tables that the registry lists for profiling."""
    return (
        select_complete_table_names(registry, rules)
        .filter(_in_allowed_database(rules))
        .distinct()
    )


def trace_work_list(registry: DataFrame, rules: RegistryRules) -> DataFrame:
    """Count the rows remaining after each ``work_list`` step, per three-part name, including names with nulls."""
    n_selected = F.count_if(_matches_type_tags(rules) & _is_enabled(rules))
    n_complete = F.when(all_present(TABLE_NAMES), n_selected).otherwise(0)
    step_counts = {
        "registry": F.count("*"),
        "selected": n_selected,
        "complete": n_complete,
        "distinct": n_complete > 0,
        "allowed": (n_complete > 0) & _in_allowed_database(rules),
    }
    return (
        parse_table_names(registry)
        .groupBy(*TABLE_NAMES)
        .agg(*(n.cast("long").alias(step) for step, n in step_counts.items()))
    )


def restrict_to_work_list(tables: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the rows of ``tables`` that match ``requested``, without duplicating them or changing their case."""
    matched = _with_join_keys(tables).join(
        _with_join_keys(requested).select(_JOIN_KEYS), _JOIN_KEYS, "semi"
    )
    return matched.select(tables.columns)


def find_unmatched_tables(tables: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the rows of ``requested`` that have no match in ``tables``."""
    unmatched = _with_join_keys(requested).join(
        _with_join_keys(tables).select(_JOIN_KEYS), _JOIN_KEYS, "anti"
    )
    return unmatched.select(requested.columns)


def listed_tables(
    registry: DataFrame, catalog: CatalogViews, rules: RegistryRules
) -> DataFrame:
    """Return the catalog tables that the registry lists for profiling."""
    return restrict_to_work_list(catalog.tables, work_list(registry, rules))


def audit_entries(
    registry: DataFrame, catalog: CatalogViews, rules: RegistryRules
) -> DataFrame:
    """Add a ``status`` to every entry: ``ok`` with its table's ``object_id``, or the reason it is not profiled."""
    tables = _with_join_keys(catalog.tables).select(*_JOIN_KEYS, "object_id")
    status = (
        F.when(~_matches_type_tags(rules), "other_source")
        .when(~_is_enabled(rules), "disabled")
        .when(~F.col("is_valid_config"), "bad_config")
        .when(~all_present(TABLE_NAMES), "incomplete")
        .when(~_in_allowed_database(rules), "other_database")
        .when(F.isnull("object_id"), "unknown_table")
        .otherwise("ok")
    )
    return (
        join_lookup(
            _with_join_keys(parse_table_names(registry)), tables, _JOIN_KEYS, "left"
        )
        .select(*REGISTRY.names, status.alias("status"), "object_id")
        .withColumn("object_id", F.when(F.col("status") == "ok", F.col("object_id")))
    )


def schema_coverage(catalog: CatalogViews, listed: DataFrame) -> DataFrame:
    """Count how many tables and rows of each schema are ``listed``, including empty schemas."""
    is_listed = F.isnotnull("is_listed")
    aggregates = {
        "n_tables": F.count("*"),
        "n_listed": F.count_if(is_listed),
        "listed_rows": F.sum(F.when(is_listed, F.col("total_rows"))),
        "unlisted_rows": F.sum(F.when(~is_listed, F.col("total_rows"))),
    }
    per_schema = (
        catalog.read("cat_tables")
        .join(
            listed.select("object_id", F.lit(True).alias("is_listed")),
            "object_id",
            "left",
        )
        .join(catalog.sizes, "object_id", "left")
        .groupBy("schema_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        catalog.read("cat_schemas")
        .join(per_schema, "schema_id", "left")
        .fillna(0, list(aggregates))
    )


def propose_entries(
    catalog: CatalogViews,
    listed: DataFrame,
    links: DataFrame,
    rules: RegistryRules,
    max_rows: int,
) -> DataFrame:
    """Build registry entries for small, unlisted tables that are referenced by ``listed`` tables."""
    listed = listed.select("object_id")
    candidates = (
        links.join(listed, "object_id", "semi")
        .groupBy("target_object_id")
        .agg(F.count_distinct("object_id").alias("n_referring_tables"))
        .withColumnRenamed("target_object_id", "object_id")
        .join(listed, "object_id", "anti")
        .join(small_tables(catalog, max_rows), "object_id", "semi")
    )
    return candidates.join(catalog.tables, "object_id").select(
        "object_id",
        "n_referring_tables",
        F.lit(rules.source_type).alias("source_type"),
        F.lit(rules.table_type).alias("table_type"),
        F.lit(True).alias("enabled"),
        F.to_json(F.struct(*TABLE_NAMES)).alias("source_config"),
    )
