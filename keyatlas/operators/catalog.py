"""Table, column, primary key and row count metadata from the source databases' system views."""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import is_true
from keyatlas.functions.names import has_suffix, is_key_name
from keyatlas.operators.joins import join_lookup
from keyatlas.rules import KEY_SUFFIXES
from keyatlas.schemas import COLUMN_ID, COLUMN_NAMES, TABLE_NAMES

# Index 0 is a heap and index 1 a clustered index. Including any other index would double-count rows.
_BASE_INDEXES = (0, 1)


class CatalogViews:
    """DataFrames derived from the six ``cat_*`` views. ``read`` loads a view by name."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @cached_property
    def tables(self) -> DataFrame:
        """One row per table: ``object_id``, ``schema_id`` and the database, schema and table names."""
        joined = join_lookup(
            self.read("cat_tables"),
            self.read("cat_schemas"),
            ["schema_id"],
            spread_by=["object_id"],
        )
        return joined.select("object_id", "schema_id", *TABLE_NAMES)

    @cached_property
    def primary_key_constraints(self) -> DataFrame:
        """``object_id`` and ``index_id`` of each primary key. Unique constraints are excluded."""
        return (
            self.read("cat_key_constraints")
            .filter(F.col("constraint_type") == "PK")
            .select(
                F.col("parent_object_id").alias("object_id"),
                F.col("unique_index_id").alias("index_id"),
            )
        )

    @cached_property
    def primary_key_members(self) -> DataFrame:
        """``object_id``, ``column_id`` and ``pk_ordinal`` of each column in a primary key."""
        members = self.read("cat_index_columns").join(
            self.primary_key_constraints, ["object_id", "index_id"], "semi"
        )
        return members.select(*COLUMN_ID, F.col("key_ordinal").alias("pk_ordinal"))

    @cached_property
    def sizes(self) -> DataFrame:
        """``object_id`` and ``total_rows`` of each object that has row statistics."""
        return (
            self.read("cat_partitions")
            .filter(F.col("index_id").isin(*_BASE_INDEXES))
            .groupBy("object_id")
            .agg(F.sum("row_count").alias("total_rows"))
        )

    @cached_property
    def columns(self) -> DataFrame:
        """All table columns, with their table's metadata and ``is_whole_key``.

        ``is_whole_key`` flags single-column primary keys, the only valid targets of a single-column
        foreign key. View columns are excluded.
        """
        single_column_keys = (
            self.primary_key_members.groupBy("object_id")
            .agg(
                F.min("column_id").alias("key_column_id"),
                F.count("*").alias("n_members"),
            )
            .filter(F.col("n_members") == 1)
        )
        tables = self.tables.join(single_column_keys, "object_id", "left")
        return (
            self.read("cat_columns")
            .join(tables, "object_id")
            .withColumn(
                "is_whole_key", is_true(F.col("column_id") == F.col("key_column_id"))
            )
            .drop("key_column_id", "n_members")
        )


def select_key_columns(
    columns: DataFrame, suffixes: Iterable[str] = KEY_SUFFIXES
) -> DataFrame:
    """Return the columns with key-like names."""
    return columns.filter(is_key_name("column_name", suffixes))


def flag_primary_keys(
    columns: DataFrame, pk_columns: DataFrame, on: Iterable[str] = COLUMN_ID
) -> DataFrame:
    """Add ``is_pk``: 1 for the columns found in ``pk_columns``, else 0."""
    on = list(on)
    pk_flags = (
        pk_columns.select(on).distinct().withColumn("is_pk", F.lit(1).cast("long"))
    )
    return columns.join(pk_flags, on, "left").fillna({"is_pk": 0})


def column_inventory(catalog: CatalogViews) -> DataFrame:
    """Return every table column with its type, primary key ordinal and table row count."""
    return (
        catalog.read("cat_columns")
        .join(catalog.tables.join(catalog.sizes, "object_id", "left"), "object_id")
        .join(catalog.primary_key_members, list(COLUMN_ID), "left")
        .select(*COLUMN_ID, *COLUMN_NAMES, "type_name", "pk_ordinal", "total_rows")
    )


def small_tables(catalog: CatalogViews, max_rows: int) -> DataFrame:
    """Return the ``object_id`` of each table with at most ``max_rows`` rows according to its statistics."""
    return catalog.sizes.filter(F.col("total_rows") <= max_rows).select("object_id")


def label_columns(catalog: CatalogViews, suffixes: Iterable[str]) -> DataFrame:
    """Return each table's label column: the first column whose name ends in one of ``suffixes``."""
    candidates = catalog.read("cat_columns").filter(has_suffix("column_name", suffixes))
    return candidates.groupBy("object_id").agg(F.min("column_id").alias("column_id"))


def find_key_detection_gaps(
    catalog: CatalogViews, suffixes: Iterable[str] = KEY_SUFFIXES
) -> DataFrame:
    """Return the tables where name-based detection misses or misidentifies the primary key, with the ``reason``."""
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("pk_ordinal", "column_id", "column_name"))
    )
    primary_keys = (
        catalog.read("cat_columns")
        .join(catalog.primary_key_members, list(COLUMN_ID))
        .groupBy("object_id")
        .agg(sorted_columns["column_name"].alias("pk_columns"))
    )
    reason = (
        F.when(F.isnull("pk_columns"), "no_key")
        .when(F.size("pk_columns") > 1, "composite")
        .when(~is_key_name(F.get("pk_columns", 0), suffixes), "name_not_matched")
    )
    return (
        catalog.tables.join(primary_keys, "object_id", "left")
        .filter(reason.isNotNull())
        .join(catalog.sizes, "object_id", "left")
        .select(
            "object_id",
            "table_name",
            reason.alias("reason"),
            F.coalesce("pk_columns", F.array()).alias("pk_columns"),
            "total_rows",
        )
    )
