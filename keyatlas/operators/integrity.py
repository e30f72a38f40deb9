"""Validate the catalog's table and primary key metadata against the landed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import digest_to_longs, digests_differ, row_digest
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import join_table_metadata, short_cell, value_counts
from keyatlas.scratch import materialize


def _count_rows_by_digest(rows: DataFrame) -> DataFrame:
    """Return the ``digest`` and occurrence count (``n_rows``) of each distinct row in each table."""
    return value_counts(rows.select("object_id", row_digest("cells").alias("digest")))


def reconcile_sizes(catalog: CatalogViews, rows: DataFrame) -> DataFrame:
    """Compare each table's row count statistic with its landed row counts before and after deduplication."""
    landed_counts = (
        _count_rows_by_digest(rows)
        .groupBy("object_id")
        .agg(F.sum("n_rows").alias("landed_rows"), F.count("*").alias("distinct_rows"))
    )
    status = (
        F.when(F.isnull("schema_id"), "not_in_catalog")
        .when(F.isnull("stats_rows"), "no_statistics")
        .when(F.col("distinct_rows") == F.col("stats_rows"), "equal")
        .when(F.col("distinct_rows") < F.col("stats_rows"), "fewer_landed")
        .otherwise("more_landed")
    )
    return (
        catalog.read("cat_tables")
        .join(landed_counts, "object_id", "full")
        .fillna(0, ["landed_rows", "distinct_rows"])
        .join(
            catalog.sizes.withColumnRenamed("total_rows", "stats_rows"),
            "object_id",
            "left",
        )
        .select(
            "object_id",
            "stats_rows",
            "landed_rows",
            "distinct_rows",
            status.alias("status"),
        )
    )


def duplicate_tables(rows: DataFrame) -> DataFrame:
    """Find groups of tables that have the same set of distinct rows.

    Each table gets an order-independent 256-bit fingerprint: the XOR of its distinct row digests.
    Grouping by fingerprint avoids pairwise comparisons.
    """
    group_keys = ["content", "n_rows"]
    fingerprint = F.array(*map(F.bit_xor, digest_to_longs("digest", 4)))
    tables = materialize(
        _count_rows_by_digest(rows)
        .groupBy("object_id")
        .agg(fingerprint.alias("content"), F.count("*").alias("n_rows"))
    )
    groups = tables.groupBy(group_keys).agg(
        F.min("object_id").alias("group_id"), F.count("*").alias("group_size")
    )
    duplicates = join_lookup(
        tables,
        groups.filter(F.col("group_size") > 1),
        group_keys,
        spread_by=["object_id"],
    )
    return duplicates.select("object_id", "group_id", "group_size", "n_rows")


def primary_key_violations(catalog: CatalogViews, rows: DataFrame) -> DataFrame:
    """Count nulls, duplicates and duplicates with conflicting row content for each declared primary key."""
    declared_keys = catalog.primary_key_members.groupBy("object_id").agg(
        F.sort_array(F.collect_list("column_id")).alias("key_columns")
    )
    key_parts = F.transform("key_columns", short_cell)
    key = F.when(F.forall(key_parts, lambda part: part.isNotNull()), key_parts)
    keyed_rows = join_table_metadata(
        rows, declared_keys, F.col("key_columns"), digest=row_digest("cells")
    )
    per_key = (
        keyed_rows.select("object_id", key.alias("key"), "digest")
        .groupBy("object_id", "key")
        .agg(
            F.count("*").alias("n_rows"),
            digests_differ("digest").alias("contents_differ"),
        )
    )
    has_key = F.isnotnull("key")
    counts = per_key.groupBy("object_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(~has_key, F.col("n_rows"))).alias("n_null_keys"),
        F.count("key").alias("n_keys"),
        F.count_if(has_key & (F.col("n_rows") > 1)).alias("n_repeated_keys"),
        F.count_if(has_key & F.col("contents_differ")).alias("n_conflicting_keys"),
    )
    return (
        declared_keys.join(counts, "object_id", "left")
        .drop("key_columns")
        .fillna(0)
        .withColumn(
            "is_valid", (F.col("n_null_keys") == 0) & (F.col("n_repeated_keys") == 0)
        )
    )
