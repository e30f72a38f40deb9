"""Extract a subset of the landed rows while preserving referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.operators.graph import shortest_paths
from keyatlas.operators.joins import join_sparse_lookup, join_lookup
from keyatlas.operators.landed import (
    latest_row_agg,
    drop_null_values,
    non_null_values,
    reduce_values,
)
from keyatlas.operators.linking import LINK_TARGET
from keyatlas.operators.references import TARGET_VALUE
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize


def build_consistent_subset(
    rows: DataFrame, links: DataFrame, seed_condition: Column
) -> DataFrame:
    """Return the full rows matching ``seed_condition`` and their dependencies, with ``hops`` and ``n_orphans``.

    Each reference resolves to the latest row with a matching key. The traversal uses only row IDs and considers
    only potentially reachable references: those from seed rows and from tables that are themselves referenced.
    """
    links = materialize(links)
    target_columns = materialize(links.select(*LINK_TARGET).distinct().toDF(*COLUMN_ID))

    def get_latest_row_ids(values: DataFrame) -> DataFrame:
        return (
            drop_null_values(values)
            .groupBy(*COLUMN_ID, "value")
            .agg(latest_row_agg()["row_id"].alias("dst"))
        )

    keys = reduce_values(
        rows, target_columns, get_latest_row_ids, ["row_id", "changed_at"]
    ).select("object_id", "value", "dst")
    source_columns = links.join(
        target_columns.select("object_id", F.lit(True).alias("is_referred_to")),
        "object_id",
        "left",
    )
    references = non_null_values(
        rows.withColumn("is_start", seed_condition),
        source_columns,
        ["row_id", "is_start"],
        ["target_object_id", "is_referred_to"],
    ).filter("is_start OR is_referred_to")
    resolved = join_lookup(
        references,
        keys.toDF(*TARGET_VALUE, "dst"),
        TARGET_VALUE,
        "left",
        spread_by=["row_id"],
    )
    edges = materialize(resolved.select("row_id", "dst"))

    paths = shortest_paths(
        edges.dropna().toDF("src", "dst"),
        rows.filter(seed_condition).select("row_id").toDF("node"),
    )
    orphan_counts = (
        edges.filter(F.isnull("dst"))
        .groupBy("row_id")
        .agg(F.count("*").alias("n_orphans"))
    )
    reachable = (
        paths.select(F.col("node").alias("row_id"), "hops")
        .join(orphan_counts, "row_id", "left")
        .fillna(0)
    )
    return join_sparse_lookup(rows, reachable, "row_id")
