"""Analyze the table link graph for ingestion: dependencies, load order and subject areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import is_true
from keyatlas.operators import graph
from keyatlas.operators.joins import join_lookup
from keyatlas.scratch import materialize


def _edges(links: DataFrame) -> DataFrame:
    return links.select(
        F.col("object_id").alias("src"), F.col("target_object_id").alias("dst")
    ).distinct()


def _nodes(tables: DataFrame) -> DataFrame:
    return tables.select(F.col("object_id").alias("node"))


def dependency_closure(listed_tables: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``listed_tables`` and their transitive dependencies, with ``hops`` from the nearest listed table."""
    return graph.shortest_paths(_edges(links), _nodes(listed_tables)).toDF(
        "object_id", "hops", "needed_by"
    )


def assign_load_waves(tables: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each table a load ``wave`` after all its dependencies. Tables ``blocked`` by a cycle get null."""
    path_lengths = graph.longest_paths(_edges(links)).withColumn(
        "blocked", F.isnull("length")
    )
    is_blocked = is_true("blocked")
    return (
        _nodes(tables)
        .join(path_lengths, "node", "left")
        .select("node", F.when(~is_blocked, F.zeroifnull("length")), is_blocked)
        .toDF("object_id", "wave", "blocked")
    )


def find_subject_areas(
    tables: DataFrame, links: DataFrame, shared_schema_threshold: int
) -> DataFrame:
    """Group tables into connected components.

    Tables referenced by many schemas are isolated first, as they would otherwise merge all groups into one.
    """
    edges = materialize(
        _edges(links).join(
            tables.select(F.col("object_id").alias("src"), "schema_id"), "src"
        )
    )
    shared_tables = (
        edges.groupBy(F.col("dst").alias("node"))
        .agg(
            (F.count_distinct("schema_id") >= shared_schema_threshold).alias(
                "is_shared"
            )
        )
        .filter("is_shared")
    )
    for endpoint in ("src", "dst"):
        edges = join_lookup(
            edges,
            shared_tables.select(F.col("node").alias(endpoint)),
            [endpoint],
            "anti",
            spread_by=["src", "dst"],
        )
    return (
        _nodes(tables)
        .join(shared_tables, "node", "left")
        .join(graph.connected_components(edges), "node", "left")
        .select(
            "node",
            is_true("is_shared"),
            F.coalesce("component", "node"),
            F.coalesce("size", F.lit(1)),
        )
        .toDF("object_id", "is_shared", "group_id", "group_size")
    )


def find_cycles(links: DataFrame) -> DataFrame:
    """Return the tables with circular dependencies, grouped by strongly connected component."""
    return graph.strongly_connected_components(_edges(links)).toDF(
        "object_id", "cycle_id", "cycle_size"
    )


def importance(
    tables: DataFrame, links: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each table's in-degree and its PageRank score, which also accounts for indirect references."""
    ranks = graph.pagerank(_nodes(tables), _edges(links), iterations, damping)
    return ranks.toDF("object_id", "n_referring_tables", "importance")
