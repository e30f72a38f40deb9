"""Jobs on the table dependency graph, whose edges are foreign keys inferred from column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators import table_graph
from keyatlas.operators.linking import links_by_column_name
from keyatlas.queries.common import DATABASES, load_listed_tables
from keyatlas.sources.inputs import Inputs


def ingestion_closure(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Return the listed tables and all of their direct and transitive dependencies.

    Ingesting this set leaves no link pointing to a missing table. ``needed_by`` is the nearest listed table and
    ``hops`` is the distance from it. For a listed table, ``needed_by`` is the table itself.
    """
    inputs = Inputs(spark, folder)
    return table_graph.dependency_closure(
        load_listed_tables(inputs, databases), links_by_column_name(inputs.catalog)
    )


def table_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sort tables topologically into load waves so that referenced tables are loaded first.

    Tables in wave 0 have no dependencies. A table that is in a cycle or depends on one is ``blocked`` and has no wave.
    """
    catalog = Inputs(spark, folder).catalog
    return table_graph.assign_load_waves(catalog.tables, links_by_column_name(catalog))


def table_groups(
    spark: SparkSession, folder: str, shared_from_schemas: int = 3
) -> DataFrame:
    """Split the catalog into subject areas (connected components) that can be owned and ingested independently.

    A table referenced from at least ``shared_from_schemas`` schemas is flagged ``is_shared``. Its edges are
    ignored, since they would merge everything into one area. Each area is identified by its lowest ``object_id``.
    """
    catalog = Inputs(spark, folder).catalog
    return table_graph.find_subject_areas(
        catalog.tables, links_by_column_name(catalog), shared_from_schemas
    )


def reference_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables that have no valid load order because they are part of a circular dependency.

    Each strongly connected component must be loaded as a unit. ``cycle_id`` is its lowest ``object_id``.
    """
    return table_graph.find_cycles(links_by_column_name(Inputs(spark, folder).catalog))


def rank_referenced_tables(
    spark: SparkSession, folder: str, iterations: int = 10
) -> DataFrame:
    """Score tables by their direct and transitive dependents to help prioritize maintenance.

    ``importance`` is the PageRank after ``iterations`` steps, with an initial weight of 1, a damping factor of 0.85
    and no normalization. ``n_referring_tables`` is the in-degree.
    """
    catalog = Inputs(spark, folder).catalog
    return table_graph.importance(
        catalog.tables, links_by_column_name(catalog), iterations
    )
