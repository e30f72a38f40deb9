"""Jobs that resolve foreign key references in the landed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.operators import references
from keyatlas.operators.catalog import CatalogViews, label_columns, small_tables
from keyatlas.operators.inclusions import find_inclusions
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.linking import links_by_column_name
from keyatlas.operators.subset import build_consistent_subset
from keyatlas.plans.publishing import Quarantine
from keyatlas.queries.common import output_folder
from keyatlas.rules import ScoreRules
from keyatlas.schemas import COLUMN_ID
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable


def _links_to_small_tables(catalog: CatalogViews, max_rows: int) -> DataFrame:
    target_ids = small_tables(catalog, max_rows).toDF("target_object_id")
    return join_lookup(
        links_by_column_name(catalog),
        target_ids,
        target_ids.columns,
        "semi",
        spread_by=COLUMN_ID,
    )


def verify_links_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each link inferred from column names against the landed values.

    ``containment`` is the fraction of the column's distinct values found in the target key; low containment
    indicates a false link. ``coverage`` is the fraction of the key's values that the column references.
    """
    inputs = Inputs(spark, folder)
    return references.link_containment(
        links_by_column_name(inputs.catalog), inputs["source_rows"]
    )


def explain_orphan_values(
    spark: SparkSession, folder: str, stand_ins: Sequence[str] = ("", "-1", "0")
) -> DataFrame:
    """Classify each orphan value as a spelling variant, a sentinel for "unknown", or a missing key.

    Only missing keys require re-extraction; the other two categories can be fixed with a mapping.
    """
    inputs = Inputs(spark, folder)
    return references.classify_orphan_values(
        links_by_column_name(inputs.catalog), inputs["source_rows"], stand_ins
    )


def quarantine_orphan_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the landed rows with unresolved references and list them.

    Every row is written in full to exactly one output, valid or quarantined. A quarantined row lists its
    failing columns in ``broken_column_ids``.
    """
    inputs = Inputs(spark, folder)
    quarantine = Quarantine(spark, output_folder(spark, output, "checked_rows"))
    quarantine.split(inputs["source_rows"], links_by_column_name(inputs.catalog))
    return quarantine.quarantined().select("row_id", "object_id", "broken_column_ids")


def classify_link_cardinality(
    spark: SparkSession,
    folder: str,
    stand_ins: Sequence[str] = ("", "-1"),
    min_values: int = 5,
) -> DataFrame:
    """Classify links as one-to-one (extension tables) or many-to-one (typical of lookups).

    Only the latest row per primary key is used, so updates and redeliveries do not count as duplicates. Sentinel
    values (``stand_ins``) are ignored. A link with fewer than ``min_values`` values and no duplicates is ``unknown``.
    """
    inputs = Inputs(spark, folder)
    links = links_by_column_name(inputs.catalog)
    pk_columns = inputs.catalog.primary_key_members
    return references.link_cardinality(
        links, pk_columns, inputs["source_rows"], stand_ins, min_values
    )


def extract_consistent_subset(
    spark: SparkSession, folder: str, output: str | None = None, one_in: int = 100
) -> DataFrame:
    """Extract a small test subset of the landed rows that preserves referential integrity.

    Seed rows are those whose ID is divisible by ``one_in``. The latest row for each referenced key is added
    recursively. ``hops`` is a row's distance from the seed rows, and ``n_orphans`` counts its unresolved
    references. The files in ``output`` can be used in place of ``source_rows``, and a rerun overwrites them.
    """
    inputs = Inputs(spark, folder)
    is_seed = F.col("row_id") % one_in == 0
    subset = build_consistent_subset(
        inputs["source_rows"], links_by_column_name(inputs.catalog), is_seed
    )
    published_subset = PublishedTable(
        spark, output_folder(spark, output, "subset")
    ).replace(subset)
    return published_subset.select("row_id", "object_id", "cells", "hops", "n_orphans")


def lookup_value_usage(
    spark: SparkSession, folder: str, max_rows: int = ScoreRules.small_max_rows
) -> DataFrame:
    """Report which codes in small referenced tables are in use and which could be retired.

    Returns one row per code, with the number of cells (``n_references``) and columns (``n_columns``) that
    reference it.
    """
    inputs = Inputs(spark, folder)
    return references.key_usage(
        _links_to_small_tables(inputs.catalog, max_rows), inputs["source_rows"]
    )


def decode_lookup_references(
    spark: SparkSession,
    folder: str,
    max_rows: int = ScoreRules.small_max_rows,
    label_suffixes: Sequence[str] = ("name", "description", "label"),
) -> DataFrame:
    """Enrich each landed reference to a small table with its code's current human-readable label.

    The label is null if the table lacks the code or has no column ending in one of ``label_suffixes``.
    """
    inputs = Inputs(spark, folder)
    links = _links_to_small_tables(inputs.catalog, max_rows)
    return references.decode_references(
        links, label_columns(inputs.catalog, label_suffixes), inputs["source_rows"]
    )


def find_inclusion_dependencies(
    spark: SparkSession, folder: str, min_percent: float = 90
) -> DataFrame:
    """Find columns whose values are contained in a primary key, to suggest links that name matching misses.

    A column with at least two distinct values is paired with every single-column key in its schema that contains
    at least ``min_percent`` percent of them. Small integers match many keys, so assess pairs using ``n_target_values``.
    """
    inputs = Inputs(spark, folder)
    return find_inclusions(inputs.catalog, inputs["source_rows"], min_percent)
