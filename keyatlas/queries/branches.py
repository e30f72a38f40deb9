"""Jobs for deployments with one application per branch, each with its own schema and copies of the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators.composite_links import composite_links
from keyatlas.operators.lookup_copies import LookupCopies
from keyatlas.queries.common import output_folder
from keyatlas.rules import ScoreRules
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable


def _load_lookup_copies(
    spark: SparkSession, folder: str, max_rows: int
) -> LookupCopies:
    inputs = Inputs(spark, folder)
    return LookupCopies(
        inputs["branch_tables"],
        inputs["branch_columns"],
        inputs["branch_rows"],
        max_rows,
    )


def compare_lookup_copies(
    spark: SparkSession, folder: str, max_rows: int = ScoreRules.small_max_rows
) -> DataFrame:
    """Compare lookup tables with the same name and report each copy's missing, extra and relabelled codes.

    An absent code is ``missing`` if at least half of the copies contain it. A present code is ``extra`` if fewer
    than half do, and otherwise ``relabelled`` if its latest label is not the most frequent one. Tables with more
    than ``max_rows`` rows are not treated as lookups.
    """
    return _load_lookup_copies(spark, folder, max_rows).differences()


def conform_lookup_copies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    max_rows: int = ScoreRules.small_max_rows,
) -> DataFrame:
    """Merge the copies of each lookup into a master table and map every reference to its master ID.

    Branches number their codes differently, so codes are matched by label. Writes ``masters``, ``crosswalk``
    (local code to master ID) and ``references`` to ``output``, and returns ``references``. Unresolved references
    have a null ``master_id``. A rerun overwrites all three tables.
    """
    output = output_folder(spark, output, "master_lookups")
    copies = _load_lookup_copies(spark, folder, max_rows)
    masters = PublishedTable(spark, f"{output}/masters").replace(copies.masters())
    crosswalk = PublishedTable(spark, f"{output}/crosswalk").replace(
        copies.crosswalk(masters)
    )
    return PublishedTable(spark, f"{output}/references").replace(
        copies.references(crosswalk)
    )


def link_composite_keys(
    spark: SparkSession, folder: str, min_percent: float = 90
) -> DataFrame:
    """Infer composite foreign keys and compare them with the declared ones.

    A link is ``found`` if each column name ends with the name of its key column and at least ``min_percent`` of its
    distinct value combinations exist in the target key. If several tables have the same key column names, the one
    in the referencing table's schema is preferred.
    """
    inputs = Inputs(spark, folder)
    tables = (
        inputs[f"branch_{name}"]
        for name in ("tables", "columns", "foreign_keys", "rows")
    )
    return composite_links(*tables, min_percent)
