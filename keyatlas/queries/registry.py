"""Jobs that audit the ingestion registry, report its coverage and profile its tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.operators import registry
from keyatlas.operators.checks import check_landed_rows, count_steps, require_passed
from keyatlas.operators.frames import union_all
from keyatlas.operators.linking import links_by_column_name
from keyatlas.operators.profile import distinct_counts, key_columns_of, profile_keys
from keyatlas.queries.common import DATABASES, load_listed_tables, output_folder
from keyatlas.rules import RegistryRules, ScoreRules
from keyatlas.schemas import REGISTRY, TABLE_NAMES
from keyatlas.scratch import materialize
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable


def extract_work_list(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Return the registry's tables to profile in ``databases``, deduplicated by exact name.

    Only enabled SQL Server extractions are included. Entries with malformed JSON or a missing name are dropped,
    and whitespace around names is trimmed.
    """
    return registry.work_list(
        Inputs(spark, folder)["ingest_registry"], RegistryRules(tuple(databases))
    )


def profile_key_columns(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Profile the columns ending in "id" in the listed tables, as input to the discovery pipeline.

    ``total_rows`` comes from the source statistics. ``distinct_values`` is the exact distinct count of the landed
    values, or null for types that the source cannot compare, such as xml.
    """
    inputs = Inputs(spark, folder)
    return profile_keys(
        load_listed_tables(inputs, databases),
        inputs.catalog,
        partial(distinct_counts, inputs["source_rows"]),
    )


def count_rows_per_step(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Count rows at each step from registry entries to primary key columns, to show where tables are filtered out."""
    inputs = Inputs(spark, folder)
    catalog = inputs.catalog
    funnel = materialize(
        registry.trace_work_list(
            inputs["ingest_registry"], RegistryRules(tuple(databases))
        )
    )
    tables = registry.restrict_to_work_list(
        catalog.tables, funnel.filter(F.col("allowed") > 0)
    )
    tables_with_sizes = tables.join(catalog.sizes, "object_id", "left")
    return union_all(
        [
            count_steps(
                funnel,
                **{step: F.sum(step) for step in funnel.drop(*TABLE_NAMES).columns}
            ),
            count_steps(
                tables_with_sizes,
                tables=F.count("*"),
                tables_with_counts=F.count("total_rows"),
            ),
            count_steps(
                key_columns_of(tables, catalog),
                key_columns=F.count("*"),
                primary_key_columns=F.sum("is_pk"),
            ),
        ]
    )


def check_min_rows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    min_rows: int = 10,
    strict: bool = False,
) -> DataFrame:
    """Check that every listed table has at least ``min_rows`` landed rows.

    If ``strict`` is set, write the results to ``output``, then raise an error listing the failing tables, if any.
    """
    inputs = Inputs(spark, folder)
    results = check_landed_rows(
        load_listed_tables(inputs, databases), inputs["source_rows"], min_rows
    )
    if strict:
        results = PublishedTable(
            spark, output_folder(spark, output, "row_checks")
        ).replace(results)
        require_passed(results)
    return results


def audit_registry(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Assign each registry entry a ``status``, so that its author can see why a table is not in the catalog.

    The status is the first match among ``other_source``, ``disabled``, ``bad_config``, ``incomplete``,
    ``other_database`` and ``unknown_table``. Otherwise it is ``ok`` and the table's ``object_id`` is included.
    """
    inputs = Inputs(spark, folder)
    return registry.audit_entries(
        inputs["ingest_registry"], inputs.catalog, RegistryRules(tuple(databases))
    )


def registry_coverage(
    spark: SparkSession, folder: str, databases: Sequence[str] = DATABASES
) -> DataFrame:
    """Report ingestion coverage per schema, by table count and row count.

    Row counts come from the source statistics; tables without statistics count as empty. Empty schemas are included.
    """
    inputs = Inputs(spark, folder)
    return registry.schema_coverage(
        inputs.catalog, load_listed_tables(inputs, databases)
    )


def propose_registry_entries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    max_rows: int = ScoreRules.small_max_rows,
) -> DataFrame:
    """Propose registry entries to ingest the lookup tables that listed tables depend on.

    A table is proposed if it is unlisted, has at most ``max_rows`` rows, and a listed table links to it. The
    entries are written in the registry's schema, ready to be appended.
    """
    inputs = Inputs(spark, folder)
    links = links_by_column_name(inputs.catalog)
    proposals = materialize(
        registry.propose_entries(
            inputs.catalog,
            load_listed_tables(inputs, databases),
            links,
            RegistryRules(),
            max_rows,
        )
    )
    PublishedTable(
        spark, output_folder(spark, output, "proposed_entries"), REGISTRY
    ).replace(proposals)
    return proposals
