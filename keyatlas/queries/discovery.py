"""Variants of the end-to-end lookup discovery pipeline."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.functions.names import without_table_letter
from keyatlas.operators.frames import literal_frame
from keyatlas.operators.typed_profile import profile_tables
from keyatlas.plans.discovery import Discovery, DiscoveryOptions, DiscoveryResult
from keyatlas.queries.common import (
    DATABASES,
    FILE_TABLES,
    output_folder,
    read_table_files,
)
from keyatlas.rules import RegistryRules, ScoreRules
from keyatlas.schemas import COLUMN_NAME_SCHEMA
from keyatlas.sources.inputs import Inputs

LOAD_TIME = datetime(2025, 3, 1, tzinfo=UTC)
INTERRUPTED_LOAD_TIME = datetime(2025, 2, 1, tzinfo=UTC)
FILES_LOAD_TIME = datetime(2024, 1, 1, tzinfo=UTC)

# Table files without a primary key. All others use their first column as the primary key.
KEYLESS_FILE_TABLES = ("lineitem", "labels")


def _run_discovery(
    spark: SparkSession,
    folder: str,
    output: str | None,
    load_time: datetime,
    options: DiscoveryOptions,
) -> DiscoveryResult:
    return Discovery(spark, output_folder(spark, output, "discovery"), options).run(
        Inputs(spark, folder), load_time
    )


def discover_lookups(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write the lookup catalog: each key column of a listed table, the key it references, and that key's labels.

    Candidates not covered by the lookup register are logged in a single alert.
    """
    return _run_discovery(
        spark,
        folder,
        output,
        load_time,
        DiscoveryOptions(RegistryRules(tuple(databases))),
    ).catalog


def discover_and_report_gaps(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    load_time: datetime = LOAD_TIME,
    register_payload: str = "data_to_add",
) -> DataFrame:
    """Write the lookup catalog and return the candidate keys without a populated register entry.

    Intended for the register's maintainers. A key appears once for every column that links to it.
    ``register_payload`` is the register column that specifies what to ingest.
    """
    options = DiscoveryOptions(
        RegistryRules(tuple(databases)), register_payload=register_payload
    )
    return _run_discovery(spark, folder, output, load_time, options).gaps


def discover_gaps_all_entries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return the gaps for all registry entries, including disabled ones, matching register names exactly.

    This is the strictest check of the two manually maintained tables: it shows what would be missing if every
    entry were enabled. Propagation is skipped, and only the catalog and the gaps are retained in storage.
    """
    options = DiscoveryOptions(
        RegistryRules(tuple(databases), enabled_only=False),
        propagate=False,
        exact_register_names=True,
        keep_intermediates=False,
    )
    return _run_discovery(spark, folder, output, load_time, options).gaps


def discover_lookups_owner_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    load_time: datetime = LOAD_TIME,
    include_column: bool = False,
) -> DataFrame:
    """Write the labelled catalog, filling each unlinked column's target table from a linked column in its table.

    This supports consumers that group the catalog by link target. Labels are assigned first, so a filled row
    stays OTHER. With ``include_column``, the target column name is filled too.
    """
    options = DiscoveryOptions(
        RegistryRules(tuple(databases)),
        propagate=False,
        fill_owner="column" if include_column else "table",
        exact_register_names=True,
        keep_intermediates=False,
    )
    return _run_discovery(spark, folder, output, load_time, options).catalog


def discover_lookups_restart(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases: Sequence[str] = DATABASES,
    first_load_time: datetime = INTERRUPTED_LOAD_TIME,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Simulate a run interrupted after its profile merge, then rerun discovery to complete the catalog.

    The interrupted run reads only rows that landed before ``first_load_time``. Columns whose measures are
    unchanged keep that load timestamp.
    """
    output = output_folder(spark, output, "discovery")
    options = DiscoveryOptions(RegistryRules(tuple(databases)))
    inputs = Inputs(spark, folder)
    initial_rows = inputs["source_rows"].filter(F.col("landed_at") < first_load_time)

    interrupted = Discovery(spark, output, options)
    interrupted.merge_profile(
        interrupted.measure(Inputs(spark, folder, source_rows=initial_rows)),
        first_load_time,
    )
    return (
        Discovery(spark, output, options)
        .run(inputs, load_time, check_register=False)
        .catalog
    )


def publish_discovery_runs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    databases_per_run: Sequence[Sequence[str]] = (DATABASES, ("DepotOps",)),
    load_time: datetime = LOAD_TIME,
    days_apart: float = 7,
) -> DataFrame:
    """Publish successive discovery runs to the same paths and return the run log of row counts per step.

    Each run starts from the stored state and overwrites ``lookup_catalog`` (Parquet) and ``lookup_names`` (one text
    file) in ``output`` with the results for its databases. The stored profile retains every column ever profiled.
    """
    output = output_folder(spark, output, "discovery")
    for run_index, databases in enumerate(databases_per_run):
        discovery = Discovery(
            spark, output, DiscoveryOptions(RegistryRules(tuple(databases)))
        )
        discovery.run_and_publish(
            Inputs(spark, folder), load_time + timedelta(days=run_index * days_apart)
        )
    return Discovery(spark, output).run_log.read()


def discover_lookups_in_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tables: Sequence[str] = FILE_TABLES,
    keyless_tables: Sequence[str] = KEYLESS_FILE_TABLES,
    database: str = "testdata",
    schema: str = "main",
    load_time: datetime = FILES_LOAD_TIME,
) -> DataFrame:
    """Write the lookup catalog for a folder of typed table files with no source catalog or statistics.

    Column names may have a one-letter table prefix (``o_custkey``), and key names end in "id" or "key".
    """
    table_dfs = read_table_files(spark, folder, tables, database, schema)
    primary_keys = [
        (*name, df.columns[0])
        for name, df in table_dfs.items()
        if name.table not in keyless_tables
    ]
    profile = profile_tables(
        table_dfs,
        literal_frame(spark, primary_keys, COLUMN_NAME_SCHEMA),
        suffixes=("id", "key"),
    )

    score_rules = ScoreRules(name_words=(*ScoreRules.name_words, "region", "nation"))
    options = DiscoveryOptions(scores=score_rules, normalize=without_table_letter)
    discovery = Discovery(spark, output_folder(spark, output, "discovery"), options)
    discovery.merge_profile(profile, load_time)
    return discovery.build_catalog()
