"""Defaults and helpers shared by the built-in jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators.catalog import select_key_columns
from keyatlas.operators.linking import link_profile
from keyatlas.operators.profile import conform_profile
from keyatlas.operators.register import select_candidates
from keyatlas.operators.registry import listed_tables
from keyatlas.operators.scoring import label_lookups
from keyatlas.operators.upsert import PROFILE_MERGE, accepted_records, current_profile
from keyatlas.rules import RegistryRules
from keyatlas.scratch import materialize, new_scratch_path
from keyatlas.sources.files import TableName, folder_resolver, resolve_all
from keyatlas.sources.inputs import Inputs

# Databases profiled by default.
DATABASES = ("FreightCore", "DepotOps", "PartnerHub")
# Typed table files stored alongside the other inputs.
FILE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    return str(output) if output else new_scratch_path(spark, job_name)


def load_listed_tables(inputs: Inputs, databases: Sequence[str]) -> DataFrame:
    """Return the catalog tables in ``databases`` that have an enabled registry entry."""
    return listed_tables(
        inputs["ingest_registry"], inputs.catalog, RegistryRules(tuple(databases))
    )


def key_columns(inputs: Inputs) -> DataFrame:
    """Return all columns with a key-like name, regardless of data type or table."""
    return select_key_columns(inputs["cat_columns"])


def load_accepted_records(inputs: Inputs) -> DataFrame:
    """Return one valid profile record per column and load, with all four name parts and numeric measures."""
    return accepted_records(conform_profile(inputs["profile_loads"]), PROFILE_MERGE)


def load_linked_profile(inputs: Inputs) -> DataFrame:
    """Merge all profile loads into the current profile and link its columns to primary keys."""
    return link_profile(
        materialize(current_profile(conform_profile(inputs["profile_loads"])))
    )


def load_stored_candidates(inputs: Inputs) -> DataFrame:
    """Return the candidate lookup keys in the current stored catalog, once per referencing row."""
    return select_candidates(label_lookups(inputs["stored_catalog"]))


def read_table_files(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str],
    database: str = "files",
    schema: str = "main",
) -> dict[TableName, DataFrame]:
    """Read each ``<table>.parquet`` in ``folder`` as a table in ``database.schema``, using the file's own schema."""
    table_names = [TableName(database, schema, table) for table in tables]
    return resolve_all(
        spark, table_names, folder_resolver(spark, folder, "{table}.parquet")
    )
