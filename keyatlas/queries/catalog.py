"""Jobs that use only source catalog metadata: columns, keys and links inferred from their names."""

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators import linking
from keyatlas.operators.catalog import find_key_detection_gaps, column_inventory
from keyatlas.sources.inputs import Inputs


def catalog_column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every column in every database with its primary key ordinal and table row count.

    The flattened result avoids joining six system views manually. Views are excluded. ``pk_ordinal`` is null for
    columns outside the primary key, and ``total_rows`` is null for tables without statistics.
    """
    return column_inventory(Inputs(spark, folder).catalog)


def catalog_key_links(spark: SparkSession, folder: str) -> DataFrame:
    """Infer foreign keys from matching column names for all catalog tables, whether or not the registry lists them.

    A key-like column links to one single-column primary key in the same database, preferring the same schema.
    ``same_type`` is false when the declared types differ, which may indicate a false match. The reference and
    table graph jobs build on these links.
    """
    return linking.links_by_column_name(Inputs(spark, folder).catalog)


def link_keys_by_table_name(spark: SparkSession, folder: str) -> DataFrame:
    """Infer foreign keys from table names, which also handles primary keys named just ``Id``.

    A column links to the table in its schema whose name plus "id" is the longest suffix of the column name.
    The remaining prefix is the ``role_prefix``, e.g. "origin" for ``OriginDockId``.
    """
    return linking.links_by_table_name(Inputs(spark, folder).catalog)


def check_links_against_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Compare links inferred from column names with the declared foreign keys to assess inference accuracy.

    A link is ``confirmed``, ``contradicted`` or ``undeclared``. A declared foreign key without a link is ``missed``.
    """
    catalog = Inputs(spark, folder).catalog
    return linking.compare_with_declared(catalog, linking.links_by_column_name(catalog))


def find_bridge_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List the many-to-many bridge tables, whose primary key consists entirely of foreign keys.

    Discovery treats each column of such a key as a separate key, so a small bridge table can be misclassified
    as a lookup.
    """
    catalog = Inputs(spark, folder).catalog
    return linking.bridge_tables(catalog, linking.links_by_column_name(catalog))


def unresolved_key_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the key column names that do not resolve to exactly one primary key.

    A name is ``missing`` if it matches no single-column primary key in its database, and ``ambiguous`` if it
    matches several. ``n_targets_elsewhere`` indicates possible cross-database references.
    """
    return linking.find_unresolved_names(Inputs(spark, folder).catalog)


def primary_key_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """List the tables that discovery cannot use as link targets, with their row counts.

    The ``reason`` is ``no_key``, ``composite``, or ``name_not_matched`` for a key such as ``Code``. Small
    tables on this list are lookups that must be registered manually.
    """
    return find_key_detection_gaps(Inputs(spark, folder).catalog)
