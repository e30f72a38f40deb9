"""Read catalog metadata directly from SQL Server system views."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.frames import union_results
from keyatlas.schemas import INPUT_SCHEMAS
from keyatlas.scratch import materialize
from keyatlas.sources.sql import JdbcSource

# Catalog view -> (source view in the "sys" schema, {catalog column: source column} where the names differ).
_SYSTEM_VIEWS = {
    "cat_schemas": ("schemas", {"schema_name": "name"}),
    "cat_tables": ("tables", {"table_name": "name"}),
    "cat_columns": ("columns", {"column_name": "name", "type_name": "user_type_id"}),
    "cat_key_constraints": (
        "key_constraints",
        {"constraint_id": "object_id", "constraint_type": "type"},
    ),
    "cat_index_columns": ("index_columns", {}),
    "cat_partitions": ("partitions", {"row_count": "rows"}),
}
_DERIVED_COLUMNS = ("database_name", "ref_object_id")
# These 32-bit ids are unique only within a database.
_LOCAL_IDS = ("schema_id", "object_id", "parent_object_id", "constraint_id")


def load_system_views(source: JdbcSource, databases: Sequence[str]) -> CatalogViews:
    """Return a combined catalog for ``databases``. Each view is fetched on first use and cached."""

    def query_system_view(
        database: str, view: str, column_mapping: dict[str, str]
    ) -> DataFrame:
        sql = f"SELECT {', '.join(map(source.quoted, column_mapping.values()))} FROM {source.quoted('sys', view)}"
        return source.query(sql, database).toDF(*column_mapping)

    def read_database_view(name: str, db_index: int, database: str) -> DataFrame:
        view, source_names = _SYSTEM_VIEWS[name]
        columns = [
            column
            for column in INPUT_SCHEMAS[name].names
            if column not in _DERIVED_COLUMNS
        ]
        df = query_system_view(
            database,
            view,
            {column: source_names.get(column, column) for column in columns},
        )
        if name == "cat_columns":
            types_df = query_system_view(
                database, "types", {"type_id": "user_type_id", "type_name": "name"}
            )
            df = df.withColumnRenamed("type_name", "type_id").join(types_df, "type_id")
        global_ids = {
            column: F.col(column).cast("long") + db_index * 2**32
            for column in columns
            if column in _LOCAL_IDS
        }
        return df.withColumns({**global_ids, "database_name": F.lit(database)})

    @cache
    def read_catalog_view(name: str) -> DataFrame:
        dfs = (
            read_database_view(name, db_index, database)
            for db_index, database in enumerate(dict.fromkeys(databases))
        )
        return materialize(
            union_results(source.spark, dfs, INPUT_SCHEMAS[name]).to(
                INPUT_SCHEMAS[name]
            )
        )

    return CatalogViews(read_catalog_view)
