"""DuckDB reference queries for the individual discovery steps."""

from keyatlas.queries.common import FILE_TABLES
from keyatlas.queries.common_sql import (
    CANDIDATES,
    CATALOG,
    CELLS,
    ENTRIES,
    IS_COMPLETE,
    METRICS,
    NAMES,
    POINTER,
    SEEDED,
    TABLE,
    gaps,
    labelled,
    listed_tables_ctes,
    member,
    owner_table_ctes,
)
from keyatlas.queries.loads_sql import SCORE_LOOKUP_CATALOG

FILTER_REGISTRY = """
SELECT * FROM ingest_registry WHERE enabled AND (source_type, table_type) = ('sqlserver', 'extraction')
"""

JSON_SCALAR = f"""
WITH {ENTRIES}
SELECT source_config, {", ".join(f"{member(name)} AS {name}" for name in TABLE.split(", "))} FROM documents_
"""

DROP_INCOMPLETE_IDS = f"WITH {ENTRIES} SELECT {TABLE} FROM entries WHERE tagged AND enabled AND {IS_COMPLETE}"

DISTINCT_IDS = f"SELECT DISTINCT * FROM ({DROP_INCOMPLETE_IDS})"

RESTRICT_TO_WORK_LIST = f"WITH {CATALOG}, {listed_tables_ctes()} SELECT object_id, schema_id, {TABLE} FROM listed"

CATALOG_PRIMARY_KEYS = f"""
WITH {CATALOG}
SELECT {NAMES}, key_ordinal AS pk_ordinal FROM columns_ JOIN members USING (object_id, column_id) ORDER BY ALL
"""

ROW_COUNTS_FROM_STATS = f"WITH {CATALOG} SELECT {TABLE}, total_rows FROM tables JOIN sizes USING (object_id)"

SELECT_KEY_COLUMNS = f"""
WITH {CATALOG}
SELECT object_id, column_id, {NAMES}, type_name, (key_ordinal IS NOT NULL)::BIGINT AS is_pk, total_rows
FROM columns_ LEFT JOIN members USING (object_id, column_id) LEFT JOIN sizes USING (object_id)
WHERE lower(column_name) LIKE '%id'
"""

COLUMN_DISTINCT_COUNTS = f"""
WITH {CELLS}
SELECT object_id, column_id, count(value) AS distinct_values
FROM key_columns LEFT JOIN value_counts USING (object_id, column_id) GROUP BY ALL
"""

SCAN_TABLE = "SELECT o_orderkey, o_custkey FROM orders"

TABLE_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in FILE_TABLES
)

PK_LOOKUP_SCORE = (
    f"SELECT {POINTER}, {METRICS} FROM ({SCORE_LOOKUP_CATALOG}) WHERE is_pk = 1"
)

SEED_PK_POINTERS = f"WITH {SEEDED} SELECT * FROM seeded"

FILL_OWNER_TABLE = f"WITH {owner_table_ctes('stored_catalog')} SELECT * FROM filled"

SELECT_CANDIDATES = (
    f"WITH {labelled('stored_catalog')}, {CANDIDATES} SELECT * FROM candidates"
)

UNREGISTERED_CANDIDATES_EXACT = (
    f"WITH {labelled('stored_catalog')}, {gaps(fold='')} SELECT * FROM gaps"
)
