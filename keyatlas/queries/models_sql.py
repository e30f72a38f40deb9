"""DuckDB reference queries for the ML jobs' rows, labels and features. Predictions have no exact SQL equivalent."""

from keyatlas.queries.common_sql import CATALOG, CELLS, TABLES
from keyatlas.queries.values_sql import COLUMN_VALUE_STATS

REGISTERED_TABLES = f"""
WITH {TABLES}
SELECT object_id,
       EXISTS (FROM lookup_register WHERE data_to_add IS NOT NULL AND lower(database_pk) = lower(database_name)
               AND lower(schema_pk) = lower(schema_name) AND lower(table_pk) = lower(table_name)) AS registered,
       schema_id % 5 = 0 AS held_out
FROM tables
"""

DECLARED_TARGETS = f"""
WITH {CATALOG}
SELECT object_id, column_id, schema_id % 5 = 0 AS held_out, ref_object_id, type_name, database_name FROM sources
"""

POSSIBLE_TARGETS = f"WITH {CATALOG} SELECT object_id, database_name FROM targets"

DECLARED_KEYS = f"""
WITH {CATALOG}, {CELLS}
SELECT object_id, column_id, coalesce(key_ordinal, ref_object_id) IS NOT NULL AS is_key, schema_id % 5 = 0 AS held_out
FROM columns_ LEFT JOIN members USING (object_id, column_id) SEMI JOIN value_counts USING (object_id, column_id)
"""

VALUE_DISTRIBUTION_FEATURES = f"""
SELECT object_id, column_id, n_null / n_rows AS null_share, n_distinct / (n_rows - n_null) AS distinct_share,
       top_count / (n_rows - n_null) AS top_share
FROM ({COLUMN_VALUE_STATS}) JOIN cat_columns USING (object_id, column_id)
WHERE lower(column_name) LIKE '%id' AND n_distinct > 0
"""
