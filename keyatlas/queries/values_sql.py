"""DuckDB reference queries for the jobs that profile landed rows."""

from keyatlas.queries.common_sql import CATALOG, CELLS, register_match_sql

PREVIEW_TABLE_ROWS = """
SELECT object_id, row_number() OVER (PARTITION BY object_id ORDER BY landed_at, row_id)::INT AS position,
       row_id, cells
FROM source_rows QUALIFY position <= 5
"""

COLUMN_VALUE_STATS = f"""
WITH {CELLS}, tops AS (SELECT object_id, column_id, max(n) AS top FROM value_counts GROUP BY ALL)
SELECT object_id, column_id, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct, min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length, coalesce(max(top), 0) AS top_count
FROM cells_ LEFT JOIN tops USING (object_id, column_id) GROUP BY object_id, column_id
"""

TOP_KEY_VALUES = f"""
WITH {CELLS}
SELECT object_id, column_id,
       row_number() OVER (PARTITION BY object_id, column_id ORDER BY n DESC, value)::INT AS position,
       value AS key_value, n AS n_rows, n / sum(n) OVER (PARTITION BY object_id, column_id) AS share
FROM value_counts JOIN key_columns USING (object_id, column_id) QUALIFY position <= 3
"""

DISTINCT_COUNTS_SOURCE_COLLATION = f"""
WITH {CELLS}
SELECT object_id, column_id, count(DISTINCT value) AS distinct_exact,
       count(DISTINCT rtrim(lower(value), ' ')) AS distinct_folded
FROM key_columns LEFT JOIN cells_ USING (object_id, column_id) GROUP BY ALL
"""

REFRESH_CHANGED_TABLES = f"""
WITH {CELLS}
SELECT object_id, column_id, count(row_id) AS total_rows, count(DISTINCT value) AS distinct_values,
       (max(landed_at) >= TIMESTAMPTZ '2025-02-22 00:00:00+00') IS TRUE AS recounted
FROM key_columns LEFT JOIN cells_ USING (object_id, column_id) GROUP BY object_id, column_id
"""

EXTRACT_LOOKUP_TABLES = f"""
WITH {CATALOG}
SELECT object_id, column_id, cells[column_id] AS key_value, row_id, cells
FROM columns_ c SEMI JOIN (FROM lookup_register WHERE data_to_add IS NOT NULL) r ON {register_match_sql("c")}
JOIN source_rows USING (object_id) WHERE key_value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY object_id, column_id, key_value ORDER BY changed_at DESC NULLS LAST, row_id DESC)
"""
