"""DuckDB SQL queries that compute exact baselines for the approximate jobs."""

from keyatlas.queries.common_sql import CELLS, SIZES, TABLES

EXACT_KEY_PROFILE = f"""
WITH {CELLS}
SELECT object_id, column_id, count(*) AS total_rows, count(DISTINCT value) AS n_distinct
FROM key_cells GROUP BY object_id, column_id
"""

EXACT_DISTINCT_GROWTH = f"""
WITH {CELLS},
weekly AS (
    SELECT DISTINCT object_id, column_id, value, date_trunc('week', make_timestamp(epoch_us(landed_at)))::DATE AS week
    FROM key_cells WHERE value IS NOT NULL
),
marked AS (SELECT *, week = min(week) OVER (PARTITION BY object_id, column_id, value) AS is_new FROM weekly)
SELECT object_id, column_id, week, count(*) AS week_distinct,
       sum(count(*) FILTER (is_new)) OVER (PARTITION BY object_id, column_id ORDER BY week)::BIGINT AS running_distinct
FROM marked GROUP BY object_id, column_id, week
"""

EXACT_VALUE_SHARES = f"""
WITH {CELLS}
SELECT object_id, column_id, value, sum(n) OVER (PARTITION BY object_id, column_id)::BIGINT AS n_values, n
FROM value_counts JOIN key_columns USING (object_id, column_id)
"""

SORTED_TABLE_SIZES = f"""
WITH {TABLES}, {SIZES}
SELECT database_name, list(total_rows ORDER BY total_rows) FROM tables JOIN sizes USING (object_id) GROUP BY ALL
"""

EXACT_SIMILARITIES = f"""
WITH {CELLS},
sets AS (
    SELECT *, count(*) OVER (PARTITION BY object_id, column_id) AS size
    FROM value_counts JOIN key_columns USING (object_id, column_id) QUALIFY size >= 20
)
SELECT a.object_id, a.column_id, b.object_id AS partner_object_id, b.column_id AS partner_column_id,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM sets a JOIN sets b USING (value) WHERE a.object_id <> b.object_id GROUP BY ALL HAVING similarity >= 0.4
"""
