"""DuckDB reference queries for the table and key integrity jobs. The searches are exhaustive."""

from keyatlas.queries.common_sql import CATALOG, CELLS, LINKS, SIZES

RECONCILE_ROW_COUNTS = f"""
WITH {SIZES}, landed AS (SELECT object_id, count(*) AS n, count(DISTINCT cells) AS d FROM source_rows GROUP BY ALL)
SELECT object_id, total_rows AS stats_rows, coalesce(n, 0) AS landed_rows, coalesce(d, 0) AS distinct_rows,
       CASE WHEN table_name IS NULL THEN 'not_in_catalog' WHEN total_rows IS NULL THEN 'no_statistics'
            WHEN distinct_rows = total_rows THEN 'equal' WHEN distinct_rows < total_rows THEN 'fewer_landed'
            ELSE 'more_landed' END AS status
FROM (SELECT * FROM cat_tables FULL JOIN landed USING (object_id)) LEFT JOIN sizes USING (object_id)
"""

CHECK_PRIMARY_KEYS = f"""
WITH {CATALOG},
keyed AS (
    SELECT object_id, row_id, cells, list(cells[column_id] ORDER BY column_id) AS key,
           count(cells[column_id]) = count(*) AS whole
    FROM source_rows JOIN members USING (object_id) GROUP BY object_id, row_id, cells
),
keys AS (SELECT object_id, key, whole, count(*) AS n, count(DISTINCT cells) AS d FROM keyed GROUP BY ALL)
SELECT object_id, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS n_null_keys,
       count(*) FILTER (whole) AS n_keys, count(*) FILTER (whole AND n > 1) AS n_repeated_keys,
       count(*) FILTER (whole AND d > 1) AS n_conflicting_keys, n_null_keys + n_repeated_keys = 0 AS is_valid
FROM (SELECT DISTINCT object_id FROM members) LEFT JOIN keys USING (object_id) GROUP BY object_id
"""

FIND_KEY_GAPS = f"""
WITH {CATALOG}, {CELLS},
numbers AS (
    SELECT object_id, try_cast(value AS HUGEINT) AS number FROM value_counts JOIN targets USING (object_id, column_id)
    WHERE try_cast(value AS BIGINT)::VARCHAR = value
)
SELECT object_id, (number + 1)::BIGINT AS first_missing, (following - 1)::BIGINT AS last_missing,
       (following - number - 1)::BIGINT AS n_missing
FROM (
    SELECT *, lead(number) OVER (key ORDER BY number) AS following FROM numbers WINDOW key AS (PARTITION BY object_id)
    QUALIFY following > number + 1 AND 2 * count(*) OVER key >= max(number) OVER key - min(number) OVER key + 1
)
"""

CHECK_KEY_HEADROOM = f"""
WITH {LINKS}, {CELLS},
limits(type_name, highest) AS (
    VALUES ('tinyint', 255), ('smallint', 32767), ('int', 2147483647), ('bigint', 9223372036854775807)
),
referring(object_id, narrowest) AS (
    SELECT target_object_id, min(highest)
    FROM links JOIN cat_columns USING (object_id, column_id) JOIN limits USING (type_name) GROUP BY ALL
)
SELECT object_id, column_id, max(try_cast(value AS BIGINT)) AS highest_value,
       min(least(highest, narrowest)) AS value_limit, highest_value / value_limit AS used_share
FROM targets JOIN limits USING (type_name) JOIN value_counts USING (object_id, column_id)
LEFT JOIN referring USING (object_id)
WHERE regexp_full_match(value, '[0-9]+') GROUP BY object_id, column_id HAVING highest_value IS NOT NULL
"""

FIND_DUPLICATE_TABLES = """
WITH contents AS (SELECT object_id, list(DISTINCT cells ORDER BY cells) AS content FROM source_rows GROUP BY ALL)
SELECT object_id, min(object_id) OVER same AS group_id, count(*) OVER same AS group_size, len(content) AS n_rows
FROM contents WINDOW same AS (PARTITION BY content) QUALIFY group_size > 1
"""

FIND_CANDIDATE_KEYS = f"""
WITH {CATALOG},
rows_ AS (
    SELECT DISTINCT object_id, cells FROM source_rows SEMI JOIN tables USING (object_id)
    WHERE object_id NOT IN (SELECT parent_object_id FROM cat_key_constraints WHERE constraint_type = 'PK')
),
places AS (SELECT object_id, column_id FROM cat_columns SEMI JOIN rows_ USING (object_id)),
triples AS (
    SELECT object_id, a.column_id AS a, b.column_id AS b, c.column_id AS c
    FROM places a JOIN places b USING (object_id) JOIN places c USING (object_id)
    WHERE (a.column_id < b.column_id AND b.column_id <= c.column_id)
       OR (a.column_id = b.column_id AND b.column_id = c.column_id)
),
keys AS (
    SELECT object_id, list_sort(list_distinct([a, b, c])) AS ids, count(*) AS n_rows
    FROM (SELECT *, cells[a] AS x, cells[b] AS y, cells[c] AS z FROM triples JOIN rows_ USING (object_id))
    GROUP BY object_id, a, b, c
    HAVING count(*) >= 2 AND count(*) = least(count(x), count(y), count(z), count(DISTINCT row(x, y, z)))
)
SELECT object_id, array_to_string(ids, ',') AS column_ids, n_rows FROM keys k
WHERE NOT EXISTS (
    FROM keys smaller
    WHERE smaller.object_id = k.object_id AND len(smaller.ids) < len(k.ids) AND list_has_all(k.ids, smaller.ids))
"""

FIND_HIDDEN_LOOKUPS = f"""
WITH {CELLS}
SELECT k.object_id, k.column_id, d.column_id AS dependent_column_id, count(*) AS n_rows,
       count(DISTINCT k.value) AS n_keys, count(DISTINCT d.value) AS n_values
FROM key_cells k JOIN cells_ d USING (row_id)
WHERE k.column_id <> d.column_id AND k.value IS NOT NULL AND d.value IS NOT NULL
GROUP BY k.object_id, k.column_id, d.column_id
HAVING count(DISTINCT row(k.value, d.value)) = n_keys AND n_values >= 2 AND n_rows >= 5 * n_keys
"""
