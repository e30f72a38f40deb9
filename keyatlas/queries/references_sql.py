"""DuckDB reference queries for the jobs that resolve foreign keys."""

from keyatlas.queries.common_sql import CATALOG, CELLS, LINKS

_KEY_VALUES_CTE = "key_values(target_object_id, target_column_id, value, n_copies) AS (FROM value_counts)"

VERIFY_LINKS_BY_VALUE = f"""
WITH {LINKS}, {CELLS}, {_KEY_VALUES_CTE},
key_sizes AS (SELECT target_object_id, target_column_id, count(*) AS n_keys FROM key_values GROUP BY ALL)
SELECT object_id, column_id, target_object_id, count(n) AS n_distinct, count(n) - count(n_copies) AS n_orphan_values,
       coalesce(sum(n) FILTER (n_copies IS NULL), 0)::BIGINT AS n_orphan_rows,
       count(n_copies) / nullif(count(n), 0) AS containment, count(n_copies) / max(n_keys) AS coverage
FROM links LEFT JOIN value_counts USING (object_id, column_id)
LEFT JOIN key_values USING (target_object_id, target_column_id, value)
LEFT JOIN key_sizes USING (target_object_id, target_column_id)
GROUP BY object_id, column_id, target_object_id
"""

QUARANTINE_ORPHAN_ROWS = f"""
WITH {LINKS}, {CELLS}, {_KEY_VALUES_CTE}
SELECT row_id, object_id, list(column_id ORDER BY column_id) AS broken_column_ids
FROM links JOIN cells_ USING (object_id, column_id)
ANTI JOIN key_values USING (target_object_id, target_column_id, value)
WHERE value IS NOT NULL GROUP BY row_id, object_id
"""

LOOKUP_VALUE_USAGE = f"""
WITH {LINKS}, {CELLS}, {_KEY_VALUES_CTE}
SELECT target_object_id AS object_id, value AS key_value, coalesce(sum(n), 0)::BIGINT AS n_references,
       count(n) AS n_columns
FROM links JOIN key_values USING (target_object_id, target_column_id)
LEFT JOIN value_counts USING (object_id, column_id, value)
WHERE target_object_id IN (SELECT object_id FROM sizes WHERE total_rows <= 10000)
GROUP BY target_object_id, value
"""

FIND_INCLUSION_DEPENDENCIES = f"""
WITH {CATALOG}, {CELLS},
sets AS (SELECT *, count(*) OVER (PARTITION BY object_id, column_id) AS size FROM value_counts)
SELECT s.object_id, s.column_id, t.object_id AS target_object_id, s.size AS n_distinct, count(*) AS n_shared,
       t.size AS n_target_values
FROM (FROM sets JOIN sources USING (object_id, column_id)) s
JOIN (FROM sets JOIN targets USING (object_id, column_id)) t USING (schema_id, value)
WHERE s.size >= 2 GROUP BY ALL HAVING 10 * count(*) >= 9 * n_distinct
"""

EXPLAIN_ORPHAN_VALUES = f"""
WITH {LINKS}, {CELLS}, {_KEY_VALUES_CTE},
orphans AS (
    FROM links JOIN value_counts USING (object_id, column_id)
    ANTI JOIN key_values USING (target_object_id, target_column_id, value)
)
SELECT o.object_id, o.column_id, o.target_object_id, o.value AS key_value, o.n AS n_rows,
       CASE WHEN count(k.value) > 0 THEN 'other_spelling' WHEN o.value IN ('', '-1', '0') THEN 'stand_in'
            ELSE 'missing' END AS cause,
       min(k.value) AS key_spelling
FROM orphans o LEFT JOIN key_values k
  ON k.target_object_id = o.target_object_id AND k.target_column_id = o.target_column_id
     AND rtrim(lower(k.value), ' ') = rtrim(lower(o.value), ' ')
GROUP BY o.object_id, o.column_id, o.target_object_id, o.value, o.n
"""

CLASSIFY_LINK_CARDINALITY = f"""
WITH {LINKS},
key_columns AS (SELECT object_id, list(column_id) AS key_ids FROM members GROUP BY object_id),
keyed AS (
    SELECT *, list_transform(key_ids, lambda id: cells[id]) AS key
    FROM source_rows LEFT JOIN key_columns USING (object_id)
),
current AS (
    FROM keyed QUALIFY 1 = row_number() OVER (
        PARTITION BY object_id, key, if(list_count(key) = len(key), NULL, cells)
        ORDER BY changed_at DESC NULLS LAST, row_id DESC)
),
uses AS (
    SELECT object_id, column_id, target_object_id, nullif(nullif(cells[column_id], ''), '-1') AS value, count(*) AS n
    FROM links JOIN current USING (object_id) GROUP BY ALL
)
SELECT object_id, column_id, target_object_id, count(value) AS n_values,
       count(value) FILTER (n > 1) AS n_repeated_values, bool_or(value IS NULL) AS is_optional,
       if(n_repeated_values > 0, 'many_to_one', if(n_values >= 5, 'one_to_one', 'unknown')) AS cardinality
FROM uses GROUP BY object_id, column_id, target_object_id HAVING n_values > 0
"""

EXTRACT_CONSISTENT_SUBSET = f"""
WITH RECURSIVE {LINKS}, {CELLS},
newest(target_object_id, value, needed) AS (
    SELECT object_id, cells[column_id] AS code, row_id FROM source_rows JOIN targets USING (object_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY object_id, code ORDER BY changed_at DESC NULLS LAST, row_id DESC)
),
needs AS MATERIALIZED (
    SELECT row_id, needed FROM links JOIN cells_ USING (object_id, column_id)
    LEFT JOIN newest USING (target_object_id, value) WHERE value IS NOT NULL
),
reached(row_id, hops) USING KEY (row_id) AS (
    SELECT row_id, 0 FROM source_rows WHERE row_id % 100 = 0
    UNION ALL
    SELECT DISTINCT needed, hops + 1 FROM reached JOIN needs USING (row_id)
    WHERE needed NOT IN (SELECT row_id FROM recurring.reached)
)
SELECT row_id, object_id, cells, hops,
       (SELECT count(*) FROM needs n WHERE n.row_id = r.row_id AND needed IS NULL) AS n_orphans
FROM reached r JOIN source_rows USING (row_id)
"""

DECODE_LOOKUP_REFERENCES = f"""
WITH {LINKS}, {CELLS},
label_columns AS (
    SELECT object_id, min(column_id) AS label_column_id FROM cat_columns JOIN sizes USING (object_id)
    WHERE total_rows <= 10000 AND regexp_matches(lower(column_name), '(name|description|label)$') GROUP BY ALL
),
codes(target_object_id, value, label) AS (
    SELECT object_id, cells[column_id] AS code, cells[label_column_id]
    FROM source_rows JOIN targets USING (object_id) JOIN label_columns USING (object_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY object_id, code ORDER BY changed_at DESC NULLS LAST, row_id DESC)
)
SELECT row_id, object_id, column_id, target_object_id, value AS key_value, label
FROM links JOIN cells_ USING (object_id, column_id) LEFT JOIN codes USING (target_object_id, value)
WHERE value IS NOT NULL AND target_object_id IN (SELECT object_id FROM sizes WHERE total_rows <= 10000)
"""
