"""DuckDB SQL equivalents of the branch jobs."""

_COPIES_CTES = """
layouts AS (
    SELECT object_id, min(column_id) FILTER (pk_ordinal IS NOT NULL) AS key_id,
           min(lower(column_name)) FILTER (pk_ordinal IS NOT NULL) AS key_name,
           min(column_id) FILTER (
               pk_ordinal IS NULL AND regexp_matches(lower(column_name), '(name|label|description)$')) AS label_id
    FROM branch_columns GROUP BY object_id HAVING count(pk_ordinal) = 1 AND label_id IS NOT NULL
),
codes AS (
    SELECT object_id, database_name, schema_name, key_name, lower(table_name) AS lookup_name,
           cells[key_id] AS code, cells[label_id] AS label
    FROM branch_tables JOIN layouts USING (object_id) JOIN branch_rows USING (object_id)
    WHERE total_rows <= 10000 AND code IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY object_id, code ORDER BY changed_at DESC NULLS LAST, row_id DESC)
),
copies AS (SELECT DISTINCT object_id, database_name, schema_name, key_name, lookup_name FROM codes)"""

COMPARE_LOOKUP_COPIES = f"""
WITH {_COPIES_CTES},
votes AS (SELECT lookup_name, code, label, count(*) AS n FROM codes GROUP BY ALL),
usual AS (
    SELECT lookup_name, code, first(label ORDER BY n DESC, label NULLS LAST) AS usual_label, sum(n)::BIGINT AS n_holders
    FROM votes GROUP BY ALL
),
sizes AS (SELECT lookup_name, count(*) AS n_copies FROM copies GROUP BY ALL)
SELECT c.object_id, u.code, c.lookup_name,
       CASE WHEN h.code IS NULL THEN if(2 * n_holders >= n_copies, 'missing', NULL)
            WHEN 2 * n_holders < n_copies THEN 'extra'
            WHEN label IS DISTINCT FROM usual_label THEN 'relabelled' END AS status,
       label, usual_label, n_holders, n_copies
FROM copies c JOIN sizes USING (lookup_name) JOIN usual u USING (lookup_name)
LEFT JOIN codes h ON h.object_id = c.object_id AND h.code = u.code
WHERE status IS NOT NULL
"""

CONFORM_LOOKUP_COPIES = f"""
WITH {_COPIES_CTES},
crosswalk AS (
    SELECT object_id AS copy_id, code, trim(lower(label), ' ') AS folded,
           dense_rank() OVER (PARTITION BY lookup_name ORDER BY folded) AS master_id
    FROM codes WHERE folded <> ''
),
links AS (
    SELECT t.object_id, column_id, c.object_id AS copy_id, lookup_name
    FROM branch_tables t JOIN branch_columns USING (object_id) JOIN copies c USING (database_name, schema_name)
    WHERE key_name = lower(column_name) AND c.object_id <> t.object_id
    QUALIFY 1 = row_number() OVER (PARTITION BY t.object_id, column_id ORDER BY c.object_id)
)
SELECT row_id, column_id, lookup_name, code, master_id
FROM (SELECT *, cells[column_id] AS code FROM links JOIN branch_rows USING (object_id))
LEFT JOIN crosswalk USING (copy_id, code)
WHERE code IS NOT NULL
"""

LINK_COMPOSITE_KEYS = """
WITH RECURSIVE keys AS (
    SELECT object_id, list(column_id ORDER BY pk_ordinal, column_id) AS key_ids,
           list(lower(column_name) ORDER BY pk_ordinal, column_id) AS key_names
    FROM branch_columns WHERE pk_ordinal IS NOT NULL GROUP BY object_id
),
targets AS (FROM branch_tables JOIN keys USING (object_id) WHERE len(key_ids) > 1),
considered AS (
    SELECT s.object_id, t.object_id AS target, key_names FROM branch_tables s JOIN targets t USING (database_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.object_id, list_sort(key_names) ORDER BY s.schema_name <> t.schema_name, t.object_id)
),
begun(object_id, target, key_names, ids) AS (
    SELECT *, []::INT[] FROM considered
    UNION ALL
    SELECT object_id, target, key_names, list_append(ids, column_id) FROM begun JOIN branch_columns USING (object_id)
    WHERE ends_with(lower(column_name), key_names[len(ids) + 1]) AND NOT list_contains(ids, column_id)
),
named AS (
    SELECT object_id, ids, target, true AS is_named FROM begun b LEFT JOIN keys own USING (object_id)
    WHERE len(ids) = len(b.key_names) AND list_sort(ids) IS DISTINCT FROM list_sort(own.key_ids)
),
stated AS (
    SELECT DISTINCT f.object_id, column_ids AS ids, t.object_id AS target, true AS is_stated
    FROM branch_foreign_keys f JOIN branch_tables USING (object_id) JOIN targets t ON t.object_id = ref_object_id
    WHERE len(column_ids) = len(key_ids) AND len(key_ids) = (
        SELECT count(*) FROM branch_columns c WHERE c.object_id = f.object_id AND list_contains(column_ids, column_id))
),
links AS (FROM named FULL JOIN stated USING (object_id, ids, target)),
combinations AS (
    SELECT DISTINCT object_id, ids, target, list_transform(ids, lambda id: cells[id]) AS parts
    FROM links JOIN branch_rows USING (object_id) WHERE list_count(parts) = len(parts)
),
held AS (
    SELECT DISTINCT object_id AS target, list_transform(key_ids, lambda id: cells[id]) AS parts, true AS is_held
    FROM targets JOIN branch_rows USING (object_id)
)
SELECT object_id, array_to_string(ids, ',') AS column_ids, target AS target_object_id,
       count(parts) AS n_distinct, count(is_held) AS n_shared,
       is_named IS TRUE AND n_shared > 0 AND 10 * n_shared >= 9 * n_distinct AS found, is_stated IS TRUE AS declared
FROM links LEFT JOIN combinations USING (object_id, ids, target) LEFT JOIN held USING (target, parts)
GROUP BY object_id, ids, target, is_named, is_stated HAVING found OR declared
"""
