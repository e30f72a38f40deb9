"""DuckDB SQL equivalents of the catalog jobs."""

from keyatlas.queries.common_sql import CATALOG, LINKS, NAMES

CATALOG_COLUMN_INVENTORY = f"""
WITH {CATALOG}
SELECT object_id, column_id, {NAMES}, type_name, key_ordinal AS pk_ordinal, total_rows
FROM columns_ LEFT JOIN members USING (object_id, column_id) LEFT JOIN sizes USING (object_id)
"""

CATALOG_KEY_LINKS = f"WITH {LINKS} SELECT * FROM links"

LINK_KEYS_BY_TABLE_NAME = f"""
WITH {CATALOG}
SELECT s.object_id, s.column_id, t.object_id AS target_object_id, t.column_id AS target_column_id,
       left(name, length(name) - length(handle)) AS role_prefix
FROM (SELECT *, replace(lower(column_name), '_', '') AS name FROM sources) s
JOIN (SELECT *, replace(lower(table_name), '_', '') || 'id' AS handle FROM targets) t USING (schema_id)
WHERE ends_with(name, handle)
QUALIFY row_number() OVER (PARTITION BY s.object_id, s.column_id ORDER BY length(handle) DESC, t.object_id) = 1
"""

UNRESOLVED_KEY_NAMES = f"""
WITH {CATALOG},
groups AS (
    SELECT database_name, lower(column_name) AS key_name, count(*) AS n_columns
    FROM sources WHERE lower(column_name) LIKE '%id' GROUP BY ALL
),
counted AS (
    SELECT g.*, count(*) FILTER (t.database_name = g.database_name) AS n_targets,
           count(*) FILTER (t.database_name <> g.database_name) AS n_targets_elsewhere
    FROM groups g LEFT JOIN targets t ON lower(t.column_name) = g.key_name GROUP BY ALL
)
SELECT *, if(n_targets = 0, 'missing', 'ambiguous') AS status FROM counted WHERE n_targets <> 1
"""

PRIMARY_KEY_BLIND_SPOTS = f"""
WITH {CATALOG},
keys AS (
    SELECT object_id, list(column_name ORDER BY key_ordinal, column_id) AS names
    FROM members JOIN cat_columns USING (object_id, column_id) GROUP BY object_id
)
SELECT object_id, table_name,
       CASE WHEN names IS NULL THEN 'no_key' WHEN len(names) > 1 THEN 'composite'
            WHEN lower(names[1]) NOT LIKE '%id' THEN 'name_not_matched' END AS reason,
       coalesce(names, []) AS pk_columns, total_rows
FROM tables LEFT JOIN keys USING (object_id) LEFT JOIN sizes USING (object_id) WHERE reason IS NOT NULL
"""

CHECK_LINKS_AGAINST_DECLARED = f"""
WITH {LINKS}
SELECT object_id, column_id, target_object_id, ref_object_id AS declared_object_id,
       CASE WHEN ref_object_id = target_object_id THEN 'confirmed'
            WHEN ref_object_id <> target_object_id THEN 'contradicted'
            WHEN ref_object_id IS NULL THEN 'undeclared' ELSE 'missed' END AS verdict
FROM columns_ LEFT JOIN links USING (object_id, column_id) WHERE coalesce(ref_object_id, target_object_id) IS NOT NULL
"""

FIND_BRIDGE_TABLES = f"""
WITH {LINKS}
SELECT object_id, list(target_object_id ORDER BY key_ordinal, column_id) AS target_object_ids
FROM members JOIN links USING (object_id, column_id) WHERE n_members > 1
GROUP BY object_id, n_members HAVING count(*) = n_members
"""
