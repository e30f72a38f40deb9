"""DuckDB reference queries for the registry jobs."""

from keyatlas.queries.common_sql import (
    CATALOG,
    CELLS,
    ENTRIES,
    IS_ALLOWED,
    IS_COMPLETE,
    LINKS,
    SIZES,
    TABLES,
    listed_tables_ctes,
    measured,
)

EXTRACT_WORK_LIST = f"WITH {TABLES}, {listed_tables_ctes()} SELECT * FROM work_list"

PROFILE_KEY_COLUMNS = f"WITH {CATALOG}, {CELLS}, {listed_tables_ctes()}, {measured()} SELECT * FROM measured"

COUNT_ROWS_PER_STEP = f"""
WITH {CATALOG}, {CELLS}, {listed_tables_ctes()}, {measured(condition="false")},
complete AS (SELECT database_name, schema_name, table_name FROM entries WHERE tagged AND enabled AND {IS_COMPLETE})
SELECT 'registry' AS step, count(*) AS n_rows FROM ingest_registry
UNION ALL SELECT 'selected', count(*) FROM entries WHERE tagged AND enabled
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT * FROM complete)
UNION ALL SELECT 'allowed', count(*) FROM work_list
UNION ALL SELECT 'tables', count(*) FROM listed
UNION ALL SELECT 'tables_with_counts', count(*) FROM listed JOIN sizes USING (object_id)
UNION ALL SELECT 'key_columns', count(*) FROM measured
UNION ALL SELECT 'primary_key_columns', count(*) FROM measured WHERE is_pk = 1
"""

CHECK_MIN_ROWS = f"""
WITH {TABLES}, {listed_tables_ctes()}
SELECT object_id, database_name || '.' || schema_name || '.' || table_name AS name,
       least(count(row_id), 10) AS rows_returned, count(row_id) >= 10 AS passed
FROM listed LEFT JOIN source_rows USING (object_id) GROUP BY ALL
"""

AUDIT_REGISTRY = f"""
WITH {TABLES}, {ENTRIES},
matched AS (
    SELECT e.*, t.object_id AS found FROM entries e LEFT JOIN tables t
    ON t.database_name = e.database_name AND lower(t.schema_name) = lower(e.schema_name)
       AND lower(t.table_name) = lower(e.table_name)
)
SELECT source_type, table_type, enabled, source_config,
       CASE WHEN NOT tagged THEN 'other_source' WHEN enabled IS NOT TRUE THEN 'disabled'
            WHEN document IS NULL THEN 'bad_config' WHEN NOT {IS_COMPLETE} THEN 'incomplete'
            WHEN NOT {IS_ALLOWED} THEN 'other_database' WHEN found IS NULL THEN 'unknown_table'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN found END AS object_id
FROM matched
"""

REGISTRY_COVERAGE = f"""
WITH {TABLES}, {SIZES}, {listed_tables_ctes()}
SELECT s.schema_id, s.database_name, s.schema_name, count(t.object_id) AS n_tables, count(l.object_id) AS n_listed,
       coalesce(sum(total_rows) FILTER (l.object_id IS NOT NULL), 0)::BIGINT AS listed_rows,
       coalesce(sum(total_rows) FILTER (l.object_id IS NULL), 0)::BIGINT AS unlisted_rows
FROM cat_schemas s LEFT JOIN cat_tables t USING (schema_id)
LEFT JOIN listed l USING (object_id) LEFT JOIN sizes USING (object_id)
GROUP BY ALL
"""

PROPOSE_REGISTRY_ENTRIES = f"""
WITH {LINKS}, {listed_tables_ctes()},
wanted AS (
    SELECT target_object_id AS object_id, count(DISTINCT links.object_id) AS n_referring_tables
    FROM links SEMI JOIN listed USING (object_id) GROUP BY target_object_id
)
SELECT object_id, n_referring_tables, 'sqlserver' AS source_type, 'extraction' AS table_type, true AS enabled,
       to_json(struct_pack(database_name, schema_name, table_name))::VARCHAR AS source_config
FROM wanted JOIN tables USING (object_id) JOIN sizes USING (object_id) ANTI JOIN listed USING (object_id)
WHERE total_rows <= 10000
"""
