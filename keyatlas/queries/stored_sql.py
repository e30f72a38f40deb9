"""DuckDB reference queries for the stored catalog and lookup register jobs."""

from keyatlas.queries.common_sql import (
    CANDIDATES,
    CATALOG,
    METRICS,
    NAMES,
    POINTER,
    SEEDED,
    donors,
    gaps,
    labelled,
    meets_cutoff_sql,
    register_match_sql,
    replace_columns_sql,
)

_NAME_LIST = NAMES.split(", ")
_METRICS = METRICS.split(", ")
_POINTER_JOIN_CONDITION = " AND ".join(f"t.{name}_pk = k.{name}" for name in _NAME_LIST)
_LABELLED = labelled("stored_catalog")
_PROPAGATED_COLUMNS = {
    f"{name}_pk": f"k.{name}"
    for name in ("is_pk", "total_rows", "distinct_values", "load_ts")
}

PROPAGATE_PK_INFO = f"""
WITH {SEEDED}
SELECT {replace_columns_sql("k.is_pk = 1", _PROPAGATED_COLUMNS | {name: f"k.{name}" for name in _METRICS})}
FROM seeded t LEFT JOIN (SELECT DISTINCT * FROM stored_catalog WHERE is_pk = 1) k ON {_POINTER_JOIN_CONDITION}
"""

_PK_INFO_COLUMNS = [
    *POINTER.split(", "),
    "is_pk_pk",
    "total_rows_pk",
    "distinct_values_pk",
    *_METRICS,
]
_HAS_NULL_PK_INFO = " OR ".join(f"t.{name} IS NULL" for name in _PK_INFO_COLUMNS)

FILL_OWNER_PK = f"""
WITH {donors("stored_catalog")}
SELECT {replace_columns_sql(f"t.is_pk = 0 AND d.is_pk_pk = 1 AND ({_HAS_NULL_PK_INFO})", {name: f"d.{name}" for name in _PK_INFO_COLUMNS})}
FROM stored_catalog t LEFT JOIN donors d USING (database_name, schema_name, table_name)
"""

CLASSIFY_LOOKUPS = f"WITH {_LABELLED} SELECT * FROM labelled"

REPORT_UNREGISTERED = f"WITH {_LABELLED}, {gaps()} SELECT * FROM gaps"

SUMMARIZE_REGISTER_GAPS = f"""
WITH {_LABELLED},
spelled AS (
    SELECT min(struct_pack({POINTER})) AS lowest, count(DISTINCT row({NAMES})) AS n, max(pk_lookup_score) AS best
    FROM labelled WHERE lookup_class = 'CANDIDATE' GROUP BY list_transform([{POINTER}], lambda name: lower(name))
),
keys({NAMES}, n_columns, pk_lookup_score) AS (SELECT lowest.*, n, best FROM spelled)
SELECT k.*, count(r.pk_name_id) - count(r.data_to_add) AS n_open_entries, list_count([{NAMES}]) < 4 AS is_partial
FROM keys k LEFT JOIN lookup_register r ON {register_match_sql("k")}
GROUP BY ALL HAVING bool_or(r.data_to_add IS NULL)
"""

GAP_ALERT_MESSAGE = f"""
WITH {_LABELLED}, {gaps()},
names AS (SELECT concat_ws('.', {", ".join(f"coalesce({name}, 'None')" for name in _NAME_LIST)}) AS name FROM gaps)
SELECT 'LOOKUP_CANDIDATES_MISSING_DATA: ' || string_agg(name, ', ' ORDER BY name) AS message
FROM names HAVING count(*) > 0
"""

EXPORT_LOOKUP_NAMES = rf"""
WITH {_LABELLED},
lines AS (
    SELECT DISTINCT regexp_replace({POINTER.replace(", ", " || '.' || ")}, '[\r\n]', ' ', 'g') AS line
    FROM labelled WHERE is_lookup_flag
)
SELECT row_number() OVER (ORDER BY line) AS line_number, line FROM lines WHERE line IS NOT NULL
"""

SYNC_REGISTER = f"""
WITH {_LABELLED}, {CANDIDATES}
SELECT *, false AS is_new FROM lookup_register
UNION ALL
SELECT *, NULL, true FROM candidates c ANTI JOIN lookup_register r ON {register_match_sql("c")}
WHERE list_count([{NAMES}]) = 4
QUALIFY row_number() OVER (PARTITION BY {", ".join(f"lower({name})" for name in _NAME_LIST)} ORDER BY {NAMES}) = 1
"""

AUDIT_REGISTER = f"""
WITH {CATALOG},
known AS (
    SELECT {NAMES}, key_ordinal IS NOT NULL AS is_key FROM columns_ LEFT JOIN members USING (object_id, column_id)
    UNION ALL SELECT {NAMES}, is_pk = 1 FROM stored_catalog
),
entries({NAMES}) AS (SELECT database_pk, schema_pk, table_pk, pk_name_id FROM lookup_register)
SELECT r.*,
       CASE WHEN (database_pk || schema_pk || table_pk || pk_name_id) IS NULL THEN 'incomplete'
            WHEN NOT EXISTS (FROM known k WHERE {register_match_sql("k")}) THEN 'unknown'
            WHEN NOT EXISTS (FROM known k WHERE is_key AND {register_match_sql("k")}) THEN 'not_key'
            WHEN data_to_add IS NULL THEN 'unfilled' ELSE 'ok' END AS status,
       nullif((SELECT count(*) FROM entries e WHERE {register_match_sql("e")}), 0) AS n_entries
FROM lookup_register r
"""

LOOKUP_CUTOFF_SWEEP = f"""
WITH keys AS (
    SELECT DISTINCT *,
           EXISTS (FROM lookup_register r WHERE data_to_add IS NOT NULL AND {register_match_sql("k")}) AS registered
    FROM stored_catalog k WHERE is_pk = 1
)
SELECT cutoff::INT AS cutoff_percent, count(registered) AS n_flagged, count(*) FILTER (registered) AS n_confirmed,
       n_confirmed / nullif(n_flagged, 0) AS flag_precision,
       n_confirmed / (SELECT nullif(count(*), 0) FROM keys WHERE registered) AS flag_recall
FROM range(0, 101, 5) cutoffs(cutoff) LEFT JOIN keys ON {meets_cutoff_sql("cutoff / 100")} GROUP BY cutoff
"""

AUDIT_POINTERS = f"""
WITH rows_ AS (SELECT DISTINCT *, [{NAMES}] AS own, [{POINTER}] AS pointer FROM stored_catalog)
SELECT t.database_name, t.schema_name, t.table_name, t.column_name,
       CASE WHEN list_count(t.pointer) = 0 THEN 'none' WHEN list_count(t.pointer) < 4 THEN 'partial'
            WHEN k.own IS NULL THEN 'dangling' WHEN k.is_pk IS DISTINCT FROM 1 THEN 'not_key'
            WHEN k.own = t.own THEN 'self' WHEN lower(t.column_name) <> lower(k.column_name) THEN 'other_name'
            ELSE 'ok' END AS status
FROM rows_ t LEFT JOIN rows_ k ON {_POINTER_JOIN_CONDITION}
"""

RESOLVE_POINTER_CHAINS = f"""
WITH RECURSIVE rows_ AS (SELECT DISTINCT *, [{NAMES}] AS own FROM stored_catalog),
steps AS (SELECT t.own, k.own AS next FROM rows_ t JOIN rows_ k ON {_POINTER_JOIN_CONDITION} WHERE k.is_pk = 1 AND k.own <> t.own),
walks(own, root, hops) AS (
    SELECT own, own, 0 FROM rows_ ANTI JOIN steps USING (own)
    UNION ALL SELECT s.own, w.root, w.hops + 1 FROM steps s JOIN walks w ON w.own = s.next
)
SELECT {NAMES}, root[1] AS root_database, root[2] AS root_schema, root[3] AS root_table, root[4] AS root_column,
       hops, hops IS NULL AS loops
FROM rows_ LEFT JOIN walks USING (own)
"""
