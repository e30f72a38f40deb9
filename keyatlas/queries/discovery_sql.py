"""DuckDB SQL equivalents of the discovery jobs.

Propagation is omitted because it is a no-op on a freshly linked and scored catalog.
"""

from keyatlas.queries.common_sql import (
    CATALOG,
    CELLS,
    RELABELLED,
    IS_COMPLETE,
    MEASURES,
    NAMES,
    POINTER,
    TABLE,
    gaps,
    listed_tables_ctes,
    measured,
    scored,
    owner_table_ctes,
)

_MARCH_LOAD_TS = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"


def _catalog_ctes(entry_filter: str = "enabled") -> str:
    return f"""{CATALOG}, {CELLS}, {listed_tables_ctes(entry_filter)}, {measured()},
profile AS (SELECT *, {_MARCH_LOAD_TS} AS load_ts, 0 AS as_of FROM measured), {scored()}, {RELABELLED}"""


DISCOVER_LOOKUPS = f"WITH {_catalog_ctes()} SELECT * EXCLUDE (as_of) FROM labelled"

DISCOVER_AND_REPORT_GAPS = f"WITH {_catalog_ctes()}, {gaps()} SELECT * FROM gaps"

DISCOVER_GAPS_ALL_ENTRIES = (
    f"WITH {_catalog_ctes('true')}, {gaps(fold='')} SELECT * FROM gaps"
)

DISCOVER_LOOKUPS_OWNER_TABLES = f"""
WITH {_catalog_ctes()}, {owner_table_ctes("labelled")} SELECT * EXCLUDE (as_of) FROM filled
"""

DISCOVER_LOOKUPS_RESTART = f"""
WITH {CATALOG}, {CELLS}, {listed_tables_ctes()}, {measured()},
{measured("earlier", "landed_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'")},
profile AS (
    SELECT *, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS load_ts, 0 AS as_of FROM (FROM measured INTERSECT FROM earlier)
    UNION ALL
    SELECT *, {_MARCH_LOAD_TS}, 0 FROM (FROM measured EXCEPT FROM earlier)
), {scored()}, {RELABELLED}
SELECT * EXCLUDE (as_of) FROM labelled
"""


def _run_log_sql(load_time: str, allowed: str, merged: str) -> str:
    """Build one run's log query. Links never cross databases, so filtering the full catalog gives the run's catalog."""
    return rf"""
SELECT {load_time} AS load_ts, * FROM (
    SELECT 'selected' AS step, count(*) AS n_rows FROM entries WHERE tagged AND enabled
    UNION ALL SELECT 'distinct', count(DISTINCT row({TABLE})) FROM entries WHERE tagged AND enabled AND {IS_COMPLETE}
    UNION ALL SELECT 'allowed', count(*) FROM work_list WHERE {allowed}
    UNION ALL SELECT 'tables_with_counts', count(*) FROM listed JOIN sizes USING (object_id) WHERE {allowed}
    UNION ALL SELECT 'key_columns', count(*) FROM measured WHERE {allowed}
    UNION ALL SELECT 'merged', count(*) FROM measured WHERE {merged}
    UNION ALL SELECT 'stored_profile', count(*) FROM measured
    UNION ALL SELECT 'gaps', count(*) FROM gaps WHERE {allowed}
    UNION ALL SELECT 'catalog', count(*) FROM labelled WHERE {allowed}
    UNION ALL SELECT 'export', count(DISTINCT regexp_replace(concat_ws('.', {POINTER}), '[\r\n]', ' ', 'g'))
              FROM labelled WHERE is_lookup_flag AND {allowed}
)"""


PUBLISH_DISCOVERY_RUNS = f"""
WITH {_catalog_ctes()}, {gaps()}
{_run_log_sql(_MARCH_LOAD_TS, allowed="true", merged="true")}
UNION ALL {_run_log_sql("TIMESTAMPTZ '2025-03-08 00:00:00+00'", allowed="database_name = 'DepotOps'", merged="false")}
"""

# Maps each table file to (primary key columns, other key columns).
_FILE_KEYS = {
    "region": (["r_regionkey"], []),
    "nation": (["n_nationkey"], ["n_regionkey"]),
    "customer": (["c_custkey"], ["c_nationkey"]),
    "supplier": (["s_suppkey"], ["s_nationkey"]),
    "part": (["p_partkey"], []),
    "orders": (["o_orderkey"], ["o_custkey"]),
    "lineitem": ([], ["l_orderkey", "l_partkey", "l_suppkey"]),
    "events": (["event_id"], ["user_id"]),
    "documents": (["doc_id"], []),
    "embeddings": (["vec_id"], []),
    "pages": (["page_id"], []),
    "benchmark": (["item_id"], []),
    "labels": ([], ["doc_id"]),
    "conversations": (["conv_id"], []),
}
_FILE_COUNTS = "\n    UNION ALL ".join(
    f"SELECT '{table}', '{column}', {int(column in pk_cols)}::BIGINT, count(*), count(DISTINCT {column}) FROM {table}"
    for table, (pk_cols, other_key_cols) in _FILE_KEYS.items()
    for column in pk_cols + other_key_cols
)

DISCOVER_LOOKUPS_IN_FILES = f"""
WITH profile({NAMES}, {MEASURES}, load_ts, as_of) AS (
    SELECT 'testdata', 'main', *, TIMESTAMPTZ '2024-01-01 00:00:00+00', 0 FROM ({_FILE_COUNTS})
),
{scored("regexp_replace(lower({}), '^[a-z]_', '')", "type|status|code|category|lookup|reason|region|nation")},
{RELABELLED}
SELECT * EXCLUDE (as_of) FROM labelled
"""
