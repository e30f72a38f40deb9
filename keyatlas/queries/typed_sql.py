"""DuckDB reference queries for the typed table jobs and source checks."""

_SCALAR_KEYS = (
    "bill_id",
    "batch_guid",
    "carrier_id",
    "route_id",
    "dispute_id",
    "stage_id",
    "term_id",
    "ledger_id",
    "scanner_id",
    "paid",
)

PROFILE_TYPED_COLUMNS = """
SELECT 'yard_grid' AS column_name, 0::BIGINT AS is_pk, count(*) AS total_rows, NULL::BIGINT AS distinct_values
FROM carrier_bills
""" + "\n".join(
    f"UNION ALL SELECT '{name}', {int(name == 'bill_id')}, count(*), count(DISTINCT {name}) FROM carrier_bills"
    for name in _SCALAR_KEYS
)

_COMPARE_COLUMNS = "carrier_id, route_id, stage_id, paid, amount"

UPSERT_CHANGED_BILLS = f"""
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT bill_id, {_COMPARE_COLUMNS}, extracted_at FROM carrier_bills)
    QUALIFY lag(row({_COMPARE_COLUMNS})) OVER (PARTITION BY bill_id ORDER BY extracted_at) IS DISTINCT FROM row({_COMPARE_COLUMNS})
)
SELECT *, count(*) OVER bill - 1 AS n_updates FROM changes
WINDOW bill AS (PARTITION BY bill_id) QUALIFY extracted_at = max(extracted_at) OVER bill
"""

# Name, query, minimum row count and database of each check.
_CHECKS = (
    ("catalog_readable", "SELECT * FROM cat_tables", 1, "main"),
    ("rows_landed", "SELECT * FROM source_rows", 1000, "main"),
    (
        "disputed_bills",
        "SELECT * FROM carrier_bills WHERE dispute_id IS NOT NULL",
        50,
        "billing",
    ),
    ("unnamed_tables", "SELECT * FROM cat_tables WHERE table_name IS NULL", 1, "main"),
)

RUN_SOURCE_CHECKS = "UNION ALL".join(f"""
SELECT '{name}' AS name, '{query}' AS query, least(count(*), {min_rows}) AS rows_returned,
       '{database}' AS database_name, count(*) >= {min_rows} AS passed
FROM ({query})
""" for name, query, min_rows, database in _CHECKS)
