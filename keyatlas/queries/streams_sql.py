"""DuckDB reference queries for the streaming jobs' output after all available input is processed."""

from keyatlas.queries.common_sql import (
    CANDIDATES,
    CATALOG,
    CELLS,
    LINKS,
    NAMES,
    labelled,
    register_match_sql,
)
from keyatlas.queries.loads_sql import CURRENT_PROFILE

STREAM_PROFILE_UPSERT = CURRENT_PROFILE

STREAM_KEY_PROFILE = f"""
WITH {CELLS}
SELECT object_id, column_id, count(*) AS total_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS distinct_values
FROM key_cells GROUP BY object_id, column_id
"""

STREAM_LANDING_COUNTS = """
SELECT object_id, make_timestamp(epoch_us(coalesce(changed_at, landed_at)))::DATE AS change_date, count(*) AS n_rows,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(changed_at) > 86400000000) AS n_late,
       max(landed_at) AS last_landed_at
FROM source_rows GROUP BY ALL
"""

STREAM_NEW_LOOKUP_CODES = f"""
WITH {CATALOG}, {CELLS}
SELECT object_id, column_id, value AS key_value, table_name
FROM columns_ c SEMI JOIN lookup_register r ON {register_match_sql("c")} JOIN value_counts USING (object_id, column_id)
"""

STREAM_UNMATCHED_REFERENCES = f"""
WITH {LINKS}, {CELLS}
SELECT row_id, column_id, object_id, value AS key_value
FROM links JOIN cells_ c USING (object_id, column_id)
WHERE value IS NOT NULL AND NOT EXISTS (
    FROM cells_ k
    WHERE k.object_id = target_object_id AND k.column_id = target_column_id AND k.value = c.value
      AND epoch_us(k.landed_at) <= epoch_us(c.landed_at) + 86400000000)
"""

STREAM_GAP_ALERTS = f"""
WITH {labelled("stored_catalog")}, {CANDIDATES},
keys({NAMES}) AS (SELECT DISTINCT lower(COLUMNS(*)) FROM candidates WHERE COLUMNS(*) IS NOT NULL)
SELECT DISTINCT k.*, 'LOOKUP_CANDIDATES_MISSING_DATA: ' || concat_ws('.', {NAMES}) AS message
FROM keys k LEFT JOIN lookup_register r ON {register_match_sql("k")} WHERE r.data_to_add IS NULL
"""
