"""DuckDB reference queries for the profile load jobs."""

from keyatlas.queries.common_sql import (
    RELABELLED,
    MEASURES,
    NAMES,
    POINTER,
    TABLE,
    scored,
)

_HAS_COMPLETE_NAME = (
    "(database_name || schema_name || table_name || column_name) IS NOT NULL"
)


def _whole_number_sql(column: str) -> str:
    numeric_text = rf"regexp_extract({column}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    number = f"try_cast({numeric_text} AS DECIMAL(38, 18))"
    return f"CASE WHEN {number} = trunc({number}) THEN try_cast({number} AS BIGINT) END AS {column}"


_ACCEPTED_CTES = f"""
staged AS (
    SELECT {NAMES}, {_whole_number_sql("is_pk")}, {_whole_number_sql("total_rows")}, {_whole_number_sql("distinct_values")}, load_ts,
           list_count([raw.is_pk, raw.total_rows, raw.distinct_values]) AS n_texts
    FROM profile_loads raw
),
different AS (SELECT DISTINCT * EXCLUDE (n_texts) FROM staged WHERE {_HAS_COMPLETE_NAME}),
accepted AS (SELECT * FROM different QUALIFY count(*) OVER (PARTITION BY {NAMES}, load_ts) = 1)"""

_VERSIONS_CTES = f"""{_ACCEPTED_CTES},
changes AS (
    SELECT * FROM accepted
    QUALIFY lag([{MEASURES}]) OVER (PARTITION BY {NAMES} ORDER BY load_ts) IS DISTINCT FROM [{MEASURES}]
),
versions AS (SELECT *, lead(load_ts) OVER (PARTITION BY {NAMES} ORDER BY load_ts) AS valid_to FROM changes),
current AS (SELECT * EXCLUDE (valid_to) FROM versions WHERE valid_to IS NULL)"""

_SCORED_CTES = (
    f"{_VERSIONS_CTES}, profile AS (SELECT *, 0 AS as_of FROM current), {scored()}"
)

STAGE_PROFILE_RECORDS = f"WITH {_ACCEPTED_CTES} SELECT * EXCLUDE (n_texts) FROM staged"

CURRENT_PROFILE = f"WITH {_VERSIONS_CTES} SELECT * FROM current"

MERGE_PROFILE_LOADS = f"{CURRENT_PROFILE} UNION ALL SELECT * EXCLUDE (n_texts) FROM staged WHERE NOT {_HAS_COMPLETE_NAME}"

LINK_KEYS = f"WITH {_SCORED_CTES} SELECT * EXCLUDE (as_of) FROM linked"

SCORE_LOOKUP_CATALOG = f"WITH {_SCORED_CTES} SELECT * EXCLUDE (as_of) FROM scored"

TOP_LOOKUP_TABLES = f"""
WITH {_SCORED_CTES},
users({NAMES}, n_referring_tables) AS (
    SELECT {POINTER}, count(DISTINCT [schema_name, table_name]) - 1 FROM scored GROUP BY ALL
)
SELECT database_name,
       row_number() OVER (PARTITION BY database_name
                          ORDER BY round(pk_lookup_score, 9) DESC, pk_num_fk_columns DESC, {NAMES})::INT AS position,
       schema_name, table_name, column_name, pk_lookup_score, n_referring_tables
FROM scored JOIN users USING ({NAMES}) WHERE is_pk = 1 QUALIFY position <= 20
"""

VALIDATE_PROFILE_LOADS = f"""
WITH {_ACCEPTED_CTES},
conflicts AS (SELECT load_ts FROM different GROUP BY {NAMES}, load_ts HAVING count(*) > 1)
SELECT load_ts, count(*) AS n_records, count(*) FILTER (NOT {_HAS_COMPLETE_NAME}) AS n_unnamed,
       count(*) FILTER (list_count([{MEASURES}]) < n_texts) AS n_unreadable,
       count(*) FILTER (is_pk NOT IN (0, 1) OR total_rows < 0 OR distinct_values < 0
                        OR distinct_values > total_rows) AS n_impossible,
       (SELECT count(*) FROM conflicts c WHERE c.load_ts = staged.load_ts) AS n_conflicting_keys
FROM staged GROUP BY load_ts
"""

PROFILE_CHANGE_HISTORY = f"WITH {_VERSIONS_CTES} SELECT {NAMES}, {MEASURES}, load_ts AS valid_from, valid_to FROM versions"

PROFILE_DRIFT = f"""
WITH {_ACCEPTED_CTES},
steps AS (
    SELECT {TABLE}, lag(load_ts) OVER (PARTITION BY {TABLE} ORDER BY load_ts) AS earlier, load_ts
    FROM (SELECT DISTINCT {TABLE}, load_ts FROM accepted) QUALIFY earlier IS NOT NULL
),
old AS (FROM (SELECT {NAMES}, {MEASURES}, load_ts AS earlier FROM accepted) JOIN steps USING ({TABLE}, earlier)),
new AS (SELECT * FROM accepted JOIN steps USING ({TABLE}, load_ts))
SELECT {NAMES}, load_ts,
       CASE WHEN old.earlier IS NULL THEN 'added' WHEN new.earlier IS NULL THEN 'dropped'
            WHEN new.is_pk <> old.is_pk THEN 'key_changed' WHEN new.total_rows < old.total_rows THEN 'rows_fell'
            WHEN new.distinct_values < old.distinct_values THEN 'distinct_fell' END AS drift,
       old.total_rows AS old_rows, new.total_rows AS new_rows
FROM old FULL JOIN new USING ({NAMES}, load_ts) WHERE drift IS NOT NULL
"""

LOOKUP_CLASS_CHANGES = f"""
WITH {_VERSIONS_CTES},
loads AS (
    SELECT load_ts AS as_of, lag(load_ts) OVER (ORDER BY load_ts) AS earlier
    FROM (SELECT DISTINCT load_ts FROM profile_loads)
),
profile AS (
    SELECT v.* EXCLUDE (valid_to), as_of
    FROM versions v JOIN loads ON v.load_ts <= as_of AND as_of < coalesce(valid_to, 'infinity')
), {scored()}, {RELABELLED},
old AS (SELECT {NAMES}, as_of AS earlier, lookup_class AS old_class FROM labelled WHERE is_pk = 1)
SELECT {NAMES}, as_of AS load_ts, old_class, lookup_class AS new_class
FROM labelled JOIN loads USING (as_of) JOIN old USING ({NAMES}, earlier)
WHERE is_pk = 1 AND old_class <> lookup_class
"""

FORECAST_TABLE_GROWTH = f"""
WITH {_ACCEPTED_CTES},
points AS (
    SELECT {TABLE}, max(total_rows) AS y,
           (epoch_us(load_ts) - max(epoch_us(load_ts)) OVER (PARTITION BY {TABLE})) / 86400e6 AS x
    FROM accepted WHERE total_rows >= 0 GROUP BY {TABLE}, load_ts
)
SELECT {TABLE}, count(*) AS n_loads, regr_slope(y, x) AS rows_per_day,
       greatest(0, regr_intercept(y, x) + 30 * regr_slope(y, x)) AS forecast_rows
FROM points GROUP BY ALL HAVING count(*) >= 3
"""
