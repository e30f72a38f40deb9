"""Common table expressions (CTEs) shared by the DuckDB queries. They favour readability over performance."""

TABLE = "database_name, schema_name, table_name"
NAMES = f"{TABLE}, column_name"
POINTER = "database_name_pk, schema_name_pk, table_name_pk, column_name_pk"
MEASURES = "is_pk, total_rows, distinct_values"
METRICS = (
    "pk_num_fk_columns, pk_size_class, pk_name_score, pk_avg_fk_ratio, pk_lookup_score"
)

TABLES = """
tables AS (SELECT * FROM cat_tables JOIN cat_schemas USING (schema_id))"""

SIZES = """
sizes AS (
    SELECT object_id, sum(row_count)::BIGINT AS total_rows
    FROM cat_partitions WHERE index_id IN (0, 1) GROUP BY object_id
)"""

CATALOG = f"""{TABLES}, {SIZES},
columns_ AS (SELECT * FROM cat_columns JOIN tables USING (object_id)),
members AS (
    SELECT i.object_id, i.column_id, i.key_ordinal, count(*) OVER (PARTITION BY i.object_id) AS n_members
    FROM cat_index_columns i
    JOIN cat_key_constraints k ON k.parent_object_id = i.object_id AND k.unique_index_id = i.index_id
    WHERE k.constraint_type = 'PK'
),
targets AS (SELECT c.* FROM columns_ c JOIN members USING (object_id, column_id) WHERE n_members = 1),
sources AS (SELECT * FROM columns_ ANTI JOIN targets USING (object_id, column_id))"""

LINKS = f"""{CATALOG},
links AS (
    SELECT s.object_id, s.column_id, s.column_name, t.object_id AS target_object_id,
           t.column_id AS target_column_id, s.type_name = t.type_name AS same_type
    FROM sources s
    JOIN targets t ON t.database_name = s.database_name AND lower(t.column_name) = lower(s.column_name)
    WHERE lower(s.column_name) LIKE '%id'
    QUALIFY row_number() OVER (
        PARTITION BY s.object_id, s.column_id ORDER BY t.schema_id <> s.schema_id, t.object_id) = 1
)"""

CELLS = """
key_columns AS (SELECT object_id, column_id FROM cat_columns WHERE lower(column_name) LIKE '%id'),
cells_ AS (
    SELECT object_id, column_id, row_id, landed_at, cells[column_id] AS value
    FROM source_rows JOIN cat_columns USING (object_id)
),
key_cells AS (SELECT * FROM cells_ JOIN key_columns USING (object_id, column_id)),
value_counts AS (
    SELECT object_id, column_id, value, count(*) AS n FROM cells_ WHERE value IS NOT NULL GROUP BY ALL
)"""


def member(field: str) -> str:
    return f"if(json_type(document, '$.{field}') IN ('OBJECT', 'ARRAY'), NULL, document ->> '$.{field}')"


def _trimmed_field_sql(field: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({member(field)}, '^{whitespace}|{whitespace}$', '', 'g') AS {field}"


ENTRIES = f"""
documents_ AS (
    SELECT *, CASE WHEN json_valid(source_config) AND regexp_matches(source_config, '^\\s*[{{]')
                   THEN source_config END AS document
    FROM ingest_registry
),
entries AS (
    SELECT *, coalesce(source_type = 'sqlserver' AND table_type = 'extraction', false) AS tagged,
        {_trimmed_field_sql("database_name")}, {_trimmed_field_sql("schema_name")}, {_trimmed_field_sql("table_name")}
    FROM documents_
)"""

IS_COMPLETE = "(database_name || schema_name || table_name) IS NOT NULL"
IS_ALLOWED = "database_name IN ('FreightCore', 'DepotOps', 'PartnerHub')"


def listed_tables_ctes(condition: str = "enabled") -> str:
    """Build the ``work_list`` and ``listed`` CTEs from the entries matching ``condition``. Requires ``tables``."""
    return f"""{ENTRIES},
work_list AS (
    SELECT DISTINCT database_name, schema_name, table_name
    FROM entries WHERE tagged AND {condition} AND {IS_COMPLETE} AND {IS_ALLOWED}
),
listed AS (
    SELECT * FROM tables t SEMI JOIN work_list w
    ON w.database_name = t.database_name AND lower(w.schema_name) = lower(t.schema_name)
       AND lower(w.table_name) = lower(t.table_name)
)"""


def measured(cte_name: str = "measured", condition: str = "true") -> str:
    """Build a CTE that profiles the key columns of the ``listed`` tables over source rows matching ``condition``."""
    return f"""
{cte_name} AS (
    SELECT {NAMES}, (m.column_id IS NOT NULL)::BIGINT AS is_pk, total_rows,
           CASE WHEN type_name NOT IN ('xml', 'text', 'image') THEN coalesce(n, 0) END AS distinct_values
    FROM listed JOIN cat_columns USING (object_id) JOIN key_columns USING (object_id, column_id)
    LEFT JOIN members m USING (object_id, column_id)
    LEFT JOIN sizes USING (object_id)
    LEFT JOIN (
        SELECT object_id, column_id, count(DISTINCT value) AS n FROM key_cells WHERE {condition} GROUP BY ALL
    ) USING (object_id, column_id)
)"""


def scored(
    normalize: str = "lower({})",
    name_pattern: str = "type|status|code|category|lookup|reason",
) -> str:
    """Build the ``linked`` and ``scored`` CTEs from ``profile``, whose ``as_of`` column identifies each snapshot."""
    return f"""
linked AS (
    SELECT p.*, k.database_name AS database_name_pk, k.schema_name AS schema_name_pk,
           k.table_name AS table_name_pk, k.column_name AS column_name_pk, k.is_pk AS is_pk_pk,
           k.total_rows AS total_rows_pk, k.distinct_values AS distinct_values_pk, k.load_ts AS load_ts_pk
    FROM profile p LEFT JOIN (SELECT * FROM profile WHERE is_pk = 1) k
      ON k.as_of = p.as_of AND k.database_name = p.database_name
         AND {normalize.format("k.column_name")} = {normalize.format("p.column_name")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY p.as_of, p.database_name, p.schema_name, p.table_name, p.column_name
        ORDER BY (p.is_pk = 1 AND k.schema_name = p.schema_name AND k.table_name = p.table_name
                  AND k.column_name = p.column_name) IS NOT TRUE,
                 (k.distinct_values = k.total_rows) IS NOT TRUE, k.schema_name <> p.schema_name,
                 k.schema_name, k.table_name, k.column_name)
),
metrics AS (
    SELECT *, CASE WHEN is_pk_pk = 1 THEN count(*) OVER key END AS pk_num_fk_columns,
           CASE WHEN total_rows_pk <= 10000 THEN 'SMALL' WHEN total_rows_pk <= 1000000 THEN 'MEDIUM'
                WHEN total_rows_pk > 1000000 THEN 'LARGE' END AS pk_size_class,
           regexp_matches(lower(table_name_pk), '{name_pattern}')::BIGINT AS pk_name_score,
           avg(distinct_values / nullif(distinct_values_pk, 0)) OVER key AS pk_avg_fk_ratio
    FROM linked WINDOW key AS (PARTITION BY as_of, {POINTER})
),
scored AS (
    SELECT *, CASE WHEN is_pk_pk = 1 THEN
                  CASE WHEN pk_size_class = 'SMALL' THEN 0.4::DOUBLE ELSE 0 END
                  + 0.3 * least(1, log10(1 + pk_num_fk_columns)) + 0.2::DOUBLE * pk_name_score
                  + 0.1 * least(1, coalesce(pk_avg_fk_ratio, 0))
              END AS pk_lookup_score
    FROM metrics
)"""


def meets_cutoff_sql(cutoff: str, score: str = "pk_lookup_score") -> str:
    return f"""(pk_num_fk_columns >= 1 AND pk_size_class IN ('SMALL', 'MEDIUM')
                AND NOT isnan(pk_lookup_score) AND {score} >= {cutoff})"""


def labelled(relation: str, score: str = "pk_lookup_score") -> str:
    return f"""
labelled AS (
    SELECT *, (is_pk_pk = 1 AND {meets_cutoff_sql("0.6", score)}) IS TRUE AS is_lookup_flag,
           CASE WHEN is_pk_pk = 1 AND {meets_cutoff_sql("0.75", score)} THEN 'STRONG'
                WHEN is_pk_pk = 1 AND {meets_cutoff_sql("0.5", score)} THEN 'CANDIDATE'
                ELSE 'OTHER' END AS lookup_class
    FROM {relation}
)"""


RELABELLED = labelled("scored", "round(pk_lookup_score, 9)")


def register_match_sql(alias: str, fold: str = "lower") -> str:
    """Build the condition joining register entry ``r`` to ``alias`` on database, schema, table and column name."""
    join_keys = zip(
        ("database_pk", "schema_pk", "table_pk", "pk_name_id"),
        NAMES.split(", "),
        strict=True,
    )
    return " AND ".join(
        f"{fold}(r.{register_col}) = {fold}({alias}.{col})"
        for register_col, col in join_keys
    )


CANDIDATES = f"""
candidates({NAMES}) AS (SELECT {POINTER} FROM labelled WHERE lookup_class = 'CANDIDATE' AND is_pk_pk = 1)"""


def gaps(fold: str = "lower") -> str:
    return f"""{CANDIDATES},
gaps AS (
    SELECT c.*, r.data_to_add FROM candidates c LEFT JOIN lookup_register r ON {register_match_sql("c", fold)}
    WHERE r.data_to_add IS NULL
)"""


def donors(relation: str) -> str:
    return f"""
donors AS (
    SELECT * FROM {relation} WHERE is_pk_pk = 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY database_name, schema_name, table_name ORDER BY (is_pk = 1) IS NOT TRUE, column_name)
)"""


def replace_columns_sql(condition: str, values: dict[str, str]) -> str:
    """Build a select list of all columns of ``t``, substituting ``values`` where ``condition`` is true."""
    cases = (
        f"CASE WHEN {condition} THEN {value} ELSE t.{name} END AS {name}"
        for name, value in values.items()
    )
    return f"t.* REPLACE ({', '.join(cases)})"


SEEDED = f"""
seeded AS (
    SELECT {replace_columns_sql(f"is_pk = 1 AND coalesce({POINTER}) IS NULL", {f"{n}_pk": n for n in NAMES.split(", ")})}
    FROM stored_catalog t
)"""


def owner_table_ctes(relation: str) -> str:
    """Build the ``filled`` CTE, where unlinked non-key rows inherit the target table of a linked row in their table."""
    is_unlinked = "t.is_pk = 0 AND coalesce(t.database_name_pk, t.schema_name_pk, t.table_name_pk) IS NULL"
    return f"""{donors(relation)},
filled AS (
    SELECT {replace_columns_sql(is_unlinked, {f"{name}_pk": f"d.{name}_pk" for name in TABLE.split(", ")})}
    FROM {relation} t LEFT JOIN donors d USING ({TABLE})
)"""
