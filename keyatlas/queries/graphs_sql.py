"""DuckDB SQL equivalents of the table graph jobs. Most compute the full transitive closure."""

from keyatlas.queries.common_sql import LINKS, listed_tables_ctes

_EDGES_CTES = f"{LINKS}, edges AS MATERIALIZED (SELECT DISTINCT object_id AS src, target_object_id AS dst FROM links)"

_REACHABILITY_CTES = f"""{_EDGES_CTES},
reach(src, dst) AS (FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst)"""

INGESTION_CLOSURE = f"""
WITH RECURSIVE {_EDGES_CTES}, {listed_tables_ctes()},
onward AS (FROM edges WHERE dst NOT IN (SELECT object_id FROM listed)),
paths(object_id, nodes) AS (
    SELECT object_id, [object_id] FROM listed
    UNION ALL
    SELECT dst, list_append(nodes, dst) FROM paths JOIN onward ON src = object_id WHERE NOT list_contains(nodes, dst)
)
SELECT object_id, (len(nodes) - 1)::INT AS hops, nodes[1] AS needed_by FROM paths
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY hops, needed_by) = 1
"""

TABLE_LOAD_ORDER = f"""
WITH RECURSIVE {_REACHABILITY_CTES},
stuck AS (SELECT src FROM reach WHERE dst IN (SELECT src FROM reach WHERE src = dst)),
free_edges AS MATERIALIZED (FROM edges ANTI JOIN stuck USING (src)),
depths(object_id, depth) AS (
    SELECT object_id, 0 FROM tables WHERE object_id NOT IN (FROM stuck)
    UNION SELECT src, depth + 1 FROM depths JOIN free_edges ON dst = object_id
)
SELECT object_id, max(depth) AS wave, max(depth) IS NULL AS blocked
FROM tables LEFT JOIN depths USING (object_id) GROUP BY object_id
"""

TABLE_GROUPS = f"""
WITH RECURSIVE {_EDGES_CTES},
shared AS (SELECT dst FROM edges JOIN tables ON object_id = src GROUP BY dst HAVING count(DISTINCT schema_id) >= 3),
kept AS (FROM edges WHERE src NOT IN (FROM shared) AND dst NOT IN (FROM shared)),
ties AS MATERIALIZED (FROM kept UNION SELECT dst, src FROM kept),
joined(object_id, other) AS (
    SELECT object_id, object_id FROM tables
    UNION SELECT dst, other FROM joined JOIN ties ON src = object_id WHERE other < dst
)
SELECT object_id, object_id IN (FROM shared) AS is_shared, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT object_id, min(other) AS group_id FROM joined GROUP BY ALL)
"""

REFERENCE_CYCLES = f"""
WITH RECURSIVE {_REACHABILITY_CTES}
SELECT there.src AS object_id, min(there.dst) AS cycle_id, count(*) AS cycle_size
FROM reach there JOIN reach back ON back.src = there.dst AND back.dst = there.src
GROUP BY there.src HAVING count(*) >= 2
"""

_PAGERANK_CTES = ",".join(f"""
weights_{i + 1} AS MATERIALIZED (
    SELECT t.object_id, count(s.src) AS n_referring_tables,
           0.15 + 0.85 * coalesce(sum(w.importance / s.n_out), 0) AS importance
    FROM tables t LEFT JOIN shares s ON s.dst = t.object_id LEFT JOIN weights_{i} w ON w.object_id = s.src
    GROUP BY t.object_id
)""" for i in range(10))

RANK_REFERENCED_TABLES = f"""
WITH {_EDGES_CTES},
shares AS (SELECT *, count(*) OVER (PARTITION BY src) AS n_out FROM edges),
weights_0 AS (SELECT object_id, 1::DOUBLE AS importance FROM tables), {_PAGERANK_CTES}
SELECT * FROM weights_10
"""
