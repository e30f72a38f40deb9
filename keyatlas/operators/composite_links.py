"""Composite foreign key discovery: match candidates by column name, then validate them on full value tuples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import is_true
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import join_table_metadata, short_cell
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize

_LINK_KEY = ["object_id", "column_ids", "target_object_id"]
_NAME_SET_JOIN_KEY = ["database_name", "name_set"]
_KEY_NAME_JOIN_KEY = ["database_name", "key_name"]


def composite_links(
    tables: DataFrame,
    columns: DataFrame,
    foreign_keys: DataFrame,
    rows: DataFrame,
    min_percent: float,
) -> DataFrame:
    """Return the links to composite primary keys that are ``declared`` in the catalog or ``found`` in the data.

    A link is ``found`` if its column names match the key's and at least ``min_percent`` of its distinct tuples are
    in the key. ``n_distinct`` counts its distinct tuples without nulls, and ``n_shared`` those present in the key.
    """
    table_metadata = materialize(_with_column_metadata(tables, columns))
    targets = table_metadata.filter(F.size("key_ids") > 1)
    links = materialize(
        union_all(
            [
                _match_links_by_name(table_metadata, targets),
                _declared_links(table_metadata, targets, foreign_keys),
            ]
        )
        .groupBy(_LINK_KEY)
        .agg(
            is_true(F.max("is_named")).alias("is_named"),
            is_true(F.max("declared")).alias("declared"),
        )
    )
    n_distinct = F.col("n_distinct")
    n_shared = F.col("n_shared")
    is_found = (
        F.col("is_named")
        & (n_shared > 0)
        & (100 * n_shared >= min_percent * n_distinct)
    )
    return (
        links.join(_compute_overlaps(links, targets, rows), _LINK_KEY, "left")
        .fillna(0)
        .withColumn(
            "column_ids", F.array_join(F.col("column_ids").cast("array<string>"), ",")
        )
        .select(*_LINK_KEY, n_distinct, n_shared, is_found.alias("found"), "declared")
        .filter("found OR declared")
    )


def _with_column_metadata(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Add each table's ``columns`` (ID and lowercased name) and its primary key column IDs and names, in key order."""
    name = F.lower("column_name").alias("name")
    key = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull("pk_ordinal"), F.struct("pk_ordinal", "column_id", name))
        )
    )
    per_table = columns.groupBy("object_id").agg(
        F.collect_list(F.struct("column_id", name)).alias("columns"),
        key["column_id"].alias("key_ids"),
        key["name"].alias("key_names"),
    )
    return tables.select("object_id", "database_name", "schema_name").join(
        per_table, "object_id"
    )


def _match_links_by_name(tables: DataFrame, targets: DataFrame) -> DataFrame:
    """Generate candidate links by mapping each key column to a distinct column that has its name as a suffix.

    Targets with the same key names are first deduplicated to one per schema and one per database. Tables are then
    joined to each name set on its rarest name only, so a common suffix such as ``Id`` does not cause join fan-out.
    """
    targets = targets.withColumns(
        {
            "name_set": F.sort_array("key_names"),
            "target": F.struct(
                F.col("object_id").alias("target_object_id"), "key_names"
            ),
        }
    )
    schema_targets = targets.groupBy(*_NAME_SET_JOIN_KEY, "schema_name").agg(
        F.min("target").alias("nearby")
    )
    database_targets = materialize(
        targets.groupBy(_NAME_SET_JOIN_KEY).agg(F.min("target").alias("anywhere"))
    )
    key_names = database_targets.withColumn("key_name", F.explode("name_set"))

    columns = tables.select("object_id", "database_name", F.inline("columns"))
    starts = F.explode(F.sequence(F.lit(1), F.length("name") + 1))
    suffixes = (
        columns.select("database_name", "name").distinct().withColumn("start", starts)
    )
    suffixes = suffixes.select(
        "database_name", "name", F.substr("name", "start").alias("key_name")
    )
    suffixes = join_lookup(
        suffixes,
        key_names.select(_KEY_NAME_JOIN_KEY).distinct(),
        _KEY_NAME_JOIN_KEY,
        "semi",
        spread_by=["name"],
    )
    matches = join_lookup(
        columns, materialize(suffixes), ["database_name", "name"], spread_by=COLUMN_ID
    )
    matches = materialize(matches.select("object_id", *_KEY_NAME_JOIN_KEY).distinct())

    name_counts = join_lookup(
        key_names,
        matches.groupBy(_KEY_NAME_JOIN_KEY).count(),
        _KEY_NAME_JOIN_KEY,
        spread_by=["name_set"],
    )
    rarest_name = F.min(F.struct("count", "key_name"))["key_name"].alias("key_name")
    blocking_keys = name_counts.groupBy(*_NAME_SET_JOIN_KEY, "anywhere").agg(
        rarest_name
    )
    candidates = join_lookup(
        matches, blocking_keys, _KEY_NAME_JOIN_KEY, spread_by=["object_id"]
    ).join(tables, ["object_id", "database_name"])
    candidates = join_lookup(
        candidates,
        schema_targets,
        [*_NAME_SET_JOIN_KEY, "schema_name"],
        "left",
        spread_by=["object_id"],
    )

    target = F.coalesce("nearby", "anywhere")
    return (
        candidates.withColumn(
            "column_ids",
            F.explode(_column_assignments(target["key_names"], F.col("columns"))),
        )
        .filter(F.sort_array("column_ids") != F.sort_array("key_ids"))
        .select("object_id", "column_ids", target["target_object_id"], F.lit(True))
        .toDF(*_LINK_KEY, "is_named")
    )


def _column_assignments(key_names: Column, columns: Column) -> Column:
    def extend_assignments(assignments: Column, key_name: Column) -> Column:
        matching_ids = F.filter(
            columns, lambda column: column["name"].endswith(key_name)
        )["column_id"]

        def append_unused_ids(ids: Column) -> Column:
            return F.transform(
                F.array_except(matching_ids, ids),
                lambda column_id: F.array_append(ids, column_id),
            )

        return F.flatten(F.transform(assignments, append_unused_ids))

    return F.aggregate(
        key_names, F.array(F.array()).cast("array<array<int>>"), extend_assignments
    )


def _declared_links(
    tables: DataFrame, targets: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    """Return declared foreign keys whose table and columns exist and whose size matches the composite target key."""
    key_sizes = targets.select(
        F.col("object_id").alias("ref_object_id"), F.size("key_ids").alias("width")
    )
    declared = join_lookup(
        foreign_keys, key_sizes, ["ref_object_id"], spread_by=["constraint_id"]
    )
    declared = join_lookup(
        declared,
        tables.select("object_id", "columns"),
        ["object_id"],
        spread_by=["constraint_id"],
    )
    n_existing = F.size(F.array_intersect("column_ids", "columns.column_id"))
    valid_links = declared.filter(
        (F.size("column_ids") == F.col("width")) & (n_existing == F.col("width"))
    )
    return valid_links.select(
        "object_id", "column_ids", "ref_object_id", F.lit(True)
    ).toDF(*_LINK_KEY, "declared")


def _compute_overlaps(
    links: DataFrame, targets: DataFrame, rows: DataFrame
) -> DataFrame:
    """Count each link's distinct tuples and those present in its target key, using one scan and an equi-join."""
    keys = targets.select(
        "object_id",
        F.col("key_ids").alias("column_ids"),
        F.col("object_id").alias(_LINK_KEY[2]),
    )
    referenced_keys = keys.join(
        links.select("target_object_id").distinct(), "target_object_id", "semi"
    )
    endpoints = union_all(
        [links.select(_LINK_KEY), referenced_keys.withColumn("is_key", F.lit(True))]
    )
    per_table = endpoints.groupBy("object_id").agg(
        F.collect_list(F.struct(*_LINK_KEY[1:], "is_key")).alias("ends")
    )
    tuples = materialize(
        join_table_metadata(rows, per_table, F.flatten("ends.column_ids"))
        .select("*", F.inline("ends"))
        .select(
            *_LINK_KEY, "is_key", F.transform("column_ids", short_cell).alias("parts")
        )
        .distinct()
        .filter(F.forall("parts", lambda part: part.isNotNull()))
    )
    on = ["target_object_id", "parts"]
    fk_tuples = tuples.filter(F.isnull("is_key")).drop("is_key")
    pk_tuples = tuples.filter("is_key")
    joined = join_lookup(
        fk_tuples,
        pk_tuples.select(*on, "is_key"),
        on,
        "left",
        spread_by=["object_id", "column_ids"],
    )
    return joined.groupBy(_LINK_KEY).agg(
        F.count("*").alias("n_distinct"), F.count("is_key").alias("n_shared")
    )
