"""Infer foreign key relationships from column and table names."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import is_true
from keyatlas.functions.names import is_key_name, normalize_name
from keyatlas.operators.catalog import CatalogViews, select_key_columns
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.rules import KEY_SUFFIXES
from keyatlas.schemas import COLUMN_ID, PROFILE
from keyatlas.scratch import materialize

LINK_TARGET = ("target_object_id", "target_column_id")


def _with_best_targets(
    columns: DataFrame,
    targets: DataFrame,
    join_keys: Sequence[str],
    schema_col: str,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add the minimum ``target`` matching on ``join_keys``, with (``in_schema``) and without (``anywhere``) ``schema_col``.

    Targets are deduplicated to one per name before the join, so a name shared by thousands of tables
    causes no join fan-out.
    """
    best_in_schema = materialize(
        targets.groupBy(*join_keys, schema_col).agg(F.min("target").alias("in_schema"))
    )
    best_overall = best_in_schema.groupBy(*join_keys).agg(
        F.min("in_schema").alias("anywhere")
    )
    columns = join_lookup(
        columns,
        best_in_schema,
        [*join_keys, schema_col],
        "left",
        spread_by=salt_columns,
    )
    return join_lookup(columns, best_overall, join_keys, "left", spread_by=salt_columns)


def link_profile(
    profile: DataFrame,
    normalize: Callable[[Column], Column] = F.lower,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the eight profile fields of the referenced primary key to each profile row, suffixed with ``_pk``.

    A primary key references itself. Any other column references a key in its database with the same name
    after ``normalize``, if one exists. Candidates are ranked by actual uniqueness, then by being in the
    same schema, then by lowest name. ``within`` lists the columns that distinguish separate profiles.
    """
    is_key = is_true(F.col("is_pk") == 1)
    profile_struct = F.struct(*PROFILE.names)
    normalized = profile.withColumn("key_name", normalize(F.col("column_name")))
    is_non_unique = ~is_true(F.col("distinct_values") == F.col("total_rows"))
    keys = normalized.filter(is_key).withColumn(
        "target", F.struct(is_non_unique.alias("repeats"), profile_struct.alias("row"))
    )
    matched = _with_best_targets(
        normalized.filter(~is_key),
        keys,
        [*within, "database_name", "key_name"],
        "schema_name",
        ["schema_name", "table_name"],
    )
    prefer_same_schema = F.col("in_schema.repeats") == F.col("anywhere.repeats")
    best_row = F.when(prefer_same_schema, F.col("in_schema.row")).otherwise(
        F.col("anywhere.row")
    )
    return union_all(
        [
            keys.withColumn("key_row", profile_struct),
            matched.withColumn("key_row", best_row),
        ]
    ).select(
        *profile.columns,
        *(F.col(f"key_row.{name}").alias(f"{name}_pk") for name in PROFILE.names),
    )


def _sources_and_targets(
    catalog: CatalogViews, suffixes: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Return candidate foreign key columns and single-column primary keys, both with ``key_name``.

    They are materialized together so the catalog views are joined only once, however often either is read.
    """
    suffixes = tuple(suffixes)
    fields = [
        *COLUMN_ID,
        "database_name",
        "schema_id",
        "column_name",
        "type_name",
        "is_whole_key",
    ]
    candidates = catalog.columns.filter(
        F.col("is_whole_key") | is_key_name("column_name", suffixes)
    )
    columns = materialize(candidates.select(fields)).withColumn(
        "key_name", F.lower("column_name")
    )
    return select_key_columns(
        columns.filter(~F.col("is_whole_key")), suffixes
    ), columns.filter("is_whole_key")


def links_by_column_name(
    catalog: CatalogViews, suffixes: Iterable[str] = KEY_SUFFIXES
) -> DataFrame:
    """Link each key-like column to a single-column primary key with the same name in the same database.

    Prefer a key in the same schema, then the lowest ``object_id``. Unmatched columns are omitted.
    """
    sources, targets = _sources_and_targets(catalog, suffixes)
    targets = targets.withColumn("target", F.struct(*COLUMN_ID, "type_name"))
    target = F.coalesce("in_schema", "anywhere")
    return (
        _with_best_targets(
            sources, targets, ["database_name", "key_name"], "schema_id", ["object_id"]
        )
        .filter(target.isNotNull())
        .select(
            *COLUMN_ID,
            "column_name",
            target["object_id"].alias("target_object_id"),
            target["column_id"].alias("target_column_id"),
            (target["type_name"] == F.col("type_name")).alias("same_type"),
        )
    )


def links_by_table_name(catalog: CatalogViews, suffix: str = "id") -> DataFrame:
    """Link columns named after a table in their schema to its primary key, e.g. ``OriginDockId`` to ``Dock.Id``.

    Matching ignores case and underscores and uses the longest table name. Any preceding text becomes the
    ``role_prefix``. Each suffix of a column name is matched by equi-join, which avoids a cross join with the tables.
    """
    targets = (
        catalog.columns.filter("is_whole_key")
        .groupBy(
            "schema_id",
            F.concat(normalize_name("table_name"), F.lit(suffix)).alias("handle"),
        )
        .agg(
            F.min("object_id").alias("target_object_id"),
            F.min_by("column_id", "object_id").alias("target_column_id"),
        )
    )
    name = F.col("name")
    name_suffixes = (
        catalog.columns.filter(~F.col("is_whole_key"))
        .select(*COLUMN_ID, "schema_id", normalize_name("column_name").alias("name"))
        .filter(name.endswith(suffix))
        .withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length(name) - len(suffix)))
        )
        .withColumn("handle", F.substr(name, F.col("cut") + 1))
    )
    return (
        join_lookup(
            name_suffixes, targets, ["schema_id", "handle"], spread_by=["object_id"]
        )
        .groupBy(*COLUMN_ID, "name")
        .agg(
            *(F.min_by(field, "cut").alias(field) for field in LINK_TARGET),
            F.min("cut").alias("cut"),
        )
        .select(*COLUMN_ID, *LINK_TARGET, F.left(name, "cut").alias("role_prefix"))
    )


def find_unresolved_names(
    catalog: CatalogViews, suffixes: Iterable[str] = KEY_SUFFIXES
) -> DataFrame:
    """Return key names that match no primary key in their database (``missing``) or more than one (``ambiguous``)."""
    sources, targets = _sources_and_targets(catalog, suffixes)
    group_cols = ["database_name", "key_name"]
    database_counts = targets.groupBy(group_cols).agg(F.count("*").alias("n_targets"))
    global_counts = database_counts.groupBy("key_name").agg(
        F.sum("n_targets").alias("n_everywhere")
    )
    return (
        sources.groupBy(group_cols)
        .agg(F.count("*").alias("n_columns"))
        .join(database_counts, group_cols, "left")
        .join(global_counts, "key_name", "left")
        .fillna(0)
        .filter(F.col("n_targets") != 1)
        .select(
            *group_cols,
            "n_columns",
            "n_targets",
            (F.col("n_everywhere") - F.col("n_targets")).alias("n_targets_elsewhere"),
            F.when(F.col("n_targets") == 0, "missing")
            .otherwise("ambiguous")
            .alias("status"),
        )
    )


def compare_with_declared(catalog: CatalogViews, links: DataFrame) -> DataFrame:
    """Compare inferred links with declared foreign keys, returning a ``verdict`` for each table column with either."""
    declared = (
        catalog.read("cat_columns")
        .filter(F.isnotnull("ref_object_id"))
        .join(catalog.tables, "object_id", "semi")
    )
    verdict = (
        F.when(F.isnull("ref_object_id"), "undeclared")
        .when(F.isnull("target_object_id"), "missed")
        .when(F.col("ref_object_id") == F.col("target_object_id"), "confirmed")
        .otherwise("contradicted")
    )
    return links.join(declared, list(COLUMN_ID), "full").select(
        *COLUMN_ID,
        "target_object_id",
        F.col("ref_object_id").alias("declared_object_id"),
        verdict.alias("verdict"),
    )


def bridge_tables(catalog: CatalogViews, links: DataFrame) -> DataFrame:
    """Return tables whose composite primary key has only linked columns, with ``target_object_ids`` in key order."""
    sorted_key_columns = F.sort_array(
        F.collect_list(F.struct("pk_ordinal", "column_id", "target_object_id"))
    )
    return (
        catalog.primary_key_members.join(links, list(COLUMN_ID), "left")
        .groupBy("object_id")
        .agg(sorted_key_columns["target_object_id"].alias("target_object_ids"))
        .filter(
            (F.size("target_object_ids") > 1)
            & F.forall("target_object_ids", F.isnotnull)
        )
    )
