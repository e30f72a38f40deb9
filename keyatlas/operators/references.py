"""Referential integrity checks, cardinality inference and label lookups for foreign key links in the landed rows.

``links`` has one row per referencing column: its ``object_id`` and ``column_id``, and the
``target_object_id`` and ``target_column_id`` of a single-column primary key.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.blocks import count_values, intersect_masks
from keyatlas.functions.compare import folded, row_digest, short_form
from keyatlas.operators.frames import top_per_group
from keyatlas.operators.joins import join_sparse_lookup, join_lookup, prefilter_by_keys
from keyatlas.operators.landed import (
    BLOCK,
    latest_labels_by_code,
    join_table_metadata,
    latest_row_agg,
    drop_null_values,
    present_counts,
    non_null_values,
    reduce_values,
    short_cell,
    unpack_blocks,
    value_counts,
    value_sets,
    with_bitmap_blocks,
)
from keyatlas.operators.linking import LINK_TARGET
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize
from keyatlas.tasks import small_tasks

TARGET_VALUE = ["target_object_id", "value"]
TARGET_BLOCK = ["target_object_id", *BLOCK]
_ENDPOINT_FIELDS = ["target_object_id", "is_target"]


def link_endpoints(links: DataFrame) -> DataFrame:
    """Return the distinct source and target columns of ``links``, with ``target_object_id`` and ``is_target``."""
    source = (*COLUMN_ID, F.lit(False))
    target = (*LINK_TARGET, F.lit(True))
    endpoints = F.stack(F.lit(2), *source, *target).alias(*COLUMN_ID, "is_target")
    return links.select(endpoints, "target_object_id").distinct()


def link_values(
    rows: DataFrame,
    endpoints: DataFrame,
    *row_fields: str,
    keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return the non-null cells of the ``link_endpoints`` columns. References join to keys on ``TARGET_VALUE``."""
    return non_null_values(rows, endpoints, row_fields, _ENDPOINT_FIELDS, keep)


def _reduce_endpoint_values(
    rows: DataFrame, endpoints: DataFrame, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return reduce_values(rows, endpoints, reducer, column_fields=_ENDPOINT_FIELDS)


def key_masks(bitmaps: DataFrame) -> DataFrame:
    """Select the ``key_mask`` of each ``TARGET_BLOCK`` from the ``value_sets`` of ``link_values``."""
    return bitmaps.filter("is_target").select(
        *TARGET_BLOCK, F.col("mask").alias("key_mask")
    )


def link_containment(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute each link's orphan counts and the fraction of distinct values on each side found on the other."""
    endpoints = materialize(link_endpoints(links))
    # Pack keys into bitmaps. References keep one row per value so that the rows of each orphan can be counted.
    counts = materialize(
        with_bitmap_blocks(link_values(rows, endpoints))
        .groupBy(
            *COLUMN_ID,
            "is_target",
            *TARGET_BLOCK,
            F.when(~F.col("is_target"), F.col("mask")).alias("bit"),
        )
        .agg(F.bit_or("mask").alias("mask"), F.count("*").alias("n_rows"))
    )
    keys = key_masks(counts)
    is_orphan = intersect_masks("bit", "key_mask") == 0
    per_link = (
        join_lookup(
            counts.filter(~F.col("is_target")),
            keys,
            TARGET_BLOCK,
            "left",
            spread_by=COLUMN_ID,
        )
        .groupBy(*COLUMN_ID)
        .agg(
            F.count("*").alias("n_distinct"),
            F.count_if(is_orphan).alias("n_orphan_values"),
            F.sum(F.when(is_orphan, F.col("n_rows"))).alias("n_orphan_rows"),
        )
    )
    per_target = keys.groupBy("target_object_id").agg(
        count_values("key_mask").alias("n_keys")
    )
    link_stats = endpoints.filter(~F.col("is_target")).join(
        per_link, list(COLUMN_ID), "left"
    )
    n_shared = F.col("n_distinct") - F.col("n_orphan_values")
    return (
        join_lookup(
            link_stats, per_target, ["target_object_id"], "left", spread_by=COLUMN_ID
        )
        .fillna(0)
        .select(
            *COLUMN_ID,
            "target_object_id",
            "n_distinct",
            "n_orphan_values",
            "n_orphan_rows",
            F.try_divide(n_shared, "n_distinct").alias("containment"),
            F.try_divide(n_shared, "n_keys").alias("coverage"),
        )
    )


def key_usage(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the cells and columns that reference each value of each linked key. Unused values get 0."""
    is_reference = ~F.col("is_target")
    return (
        _reduce_endpoint_values(rows, link_endpoints(links), present_counts)
        .groupBy(TARGET_VALUE)
        .agg(
            F.sum(F.when(is_reference, F.col("n_rows")).otherwise(0)).alias(
                "n_references"
            ),
            F.count_if(is_reference).alias("n_columns"),
            F.max("is_target").alias("is_key"),
        )
        .filter("is_key")
        .drop("is_key")
        .withColumnsRenamed({"target_object_id": "object_id", "value": "key_value"})
    )


def orphan_masks(rows: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return an ``orphan_mask`` per referencing column and ``TARGET_BLOCK`` with values missing from the key."""
    bitmaps = materialize(
        _reduce_endpoint_values(
            rows, endpoints, lambda values: value_sets(drop_null_values(values))
        )
    )
    key_mask = F.bit_or(F.when(F.col("is_target"), F.col("mask")).otherwise(0))
    missing_masks = materialize(
        bitmaps.groupBy(TARGET_BLOCK)
        .agg(F.bit_or("mask").bitwiseXOR(key_mask).alias("lacking"))
        .filter(F.col("lacking") != 0)
    )
    return (
        join_lookup(
            bitmaps.filter(~F.col("is_target")),
            missing_masks,
            TARGET_BLOCK,
            spread_by=COLUMN_ID,
        )
        .select(
            *COLUMN_ID,
            *TARGET_BLOCK,
            intersect_masks("mask", "lacking").alias("orphan_mask"),
        )
        .filter(F.col("orphan_mask") != 0)
    )


def mark_orphan_rows(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``broken_column_ids`` to all ``rows``: the columns that hold an orphan value, or null if there are none.

    Orphans are detected on distinct values. A bit filter then selects the cells that may hold one, and these are
    materialized so that the exact joins and their hot-key detection neither rescan ``rows`` nor shuffle every
    reference. Full rows are shuffled only if they may contain an orphan.
    """
    orphans = materialize(orphan_masks(rows, materialize(link_endpoints(links))))

    def prefilter_orphans(values: DataFrame) -> DataFrame:
        shortened = drop_null_values(values).withColumn(
            "short_value", short_form(F.col("value"))
        )
        matches = prefilter_by_keys(
            shortened,
            unpack_blocks(orphans, "orphan_mask"),
            [*COLUMN_ID, "short_value"],
        )
        return materialize(matches.drop("short_value"))

    orphan_endpoints = orphans.select(
        *COLUMN_ID, "target_object_id", F.lit(False).alias("is_target")
    ).distinct()
    references = materialize(
        with_bitmap_blocks(
            link_values(rows, orphan_endpoints, "row_id", keep=prefilter_orphans)
        )
    )
    orphan_rows = materialize(
        join_lookup(
            references, orphans, [*COLUMN_ID, *TARGET_BLOCK], spread_by=["row_id"]
        )
        .filter(intersect_masks("mask", "orphan_mask") != 0)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list("column_id")).alias("broken_column_ids"))
    )
    return join_sparse_lookup(rows, orphan_rows, "row_id", "left")


def classify_orphan_values(
    links: DataFrame, rows: DataFrame, placeholders: Iterable[str]
) -> DataFrame:
    """Return each orphan value of each referencing column, with its ``n_rows`` and likely ``cause``.

    The cause is ``other_spelling`` if a case-insensitive source would match the value to the key's ``key_spelling``,
    ``stand_in`` if it is one of the ``placeholders`` used for "unknown", and ``missing`` otherwise.
    """
    counts = materialize(
        _reduce_endpoint_values(rows, link_endpoints(links), present_counts)
    )
    keys = counts.filter("is_target").select(TARGET_VALUE)
    orphans = join_lookup(
        counts.filter(~F.col("is_target")),
        keys,
        TARGET_VALUE,
        "anti",
        spread_by=COLUMN_ID,
    )
    normalized_value = folded("value").alias("folded")
    normalized_keys = keys.groupBy("target_object_id", normalized_value).agg(
        F.min("value").alias("key_spelling")
    )
    joined = join_lookup(
        orphans.select("*", normalized_value),
        normalized_keys,
        ["target_object_id", "folded"],
        "left",
        spread_by=COLUMN_ID,
    )
    cause = (
        F.when(F.isnotnull("key_spelling"), "other_spelling")
        .when(F.col("key_value").isin(*placeholders), "stand_in")
        .otherwise("missing")
    )
    return joined.withColumnRenamed("value", "key_value").select(
        *COLUMN_ID,
        "target_object_id",
        "key_value",
        "n_rows",
        cause.alias("cause"),
        "key_spelling",
    )


def _current_references(
    links: DataFrame,
    pk_columns: DataFrame,
    rows: DataFrame,
    placeholders: Iterable[str],
) -> DataFrame:
    """Deduplicate ``rows`` for ``link_cardinality`` and return the ``value`` of each referencing column per row.

    Each row is pruned to its key, ordering columns and these values, then sorted and shuffled once for all its links.
    """
    keys = pk_columns.groupBy("object_id").agg(
        F.sort_array(F.collect_list("column_id")).alias("key_columns")
    )
    link_columns = F.sort_array(F.collect_set("column_id")).alias("link_columns")
    per_table = (
        links.groupBy("object_id").agg(link_columns).join(keys, "object_id", "left")
    )
    required_columns = F.concat("link_columns", F.coalesce("key_columns", F.array()))
    key = F.transform("key_columns", short_cell)
    # Keys are serialized as JSON arrays, so they cannot collide with a digest.
    is_key_complete = F.forall(key, lambda part: part.isNotNull())
    dedup_key = F.when(is_key_complete, F.to_json(key)).otherwise(F.base64("digest"))
    cells = F.transform("link_columns", short_cell)
    values = F.transform(cells, lambda value: F.when(~value.isin(*placeholders), value))
    return (
        join_table_metadata(
            rows, per_table, required_columns, digest=row_digest("cells")
        )
        .select(
            "object_id",
            "changed_at",
            "row_id",
            "link_columns",
            dedup_key.alias("identity"),
            values.alias("values"),
        )
        .transform(
            top_per_group,
            ["object_id", "identity"],
            [F.desc_nulls_last("changed_at"), F.desc("row_id")],
            1,
        )
        .select(
            "object_id",
            F.inline(F.arrays_zip("link_columns", "values")).alias(
                "column_id", "value"
            ),
        )
    )


def link_cardinality(
    links: DataFrame,
    pk_columns: DataFrame,
    rows: DataFrame,
    placeholders: Iterable[str],
    min_values: int,
) -> DataFrame:
    """Infer ``cardinality`` and ``is_optional`` for each link that has values.

    Only the latest row per primary key (``pk_columns``) is counted. Rows without a complete key are deduplicated
    by content. A link is ``many_to_one`` if a value repeats in the remaining rows. Otherwise it is ``one_to_one``,
    or ``unknown`` if it has fewer than ``min_values`` values. The ``placeholders`` are treated as null.
    """
    cardinality = (
        F.when(F.col("n_repeated_values") > 0, "many_to_one")
        .when(F.col("n_values") >= min_values, "one_to_one")
        .otherwise("unknown")
    )
    with small_tasks(rows.sparkSession, rows):
        links = materialize(links.select(*COLUMN_ID, "target_object_id").distinct())
        counts = materialize(
            value_counts(_current_references(links, pk_columns, rows, placeholders))
            .groupBy(*COLUMN_ID)
            .agg(
                F.count("value").alias("n_values"),
                F.count_if(F.isnotnull("value") & (F.col("n_rows") > 1)).alias(
                    "n_repeated_values"
                ),
                F.max(F.isnull("value")).alias("is_optional"),
            )
            .filter(F.col("n_values") > 0)
        )
    return links.join(counts.hint("merge"), list(COLUMN_ID)).withColumn(
        "cardinality", cardinality
    )


def decode_references(
    links: DataFrame, label_columns: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return every reference in ``links`` with the ``label`` from the target table's latest row for that key.

    ``label_columns`` lists at most one column per table. A reference is kept with a null label if the target
    table has no label column or no matching key.
    """
    links = materialize(links)
    keys = links.select(*LINK_TARGET).distinct().toDF("object_id", "key_column")
    lookups = keys.join(
        label_columns.select(*COLUMN_ID).toDF("object_id", "label_column"), "object_id"
    )
    labels = materialize(
        latest_labels_by_code(rows, lookups).toDF(*TARGET_VALUE, "label")
    )
    references = non_null_values(rows, links, ["row_id"], ["target_object_id"])
    return join_lookup(
        references, labels, TARGET_VALUE, "left", spread_by=["row_id"]
    ).select(
        "row_id",
        *COLUMN_ID,
        "target_object_id",
        F.col("value").alias("key_value"),
        "label",
    )
