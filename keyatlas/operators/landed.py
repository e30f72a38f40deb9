"""Value counts and statistics over the landed rows, the only input as large as the source databases.

All tables land in a single relation, with each row stored as a string array ``cells``, so one scan profiles every
column of every table. Counts are always pre-aggregated per value or per bitmap block: frequent values are
combined map-side, and the values of a large table are distributed across all reduce tasks.

Full rows are never shuffled just to select cells. The list of requested columns is broadcast if it fits. Otherwise a
bounded-size filter selects candidate cells, and the exact list is joined after they have been reduced.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.blocks import (
    block_bit,
    block_number,
    count_values,
    split_mask_bits,
)
from keyatlas.functions.compare import folded, original_length, short_form
from keyatlas.functions.numbers import parse_positive_integer
from keyatlas.operators.frames import top_per_group, union_all
from keyatlas.operators.joins import (
    check_broadcastable,
    filter_bucket,
    join_lookup,
    salted_join,
)
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize
from keyatlas.tasks import materialize_in_small_tasks

# Numeric blocks have a ``block_number`` and an empty ``block_text``. All other values use block number -1.
BLOCK = ("block_number", "block_text")


def cell(column_id: Column) -> Column:
    """Return a landed row's value at the 1-based ``column_id``, or null if it is out of bounds."""
    return F.get("cells", column_id - 1)


def _with_column_filter(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Keep rows of tables that may contain any of ``columns``, adding an ID range and bitmask covering those columns."""
    masks = columns.groupBy(filter_bucket("object_id")).agg(
        F.struct(
            F.min("column_id").alias("first"),
            F.max("column_id").alias("last"),
            F.bit_or(block_bit(F.col("column_id"))).alias("mask"),
        ).alias("_filter")
    )
    return (
        rows.select("*", filter_bucket("object_id"))
        .join(F.broadcast(materialize(masks)), "_bucket")
        .drop("_bucket")
    )


def _matches_column_filter(column_id: Column) -> Column:
    return block_bit(column_id).bitwiseAND(F.col("_filter.mask")) != 0


def reduce_values(
    rows: DataFrame,
    columns: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    row_fields: Sequence[str] = (),
    column_fields: Sequence[str] = (),
) -> DataFrame:
    """Apply ``reduce_fn`` to the ``column_values`` in bounded-size tasks, without shuffling them first.

    ``reduce_fn`` must process each column independently and preserve ``COLUMN_ID`` and any ``column_fields`` it receives.
    """
    return _extract_values(
        rows,
        columns,
        lambda values: materialize_in_small_tasks(reduce_fn(values), rows),
        row_fields,
        column_fields,
    )


def _extract_values(
    rows: DataFrame,
    columns: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
    row_fields: Sequence[str],
    column_fields: Sequence[str],
    retains_row_ids: bool = False,
) -> DataFrame:
    value = cell(F.col("column_id")).alias("value")
    requested_columns = F.collect_list(F.struct("column_id", *column_fields)).alias(
        "wanted"
    )
    columns_by_table, can_broadcast = check_broadcastable(
        columns.groupBy("object_id").agg(requested_columns)
    )
    if can_broadcast:
        cells = rows.join(F.broadcast(columns_by_table), "object_id").select(
            "*", F.inline("wanted")
        )
        return reduce_fn(cells.select(*COLUMN_ID, value, *row_fields, *column_fields))

    columns = columns_by_table.select("object_id", F.inline("wanted"))
    candidates = _with_column_filter(rows, columns).withColumn(
        "column_id", F.explode(F.sequence("_filter.first", "_filter.last"))
    )
    reduced = reduce_fn(
        candidates.filter(_matches_column_filter(F.col("column_id"))).select(
            *COLUMN_ID, value, *row_fields
        )
    )
    salt_columns = ["row_id"] if "row_id" in reduced.columns else ()
    return salted_join(
        reduced, columns, list(COLUMN_ID), "inner", salt_columns, retains_row_ids
    )


def join_table_metadata(
    rows: DataFrame,
    table_metadata: DataFrame,
    column_ids: Column,
    shorten: bool = True,
    **full_row_exprs: Column
) -> DataFrame:
    """Join each landed row to its table's ``table_metadata`` row, for operations that read several cells at once.

    ``column_ids`` is an array expression over ``table_metadata``. Only those cells are safe to read afterwards, as
    the rest are pruned if the rows must be shuffled. If ``shorten`` is set, they must be read with ``short_cell``.
    ``full_row_exprs`` are evaluated before pruning.
    """
    table_metadata, can_broadcast = check_broadcastable(table_metadata)
    if can_broadcast:
        return rows.join(F.broadcast(table_metadata), "object_id").withColumns(
            {**full_row_exprs, "_is_short": F.lit(False)}
        )
    encode = short_form if shorten else lambda value: value
    pruned_cells = F.transform(
        "cells",
        lambda value, index: F.when(_matches_column_filter(index + 1), encode(value)),
    )
    columns = table_metadata.select(
        "object_id", F.explode(column_ids).alias("column_id")
    )
    rows = (
        _with_column_filter(rows, columns)
        .withColumns({**full_row_exprs, "cells": pruned_cells})
        .drop("_filter")
    )
    return salted_join(
        rows, table_metadata, ["object_id"], "inner", ["row_id"]
    ).withColumn("_is_short", F.lit(shorten))


def short_cell(column_id: Column) -> Column:
    """Return the ``short_form`` of a cell in a row produced by ``join_table_metadata``."""
    return F.when(F.col("_is_short"), cell(column_id)).otherwise(
        short_form(cell(column_id))
    )


def column_values(
    rows: DataFrame,
    columns: DataFrame,
    row_fields: Sequence[str] = (),
    column_fields: Sequence[str] = (),
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Unpivot to one ``object_id``, ``column_id``, ``value`` row per landed row and requested column of its table.

    ``row_fields`` from ``rows`` and ``column_fields`` from ``columns`` are passed through. Nulls are preserved.
    ``rows`` may be a streaming DataFrame. When aggregating the values, prefer ``reduce_values``, which shuffles less.
    ``prefilter`` filters the values before any shuffle and must not modify their columns.
    """
    fields_with_row_id = list(dict.fromkeys(["row_id", *row_fields]))
    prefilter = prefilter or (lambda values: values)
    values = _extract_values(
        rows,
        columns,
        prefilter,
        fields_with_row_id,
        column_fields,
        "row_id" in row_fields,
    )
    return values.select(*COLUMN_ID, "value", *row_fields, *column_fields)


def drop_null_values(values: DataFrame) -> DataFrame:
    return values.filter(F.isnotnull("value"))


def non_null_values(
    rows: DataFrame,
    columns: DataFrame,
    row_fields: Sequence[str] = (),
    column_fields: Sequence[str] = (),
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``column_values`` with null values dropped."""
    return drop_null_values(
        column_values(rows, columns, row_fields, column_fields, prefilter)
    )


def value_counts(values: DataFrame) -> DataFrame:
    """Return the distinct rows of ``values`` with their counts as ``n_rows``."""
    return values.groupBy(values.columns).agg(F.count("*").alias("n_rows"))


def present_counts(values: DataFrame) -> DataFrame:
    return value_counts(drop_null_values(values))


def with_bitmap_blocks(values: DataFrame) -> DataFrame:
    """Replace ``value`` with its ``BLOCK`` columns and a ``mask`` with its bit set. Null values set no bit."""
    value, number = F.col("value"), F.col("number")
    return (
        values.withColumn(
            "number", F.coalesce(parse_positive_integer(value), F.lit(-1))
        )
        .withColumns(
            {
                "block_number": block_number(number),
                "block_text": F.coalesce(
                    F.when(number < 0, short_form(value)), F.lit("")
                ),
                "mask": block_bit(F.when(value.isNotNull(), number)),
            }
        )
        .drop("value", "number")
    )


def unpack_blocks(blocks: DataFrame, mask_col: str) -> DataFrame:
    """Explode the bitmask in ``mask_col`` into one row per value, with its ``short_form`` as ``short_value``."""
    number = F.shiftleft("block_number", 6) + (F.length(F.bin("bit")) - 1)
    short_value = F.when(F.col("block_number") < 0, F.col("block_text")).otherwise(
        number.cast("string")
    )
    bits = blocks.withColumn("bit", F.explode(split_mask_bits(F.col(mask_col))))
    return bits.select(*blocks.columns, short_value.alias("short_value"))


def value_sets(values: DataFrame) -> DataFrame:
    """Pack the distinct rows of ``values`` into bitmaps: one row per ``BLOCK``, with its ``mask`` and ``n_rows``."""
    group_cols = [name for name in values.columns if name != "value"]
    blocks = with_bitmap_blocks(values).groupBy(*group_cols, *BLOCK)
    return blocks.agg(F.bit_or("mask").alias("mask"), F.count("*").alias("n_rows"))


def exact_counts(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Return ``total_rows`` and the distinct non-null count for each of ``columns``; both are 0 if no rows landed."""
    zero_counts = columns.select(
        *COLUMN_ID, F.lit(0).alias("mask"), F.lit(0).alias("n_rows")
    )
    return (
        union_all([reduce_values(rows, columns, value_sets), zero_counts])
        .groupBy(*COLUMN_ID)
        .agg(
            F.sum("n_rows").alias("total_rows"), count_values().alias("distinct_values")
        )
    )


def column_stats(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts, min/max length and top frequency for each column that has rows."""
    value = F.col("value")

    def compute_stats(values: DataFrame) -> DataFrame:
        counts = value_counts(values.withColumn("value", short_form(value)))
        return counts.groupBy(*COLUMN_ID).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(value.isNull(), F.col("n_rows")).otherwise(0)).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.min(original_length(value)).alias("min_length"),
            F.max(original_length(value)).alias("max_length"),
            F.max(F.when(value.isNull(), 0).otherwise(F.col("n_rows"))).alias(
                "top_count"
            ),
        )

    return reduce_values(rows, columns, compute_stats)


def collated_distinct_counts(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Count distinct values per column, both exactly and under a collation that ignores case and trailing spaces."""
    value = F.col("value")
    raw_value = F.col("spelling")

    def build_variant_bitmaps(values: DataFrame) -> DataFrame:
        """Pack normalized values into bitmaps per original ``spelling``, which is null if already normalized."""
        return value_sets(
            drop_null_values(values)
            .withColumns({"spelling": value, "value": folded(value)})
            .withColumn("spelling", F.when(raw_value != value, short_form(raw_value)))
        )

    variant_bitmaps = reduce_values(rows, columns, build_variant_bitmaps)
    block_counts = variant_bitmaps.groupBy(*COLUMN_ID, *BLOCK).agg(
        count_values().alias("distinct_exact"),
        F.bit_count(F.bit_or("mask")).alias("distinct_folded"),
    )
    return (
        union_all([block_counts, columns.select(*COLUMN_ID)])
        .groupBy(*COLUMN_ID)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("distinct_exact", "distinct_folded")
            )
        )
    )


def top_values(rows: DataFrame, columns: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent values of each column, with their ``share`` of its non-null rows."""
    counts = reduce_values(rows, columns, present_counts)
    totals = counts.groupBy(*COLUMN_ID).agg(F.sum("n_rows").alias("n_present"))
    return (
        top_per_group(counts, COLUMN_ID, [F.desc("n_rows"), "value"], n)
        .join(totals, list(COLUMN_ID))
        .select(
            *COLUMN_ID,
            "position",
            F.col("value").alias("key_value"),
            "n_rows",
            (F.col("n_rows") / F.col("n_present")).alias("share"),
        )
    )


def first_rows(rows: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows that landed for each table."""
    earliest = top_per_group(rows, ["object_id"], ["landed_at", "row_id"], n)
    return earliest.select("object_id", "position", "row_id", "cells")


def latest_row_agg(*fields: Column | str) -> Column:
    """Aggregate to the ``row_id`` and ``fields`` of the latest row by ``changed_at``. Null timestamps rank oldest."""
    return F.max(F.struct("changed_at", "row_id", *fields))


def latest_rows_by_key(rows: DataFrame, key_columns: DataFrame) -> DataFrame:
    """Return the latest full row by ``changed_at`` for each value of each key column. Null timestamps rank oldest."""
    values = non_null_values(rows, key_columns, ["row_id", "cells", "changed_at"])
    latest = top_per_group(
        values,
        [*COLUMN_ID, "value"],
        [F.desc_nulls_last("changed_at"), F.desc("row_id")],
        1,
    )
    return latest.select(
        *COLUMN_ID, F.col("value").alias("key_value"), "row_id", "cells"
    )


def latest_labels_by_code(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the latest ``label`` per ``object_id`` and ``code``, for tables with a ``key_column`` and ``label_column``."""
    lookup_columns = lookups.select("object_id", "key_column", "label_column")
    return (
        join_table_metadata(
            rows, lookup_columns, F.array("key_column", "label_column"), shorten=False
        )
        .groupBy("object_id", cell(F.col("key_column")).alias("code"))
        .agg(
            latest_row_agg(cell(F.col("label_column")).alias("label"))["label"].alias(
                "label"
            )
        )
        .filter(F.isnotnull("code"))
    )
