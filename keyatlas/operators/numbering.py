"""Gap detection and overflow headroom for sequential integer primary keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyatlas.functions.blocks import block_bit, block_number, consecutive_ranges
from keyatlas.functions.numbers import has_only_digits, parse_canonical_integer
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import reduce_values
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize

# Maximum value of each SQL Server integer type.
TYPE_LIMITS = {
    "tinyint": 2**8 - 1,
    "smallint": 2**15 - 1,
    "int": 2**31 - 1,
    "bigint": 2**63 - 1,
}

# Bit widths of the window partitions used in successive sort passes. The last pass spans all 64 bits.
_SECTION_BITS = (21, 42, None)


def find_missing_ranges(
    catalog: CatalogViews, rows: DataFrame, min_density: float
) -> DataFrame:
    """Return the 64-bit integer ranges missing between each single-column primary key's minimum and maximum.

    Only keys that cover at least ``min_density`` of that span are treated as sequential.
    Each window partition holds at most 2^22 ranges, regardless of table size.
    """
    number, first, last, next_first = map(
        F.col, ("number", "first", "last", "following")
    )

    def build_bitmaps(values: DataFrame) -> DataFrame:
        numbers = values.withColumn("number", parse_canonical_integer(F.col("value")))
        by_block = numbers.groupBy(*COLUMN_ID, block_number(number).alias("block"))
        return by_block.agg(F.bit_or(block_bit(number)).alias("mask"))

    bitmaps = reduce_values(rows, catalog.columns.filter("is_whole_key"), build_bitmaps)
    runs = materialize(
        bitmaps.select(
            "object_id", F.inline(consecutive_ranges(F.col("block"), F.col("mask")))
        )
    )
    span = F.max(last).cast("decimal(20,0)") - F.min(first) + 1
    density = F.sum(last - first + 1) / span.cast("double")
    dense_keys = (
        runs.groupBy("object_id")
        .agg(density.alias("density"))
        .filter(F.col("density") >= min_density)
    )

    gaps = []
    for bits in _SECTION_BITS:
        partition_cols = (
            ["object_id", F.shiftright(first, bits)] if bits else ["object_id"]
        )
        gaps.append(
            runs.withColumn(
                "following",
                F.lead(first).over(Window.partitionBy(partition_cols).orderBy(first)),
            )
        )
        runs = (
            runs.groupBy(partition_cols)
            .agg(F.min(first).alias("first"), F.max(last).alias("last"))
            .select(runs.columns)
        )
    ranges = union_all(gaps).select(
        "object_id",
        F.try_add(last, F.lit(1)).alias("first_missing"),
        (next_first - 1).alias("last_missing"),
        F.try_subtract(next_first - 1, last).alias("n_missing"),
    )
    ranges = ranges.filter(F.col("first_missing") <= F.col("last_missing"))
    return join_lookup(
        ranges, dense_keys, ["object_id"], "semi", spread_by=["first_missing"]
    )


def _type_limit() -> Column:
    """Return the maximum value for a column's ``type_name``, or null for non-integer types."""
    return F.coalesce(
        *(
            F.when(F.col("type_name") == name, limit)
            for name, limit in TYPE_LIMITS.items()
        )
    )


def compute_key_headroom(
    catalog: CatalogViews, links: DataFrame, rows: DataFrame
) -> DataFrame:
    """Compute each landed integer primary key's ``highest_value`` and the ``used_share`` of its ``value_limit``.

    The limit comes from the narrowest integer type among the key and the columns that reference it, since a
    narrower referencing column overflows first.
    """
    keys = catalog.columns.filter(F.col("is_whole_key") & _type_limit().isNotNull())
    value = F.col("value")
    max_value = F.max(F.when(has_only_digits(value), value.try_cast("long"))).alias(
        "highest_value"
    )
    max_key_values = (
        reduce_values(
            rows, keys, lambda values: values.groupBy(*COLUMN_ID).agg(max_value)
        )
        .filter(F.isnotnull("highest_value"))
        .join(
            keys.select(*COLUMN_ID, _type_limit().alias("own_limit")), list(COLUMN_ID)
        )
    )
    foreign_key_limits = (
        links.join(catalog.read("cat_columns"), list(COLUMN_ID))
        .groupBy(F.col("target_object_id").alias("object_id"))
        .agg(F.min(_type_limit()).alias("referring_limit"))
    )
    return (
        max_key_values.join(foreign_key_limits, "object_id", "left")
        .select(
            *COLUMN_ID,
            "highest_value",
            F.least("own_limit", "referring_limit").alias("value_limit")
        )
        .withColumn("used_share", F.col("highest_value") / F.col("value_limit"))
    )
