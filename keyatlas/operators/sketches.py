"""Approximate statistics from mergeable, bounded-size sketches. Only sketches are shuffled, not raw values."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyatlas.functions.blocks import count_values, intersect_masks
from keyatlas.functions.compare import hash_fraction
from keyatlas.functions.times import utc_week_start
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import drop_null_values, reduce_values, value_sets
from keyatlas.operators.references import TARGET_BLOCK, key_masks, link_endpoints
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize

# 2^13 HyperLogLog registers: at most 8 KB per column, and a standard error of 1.2%.
_HLL_BITS = 13


def _distinct_sketch() -> Column:
    """Aggregate ``value`` into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull("value"), F.xxhash64("value")), _HLL_BITS
    )


def _per_column(*aggregates: Column) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer for ``column_values`` that groups by every column except ``value``."""
    return lambda values: values.groupBy(values.drop("value").columns).agg(*aggregates)


def estimate_profile(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Compute the exact ``total_rows`` and the ``approx_distinct`` count for each column of a non-empty table."""
    approx_distinct = F.least(
        F.hll_sketch_estimate(_distinct_sketch()), F.count("value")
    )
    reducer = _per_column(
        F.count("*").alias("total_rows"), approx_distinct.alias("approx_distinct")
    )
    return reduce_values(rows, columns, reducer)


def sample_by_hash(values: DataFrame, rates: DataFrame) -> DataFrame:
    """Keep the non-null ``values`` whose ``hash_fraction`` is below their column's sampling ``rate`` (default 1)."""
    rates = rates.filter(F.col("rate") < 1).select(*COLUMN_ID, "rate")
    with_rates = join_lookup(
        drop_null_values(values), rates, COLUMN_ID, "left", spread_by=["row_id"]
    )
    return with_rates.filter(
        hash_fraction("value") < F.coalesce("rate", F.lit(1))
    ).drop("rate", "row_id")


def weekly_sketches(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the distinct values landed per column and week."""
    weekly = rows.withColumn("week_start", utc_week_start("landed_at"))
    build_sketch = _per_column(_distinct_sketch().alias("sketch"))
    return reduce_values(
        weekly,
        columns,
        lambda values: build_sketch(drop_null_values(values)),
        ["week_start"],
    )


def merge_weekly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge into one sketch per column and week. Merging a sketch of the same values is idempotent."""
    return sketches.groupBy(*COLUMN_ID, "week_start").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def distinct_growth(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts from one sketch per column and week."""
    cumulative_window = Window.partitionBy(*COLUMN_ID).orderBy("week_start")
    return sketches.select(
        *COLUMN_ID,
        "week_start",
        F.hll_sketch_estimate("sketch").alias("week_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "running_distinct"
        ),
    )


def estimate_containment(
    links: DataFrame, rows: DataFrame, values_per_link: int = 1024
) -> DataFrame:
    """Estimate the fraction of distinct values found in the referenced key, for each link that has values.

    About ``values_per_link`` distinct values are sampled by hash and looked up. The standard error
    is at most 0.5 / sqrt(values_per_link), even for a few codes against a huge key, where intersecting
    two sketches would fail. Each key is sampled only at the highest rate used by any of its links.
    """
    endpoints = materialize(link_endpoints(links))
    link_fields = ["target_object_id", "is_target"]
    source_endpoints = endpoints.filter(~F.col("is_target"))
    rate = F.try_divide(F.lit(values_per_link), "approx_distinct").alias("rate")
    source_rates = materialize(
        estimate_profile(rows, source_endpoints)
        .select(*COLUMN_ID, rate)
        .dropna()
        .join(source_endpoints, list(COLUMN_ID))
    )
    max_rates = source_rates.groupBy("target_object_id").agg(
        F.max("rate").alias("rate")
    )
    columns = materialize(
        source_rates.unionByName(
            endpoints.filter("is_target").join(max_rates, "target_object_id")
        )
    )
    sampled = materialize(
        reduce_values(
            rows,
            columns,
            lambda values: value_sets(sample_by_hash(values, columns)),
            ["row_id"],
            link_fields,
        )
    )
    return (
        join_lookup(
            sampled.filter(~F.col("is_target")),
            key_masks(sampled),
            TARGET_BLOCK,
            "left",
            spread_by=COLUMN_ID,
        )
        .groupBy(*COLUMN_ID, "target_object_id")
        .agg(
            (count_values(intersect_masks("mask", "key_mask")) / count_values()).alias(
                "approx_containment"
            )
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find every value in over ``min_share`` of a column's non-null rows, and none below ``min_share - tolerance``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. The bound is deterministic,
    not probabilistic. The sketch is sized for half the tolerance, and the threshold is ``min_share - tolerance / 2``.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("The shares must satisfy 0 < tolerance < min_share <= 1.")
    n_counters = math.ceil(3.5 / (tolerance / 2))
    max_items = math.ceil(1 / (min_share - tolerance))
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(max_items),
        F.lit(max(n_counters, max_items)),
    )
    build_sketch = _per_column(F.count("*").alias("n_values"), top_k.alias("top"))
    return (
        reduce_values(
            rows, columns, lambda values: build_sketch(drop_null_values(values))
        )
        .select(
            *COLUMN_ID, "n_values", F.inline("top").alias("key_value", "approx_count")
        )
        .filter(F.col("approx_count") > (min_share - tolerance / 2) * F.col("n_values"))
        .select(*COLUMN_ID, "key_value", "n_values", "approx_count")
    )


def size_quantiles(
    catalog: CatalogViews, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate the ``percentiles`` of table row counts per database, with a rank error of at most 1 / ``accuracy``."""
    sizes = F.percentile_approx(
        "total_rows", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        catalog.tables.join(catalog.sizes, "object_id")
        .groupBy("database_name")
        .agg(
            F.count("*").alias("n_tables"),
            sizes.alias("approx_rows"),
            F.lit(list(percentiles)).alias("percent"),
        )
        .select(
            "database_name",
            "n_tables",
            F.inline(F.arrays_zip("percent", "approx_rows")),
        )
        .select("database_name", "percent", "n_tables", "approx_rows")
    )
