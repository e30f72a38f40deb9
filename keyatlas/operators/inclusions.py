"""Discover inclusion dependencies: columns whose values are contained in a primary key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyatlas.functions.blocks import count_values, intersect_masks, split_mask_bits
from keyatlas.functions.compare import hash_fraction
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.joins import join_lookup, prefilter_by_keys
from keyatlas.operators.landed import BLOCK, drop_null_values, reduce_values, value_sets
from keyatlas.operators.references import TARGET_BLOCK
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import is_materialized, materialize
from keyatlas.tasks import small_tasks

SOURCE_AND_TARGET = [*COLUMN_ID, "target_object_id"]

_SCHEMA_BLOCK = ["schema_id", *BLOCK]
# Scale votes to integers so that their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


class ValueSets:
    """Distinct values of every catalog column, computed in one scan, for comparing columns with primary keys.

    A *target* is a table's single-column primary key. Every other column is a *source*.
    """

    def __init__(self, columns: DataFrame, rows: DataFrame):
        sets = reduce_values(
            rows,
            columns,
            lambda values: value_sets(drop_null_values(values)).drop("n_rows"),
            column_fields=["is_whole_key"],
        )
        sets = sets if is_materialized(sets) else materialize(sets)
        sizes = materialize(
            sets.groupBy(*COLUMN_ID, "is_whole_key").agg(count_values().alias("size"))
        )
        # Most values, such as names and amounts, match no key. They count towards cardinality but can skip the join.
        matchable = prefilter_by_keys(sets, sets.filter("is_whole_key"), BLOCK)
        scopes = columns.select("object_id", "database_name", "schema_id").distinct()
        sets = materialize(
            join_lookup(
                matchable, scopes, ["object_id"], spread_by=["column_id", *BLOCK]
            )
        )
        target_id = F.col("object_id").alias("target_object_id")
        self.source_sets = sets.filter(~F.col("is_whole_key")).drop("is_whole_key")
        self.target_sets = sets.filter("is_whole_key").select(
            "database_name", *_SCHEMA_BLOCK, target_id, F.col("mask").alias("key_mask")
        )
        self.source_sizes = sizes.filter(~F.col("is_whole_key")).select(
            *COLUMN_ID, F.col("size").alias("n_distinct")
        )
        self.target_sizes = sizes.filter("is_whole_key").select(
            target_id, F.col("size").alias("n_target_values")
        )

    def possible_inclusions(self, min_percent: float, min_values: int) -> DataFrame:
        """Return same-schema candidate pairs whose target may contain ``min_percent`` of the source's values.

        Uses prefix filtering, which has no false negatives: a target missing at most m of a source's values
        must contain one of any m + 1. Only the source's rarest blocks are probed, so a value present in every
        key, such as 0, does not cause a cross join of columns and keys.
        """
        if not 0 < min_percent <= 100:
            raise ValueError(
                f"min_percent must be above 0 and at most 100, not {min_percent}"
            )
        block_stats = self.target_sets.groupBy(_SCHEMA_BLOCK).agg(
            F.count("*").alias("n_holders"), F.bit_or("key_mask").alias("in_any_key")
        )
        matched_blocks = materialize(
            join_lookup(
                self.source_sets, block_stats, _SCHEMA_BLOCK, spread_by=COLUMN_ID
            )
            .select(
                *COLUMN_ID,
                *_SCHEMA_BLOCK,
                "n_holders",
                intersect_masks("mask", "in_any_key").alias("mask"),
            )
            .filter(F.col("mask") != 0)
        )

        # One row per source and block frequency keeps window partitions small, even for high-cardinality columns.
        frequency_window = Window.partitionBy(*COLUMN_ID).orderBy(F.desc("n_holders"))
        min_matches = F.ceil(F.col("n_distinct") * min_percent / 100)
        thresholds = (
            matched_blocks.groupBy(*COLUMN_ID, "n_holders")
            .agg(count_values().alias("n_values"))
            .withColumn(
                "n_commoner",
                F.sum("n_values").over(frequency_window) - F.col("n_values"),
            )
            .join(
                self.source_sizes.filter(F.col("n_distinct") >= min_values),
                list(COLUMN_ID),
            )
            .withColumn("needed_hits", min_matches - F.col("n_commoner"))
            .filter(F.col("needed_hits").between(1, F.col("n_values")))
            .select(*COLUMN_ID, F.col("n_holders").alias("max_holders"), "needed_hits")
        )
        probes = join_lookup(
            matched_blocks, thresholds, COLUMN_ID, spread_by=BLOCK
        ).filter("n_holders <= max_holders")
        return (
            join_lookup(probes, self.target_sets, _SCHEMA_BLOCK, spread_by=COLUMN_ID)
            .groupBy(*SOURCE_AND_TARGET, "needed_hits")
            .agg(count_values(intersect_masks("mask", "key_mask")).alias("n_hits"))
            .filter(F.col("n_hits") >= F.col("needed_hits"))
            .select(SOURCE_AND_TARGET)
        )

    def likeliest_targets(
        self, scope: str = "schema_id", candidates: DataFrame | None = None
    ) -> DataFrame:
        """Return the highest-scoring target for each source that shares a value with any target.

        Source and target must match on ``scope``, either ``schema_id`` or ``database_name``. ``candidates``
        optionally restricts the targets by ``target_object_id``.

        Each value votes for the lowest-cardinality key containing it, weighted inversely by the number of keys
        that contain it. Casting one vote per value avoids a cross join of columns and keys.
        """
        smallest_target = F.min_by(
            "target_object_id",
            F.col("n_target_values") + hash_fraction("target_object_id"),
        )
        sizes = (
            self.target_sizes
            if candidates is None
            else self.target_sizes.join(candidates, "target_object_id", "semi")
        )
        block_keys = [scope, *BLOCK]
        block_votes = materialize(
            join_lookup(self.target_sets, sizes, ["target_object_id"], spread_by=BLOCK)
            .withColumn("bit", F.explode(split_mask_bits(F.col("key_mask"))))
            .groupBy(*block_keys, "bit")
            .agg(
                smallest_target.alias("target_object_id"),
                (_VOTE_SCALE / F.count("*")).cast("long").alias("vote"),
            )
            .groupBy(*block_keys, "target_object_id", "vote")
            .agg(F.bit_or("bit").alias("voters"))
        )
        n_matches = F.bit_count(intersect_masks("mask", "voters"))
        return (
            join_lookup(self.source_sets, block_votes, block_keys, spread_by=COLUMN_ID)
            .filter(n_matches > 0)
            .groupBy(SOURCE_AND_TARGET)
            .agg(F.sum(n_matches * F.col("vote")).alias("votes"))
            .groupBy(*COLUMN_ID)
            .agg(
                F.max(F.struct("votes", "target_object_id"))["target_object_id"].alias(
                    "target_object_id"
                )
            )
        )

    def overlap(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_distinct``, ``n_shared`` and ``n_target_values`` to distinct source-target pairs."""
        pairs = materialize(pairs)
        source_blocks = join_lookup(
            self.source_sets,
            pairs.select(SOURCE_AND_TARGET),
            COLUMN_ID,
            spread_by=BLOCK,
        )
        shared_counts = (
            join_lookup(
                source_blocks,
                self.target_sets.select(*TARGET_BLOCK, "key_mask"),
                TARGET_BLOCK,
                spread_by=COLUMN_ID,
            )
            .groupBy(SOURCE_AND_TARGET)
            .agg(count_values(intersect_masks("mask", "key_mask")).alias("n_shared"))
        )
        overlaps = pairs.join(shared_counts, SOURCE_AND_TARGET, "left")
        overlaps = join_lookup(
            overlaps,
            self.source_sizes,
            COLUMN_ID,
            "left",
            spread_by=["target_object_id"],
        )
        overlaps = join_lookup(
            overlaps,
            self.target_sizes,
            ["target_object_id"],
            "left",
            spread_by=COLUMN_ID,
        )
        count_cols = ["n_distinct", "n_shared", "n_target_values"]
        return overlaps.select(*pairs.columns, *count_cols).fillna(0, count_cols)


def find_inclusions(
    catalog: CatalogViews, rows: DataFrame, min_percent: float, min_values: int = 2
) -> DataFrame:
    """Find columns with at least ``min_percent`` of their distinct values in a primary key of the same schema."""
    with small_tasks(rows.sparkSession, rows):
        sets = ValueSets(catalog.columns, rows)
        overlaps = sets.overlap(sets.possible_inclusions(min_percent, min_values))
        return materialize(
            overlaps.filter(
                F.col("n_shared") * 100 >= F.col("n_distinct") * min_percent
            )
        )
