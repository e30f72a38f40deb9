"""Find each column's nearest neighbor by value set, using MinHash LSH to avoid an all-pairs comparison."""

import random
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.operators.frames import top_per_group
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import reduce_values
from keyatlas.operators.sketches import sample_by_hash, estimate_profile
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize

_PARTNER_ID = ("partner_object_id", "partner_column_id")

_NUM_MINHASHES = 64
# Number of LSH bands by band length. Short bands find isolated matches of moderate similarity; long bands
# identify the best match among many similar columns.
_BANDS = {2: 8, 3: 8, 5: 8, 8: 8, 12: 4, 20: 3, 40: 1}
# A bucket is hot if its band length is at least _CROWD_BAND_LENGTH and it has more than _CROWD_SIZE columns. These
# get many more bands, unless their best match reaches _CLOSE_ENOUGH and leaves little room for improvement.
_CROWD_BAND_LENGTH = 8
_CROWD_SIZE = 8
_CLOSE_ENOUGH = 0.9
_HOT_BUCKET_BANDS = {14: 64, 17: 128, 21: 64}
# Size of each column's bottom-k sketch: exact up to this many distinct values, with a standard error of 0.016 beyond.
_SKETCH_SIZE = 1000


def _build_sketches(rows: DataFrame, columns: DataFrame, min_values: int) -> DataFrame:
    """Build a sorted bottom-k ``sketch`` of 63-bit hashes for each column with at least ``min_values`` values.

    The first scan estimates each column's distinct count, so the second shuffles only about twice the hashes kept.
    """
    sample_size = max(_SKETCH_SIZE, min_values)
    rates = estimate_profile(rows, columns).withColumn(
        "rate", F.try_divide(F.lit(2 * sample_size), "approx_distinct")
    )
    value_hash = F.shiftrightunsigned(F.xxhash64("value"), 1).alias("hash")

    def sample_hashes(values: DataFrame) -> DataFrame:
        return (
            sample_by_hash(values, materialize(rates))
            .select(*COLUMN_ID, value_hash)
            .distinct()
        )

    return (
        top_per_group(
            reduce_values(rows, columns, sample_hashes, ["row_id"]),
            COLUMN_ID,
            ["hash"],
            sample_size,
        )
        .groupBy(*COLUMN_ID)
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        .filter(F.size("hashes") >= min_values)
        .select(*COLUMN_ID, F.slice("hashes", 1, _SKETCH_SIZE).alias("sketch"))
    )


def _minhash_signatures(sketches: DataFrame) -> DataFrame:
    """Compute the MinHash ``signature`` of each full column from its sketch alone.

    Each permutation ranks its own subset of the hashes first, in ascending order. Its minimum is therefore
    in the sketch even if the column is far larger.
    """

    def compute_minhash(i: int) -> Column:
        return F.expr(
            f"min(if(hash % {_NUM_MINHASHES} = {i}, hash + {-(2**63)}, xxhash64(hash, {i}) >>> 1))"
        )

    signature = F.array(*map(compute_minhash, range(_NUM_MINHASHES)))
    hashes = sketches.select(*COLUMN_ID, F.explode("sketch").alias("hash"))
    return hashes.groupBy(*COLUMN_ID).agg(signature.alias("signature"))


def _jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two sketches over the hash range that both fully cover."""
    max_hash = F.least(F.get(left, _SKETCH_SIZE - 1), F.get(right, _SKETCH_SIZE - 1))

    def count_in_range(sketch: Column) -> Column:
        return F.size(
            F.when(max_hash.isNull(), sketch).otherwise(
                F.filter(sketch, lambda h: h <= max_hash)
            )
        )

    n_shared = F.size(F.array_intersect(left, right))
    return n_shared / (count_in_range(left) + count_in_range(right) - n_shared)


def _assign_lsh_buckets(
    signatures: DataFrame, band_counts: Mapping[int, int]
) -> DataFrame:
    """Assign each column one ``bucket`` per band. The collision probability at similarity s is s^``band_length``."""
    sample = random.Random(0).sample
    bands = [
        sample(range(_NUM_MINHASHES), length)
        for length, count in band_counts.items()
        for _ in range(count)
    ]
    banded = signatures.withColumn(
        "band", F.explode(F.from_json(F.lit(str(bands)), "array<array<int>>"))
    )
    bucket = F.xxhash64(F.transform("band", lambda i: F.col("signature")[i]))
    return banded.select(
        *COLUMN_ID, bucket.alias("bucket"), F.size("band").alias("band_length")
    )


def _columns_in_hot_buckets(buckets: DataFrame) -> DataFrame:
    buckets = buckets.filter(F.col("band_length") >= _CROWD_BAND_LENGTH)
    hot_buckets = buckets.groupBy("bucket").count().filter(F.col("count") > _CROWD_SIZE)
    return (
        join_lookup(buckets, hot_buckets, ["bucket"], "semi", spread_by=COLUMN_ID)
        .select(*COLUMN_ID)
        .distinct()
    )


def _candidate_pairs(
    query_buckets: DataFrame, candidate_buckets: DataFrame
) -> DataFrame:
    """Pair each query column with two representatives per bucket, so pairs grow linearly with the column count."""
    # The table sets the high bits of the sort key, so the representatives come from two tables if the bucket has two.
    sort_key = F.shiftleft(F.xxhash64("bucket", "object_id"), 16) + F.pmod(
        F.hash("bucket", "column_id"), 2**16
    )

    def select_representative(agg_fn: Callable[[str, Column], Column]) -> Column:
        return F.struct(
            *(
                agg_fn(source, sort_key).alias(target)
                for source, target in zip(COLUMN_ID, _PARTNER_ID, strict=True)
            )
        )

    representatives = materialize(
        candidate_buckets.groupBy("bucket")
        .agg(
            F.array(
                select_representative(F.min_by), select_representative(F.max_by)
            ).alias("delegates")
        )
        .filter("delegates[0].partner_object_id != delegates[1].partner_object_id")
    )
    return (
        join_lookup(query_buckets, representatives, ["bucket"], spread_by=COLUMN_ID)
        .select(*COLUMN_ID, F.inline("delegates"))
        .filter("object_id != partner_object_id")
        .distinct()
    )


def _select_best_matches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    pairs = join_lookup(materialize(pairs), sketches, COLUMN_ID, spread_by=_PARTNER_ID)
    pairs = join_lookup(
        pairs,
        sketches.toDF(*_PARTNER_ID, "partner_sketch"),
        _PARTNER_ID,
        spread_by=COLUMN_ID,
    )
    symmetric_pairs = F.stack(
        F.lit(2), *COLUMN_ID, *_PARTNER_ID, *_PARTNER_ID, *COLUMN_ID
    ).alias(*COLUMN_ID, *_PARTNER_ID)
    return (
        pairs.withColumn(
            "similarity", _jaccard_similarity(F.col("sketch"), F.col("partner_sketch"))
        )
        .select(symmetric_pairs, "similarity")
        .groupBy(*COLUMN_ID)
        .agg(F.max(F.struct("similarity", *_PARTNER_ID)).alias("best"))
    )


def find_nearest_columns(
    rows: DataFrame, columns: DataFrame, min_values: int, min_similarity: float = 0.5
) -> DataFrame:
    """Find each column's approximate nearest neighbor in another table by Jaccard ``similarity``.

    Columns with fewer than ``min_values`` distinct values, or no match that reaches ``min_similarity``, are omitted.
    """
    sketches = materialize(_build_sketches(rows, columns, min_values))
    signatures = materialize(_minhash_signatures(sketches))
    buckets = _assign_lsh_buckets(signatures, _BANDS)
    best_matches = materialize(
        _select_best_matches(_candidate_pairs(buckets, buckets), sketches)
    )

    hot_signatures = materialize(
        signatures.join(_columns_in_hot_buckets(buckets), list(COLUMN_ID), "semi")
    )
    to_refine = hot_signatures.join(
        best_matches.filter(F.col("best.similarity") >= _CLOSE_ENOUGH),
        list(COLUMN_ID),
        "anti",
    )
    if not to_refine.isEmpty():
        pairs = _candidate_pairs(
            _assign_lsh_buckets(to_refine, _HOT_BUCKET_BANDS),
            _assign_lsh_buckets(hot_signatures, _HOT_BUCKET_BANDS),
        )
        best_matches = (
            best_matches.union(_select_best_matches(pairs, sketches))
            .groupBy(*COLUMN_ID)
            .agg(F.max("best").alias("best"))
        )
    neighbors = best_matches.select(
        *COLUMN_ID, *(f"best.{name}" for name in (*_PARTNER_ID, "similarity"))
    )
    return neighbors.filter(F.col("similarity") >= min_similarity)
