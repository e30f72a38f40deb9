"""Join strategies for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from keyatlas.functions.blocks import block_bit
from keyatlas.jvm import broadcast_limit, input_bytes
from keyatlas.operators.frames import literal_frame
from keyatlas.schemas import BIGINT, build_schema
from keyatlas.scratch import is_materialized, materialize

# Spark's broadcast threshold is meant for compressed files. An uncompressed lookup may exceed it by this factor.
_DECOMPRESSION_FACTOR = 10
_ROW_OVERHEAD_BYTES = 64
# A stream cannot be counted in advance, so every key is salted as if it held one in this many rows.
_STREAM_TO_HOT_ROW_RATIO = 3
# Sample one in this many rows to detect hot keys. The join uses every row and is correct for any estimate.
_ROWS_PER_PROBE = 32
# A bitmap filter has at most this many rows of two numbers regardless of input size, so it is always broadcastable.
_FILTER_BUCKETS = 1 << 21


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df``, which may be skewed on the join keys ``on``, to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is small enough, based on ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled, with hot keys salted. If the lookup fans out its input rows,
    materialize it before passing it.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``spread_by`` lists the salt columns, which should
    distinguish rows with the same key. Without it, ``df`` is materialized and salted by file name and row
    index, which also distributes exact duplicates and is deterministic across task retries.

    Join keys may have different numeric types, but a string key must be a string on both sides.
    """
    for key in on:
        if (
            len(
                {
                    isinstance(side.schema[key].dataType, StringType)
                    for side in (df, lookup)
                }
            )
            > 1
        ):
            raise TypeError(
                f"The key {key} is text on one side only. Cast it before joining."
            )
    lookup, can_broadcast = check_broadcastable(lookup)
    if can_broadcast:
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, list(on), how, spread_by)


def check_broadcastable(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, materialized if needed to measure its size, and whether it can be broadcast."""
    limit = broadcast_limit(lookup.sparkSession)
    # Repeated long strings and arrays compress extremely well, so variable-width schemas need a stricter limit.
    safe_limit = (
        limit if _has_fixed_width(lookup.schema) else limit / _DECOMPRESSION_FACTOR
    )
    if input_bytes(lookup) <= safe_limit:
        return lookup, True
    lookup = lookup if is_materialized(lookup) else materialize(lookup)
    file_bytes = input_bytes(lookup)
    return lookup, file_bytes <= safe_limit or (
        file_bytes <= limit
        and _estimate_uncompressed_bytes(lookup) <= limit * _DECOMPRESSION_FACTOR
    )


def filter_bucket(key: str) -> Column:
    """Return the bitmap filter bucket for an integer key."""
    return F.pmod(F.xxhash64(F.col(key).cast("long")), _FILTER_BUCKETS).alias("_bucket")


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a ``lookup`` that matches few of its rows, on an integer ``key`` unique in ``lookup``.

    If the lookup is too large to broadcast, a bitmap filter of bounded size is broadcast instead, and only rows
    that pass it are shuffled. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    lookup, can_broadcast = check_broadcastable(lookup)
    if can_broadcast:
        return df.join(F.broadcast(lookup), key, how)
    bit = block_bit(F.hash(F.col(key).cast("long")))
    bitmap = lookup.groupBy(filter_bucket(key)).agg(F.bit_or(bit).alias("bits"))
    packed = df.select(filter_bucket(key), bit.alias("bit"), F.struct("*").alias("row"))
    with_bitmap = packed.join(F.broadcast(bitmap), "_bucket", "left")
    might_match = F.col("bit").bitwiseAND(F.zeroifnull("bits")) != 0
    joined = (
        with_bitmap.filter(might_match)
        .select("row.*")
        .join(lookup.hint("merge"), key, how)
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        with_bitmap.filter(~might_match).select("row.*"), allowMissingColumns=True
    )


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` may occur in ``lookup``. A bitmap filter avoids a shuffle but allows false positives."""
    key_hash = _key_hash(df, lookup, list(keys)).alias("_hash")
    bit = block_bit(F.col("_hash"))
    bitmap = (
        lookup.select(key_hash)
        .groupBy(filter_bucket("_hash"))
        .agg(F.bit_or(bit).alias("_bits"))
    )
    with_bitmap = (
        df.select("*", key_hash)
        .select("*", filter_bucket("_hash"))
        .join(F.broadcast(bitmap), "_bucket")
    )
    return with_bitmap.filter(bit.bitwiseAND(F.col("_bits")) != 0).select(df.columns)


def _has_fixed_width(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, NumericType | BooleanType | TimestampType)


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    ids_used_downstream: bool = False,
) -> DataFrame:
    """Join by splitting each hot key into salt buckets and replicating its lookup rows to every bucket.

    Set ``ids_used_downstream`` if the ``spread_by`` columns are still needed after the join.
    """
    if df.isStreaming and ids_used_downstream:
        return _join_salted_by_ids(df, lookup, keys, how, spread_by)
    if spread_by or df.isStreaming:
        df = df.withColumn("_salt", F.xxhash64(*(spread_by or df.columns)))
    else:
        df = df if is_materialized(df) else materialize(df)
        df = df.withColumn(
            "_salt", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )

    if df.isStreaming:
        salt_count = _stream_salt_count(df.sparkSession)
        df, lookup = (side.withColumn("_slices", salt_count) for side in (df, lookup))
    elif hot_keys := _find_hot_keys(df, key_hash := _key_hash(df, lookup, keys)):
        df, lookup = (
            _with_salt_counts(side, key_hash, hot_keys) for side in (df, lookup)
        )
    else:
        return df.drop("_salt").join(lookup.hint("merge"), keys, how)

    salted = df.withColumn("_salt", F.pmod("_salt", "_slices"))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_slices"
    )


def _join_salted_by_ids(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, id_cols: Sequence[str]
) -> DataFrame:
    """Join on a salt derived from ``id_cols``, shuffling those columns instead of a separate salt column.

    This lets stream branches that differ only in whether they use the ids share one scan and one shuffle.
    """
    salt_count = _stream_salt_count(df.sparkSession)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), salt_count - 1))
    ).hint("merge")
    on = [
        *(df[key] == replicated[key] for key in keys),
        F.pmod(F.xxhash64(*id_cols), salt_count) == replicated["_salt"],
    ]
    return df.join(replicated, on, how).drop(
        *(replicated[key] for key in keys), "_salt"
    )


def _stream_salt_count(spark: SparkSession) -> Column:
    return F.lit(-(-_n_tasks(spark) // _STREAM_TO_HOT_ROW_RATIO))


def _n_tasks(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _key_hash(df: DataFrame, lookup: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys after casting to common types, since equal INT and BIGINT values hash differently."""
    common_schema = df.select(keys).union(lookup.select(keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[Row]:
    """Return the hash and salt count of each key estimated to exceed half of an average task's rows.

    This threshold limits the collected result to two keys per task, regardless of data size.
    """
    n_tasks = _n_tasks(df.sparkSession)
    sample = df.filter(F.hash("_salt", key_hash) % _ROWS_PER_PROBE == 0)
    counts = sample.groupBy(key_hash.alias("key")).count()
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    return (
        counts.select("key", F.ceil(fraction * 2 * n_tasks).alias("slices"))
        .filter(F.col("slices") > 1)
        .collect()
    )


def _with_salt_counts(
    df: DataFrame, key_hash: Column, hot_keys: list[Row]
) -> DataFrame:
    salt_counts = literal_frame(
        df.sparkSession, hot_keys, build_schema(_key=BIGINT, _slices=BIGINT)
    )
    hashed = df.withColumn("_key", key_hash)
    return (
        hashed.join(F.broadcast(salt_counts), "_key", "left")
        .fillna({"_slices": 1})
        .drop("_key")
    )
