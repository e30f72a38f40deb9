"""Write streams to stored tables with exactly-once semantics across restarts.

These jobs use no watermark: rows are processed however late they arrive, so state is never evicted. State is kept
off-heap in RocksDB, and every aggregation does a map-side partial aggregation before accessing the state store.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyatlas.scratch import is_local, scratch_scope
from keyatlas.sources.tables import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The state partition count is fixed permanently on first start, when the cluster may be scaled down.
MIN_STATE_PARTITIONS = 200
_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None) -> Iterator[None]:
    """Use ``n`` state partitions, with matching hot-key salting, for streams built and started in this context.

    Defaults to the session's shuffle partition count if explicitly set. Otherwise uses the number of cores, with
    a minimum of ``MIN_STATE_PARTITIONS`` on a cluster.
    """
    previous_value = spark.conf.get(_PARTITIONS, None)
    min_partitions = 1 if is_local(spark) else MIN_STATE_PARTITIONS
    spark.conf.set(
        _PARTITIONS,
        n
        or previous_value
        or max(spark.sparkContext.defaultParallelism, min_partitions),
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_PARTITIONS)
        else:
            spark.conf.set(_PARTITIONS, previous_value)


def start(
    updates: DataFrame,
    table: StoredTable,
    store: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``store(batch_df, label)`` for each micro-batch of ``updates``.

    ``store`` must end with a single write to ``table`` using that label, which is how batches replayed after a
    failure are detected and skipped. The checkpoint is kept in the table's directory. ``every`` is the trigger
    interval, such as ``"1 minute"``; if omitted, the query processes all available data and stops.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if table.last_label() != label:
            with scratch_scope():
                store(batch_df, label)
        else:
            # A replayed batch must still be evaluated, or its rows would be missing from the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch_once)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = updates.sparkSession
    with _default_settings(spark, _STATE_SETTINGS), state_partitions(spark):
        return writer.start(checkpointLocation=f"{table.path}/_checkpoint")


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the session has not set. A query retains the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def aggregate_running_totals(
    stream_df: DataFrame, group_columns: Sequence[str], *totals: Column
) -> DataFrame:
    """Compute running ``totals`` for each group in a batch, with ``is_first`` marking the group's first batch.

    In a stream, ``current_timestamp`` is the batch timestamp, which is restored from the checkpoint on replay.
    Timestamps are only compared for equality, so it is safe for the clock to move backwards.
    """
    is_first = F.min("batch_time") == F.max("batch_time")
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*group_columns).agg(
        is_first.alias("is_first"), *totals
    )


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the batch where it first appears.

    Equivalent to ``dropDuplicates``, but avoids the skew of sending every copy of a hot key to one task.
    """
    return (
        aggregate_running_totals(stream_df, columns).filter("is_first").drop("is_first")
    )
