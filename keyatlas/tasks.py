"""Limit task size for memory-intensive stages that hold one entry per value.

Spark sizes tasks by compressed bytes, but short values take about 20 times as much space in a hash table or sort.
These stages therefore use smaller tasks than usual, and larger inputs increase the task count, not the task size.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from keyatlas.jvm import input_bytes, get_conf_bytes
from keyatlas.scratch import materialize

# Compressed input bytes read per task.
TASK_BYTES = 16 * 2**20
# Approximate ratio of shuffle size to Parquet size for the same data.
_SHUFFLED_FACTOR = 2
# The size Spark reports for a relation without statistics.
_UNKNOWN_BYTES = 2**63 - 1
_PARTITIONS = "spark.sql.shuffle.partitions"


def _estimate_task_count(rows: DataFrame) -> int:
    size_bytes = input_bytes(rows)
    return -(-size_bytes // TASK_BYTES) if size_bytes < _UNKNOWN_BYTES else 0


def get_target_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size that gives ``TASK_BYTES`` per state partition, as the partition count is fixed."""
    return TASK_BYTES * int(spark.conf.get(_PARTITIONS))


@contextmanager
def small_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Limit reads to ``TASK_BYTES`` per task and scale shuffle partitions to the size of ``inputs``.

    Session settings are overridden until the context exits, unless they are already stricter. DataFrames are lazy,
    so they must be materialized inside the context for the settings to apply.
    """
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES
        * _SHUFFLED_FACTOR,
    }
    overrides = {
        key: limit
        for key, limit in limits.items()
        if limit < get_conf_bytes(spark, key)
    }
    if (n_partitions := sum(map(_estimate_task_count, inputs))) > int(
        spark.conf.get(_PARTITIONS)
    ):
        overrides[_PARTITIONS] = n_partitions
    with ExitStack() as stack:
        for key, value in overrides.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def materialize_in_small_tasks(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``df`` under ``small_tasks``, or return it as is if its input ``rows`` already yields small tasks."""
    spark = rows.sparkSession
    if _estimate_task_count(rows) <= min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_PARTITIONS))
    ):
        return df
    with small_tasks(spark, rows):
        return materialize(df)
