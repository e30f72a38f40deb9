"""Window functions for skewed keys that may have too many rows to sort in a single task.

Rows are range-partitioned, with the partition ID in ``stretch``, so a hot key spans as many tasks as it needs. Only
a few boundary rows or one count per partition are exchanged between the partitions of a key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from keyatlas.jvm import input_bytes
from keyatlas.operators.frames import union_all
from keyatlas.scratch import materialize

MAX_TIMES_PER_WINDOW = 10_000
# File inputs below this size always fit in one task, so the distinct timestamp count can be skipped.
SMALL_FILES_BYTES = 8 << 20


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Range-partition ``df``. Boundaries are sampled, so materialize the result to give all readers the same ones."""
    return materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "stretch", F.spark_partition_id()
        )
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_col: str, name: str
) -> DataFrame:
    """Add a 1-based BIGINT row number per key, ordered by ``order_col``. The ``keys`` must not be null."""
    partitioned = _partition_by_range(df, keys, order_col)
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("stretch")) - F.col(
        "count"
    )
    offsets = (
        partitioned.groupBy(*keys, "stretch")
        .count()
        .select(*keys, "stretch", offset.alias(name))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "stretch").orderBy(order_col)
    )
    return partitioned.join(offsets, [*keys, "stretch"]).select(
        *df.columns, (F.col(name) + local_row_number).alias(name)
    )


@dataclass(frozen=True)
class Timelines:
    """Time series with at most one row per key and ``time``. ``are_long`` is set if a key may be too large for one window."""

    time: str
    are_long: bool

    @classmethod
    def of(cls, df: DataFrame, time: str) -> Self:
        if input_bytes(df) < SMALL_FILES_BYTES and df.inputFiles():
            return cls(time, False)
        return cls(
            time,
            df.agg(F.approx_count_distinct(time)).first()[0] > MAX_TIMES_PER_WINDOW,
        )

    def over(
        self,
        df: DataFrame,
        keys: Sequence[str],
        add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
        reach: int = 1,
    ) -> DataFrame:
        """Apply ``add_columns`` over a time-ordered window per key. It may lag or lead by up to ``reach`` rows.

        Long timelines give the same result: each range partition is padded with that many rows from its neighbours.
        """
        if not self.are_long:
            return add_columns(df, Window.partitionBy(*keys).orderBy(self.time))
        partitioned = _partition_by_range(df, keys, self.time)
        partition_window = Window.partitionBy(*keys, "stretch").orderBy(self.time)
        is_boundary_row = (
            F.count("*").over(partition_window.rowsBetween(-reach, reach)) <= 2 * reach
        )
        nearby_partitions = F.collect_set("stretch").over(
            Window.partitionBy(*keys).orderBy(self.time).rowsBetween(-reach, reach)
        )
        overlap_rows = (
            partitioned.withColumn("is_lent", is_boundary_row)
            .filter("is_lent")
            .withColumn("stretch", F.array_remove(nearby_partitions, F.col("stretch")))
            .withColumn("stretch", F.explode("stretch"))
        )
        windowed = add_columns(union_all([partitioned, overlap_rows]), partition_window)
        return windowed.filter(F.isnull("is_lent")).drop("stretch", "is_lent")
