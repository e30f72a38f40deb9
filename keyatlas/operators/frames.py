"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_COPIES_PER_ARRAY = 10_000
_NAMES_PER_LINE = 200


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .where("false")
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_results(
    spark: SparkSession, frames: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Like ``union_all``, but the result has the columns of ``schema`` even if ``frames`` is empty."""
    return union_all([empty_frame(spark, schema), *frames])


def add_missing_columns(frame: DataFrame, schema: StructType) -> DataFrame:
    """Add a null column for each field of ``schema`` that is missing from ``frame``."""
    existing_names = {name.lower() for name in frame.columns}
    return frame.withColumns(
        {
            f.name: F.lit(None).cast(f.dataType)
            for f in schema
            if f.name.lower() not in existing_names
        }
    )


def update_where(
    frame: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update matching rows. As in SQL UPDATE, ``condition`` and ``values`` are evaluated against the original row."""
    return frame.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit in every map task before the shuffle, so a skewed group shuffles only ``n`` rows
    per task. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("position", position).where(F.col("position") <= n)


def with_column_computed_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, wrapped in a generator so the optimizer does not inline it into every filter on it."""
    return frame.withColumn(name, F.explode(F.array(value)))


def repeat_rows(frame: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Exploding in two steps bounds the array size."""
    starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_COPIES_PER_ARRAY))
    copies = F.sequence(
        F.col("_start"),
        F.least(F.col(count_col), F.col("_start") + _COPIES_PER_ARRAY - 1),
    )
    return (
        frame.where(F.col(count_col) > 0)
        .withColumn("_start", F.explode(starts))
        .withColumn("_copy", F.explode(copies))
        .drop(count_col, "_start", "_copy")
    )


def iter_name_lines(frame: DataFrame, name: Column) -> Iterator[str]:
    """Yield comma-separated batches of ``name`` values for logging, fetching one sorted partition at a time."""
    names = (
        frame.select(name.alias("name")).sortWithinPartitions("name").toLocalIterator()
    )
    for batch in batched(names, _NAMES_PER_LINE):
        yield ", ".join(row["name"] for row in batch)
