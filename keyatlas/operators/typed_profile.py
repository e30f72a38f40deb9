"""Profile tables with native column types, such as files and catalog tables."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructType,
    VariantType,
)

from keyatlas.functions.blocks import block_bit, block_number, count_values
from keyatlas.functions.names import backticked, key_fields
from keyatlas.jvm import SPARK_ERRORS
from keyatlas.operators.catalog import flag_primary_keys
from keyatlas.operators.frames import literal_frame, union_all, union_results
from keyatlas.rules import KEY_SUFFIXES
from keyatlas.schemas import (
    BIGINT,
    COLUMN_NAMES,
    INT,
    MEASURES,
    COLUMN_NAME_SCHEMA,
    build_schema,
)
from keyatlas.scratch import materialize
from keyatlas.sources.files import TableName

log = logging.getLogger(__name__)

_COMPLEX_TYPES = (StructType, ArrayType, MapType, VariantType)
_COUNTS_SCHEMA = build_schema(number=INT, total_rows=BIGINT, distinct_values=BIGINT)
_COLUMNS_PER_JOB = 256


class _KeyColumn(NamedTuple):
    """A column to profile. ``number`` is unique across tables. If ``compared_as`` is None, only rows are counted."""

    number: int
    table: TableName
    name: str
    compared_as: DataType | None

    def value(self) -> Column:
        return (
            F.col(backticked(self.name)).cast(self.compared_as)
            if self.compared_as
            else F.lit(None).cast(BIGINT)
        )

    def __str__(self) -> str:
        return ".".join([*self.table, self.name])


def profile_tables(
    tables: Mapping[TableName, DataFrame],
    primary_keys: DataFrame,
    suffixes: Iterable[str] = KEY_SUFFIXES,
) -> DataFrame:
    """Return the four-part name and three profile measures of each key-like column in the tables' schemas.

    ``primary_keys`` holds the four-part names of the declared key columns. Only key columns are read, each
    once, and values are compared in their native type. Non-scalar or unreadable columns are logged and get
    null ``distinct_values``.
    """
    spark = primary_keys.sparkSession
    columns = _find_key_columns(tables, list(suffixes))
    names_df = literal_frame(
        spark,
        [(*c.table, c.name, c.number) for c in columns],
        build_schema(COLUMN_NAME_SCHEMA, number=INT),
    )
    count_dfs = [
        df
        for batch in batched(columns, _COLUMNS_PER_JOB)
        for df in _count_readable_columns(tables, batch)
    ]
    profile_df = names_df.join(
        union_results(spark, count_dfs, _COUNTS_SCHEMA), "number"
    )
    return flag_primary_keys(profile_df, primary_keys, COLUMN_NAMES).select(
        *COLUMN_NAMES, *MEASURES
    )


def _find_key_columns(
    tables: Mapping[TableName, DataFrame], suffixes: Sequence[str]
) -> list[_KeyColumn]:
    columns = []
    for table, df in tables.items():
        for field in key_fields(df.schema, suffixes):
            comparison_type = (
                BIGINT if isinstance(field.dataType, IntegralType) else field.dataType
            )
            column = _KeyColumn(len(columns), table, field.name, comparison_type)
            if isinstance(comparison_type, _COMPLEX_TYPES):
                log.warning("%s is not scalar and gets null distinct_values", column)
                column = column._replace(compared_as=None)
            columns.append(column)
    return columns


def _count_readable_columns(
    tables: Mapping[TableName, DataFrame], columns: Sequence[_KeyColumn]
) -> list[DataFrame]:
    """Compute counts for all columns in one job. On failure, bisect the batch to isolate the failing columns."""
    try:
        return [materialize(_compute_counts(tables, columns))]
    except SPARK_ERRORS as error:
        if midpoint := len(columns) // 2:
            retry_batches = [columns[:midpoint], columns[midpoint:]]
        elif columns[0].compared_as:
            log.error("Counting %s failed with %s", columns[0], type(error).__name__)
            retry_batches = [[columns[0]._replace(compared_as=None)]]
        else:
            raise
    return [
        counts
        for batch in retry_batches
        for counts in _count_readable_columns(tables, batch)
    ]


def _compute_counts(
    tables: Mapping[TableName, DataFrame], columns: Sequence[_KeyColumn]
) -> DataFrame:
    """Compute row and distinct counts per column number. Columns of the same type share a shuffle across tables."""
    columns_by_type = defaultdict(list)
    for column in columns:
        columns_by_type[column.compared_as or BIGINT].append(column)
    block_dfs = [
        _pack_value_blocks(tables, group, data_type)
        for data_type, group in columns_by_type.items()
    ]
    # Add an empty block per column so that columns of empty tables still appear in the result.
    empty_blocks = (
        block_dfs[0]
        .sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit([column.number for column in columns])).alias("number"),
            F.lit(0).alias("mask"),
            F.lit(0).alias("n_rows"),
        )
    )
    is_comparable = F.col("number").isin(
        *(column.number for column in columns if column.compared_as)
    )
    return (
        union_all([*(df.drop("block") for df in block_dfs), empty_blocks])
        .groupBy("number")
        .agg(
            F.sum("n_rows").alias("total_rows"),
            F.when(is_comparable, count_values()).alias("distinct_values"),
        )
    )


def _pack_value_blocks(
    tables: Mapping[TableName, DataFrame],
    columns: Sequence[_KeyColumn],
    data_type: DataType,
) -> DataFrame:
    """Pack the values of same-typed columns into bitmasks, with one row per column ``number`` and ``block``."""
    value = F.col("value")
    block, mask = (
        (block_number(value), block_bit(value))
        if data_type == BIGINT
        else (value, value.isNotNull())
    )
    return (
        union_all(
            _unpivot_columns(tables[table], list(group))
            for table, group in groupby(columns, attrgetter("table"))
        )
        .groupBy("number", block.alias("block"))
        .agg(F.bit_or(mask.cast("long")).alias("mask"), F.count("*").alias("n_rows"))
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[_KeyColumn]) -> DataFrame:
    """Unpivot to one row per input row and column, holding the column's ``number`` and ``value``."""
    values = F.array([column.value() for column in columns])
    column_number = F.get(F.lit([column.number for column in columns]), F.col("place"))
    return df.select(F.posexplode(values).alias("place", "value")).select(
        column_number.alias("number"), "value"
    )
