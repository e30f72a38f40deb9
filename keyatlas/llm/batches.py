"""Helpers for running NumPy code on size-limited Arrow batches and collecting bounded training samples."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyatlas.functions.compare import hash_fraction
from keyatlas.operators.frames import with_column_computed_once

SLICE_BYTES = 1 << 19
# Batches can reach 64 MB by default, and each task holds several copies off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2_000_000
_ROW_BYTES = 64
_EXTRA_SAMPLE_ROWS = 100

Compute = Callable[[pa.Array], Mapping[str, Any]]


def slices(batch: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``batch`` at row boundaries into slices of about ``target_size`` bytes or list elements.

    Structs are sized by their first field.
    """
    values = batch.field(0) if pa.types.is_struct(batch.type) else batch
    row_sizes = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values)
    cumulative_sizes = np.cumsum(
        row_sizes.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // target_size, prepend=-1))
    for start, n_rows in zip(starts, np.diff(starts, append=len(batch)), strict=True):
        yield batch.slice(start, n_rows)


def configure_small_batches(df: DataFrame) -> DataFrame:
    """Set a small Arrow batch size on the DataFrame's session, unless one is already configured."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any with the same names."""
    temp_col = unused_name(df, "_record")
    df = with_column_computed_once(df, temp_col, struct_expr)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def with_computed(
    df: DataFrame, input_col: Column, compute: Compute, schema: str
) -> DataFrame:
    """Apply ``compute`` to each slice of ``input_col`` and add the results as columns, without a shuffle.

    ``compute`` must return a mapping from each column name in ``schema`` to its values.
    """
    return with_computed_per_task(df, input_col, lambda: nullcontext(compute), schema)


def with_computed_per_task(
    df: DataFrame,
    input_col: Column,
    setup: Callable[[], AbstractContextManager[Compute]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``with_computed``, with per-task setup and teardown via the context manager returned by ``setup``."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with setup() as compute:
            for batch in batches:
                for batch_slice in slices(batch, slice_bytes):
                    columns = compute(batch_slice)
                    yield pa.StructArray.from_arrays(
                        [pa.array(columns[f.name], f.type) for f in fields],
                        fields=fields,
                    )
        pa.default_memory_pool().release_unused()

    return with_struct_fields(
        configure_small_batches(df),
        F.arrow_udf(compute_columns, result_type)(input_col),
    )


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows, sampled and ordered by hash so the result is independent of partitioning.

    A pre-filter sends only about twice that many rows to the final top-k task, regardless of the partition count.
    """
    sample_key = hash_fraction(F.struct(*df.columns))
    candidates = df.where(sample_key * df.count() < 2 * max_rows + _EXTRA_SAMPLE_ROWS)
    return candidates.orderBy(sample_key).limit(max_rows).toArrow().combine_chunks()
