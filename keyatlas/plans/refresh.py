"""Refresh stored counts incrementally, avoiding a full recount."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from keyatlas.operators.landed import exact_counts
from keyatlas.operators.sketches import (
    distinct_growth,
    merge_weekly_sketches,
    weekly_sketches,
)
from keyatlas.schemas import (
    BIGINT,
    BOOLEAN,
    COLUMN_ID,
    DATE,
    COLUMN_ID_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from keyatlas.scratch import materialize
from keyatlas.sources.tables import IncrementalTable, StoredTable

_COUNTS_SCHEMA = build_schema(
    COLUMN_ID_SCHEMA,
    total_rows=BIGINT,
    distinct_values=BIGINT,
    recounted=BOOLEAN,
    counted_before=TIMESTAMP,
)
_SKETCHES_SCHEMA = build_schema(COLUMN_ID_SCHEMA, week_start=DATE, sketch=BinaryType())


def refresh_counts(
    columns: DataFrame, rows: DataFrame, path: str, cutoff: datetime | None = None
) -> DataFrame:
    """Update and return the exact row and distinct counts of ``columns`` stored at ``path``.

    Counts cover the rows landed before ``cutoff`` (all rows by default), which is stored as the
    ``counted_before`` watermark. The next run counts only new columns and tables with rows landed since the
    watermark, and flags those tables as ``recounted``. The cutoff must not move backwards between runs.
    """
    table = StoredTable(rows.sparkSession, path, _COUNTS_SCHEMA)
    stored = table.read()
    if cutoff:
        rows = rows.filter(F.col("landed_at") < cutoff)
        watermark = F.lit(cutoff)
    else:
        watermark = F.timestamp_micros(
            F.lit(_latest_micros(rows, "landed_at")).cast("long") + 1
        )

    last_watermark = (
        _latest_micros(stored, "counted_before") if table.exists() else None
    )
    new_rows = (
        rows
        if last_watermark is None
        else rows.filter(
            F.col("landed_at") >= F.timestamp_micros(F.lit(last_watermark))
        )
    )
    changed_tables = new_rows.select(
        "object_id", F.lit(True).alias("recounted")
    ).distinct()
    column_status = materialize(
        columns.select(*COLUMN_ID)
        .join(
            stored.select(*COLUMN_ID, "total_rows", "distinct_values"),
            list(COLUMN_ID),
            "left",
        )
        .join(changed_tables, "object_id", "left")
        .fillna({"recounted": False})
    )
    needs_refresh = F.col("recounted") | F.isnull("total_rows")
    stale_columns = column_status.filter(needs_refresh).select(*COLUMN_ID, "recounted")
    merged = column_status.filter(~needs_refresh).unionByName(
        stale_columns.join(exact_counts(rows, stale_columns), list(COLUMN_ID))
    )
    return table.replace(merged.withColumn("counted_before", watermark))


def _latest_micros(df: DataFrame, column: str) -> int | None:
    return df.agg(F.unix_micros(F.max(column))).first()[0]


class GrowthSketches:
    """Weekly cardinality sketches of key columns, stored at ``path``. Rows need not be retained once added."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = IncrementalTable(
            spark, path, _SKETCHES_SCHEMA, merge_weekly_sketches
        )

    def add(self, rows: DataFrame, columns: DataFrame) -> None:
        """Merge ``rows`` into the stored sketches. This is idempotent, so rows can safely be added again."""
        self.table.update(weekly_sketches(rows, columns))

    def growth(self) -> DataFrame:
        """Return weekly and cumulative distinct counts, using only the stored sketches."""
        return distinct_growth(self.table.read())
