"""Publish landed data for downstream consumers: validated rows and lookup table contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyatlas.operators.landed import latest_rows_by_key
from keyatlas.operators.references import mark_orphan_rows
from keyatlas.schemas import (
    BIGINT,
    COLUMN_ID,
    INT,
    LANDED_ROWS,
    COLUMN_ID_SCHEMA,
    STRING,
    build_schema,
)
from keyatlas.sources.published import PublishedTable

_CHECKED_ROWS_SCHEMA = build_schema(
    LANDED_ROWS, broken_column_ids=ArrayType(INT), verdict=STRING
)
_LOOKUP_ROWS_SCHEMA = build_schema(
    COLUMN_ID_SCHEMA,
    key_value=STRING,
    row_id=BIGINT,
    cells=ArrayType(STRING),
    bucket=INT,
)


class Quarantine:
    """Landed rows stored at ``path``, partitioned by whether they pass the referential integrity check.

    The clean and quarantined partitions come from a single write, so together they hold every row exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(spark, path, _CHECKED_ROWS_SCHEMA)

    def split(self, rows: DataFrame, links: DataFrame) -> None:
        status = F.when(F.isnull("broken_column_ids"), "clean").otherwise("quarantined")
        self.table.replace(
            mark_orphan_rows(links, rows).withColumn("verdict", status),
            partition_by=["verdict"],
        )

    def clean(self) -> DataFrame:
        return (
            self.table.read()
            .filter(F.col("verdict") == "clean")
            .select(LANDED_ROWS.names)
        )

    def quarantined(self) -> DataFrame:
        return (
            self.table.read().filter(F.col("verdict") == "quarantined").drop("verdict")
        )


class PublishedLookups:
    """The current rows of multiple lookup tables, stored at ``path`` and laid out for single-table reads.

    Partitioning by table would create many small files. Instead, rows are hash-partitioned by ``object_id``
    into ``buckets`` directories and sorted by ``object_id`` within each file. Reading one table scans one
    partition, where Parquet statistics skip the other tables. Readers must use the writer's bucket count.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.table = PublishedTable(spark, path, _LOOKUP_ROWS_SCHEMA)
        self.buckets = buckets

    def publish(self, rows: DataFrame, key_columns: DataFrame) -> None:
        """Overwrite the published data with the latest row for each value of ``key_columns``."""
        latest_rows = latest_rows_by_key(rows, key_columns).withColumn(
            "bucket", self._bucket(F.col("object_id"))
        )
        # Rebalance so that a bucket skewed by one large table is split across as many tasks as needed.
        sorted_rows = latest_rows.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *COLUMN_ID
        )
        self.table.replace(sorted_rows, partition_by=["bucket"])

    def read(self, object_id: int | None = None) -> DataFrame:
        """Read one lookup table, or all of them if ``object_id`` is None."""
        rows = self.table.read()
        if object_id is not None:
            rows = rows.filter(
                (F.col("bucket") == self._bucket(F.lit(object_id)))
                & (F.col("object_id") == object_id)
            )
        return rows.drop("bucket")

    def _bucket(self, object_id: Column) -> Column:
        return F.pmod(F.hash(object_id.cast("long")), self.buckets)
