"""Text and JSON Lines exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyatlas.operators.frames import literal_frame
from keyatlas.operators.joins import join_lookup
from keyatlas.schemas import BIGINT, STRING, build_schema
from keyatlas.sources.published import PublishedTable

_SPLIT_KEYS = ["file_path", "file_block_start"]
_SPLIT_OFFSETS_SCHEMA = build_schema(
    file_path=STRING, file_block_start=BIGINT, lines_before=BIGINT
)


def text_table(spark: SparkSession, path: str) -> PublishedTable:
    return PublishedTable(spark, path, build_schema(line=STRING), "text")


def write_sorted_lines(
    lines_df: DataFrame, path: str, shards: int = 1
) -> PublishedTable:
    """Overwrite the export at ``path`` with the ``line`` column, sorted by code point across ``shards`` files."""
    table = text_table(lines_df.sparkSession, path)
    table.replace(
        lines_df.repartitionByRange(shards, "line").sortWithinPartitions("line")
    )
    return table


def read_numbered_lines(table: PublishedTable) -> DataFrame:
    """Read a text export as ``line_number`` (1-based) and ``line`` columns.

    Lines are numbered within each file split. Only one count per split is collected to compute the offsets.
    """
    lines_df = table.read().select(
        "line",
        *(f"_metadata.{name}" for name in _SPLIT_KEYS),
        F.monotonically_increasing_id().alias("place"),
    )
    offsets, total_lines = [], 0
    for file_path, block_start, line_count in sorted(
        lines_df.groupBy(_SPLIT_KEYS).count().collect()
    ):
        offsets.append((file_path, block_start, total_lines))
        total_lines += line_count
    numbered_df = lines_df.withColumn(
        "place", F.row_number().over(Window.partitionBy(_SPLIT_KEYS).orderBy("place"))
    )
    joined_df = join_lookup(
        numbered_df,
        literal_frame(table.spark, offsets, _SPLIT_OFFSETS_SCHEMA),
        _SPLIT_KEYS,
        spread_by=["place"],
    )
    return joined_df.select(
        (F.col("lines_before") + F.col("place")).alias("line_number"), "line"
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the export at ``path`` with one JSON object per row, and return the rows read back from storage."""
    return PublishedTable(df.sparkSession, path, df.schema, "json").replace(df)
