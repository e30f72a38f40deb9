"""Quality labels and a deterministic train/test split of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag 25% of documents as the test set. The split depends only on the id, so all jobs and tools agree on it."""
    return (F.crc32(F.col(id_col).cast("string")) % 4).eqNullSafe(2)


def with_quality_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join ``df`` on ``doc_id`` to labels with a ``quality`` of 0 or 1, using the lowest label per document."""
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    return df.join(
        valid_labels.groupBy("doc_id").agg(
            F.min("quality").cast("int").alias("quality")
        ),
        "doc_id",
    )
