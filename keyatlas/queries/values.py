"""Jobs that compute exact statistics over the landed rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.operators import landed
from keyatlas.operators.register import registered_columns
from keyatlas.plans.publishing import PublishedLookups
from keyatlas.plans.refresh import refresh_counts
from keyatlas.queries.common import key_columns, output_folder
from keyatlas.sources.inputs import Inputs

FIRST_COUNT_CUTOFF = datetime(2025, 2, 22, tzinfo=UTC)


def preview_table_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each table by landing time, including tables missing from the catalog."""
    return landed.first_rows(Inputs(spark, folder)["source_rows"], n)


def column_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column with landed rows, regardless of name, to detect empty, constant and oversized columns.

    All counts are exact. Lengths are in characters, and ``top_count`` is the count of the most frequent value.
    """
    inputs = Inputs(spark, folder)
    return landed.column_stats(inputs["source_rows"], inputs["cat_columns"])


def top_key_values(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Return the ``n`` most frequent values of each key column with their ``share`` of its non-null rows.

    A large share indicates join skew or a sentinel value, such as -1 for unknown.
    """
    inputs = Inputs(spark, folder)
    return landed.top_values(inputs["source_rows"], key_columns(inputs), n)


def distinct_counts_source_collation(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct key values both exactly and ignoring case and trailing spaces, as SQL Server typically does.

    If the counts differ, some keys that are equal under the source collation would not match in a Spark join.
    """
    inputs = Inputs(spark, folder)
    return landed.collated_distinct_counts(inputs["source_rows"], key_columns(inputs))


def refresh_changed_tables(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_cutoff: datetime | None = FIRST_COUNT_CUTOFF,
) -> DataFrame:
    """Refresh the stored row and distinct counts, skipping tables with no newly landed rows.

    ``recounted`` marks the refreshed tables. If ``first_cutoff`` is set, baseline counts are first computed from
    the rows that landed before it. Otherwise the baseline is the previous run's result in ``output``.
    """
    inputs = Inputs(spark, folder)
    path = output_folder(spark, output, "key_counts")
    if first_cutoff:
        refresh_counts(key_columns(inputs), inputs["source_rows"], path, first_cutoff)
    return refresh_counts(key_columns(inputs), inputs["source_rows"], path).drop(
        "counted_before"
    )


def extract_lookup_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the latest row per code for each lookup table that has a filled register entry.

    Downstream consumers join to this copy. ``PublishedLookups`` can read one table without scanning the
    others. A rerun overwrites all tables.
    """
    inputs = Inputs(spark, folder)
    filled_entries_df = inputs["lookup_register"].filter(F.isnotnull("data_to_add"))
    published_lookups = PublishedLookups(
        spark, output_folder(spark, output, "lookup_tables")
    )
    published_lookups.publish(
        inputs["source_rows"], registered_columns(filled_entries_df, inputs.catalog)
    )
    return published_lookups.read()
