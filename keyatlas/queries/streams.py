"""Streaming jobs that process all available data in an input table and then stop.

A rerun with the same ``output`` processes only files added since the previous run. ``state_partitions``
is fixed by the first run, so size it for the expected growth of the state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators.linking import links_by_column_name
from keyatlas.operators.register import registered_columns
from keyatlas.queries.common import key_columns, output_folder
from keyatlas.sources.inputs import Inputs
from keyatlas.streaming import runner
from keyatlas.streaming.alerts import GapAlerts, NewCodes, UnmatchedReferences
from keyatlas.streaming.profiles import KeyCounts, LandingCounts, ProfileFeed
from keyatlas.tasks import get_target_batch_bytes, small_tasks


def stream_profile_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = 8,
) -> DataFrame:
    """Upsert profile records into the stored profile as their files arrive, in any order.

    The result is the same as merging the loads in timestamp order. Duplicates have no effect, and conflicting
    records from the same load are all ignored, even if they arrive far apart.
    """
    job = ProfileFeed(spark, output_folder(spark, output, "profile"), buckets)
    job.start(
        Inputs(spark, folder).stream("profile_loads", files_per_batch)
    ).awaitTermination()
    return job.read()


def stream_key_profile(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update exact row, null and distinct counts for key columns, without rescanning earlier batches."""
    inputs = Inputs(spark, folder)
    job = KeyCounts(spark, output_folder(spark, output, "key_counts"))
    with runner.state_partitions(spark, state_partitions), small_tasks(spark):
        stream_df = inputs.stream(
            "source_rows", files_per_batch, get_target_batch_bytes(spark)
        )
        job.start(stream_df, key_columns(inputs)).awaitTermination()
    return job.read()


def stream_landing_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count total and late-arriving rows per table and source change date (UTC).

    A row is late if it took more than 24 hours to land. Late rows still count toward their change date, which
    shows how long to wait before a day's data is complete.
    """
    job = LandingCounts(spark, output_folder(spark, output, "landing_counts"))
    with runner.state_partitions(spark, state_partitions):
        job.start(
            Inputs(spark, folder).stream("source_rows", files_per_batch)
        ).awaitTermination()
    return job.read()


def stream_new_lookup_codes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append a notification for each new value in a registered lookup column, so mappings can be updated.

    Each value is emitted once, regardless of duplicate or late deliveries.
    """
    inputs = Inputs(spark, folder)
    lookup_columns_df = registered_columns(inputs["lookup_register"], inputs.catalog)
    job = NewCodes(spark, output_folder(spark, output, "new_codes"))
    with runner.state_partitions(spark, state_partitions), small_tasks(spark):
        job.start(
            inputs.stream("source_rows", files_per_batch), lookup_columns_df
        ).awaitTermination()
    return job.read()


def stream_unmatched_references(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
    grace_hours: float = 24,
) -> DataFrame:
    """Maintain a table of foreign key references that have no matching key within ``grace_hours`` of landing.

    A reference can land before its key. It is listed while pending, and stays listed if the key lands after the
    grace period. The result depends only on landing timestamps, not on file order.
    """
    inputs = Inputs(spark, folder)
    job = UnmatchedReferences(
        spark, output_folder(spark, output, "references"), timedelta(hours=grace_hours)
    )
    links_df = links_by_column_name(inputs.catalog)
    with runner.state_partitions(spark, state_partitions), small_tasks(spark):
        job.start(
            inputs.stream("source_rows", files_per_batch), links_df
        ).awaitTermination()
    return job.read()


def stream_gap_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append an alert as a JSON line when an incoming catalog row reveals a new register gap.

    Keys are lowercased for comparison. Alerts are deduplicated by key, including across restarts.
    """
    inputs = Inputs(spark, folder)
    job = GapAlerts(spark, output_folder(spark, output, "gap_alerts"))
    with runner.state_partitions(spark, state_partitions):
        job.start(
            inputs.stream("stored_catalog", files_per_batch), inputs["lookup_register"]
        ).awaitTermination()
    return job.read()
