"""Machine learning jobs. Supervised jobs hold out every fifth schema from training and score all schemas."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keyatlas.learning.anomalies import find_anomalous_counts
from keyatlas.learning.classifier import is_held_out_schema
from keyatlas.learning.key_columns import cluster_columns, learn_keys
from keyatlas.learning.link_targets import learn_targets
from keyatlas.learning.lookup_score import learn_lookup_tables
from keyatlas.queries.common import load_accepted_records, key_columns, output_folder
from keyatlas.sources.inputs import Inputs


def learn_lookup_score(
    spark: SparkSession, folder: str, output: str | None = None, hold_out_every: int = 5
) -> DataFrame:
    """Train a classifier with the lookup register as labels, save it under ``output``, and score all tables.

    Features come from the catalog only: sizes, columns, names and fan-in. A table that is not ``registered``
    but has a high ``probability`` is likely an overlooked lookup table.
    """
    inputs = Inputs(spark, folder)
    model_path = f"{output_folder(spark, output, 'lookup_score')}/model-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    return learn_lookup_tables(
        inputs.catalog,
        inputs["lookup_register"],
        is_held_out_schema(hold_out_every),
        model_path,
    )


def learn_link_targets(
    spark: SparkSession, folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict the table each column references, using declared foreign keys as training labels.

    Features include names, types and value overlap, so columns like ``OriginDockId`` and ``DockRef`` also match.
    ``predicted_object_id`` and ``confidence`` are null if there is no likely target.
    """
    inputs = Inputs(spark, folder)
    return learn_targets(
        inputs.catalog, inputs["source_rows"], is_held_out_schema(hold_out_every)
    )


def learn_key_columns(
    spark: SparkSession, folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict the ``probability`` that each populated column is a key, using only value-based features.

    Declared primary and foreign keys are the training labels. A likely key whose name does not end in "id" is
    missing from the profile.
    """
    inputs = Inputs(spark, folder)
    return learn_keys(
        inputs.catalog, inputs["source_rows"], is_held_out_schema(hold_out_every)
    )


def cluster_column_profiles(
    spark: SparkSession, folder: str, n_clusters: int = 5
) -> DataFrame:
    """Group key columns into up to ``n_clusters`` clusters by their null, distinct and top-value ratios.

    Unique identifiers, low-cardinality codes, sparse columns and constant columns each need different handling.
    Clustering uses k-means, and cluster IDs are arbitrary.
    """
    inputs = Inputs(spark, folder)
    return cluster_columns(inputs["source_rows"], key_columns(inputs), n_clusters)


def detect_profile_anomalies(
    spark: SparkSession, folder: str, max_deviation: float = 6.0
) -> DataFrame:
    """Flag measures that deviate sharply from a column's trend, such as those of a table profiled mid-reload.

    Each load is compared only with earlier loads, so it can be blocked before the merge. Each row gives the
    ``observed`` and ``expected`` count, and whether it ``fell``, ``jumped`` or is ``negative``.
    """
    return find_anomalous_counts(
        load_accepted_records(Inputs(spark, folder)), max_deviation
    )
