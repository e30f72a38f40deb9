"""Classify key columns from their values alone, and cluster columns by value distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.learning.classifier import feature_array, predict, train
from keyatlas.operators.catalog import CatalogViews, flag_primary_keys
from keyatlas.operators.landed import column_stats, reduce_values, value_counts
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize
from keyatlas.session import run_concurrently
from keyatlas.tasks import small_tasks

# Each pattern yields one feature: the fraction of a column's distinct values that match it.
_VALUE_PATTERNS = {
    "integer": r"^-?\d+$",
    "fraction": r"^-?\d*\.\d+$",
    "date": r"^\d{4}-\d\d-\d\d",
    "guid": r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "code": r"^\p{Lu}[\p{Lu}\d_-]* *$",
    "words": r"\p{Ll}{2}",
    "flag": r"^[01]$",
    "multiple_of_five": r"^\d*[05]$",
}
_RATIO_COLUMNS = ("null_share", "distinct_share", "top_share")


def value_features(rows_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Compute ``features`` from values alone for each column with at least one non-null value."""
    value, n_rows = F.col("value"), F.col("n_rows")
    numeric_value = F.when(value.rlike(r"^-?\d{1,18}$"), value.try_cast("double"))
    positive_value = F.when(numeric_value > 0, numeric_value)

    def compute_stats(values_df: DataFrame) -> DataFrame:
        per_column = value_counts(values_df).groupBy(*COLUMN_ID)
        return per_column.agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(value.isNotNull(), n_rows)).alias("n_present"),
            F.max(F.when(value.isNotNull(), n_rows)).alias("top_count"),
            F.count(value).alias("n_distinct"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(positive_value).alias("lowest"),
            F.max(positive_value).alias("highest"),
            F.max(value == "0").alias("has_zero"),
            F.max(value.isin("-1", "")).alias("has_stand_in"),
            *(
                F.count_if(value.rlike(pattern)).alias(name)
                for name, pattern in _VALUE_PATTERNS.items()
            ),
        )

    stats_df = reduce_values(rows_df, columns_df, compute_stats).filter(
        F.col("n_distinct") > 0
    )
    return stats_df.select(*COLUMN_ID, feature_array(_features()))


def _features() -> list[Column]:
    n_distinct = F.col("n_distinct")
    n_non_null = F.col("n_present")
    distinct_ratio = n_distinct / n_non_null
    return [
        n_non_null / F.col("n_rows"),
        n_non_null == F.col("n_rows"),
        distinct_ratio,
        distinct_ratio * F.col("integer") / n_distinct,
        F.col("top_count") / n_non_null,
        F.log(n_distinct),
        F.log(n_non_null),
        F.log1p("max_length"),
        F.col("min_length") == F.col("max_length"),
        F.log1p("lowest"),
        F.log1p("highest"),
        F.log(n_distinct / (F.col("highest") - F.col("lowest") + 1)),
        F.col("has_zero"),
        F.col("has_stand_in"),
        *(F.col(name) / n_distinct for name in _VALUE_PATTERNS),
    ]


def learn_keys(
    catalog: CatalogViews, rows_df: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return each populated column's predicted ``probability`` of being a key and its catalog label, ``is_key``.

    A key column is part of a primary key or a declared foreign key. Columns matching ``is_held_out`` are
    excluded from training.
    """
    columns_df = catalog.read("cat_columns").join(catalog.tables, "object_id")
    is_key = (F.col("is_pk") == 1) | F.isnotnull("ref_object_id")
    with small_tasks(rows_df.sparkSession, rows_df):
        # Force a sort-merge join: both sides have one row per column and compress so well that Spark would
        # otherwise broadcast millions of rows.
        examples_df = materialize(
            flag_primary_keys(columns_df, catalog.primary_key_members)
            .join(value_features(rows_df, columns_df).hint("merge"), list(COLUMN_ID))
            .select(
                *COLUMN_ID,
                is_key.alias("is_key"),
                is_held_out.alias("held_out"),
                "features",
            )
        )
    return predict(
        train(
            examples_df.filter(~F.col("held_out")), F.col("is_key"), len(_features())
        ),
        examples_df,
    )


def cluster_columns(
    rows_df: DataFrame, columns_df: DataFrame, n_clusters: int, n_init: int = 3
) -> DataFrame:
    """Return each populated column's null, distinct and top-value ratios, and its k-means cluster based on them.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is used. Each run caches
    a task's input at many times its stored size, so fitting uses small tasks, as the aggregation does.
    """
    n_non_null = F.col("n_rows") - F.col("n_null")
    with small_tasks(rows_df.sparkSession, rows_df):
        ratios_df = materialize(
            column_stats(rows_df, columns_df)
            .filter(n_non_null > 0)
            .select(
                *COLUMN_ID,
                (F.col("n_null") / F.col("n_rows")).alias("null_share"),
                (F.col("n_distinct") / n_non_null).alias("distinct_share"),
                (F.col("top_count") / n_non_null).alias("top_share"),
            )
        )
        if n_clusters < 2 or ratios_df.isEmpty():
            return ratios_df.withColumn("cluster_id", F.lit(0))
        features_df = ratios_df.withColumn(
            "features", array_to_vector(F.array(*_RATIO_COLUMNS))
        )
        estimators = [
            KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-3)
            for seed in range(n_init)
        ]
        models = run_concurrently(
            features_df.sparkSession,
            (partial(kmeans.fit, features_df) for kmeans in estimators),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("cluster_id")
        .transform(features_df)
        .drop("features")
    )
