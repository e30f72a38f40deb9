"""Jobs that compute approximate results when exact counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators import sketches
from keyatlas.operators.linking import links_by_column_name
from keyatlas.operators.similarity import find_nearest_columns
from keyatlas.plans.refresh import GrowthSketches
from keyatlas.queries.common import key_columns, output_folder
from keyatlas.sources.inputs import Inputs


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each key column's distinct count to within about 1%, shuffling only one sketch per column and task.

    Most useful for high-cardinality non-numeric keys such as GUIDs. ``total_rows`` is exact.
    """
    inputs = Inputs(spark, folder)
    return sketches.estimate_profile(inputs["source_rows"], key_columns(inputs))


def approx_distinct_growth(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each key column's approximate distinct count by ingestion week.

    The cardinality of a lookup code levels off, while that of an identifier keeps growing. One sketch is stored
    per column and UTC week. ``running_distinct`` uses only these sketches, so old rows are never rescanned.
    """
    inputs = Inputs(spark, folder)
    sketch_store = GrowthSketches(
        spark, output_folder(spark, output, "weekly_sketches")
    )
    sketch_store.add(inputs["source_rows"], key_columns(inputs))
    return sketch_store.growth()


def approx_link_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Check each name-based link on a sample of about 1,000 values to find those that need full validation.

    ``approx_containment`` is the fraction of the column's distinct values present in the referenced key. It is
    exact for columns with fewer distinct values than the sample size.
    """
    inputs = Inputs(spark, folder)
    return sketches.estimate_containment(
        links_by_column_name(inputs.catalog), inputs["source_rows"]
    )


def approx_heavy_key_values(
    spark: SparkSession, folder: str, min_share: float = 0.2, tolerance: float = 0.02
) -> DataFrame:
    """Find heavy hitters: values that occur in more than ``min_share`` of a key column's non-null rows.

    These skewed values need salting in joins. A fixed-size sketch finds all of them and reports no value more
    than ``tolerance`` below the threshold.
    """
    inputs = Inputs(spark, folder)
    return sketches.find_heavy_hitters(
        inputs["source_rows"], key_columns(inputs), min_share, tolerance
    )


def approx_table_size_quantiles(
    spark: SparkSession, folder: str, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate table size percentiles per database to help set the SMALL and MEDIUM thresholds.

    ``approx_rows`` is the row count of an actual table near the percentile ``percent``. Tables without statistics
    are excluded.
    """
    return sketches.size_quantiles(Inputs(spark, folder).catalog, percents)


def approx_nearest_key_column(
    spark: SparkSession, folder: str, min_values: int = 20
) -> DataFrame:
    """Match each key column to the most similar key column in another table, across schemas and databases.

    Columns with overlapping values may be the same key under different names. ``similarity`` is the estimated
    Jaccard similarity. A column needs at least ``min_values`` distinct values and a match scoring at least 0.5.
    """
    inputs = Inputs(spark, folder)
    return find_nearest_columns(inputs["source_rows"], key_columns(inputs), min_values)
