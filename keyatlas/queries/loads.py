"""Jobs that process profile loads delivered by another site."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators import history
from keyatlas.operators.scoring import score_profile, top_lookups
from keyatlas.operators.upsert import PROFILE_MERGE, build_version_history
from keyatlas.plans.merging import ProfileStore
from keyatlas.queries.common import (
    load_accepted_records,
    load_linked_profile,
    output_folder,
)
from keyatlas.rules import ScoreRules
from keyatlas.schemas import LINKED_PROFILE, SCORED_CATALOG
from keyatlas.scratch import materialize
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable


def stage_profile_records(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append incoming records to the staging table, casting their measures from strings to integers.

    No records are dropped: missing or non-integer measures become null. ``renames`` maps the source's four name
    columns to their names in the staging schema.
    """
    store = ProfileStore(spark, output_folder(spark, output, "profile"))
    inputs = Inputs(spark, folder)
    store.stage(
        (
            spark.read.parquet(inputs.path("profile_loads"))
            if renames
            else inputs["profile_loads"]
        ),
        renames,
    )
    return store.staging.read()


def merge_profile_loads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage incoming loads and upsert them into the stored profile, oldest first.

    A column's ``load_ts`` is only updated when its measures change, so it marks when they took effect.
    Conflicting records within a load are written to ``rejected_records``. A record with a null name never
    matches and is always inserted.
    """
    store = ProfileStore(spark, output_folder(spark, output, "profile"))
    store.stage(Inputs(spark, folder)["profile_loads"])
    return store.merge()


def link_keys(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Link each column of the merged profile to a primary key by name and write the result.

    The ``_pk`` columns are copied from the matched key's row. A primary key links to itself. These columns are
    null if the database has no primary key with the same name.
    """
    table = PublishedTable(
        spark, output_folder(spark, output, "linked_profile"), LINKED_PROFILE
    )
    return table.replace(load_linked_profile(Inputs(spark, folder)))


def score_lookup_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Add five primary key metrics to each row of the linked profile and overwrite the lookup catalog.

    ``pk_lookup_score`` increases with a small table size, many referencing columns, a lookup keyword such as
    "Status" in the name, and high coverage of the key's values. ``rules`` sets the thresholds, keywords and weights.
    """
    table = PublishedTable(
        spark, output_folder(spark, output, "lookup_catalog"), SCORED_CATALOG
    )
    return table.replace(
        score_profile(materialize(load_linked_profile(Inputs(spark, folder))), rules)
    )


def top_lookup_tables(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Return the ``n`` highest-scoring primary keys per database to prioritize for registration.

    ``n_referring_tables`` counts the other tables that link to the key.
    """
    return top_lookups(materialize(load_linked_profile(Inputs(spark, folder))), n)


def validate_profile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize data quality issues per load, to report back to the site that produced it.

    Counts records with missing names, non-integer measures or impossible values, such as more distinct values
    than rows. A column is conflicting if its records differ within a load.
    """
    return history.summarize_load_quality(Inputs(spark, folder)["profile_loads"])


def profile_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each column's measures from the loads.

    Each version is valid from ``valid_from`` up to ``valid_to``, which is null for the current version. For a
    point-in-time profile, select the versions valid at that timestamp.
    """
    return build_version_history(
        load_accepted_records(Inputs(spark, folder)), PROFILE_MERGE
    )


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare consecutive loads of each table to detect source drift early.

    A column's ``drift`` is the first match among ``added``, ``dropped``, ``key_changed``, ``rows_fell`` and
    ``distinct_fell``. Growth is expected and not reported.
    """
    return history.detect_column_drift(
        materialize(load_accepted_records(Inputs(spark, folder)))
    )


def lookup_class_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the loads after which a primary key changed class between STRONG, CANDIDATE and OTHER.

    A class change can create or resolve a gap in the lookup register. It may be caused entirely by other
    columns, such as a new referencing column.
    """
    return history.detect_class_changes(load_accepted_records(Inputs(spark, folder)))


def forecast_table_growth(
    spark: SparkSession, folder: str, days_ahead: float = 30
) -> DataFrame:
    """Forecast each table's row count in ``days_ahead`` days using linear regression over its loads.

    A lookup table that is about to exceed a size threshold will lose its label. Tables with fewer than three
    loads are excluded, and negative forecasts are clamped to zero.
    """
    return history.forecast_growth(
        load_accepted_records(Inputs(spark, folder)), days_ahead
    )
