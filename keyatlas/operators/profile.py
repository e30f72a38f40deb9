"""Build the key profile: the primary key flag, row count and distinct count of each key-like column."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.names import qualified_name
from keyatlas.functions.numbers import whole_number
from keyatlas.operators.catalog import (
    CatalogViews,
    flag_primary_keys,
    select_key_columns,
)
from keyatlas.operators.frames import add_missing_columns, iter_name_lines
from keyatlas.operators.landed import exact_counts
from keyatlas.rules import ProfileRules
from keyatlas.schemas import (
    COLUMN_ID,
    COLUMN_NAMES,
    MEASURES,
    PROFILE,
    STRING,
    build_schema,
)
from keyatlas.scratch import materialize

log = logging.getLogger(__name__)


def key_columns_of(
    tables: DataFrame, catalog: CatalogViews, rules: ProfileRules = ProfileRules()
) -> DataFrame:
    """Return the key-like columns of ``tables`` with ``is_pk`` and the ``total_rows`` from source statistics."""
    columns = select_key_columns(catalog.read("cat_columns"), rules.key_suffixes)
    tables_with_counts = (
        tables
        if "total_rows" in tables.columns
        else tables.join(catalog.sizes, "object_id", "left")
    )
    flagged = flag_primary_keys(
        columns.join(tables_with_counts, "object_id"), catalog.primary_key_members
    )
    return flagged.select(*COLUMN_ID, *COLUMN_NAMES, "type_name", "is_pk", "total_rows")


def distinct_counts(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the exact distinct non-null count for each of ``columns``, in a single scan of the landed ``rows``."""
    return exact_counts(rows, columns).drop("total_rows")


def profile_keys(
    tables: DataFrame,
    catalog: CatalogViews,
    count_distinct: Callable[[DataFrame], DataFrame],
    rules: ProfileRules = ProfileRules(),
) -> DataFrame:
    """Return the four-part name and three measures of each key-like column in ``tables``.

    ``count_distinct`` returns ``distinct_values`` for the columns passed to it, like ``distinct_counts``.
    Columns that cannot be counted are logged and returned with null ``distinct_values``.
    """
    columns = materialize(key_columns_of(tables, catalog, rules))
    is_uncountable = F.col("type_name").isin(*rules.uncountable_types)
    for names in iter_name_lines(
        columns.filter(is_uncountable), qualified_name(COLUMN_NAMES)
    ):
        log.warning(
            "These columns cannot be counted and get null distinct_values: %s", names
        )
    counts = count_distinct(columns.filter(~is_uncountable))
    return columns.join(counts, list(COLUMN_ID), "left").select(
        *COLUMN_NAMES, *MEASURES
    )


def with_load_timestamp(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add ``load_ts`` as a literal that is constant across rows and recomputations. Defaults to the current time."""
    return df.withColumn("load_ts", F.lit(load_time or datetime.now(UTC)))


def conform_profile(
    df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform external measurements to the profile schema, with one output row per input row.

    ``column_mapping`` maps source column names to profile column names. Measures are parsed with
    ``whole_number``, and missing measures are null.
    """
    df = df.withColumnsRenamed(dict(column_mapping or {}))
    df = add_missing_columns(df, build_schema(**dict.fromkeys(MEASURES, STRING)))
    return df.withColumns({name: whole_number(F.col(name)) for name in MEASURES}).to(
        PROFILE
    )
