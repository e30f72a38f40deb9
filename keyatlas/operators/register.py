"""Reconcile a lookup catalog with the manually maintained register of lookup keys."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import all_present, is_true
from keyatlas.functions.names import backticked, qualified_name
from keyatlas.operators.catalog import CatalogViews, column_inventory
from keyatlas.operators.frames import repeat_rows, union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.scoring import CANDIDATE, meets_score_cutoff
from keyatlas.schemas import COLUMN_ID, COLUMN_NAMES, POINTER, REGISTER, REGISTER_NAMES

log = logging.getLogger(__name__)

# The prefixes of the two log lines that monitoring watches for.
ALERT_PREFIX = "LOOKUP_CANDIDATES_MISSING_DATA: "
NO_GAPS_PREFIX = "LOOKUP_CANDIDATES_CHECK: "
_SEPARATOR = ", "


def match_key(name_columns: Sequence[str], exact: bool = False) -> Column:
    """Build the struct join ``key`` from a four-part name, lowercased unless ``exact``; null if any part is null."""
    parts = (F.col(name) if exact else F.lower(name) for name in name_columns)
    key = F.struct(
        *(part.alias(name) for part, name in zip(parts, COLUMN_NAMES, strict=True))
    )
    return F.when(all_present(name_columns), key).alias("key")


def conform_register(
    register: DataFrame, payload_column: str = "data_to_add"
) -> DataFrame:
    """Conform the register to its declared schema, renaming ``payload_column`` to ``data_to_add``."""
    return register.select(
        *REGISTER_NAMES, F.col(backticked(payload_column)).alias("data_to_add")
    ).to(REGISTER)


def register_keys(register: DataFrame, exact: bool = False) -> DataFrame:
    """Count the filled (``n_filled``) and unfilled (``n_open``) entries for each registered ``key``."""
    return (
        register.filter(all_present(REGISTER_NAMES))
        .groupBy(match_key(REGISTER_NAMES, exact))
        .agg(
            F.count("data_to_add").alias("n_filled"),
            F.count_if(F.isnull("data_to_add")).alias("n_open"),
        )
    )


def _is_candidate(classes: Iterable[str] = (CANDIDATE,)) -> Column:
    return F.col("lookup_class").isin(*classes) & (F.col("is_pk_pk") == 1)


def select_candidates(
    catalog: DataFrame, classes: Iterable[str] = (CANDIDATE,)
) -> DataFrame:
    """Return the four-part name of the key referenced by each catalog row in ``classes``, keeping duplicates."""
    return catalog.filter(_is_candidate(classes)).select(*POINTER).toDF(*COLUMN_NAMES)


def find_gaps(
    candidates: DataFrame, register: DataFrame, exact: bool = False
) -> DataFrame:
    """Return one row per unregistered candidate and one per unfilled register entry of a candidate.

    An unfilled entry is reported even if the key also has a filled one. An empty string counts as filled.
    """
    keyed = candidates.select(*COLUMN_NAMES, match_key(COLUMN_NAMES, exact))
    joined = join_lookup(keyed, register_keys(register, exact), ["key"], "left").fillna(
        {"n_open": 1}
    )
    return repeat_rows(joined, "n_open").select(
        *COLUMN_NAMES, F.lit(None).cast("string").alias("data_to_add")
    )


def summarize_gaps(catalog: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per ``find_gaps`` key, with its referencing ``n_columns``, top score and unfilled entry count.

    Keys are grouped case-insensitively and shown in the variant that sorts first. A key with a null name part is
    marked ``is_partial``: the references to it must be fixed before it can be registered.
    """
    keys = (
        catalog.filter(_is_candidate())
        .groupBy(*map(F.lower, POINTER))
        .agg(
            F.min(F.struct(*POINTER)).alias("spelling"),
            F.count_distinct(*COLUMN_NAMES).alias("n_columns"),
            F.max("pk_lookup_score").alias("pk_lookup_score"),
        )
        .select("spelling.*", "n_columns", "pk_lookup_score")
        .withColumnsRenamed(dict(zip(POINTER, COLUMN_NAMES, strict=True)))
    )
    keyed = keys.select("*", match_key(COLUMN_NAMES))
    return (
        join_lookup(
            keyed, register_keys(register), ["key"], "left", spread_by=COLUMN_NAMES
        )
        .filter(~F.col("n_open").eqNullSafe(0))
        .select(
            *keys.columns,
            F.zeroifnull("n_open").alias("n_open_entries"),
            F.isnull("key").alias("is_partial")
        )
    )


def build_alert_message(gaps: DataFrame) -> DataFrame:
    """Build the alert message from the sorted qualified names of all gaps. Return no rows if there are no gaps.

    The message has to be built in a single task, so only the distinct names and their counts are sent to it.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("name", F.col("count").cast("int").alias("times")))
    )
    names = F.flatten(
        F.transform(
            "entries", lambda entry: F.array_repeat(entry["name"], entry["times"])
        )
    )
    return (
        gaps.groupBy(qualified_name(COLUMN_NAMES).alias("name"))
        .count()
        .agg(entries.alias("entries"))
        .filter(F.size("entries") > 0)
        .select(
            F.concat(F.lit(ALERT_PREFIX), F.array_join(names, _SEPARATOR)).alias(
                "message"
            )
        )
    )


def log_alert(gaps: DataFrame) -> DataFrame:
    """Log the full alert as one error line, or an info line if there are no ``gaps``. Return the alert DataFrame."""
    alert = build_alert_message(gaps).toArrow()
    if len(alert):
        log.error("%s", alert["message"][0].as_py())
    else:
        log.info("%severy candidate is registered and filled in.", NO_GAPS_PREFIX)
    return gaps.sparkSession.createDataFrame(alert, "message string")


def build_missing_entries(candidates: DataFrame, register: DataFrame) -> DataFrame:
    """Build an unfilled entry for each unregistered candidate key, using the case variant that sorts first."""
    entry_name = F.struct(
        *(
            F.col(source).alias(target)
            for source, target in zip(COLUMN_NAMES, REGISTER_NAMES, strict=True)
        )
    )
    return (
        candidates.filter(all_present(COLUMN_NAMES))
        .groupBy(match_key(COLUMN_NAMES))
        .agg(F.min(entry_name).alias("spelling"))
        .join(register_keys(register), "key", "anti")
        .select("spelling.*", F.lit(None).cast("string").alias("data_to_add"))
    )


def registered_columns(register: DataFrame, catalog: CatalogViews) -> DataFrame:
    """Return the ``object_id``, ``column_id`` and ``table_name`` of each catalog column listed in ``register``."""
    columns = catalog.read("cat_columns").join(catalog.tables, "object_id")
    keyed = columns.select(*COLUMN_ID, "table_name", match_key(COLUMN_NAMES))
    return keyed.join(register_keys(register), "key", "semi").drop("key")


def audit_entries(
    register: DataFrame, catalog: CatalogViews, lookup_catalog: DataFrame
) -> DataFrame:
    """Validate each register entry against both catalogs, adding its ``status`` and the ``n_entries`` for its key."""
    entries = register.select(*REGISTER.names, match_key(REGISTER_NAMES))
    key_sources = [
        column_inventory(catalog).select(
            match_key(COLUMN_NAMES), F.isnotnull("pk_ordinal").alias("is_key")
        ),
        lookup_catalog.select(
            match_key(COLUMN_NAMES), is_true(F.col("is_pk") == 1).alias("is_key")
        ),
        entries.select("key"),
    ]
    keys = (
        union_all(key_sources)
        .groupBy("key")
        .agg(
            F.max("is_key").alias("is_key"),
            F.count_if(F.isnull("is_key")).alias("n_entries"),
        )
    )
    status = (
        F.when(F.isnull("key"), "incomplete")
        .when(F.isnull("is_key"), "unknown")
        .when(~F.col("is_key"), "not_key")
        .when(F.isnull("data_to_add"), "unfilled")
        .otherwise("ok")
    )
    return join_lookup(entries, keys, ["key"], "left").select(
        *REGISTER.names, status.alias("status"), "n_entries"
    )


def flagged_names(catalog: DataFrame) -> DataFrame:
    """Return the distinct qualified names of flagged lookup keys as ``line``, replacing line breaks with spaces."""
    line = F.translate(qualified_name(POINTER), "\r\n", "  ")
    return (
        catalog.filter(F.col("is_lookup_flag") & all_present(POINTER))
        .select(line.alias("line"))
        .distinct()
    )


def evaluate_cutoffs(
    catalog: DataFrame, register: DataFrame, cutoff_percents: Iterable[int]
) -> DataFrame:
    """Compute the lookup flag's precision and recall at each cutoff, using filled register entries as ground truth."""
    keys = (
        catalog.filter(F.col("is_pk") == 1)
        .select(*COLUMN_NAMES, "pk_num_fk_columns", "pk_size_class", "pk_lookup_score")
        .distinct()
        .select("*", match_key(COLUMN_NAMES))
        .join(register_keys(register), "key", "left")
    )
    is_registered = is_true(F.col("n_filled") > 0)

    def count_flagged(percent: int) -> Column:
        is_flagged = meets_score_cutoff(percent / 100)
        return F.struct(
            F.lit(percent).alias("cutoff_percent"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(is_flagged & is_registered).alias("n_confirmed"),
        )

    return (
        keys.agg(
            F.array(*map(count_flagged, cutoff_percents)).alias("outcomes"),
            F.count_if(is_registered).alias("n_registered"),
        )
        .select(F.inline("outcomes"), "n_registered")
        .withColumn("flag_precision", F.try_divide("n_confirmed", "n_flagged"))
        .withColumn("flag_recall", F.try_divide("n_confirmed", "n_registered"))
        .drop("n_registered")
    )
