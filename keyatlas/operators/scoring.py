"""Score how likely each primary key is to belong to a lookup table, producing five metrics, a flag and a class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import all_present, any_of, is_true
from keyatlas.operators.frames import add_missing_columns, top_per_group
from keyatlas.operators.joins import join_lookup
from keyatlas.rules import SCORE_DECIMALS, LabelRules, ScoreRules
from keyatlas.schemas import COLUMN_NAMES, LABELS, METRICS, POINTER

SMALL, MEDIUM, LARGE = "SMALL", "MEDIUM", "LARGE"
STRONG = "STRONG"
CANDIDATE = "CANDIDATE"
OTHER = "OTHER"


def size_class(total_rows: Column, rules: ScoreRules) -> Column:
    return (
        F.when(total_rows <= rules.small_max_rows, SMALL)
        .when(total_rows <= rules.medium_max_rows, MEDIUM)
        .when(total_rows.isNotNull(), LARGE)
    )


def name_score(table_name: Column, rules: ScoreRules) -> Column:
    """Return 1 if the table name contains a keyword typical of lookup tables, otherwise 0."""
    return any_of(
        F.lower(table_name).contains(word.lower()) for word in rules.name_words
    ).cast("long")


def lookup_score(rules: ScoreRules) -> Column:
    """Compute the weighted sum of the other four metrics, each capped at 1. Null metrics count as 0."""
    cap = F.lit(1.0)
    return (
        rules.size_weight * is_true(F.col("pk_size_class") == SMALL).cast("double")
        + rules.fan_in_weight
        * F.least(cap, F.log10(1 + F.zeroifnull("pk_num_fk_columns")))
        + rules.name_weight * F.zeroifnull("pk_name_score")
        + rules.ratio_weight * F.least(cap, F.zeroifnull("pk_avg_fk_ratio"))
    )


def key_metrics(
    profile: DataFrame, rules: ScoreRules = ScoreRules(), within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per primary key of a linked profile, with its ``POINTER`` columns and five metrics.

    Fan-in is the number of columns linked to the key, including the key itself. The ratio is their mean distinct
    count divided by the key's. Counts are summed as exact decimals, so the ratio does not depend on row order.
    """
    mean_distinct = F.try_divide(
        F.sum(F.col("distinct_values").cast("decimal(28,0)")).cast("double"),
        F.count("distinct_values"),
    )
    return (
        profile.filter(all_present(POINTER))
        .groupBy(*within, *POINTER)
        .agg(
            F.count("*").alias("pk_num_fk_columns"),
            size_class(F.max("total_rows_pk"), rules).alias("pk_size_class"),
            name_score(F.col("table_name_pk"), rules).alias("pk_name_score"),
            F.try_divide(mean_distinct, F.max("distinct_values_pk")).alias(
                "pk_avg_fk_ratio"
            ),
        )
        .withColumn("pk_lookup_score", lookup_score(rules))
    )


def score_profile(profile: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Add the referenced key's metrics to each row of a linked profile. Unlinked rows get nulls."""
    scored = join_lookup(
        profile.drop(*METRICS),
        key_metrics(profile, rules),
        POINTER,
        "left",
        spread_by=COLUMN_NAMES,
    )
    return scored.select(*dict.fromkeys([*profile.columns, *METRICS]))


def meets_score_cutoff(cutoff: float, decimals: int | None = None) -> Column:
    """Check if a row describes a referenced, small or medium table that scores at least ``cutoff``. Never null."""
    score = (
        F.col("pk_lookup_score")
        if decimals is None
        else F.round("pk_lookup_score", decimals)
    )
    is_eligible = (F.col("pk_num_fk_columns") >= 1) & F.col("pk_size_class").isin(
        SMALL, MEDIUM
    )
    # Spark sorts NaN above every number.
    return is_true(is_eligible & ~F.isnan(score) & (score >= cutoff))


def label_lookups(catalog: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Set ``is_lookup_flag`` and ``lookup_class`` on every row, adding the columns if they are missing.

    The labels describe the referenced table, so referencing columns carry them too.
    """
    references_pk = is_true(F.col("is_pk_pk") == 1)

    def is_lookup_at(cutoff: float) -> Column:
        return references_pk & meets_score_cutoff(cutoff, rules.decimals)

    lookup_class = F.when(is_lookup_at(rules.strong_score), STRONG).when(
        is_lookup_at(rules.candidate_score), CANDIDATE
    )
    return add_missing_columns(catalog, LABELS).withColumns(
        {
            "is_lookup_flag": is_lookup_at(rules.flag_score),
            "lookup_class": lookup_class.otherwise(OTHER),
        }
    )


def top_lookups(
    profile: DataFrame, n: int, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Return the top ``n`` primary keys by score per database, with the number of other tables referencing each."""
    in_other_table = (F.col("schema_name") != F.col("schema_name_pk")) | (
        F.col("table_name") != F.col("table_name_pk")
    )
    referencing_table_counts = (
        profile.filter(in_other_table)
        .groupBy(*POINTER)
        .agg(F.count_distinct("schema_name", "table_name").alias("n_referring_tables"))
    )
    sort_order = [
        F.round("pk_lookup_score", SCORE_DECIMALS).desc(),
        F.desc("pk_num_fk_columns"),
        *POINTER[1:],
    ]
    return (
        top_per_group(key_metrics(profile, rules), POINTER[:1], sort_order, n)
        .join(referencing_table_counts, list(POINTER), "left")
        .withColumnsRenamed(dict(zip(POINTER, COLUMN_NAMES, strict=True)))
        .select(
            "database_name",
            "position",
            *COLUMN_NAMES[1:],
            "pk_lookup_score",
            "n_referring_tables"
        )
        .fillna({"n_referring_tables": 0})
    )
