"""Analyze a profile's load history for data quality, drift, growth and lookup class changes.

Windows are partitioned by column or table, after reducing the data to one row per load. Very long
histories are split further into time ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from keyatlas.functions.compare import all_present, any_of
from keyatlas.functions.numbers import whole_number
from keyatlas.functions.times import epoch_days
from keyatlas.operators.joins import join_lookup, prefilter_by_keys
from keyatlas.operators.linking import link_profile
from keyatlas.operators.ordering import Timelines, with_row_numbers
from keyatlas.operators.scoring import key_metrics, label_lookups
from keyatlas.operators.upsert import (
    PROFILE_MERGE,
    has_conflicting_values,
    build_version_history,
)
from keyatlas.rules import COMPUTED_SCORE_LABELS, LabelRules, ScoreRules
from keyatlas.schemas import COLUMN_NAMES, MEASURES, POINTER, PROFILE, TABLE_NAMES
from keyatlas.scratch import materialize

_FAMILY_KEYS = ["database_name", "family_name"]


def summarize_load_quality(raw_records: DataFrame) -> DataFrame:
    """Count unnamed, unparseable and out-of-range records and conflicting keys per load of raw string measurements."""
    parsed = raw_records.select(
        *COLUMN_NAMES,
        "load_ts",
        F.struct(*MEASURES).alias("text"),
        *(whole_number(F.col(name)).alias(name) for name in MEASURES),
    )
    total_rows = F.col("total_rows")
    distinct_values = F.col("distinct_values")
    range_violations = [
        ~F.col("is_pk").isin(0, 1),
        total_rows < 0,
        distinct_values < 0,
        distinct_values > total_rows,
    ]
    counts = {
        "n_records": F.count("*"),
        "n_unnamed": F.count_if(~all_present(COLUMN_NAMES)),
        "n_unreadable": F.count_if(
            any_of(F.isnotnull(f"text.{name}") & F.isnull(name) for name in MEASURES)
        ),
        "n_impossible": F.count_if(any_of(range_violations)),
        "n_conflicting_keys": (
            all_present(COLUMN_NAMES) & has_conflicting_values(MEASURES)
        ).cast("long"),
    }
    per_key = parsed.groupBy("load_ts", *COLUMN_NAMES).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return per_key.groupBy("load_ts").agg(*(F.sum(name).alias(name) for name in counts))


def detect_column_drift(valid_records: DataFrame) -> DataFrame:
    """Find added and dropped columns, key status changes and decreased counts since each table's previous load."""

    def with_adjacent_loads(loads: DataFrame, window: WindowSpec) -> DataFrame:
        prev_load = F.lag("load_ts").over(window)
        next_load = F.lead("load_ts").over(window)
        return loads.withColumns({"load_before": prev_load, "load_after": next_load})

    def with_adjacent_records(records: DataFrame, window: WindowSpec) -> DataFrame:
        prev_record = F.lag(F.struct(*MEASURES, "load_ts")).over(window)
        return records.withColumns(
            {"old": prev_record, "seen_next": F.lead("load_ts").over(window)}
        )

    timelines = Timelines.of(valid_records, "load_ts")
    table_load_keys = [*TABLE_NAMES, "load_ts"]
    loads = timelines.over(
        valid_records.select(table_load_keys).distinct(),
        TABLE_NAMES,
        with_adjacent_loads,
    )
    records = timelines.over(valid_records, COLUMN_NAMES, with_adjacent_records)

    in_prev_load = F.col("old.load_ts").eqNullSafe(F.col("load_before"))
    drift_type = (
        F.when(~in_prev_load, "added")
        .when(F.col("is_pk") != F.col("old.is_pk"), "key_changed")
        .when(F.col("total_rows") < F.col("old.total_rows"), "rows_fell")
        .when(F.col("distinct_values") < F.col("old.distinct_values"), "distinct_fell")
    )
    change_event = [
        F.col("load_ts"),
        drift_type,
        F.when(in_prev_load, F.col("old.total_rows")),
        F.col("total_rows"),
    ]
    dropped = F.when(~F.col("seen_next").eqNullSafe(F.col("load_after")), "dropped")
    drop_event = [F.col("load_after"), dropped, F.col("total_rows"), F.lit(None)]
    events = F.stack(F.lit(2), *change_event, *drop_event).alias(
        "load_ts", "drift", "old_rows", "new_rows"
    )
    return (
        join_lookup(records, loads, table_load_keys, spread_by=["column_name"])
        .select(*COLUMN_NAMES, events)
        .filter(F.isnotnull("drift"))
    )


def _prune_for_classification(valid_records: DataFrame) -> DataFrame:
    """Prune data that cannot affect a class: column names never used by a primary key, and non-key row counts."""
    is_key = F.col("is_pk") == 1
    records = materialize(valid_records).withColumn(
        "family_name", F.lower("column_name")
    )
    relevant_records = prefilter_by_keys(records, records.filter(is_key), _FAMILY_KEYS)
    # After a null timestamp, a column is included only from its first change, which may be a row count change.
    if records.filter(F.isnull("load_ts")).count():
        return relevant_records
    return relevant_records.withColumn(
        "total_rows", F.when(is_key, F.col("total_rows"))
    )


def detect_class_changes(
    valid_records: DataFrame,
    score_rules: ScoreRules = ScoreRules(),
    label_rules: LabelRules = COMPUTED_SCORE_LABELS,
) -> DataFrame:
    """Find the loads in which a primary key's lookup class changed from the previous load.

    A key's class depends only on its family: the columns with the same name in its database. Each family is
    therefore snapshotted only at loads that changed a member, and all snapshots are linked and scored together.
    """
    changes = materialize(
        build_version_history(_prune_for_classification(valid_records), PROFILE_MERGE)
        .withColumnRenamed("valid_from", "load_ts")
        .withColumn("family_name", F.lower("column_name"))
    )
    steps = materialize(
        with_row_numbers(
            changes.select(*_FAMILY_KEYS, "load_ts").distinct(),
            _FAMILY_KEYS,
            "load_ts",
            "step",
        )
    )
    step_counts = steps.groupBy(_FAMILY_KEYS).agg(F.max("step").alias("n_steps"))
    first_steps = join_lookup(
        steps, step_counts, _FAMILY_KEYS, spread_by=["step"]
    ).withColumnRenamed("step", "first_step")
    last_steps = steps.select(
        *_FAMILY_KEYS,
        F.col("load_ts").alias("valid_to"),
        (F.col("step") - 1).alias("last_step"),
    )
    version_keys = [*COLUMN_NAMES, "load_ts"]
    for lookup, ts_col in ((first_steps, "load_ts"), (last_steps, "valid_to")):
        changes = join_lookup(
            changes, lookup, [*_FAMILY_KEYS, ts_col], "left", spread_by=version_keys
        )
    valid_steps = F.sequence("first_step", F.coalesce("last_step", "n_steps"))
    snapshots = materialize(
        changes.select(*PROFILE.names, F.explode(valid_steps).alias("step"))
    )

    def with_previous_class(classes: DataFrame, window: WindowSpec) -> DataFrame:
        return classes.withColumn(
            "before", F.lag(F.struct("step", "lookup_class")).over(window)
        )

    metrics = key_metrics(
        link_profile(snapshots, within=["step"]), score_rules, within=["step"]
    )
    classes = label_lookups(metrics.withColumn("is_pk_pk", F.lit(1)), label_rules)
    transitions = materialize(
        Timelines.of(steps, "step")
        .over(classes, POINTER, with_previous_class)
        .filter(
            (F.col("before.step") == F.col("step") - 1)
            & (F.col("before.lookup_class") != F.col("lookup_class"))
        )
        .select(
            *POINTER,
            F.lower("column_name_pk"),
            "step",
            "before.lookup_class",
            "lookup_class",
        )
        .toDF(*COLUMN_NAMES, "family_name", "step", "old_class", "new_class")
    )
    timestamped = join_lookup(
        transitions, steps, [*_FAMILY_KEYS, "step"], spread_by=COLUMN_NAMES
    )
    return timestamped.select(*COLUMN_NAMES, "load_ts", "old_class", "new_class")


def forecast_growth(
    valid_records: DataFrame, days_ahead: float, min_loads: int = 3
) -> DataFrame:
    """Fit each table's ``rows_per_day`` by least squares and forecast its size ``days_ahead`` after its last load."""
    points = (
        valid_records.filter(F.col("total_rows") >= 0)
        .groupBy(*TABLE_NAMES, "load_ts")
        .agg(F.max("total_rows").alias("size"))
        .withColumn("day", epoch_days("load_ts"))
    )
    slope = F.when(F.min("size") == F.max("size"), 0.0).otherwise(
        F.regr_slope("size", "day")
    )
    forecast = F.avg("size") + slope * (F.max("day") - F.avg("day") + days_ahead)
    return (
        points.groupBy(*TABLE_NAMES)
        .agg(
            F.count("*").alias("n_loads"),
            slope.alias("rows_per_day"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_rows"),
        )
        .filter(F.col("n_loads") >= min_loads)
    )
