"""Upsert with change detection: insert new keys, and update a stored row only if a compared value differs.

A source may contain multiple loads, identified by a timestamp column. They are applied in one pass, with the
same result as merging them sequentially. Each load is first deduplicated by key, so a key's window holds at
most one row per load regardless of the number of duplicates. When there are very many loads, the merge also
pre-aggregates each key's timeline in parallel range partitions before combining the results.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from keyatlas.functions.compare import all_present, any_changed, any_of, is_true
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.ordering import Timelines
from keyatlas.schemas import COLUMN_NAMES, MEASURES


@dataclass(frozen=True)
class MergeSpec:
    """Columns used to match and compare rows. ``counter`` names a target column that counts each row's updates."""

    keys: tuple[str, ...]
    compared: tuple[str, ...]
    time: str
    counter: str | None = None

    @property
    def source_columns(self) -> list[str]:
        return [*self.keys, *self.compared, self.time]

    @property
    def target_columns(self) -> list[str]:
        return (
            [*self.source_columns, self.counter]
            if self.counter
            else self.source_columns
        )


PROFILE_MERGE = MergeSpec(COLUMN_NAMES, MEASURES, "load_ts")


def has_conflicting_values(column_names: Iterable[str]) -> Column:
    """Build an aggregate that checks whether a group's rows differ in any given column, using null-safe equality."""
    return any_of(
        is_true(F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in column_names
    )


def deduplicate_by_key_and_load(source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return one row per fully non-null key and load. ``in_conflict`` flags duplicates whose compared values differ."""
    return (
        source.filter(all_present(spec.keys))
        .groupBy(*spec.keys, spec.time)
        .agg(
            *(F.min(name).alias(name) for name in spec.compared),
            has_conflicting_values(spec.compared).alias("in_conflict")
        )
    )


def accepted_records(
    source: DataFrame, spec: MergeSpec, deduplicated: DataFrame | None = None
) -> DataFrame:
    """Return one row per fully non-null key and load, excluding keys with conflicting rows in that load.

    Here and below, ``deduplicated`` lets callers reuse the source's ``deduplicate_by_key_and_load`` result.
    """
    deduplicated = (
        deduplicate_by_key_and_load(source, spec)
        if deduplicated is None
        else deduplicated
    )
    return deduplicated.filter(~F.col("in_conflict")).select(spec.source_columns)


def rejected_records(
    source: DataFrame, spec: MergeSpec, deduplicated: DataFrame
) -> DataFrame:
    """Return the distinct conflicting rows that ``accepted_records`` excludes, with their counts in ``n_copies``."""
    conflicts = deduplicated.filter("in_conflict").select(*spec.keys, spec.time)
    rejected = join_lookup(source, conflicts, conflicts.columns, "semi")
    return rejected.groupBy(spec.source_columns).agg(F.count("*").alias("n_copies"))


def _is_new_version(spec: MergeSpec, window: WindowSpec) -> Column:
    current = F.struct(*spec.compared)
    previous = F.lag(current).over(window)
    return previous.isNull() | any_changed(previous, current, spec.compared)


def build_version_history(accepted: DataFrame, spec: MergeSpec) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive equal values into one version.

    Each version is valid from ``valid_from`` until ``valid_to``, which is null for the current version.
    """

    def flag_new_versions(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("opens", _is_new_version(spec, window))

    def add_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead(spec.time).over(window))

    timelines = Timelines.of(accepted, spec.time)
    changes = timelines.over(accepted, spec.keys, flag_new_versions).filter("opens")
    versions = timelines.over(changes, spec.keys, add_valid_to)
    return versions.select(
        *spec.keys, *spec.compared, F.col(spec.time).alias("valid_from"), "valid_to"
    )


def _summarize_timeline_ranges(accepted: DataFrame, spec: MergeSpec) -> DataFrame:
    """Per key and range partition, keep only the first record and the last change with its running ``n_changes``."""
    partitioned = accepted.repartitionByRange(*spec.keys, spec.time).withColumn(
        "stretch", F.spark_partition_id()
    )
    window = Window.partitionBy("stretch", *spec.keys).orderBy(spec.time)
    return (
        partitioned.withColumn("opens", _is_new_version(spec, window))
        .filter("opens")
        .withColumns(
            {
                "n_changes": F.nullifzero(F.row_number().over(window) - 1),
                "is_last": _is_last(window),
            }
        )
        .filter(F.isnull("n_changes") | F.col("is_last"))
        .select(*spec.source_columns, "n_changes")
    )


def _is_last(window: WindowSpec) -> Column:
    return F.lead(F.lit(True)).over(window).isNull()


def _mark_stored_rows(target: DataFrame, spec: MergeSpec) -> DataFrame:
    """Flag the rows of ``target`` with ``is_stored``. ``n_changes`` counts a row's insert as well as its updates."""
    n_changes = (F.col(spec.counter) if spec.counter else F.lit(0)).cast("long") + 1
    return target.select(
        *spec.source_columns,
        n_changes.alias("n_changes"),
        F.lit(True).alias("is_stored")
    )


def _latest(
    stored: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    deduplicated: DataFrame | None = None,
) -> DataFrame:
    """Return the latest change for each fully non-null key, with the key's total ``n_changes``."""
    accepted = accepted_records(source, spec, deduplicated)
    if Timelines.of(source, spec.time).are_long:
        accepted = _summarize_timeline_ranges(accepted, spec)
    window = Window.partitionBy(*spec.keys).orderBy(
        F.desc_nulls_last("is_stored"), spec.time
    )
    return (
        union_all([stored.filter(all_present(spec.keys)), accepted])
        .withColumn(
            "n_changes",
            F.coalesce("n_changes", _is_new_version(spec, window).cast("long")),
        )
        .filter(F.col("n_changes") > 0)
        .withColumns(
            {"n_changes": F.sum("n_changes").over(window), "is_last": _is_last(window)}
        )
        .filter("is_last")
    )


def merge_with_stored_flag(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    deduplicated: DataFrame | None = None,
) -> DataFrame:
    """Return the full merged table. ``is_stored`` is true for unchanged ``target`` rows and null otherwise."""
    stored = _mark_stored_rows(target, spec)
    incoming = source.select(*spec.source_columns, F.lit(1).alias("n_changes"))
    null_key_rows = union_all([stored, incoming]).filter(~all_present(spec.keys))
    merged = union_all([_latest(stored, source, spec, deduplicated), null_key_rows])
    return (
        merged.withColumn(spec.counter, F.col("n_changes") - 1)
        if spec.counter
        else merged
    )


def current_profile(records: DataFrame) -> DataFrame:
    """Return the latest measures of each fully qualified column and when they last changed.

    This merges all loads into an empty target.
    """
    empty_target = _mark_stored_rows(records.limit(0), PROFILE_MERGE)
    return _latest(empty_target, records, PROFILE_MERGE).select(
        PROFILE_MERGE.source_columns
    )


def upsert_changed(
    target: DataFrame,
    source: DataFrame,
    spec: MergeSpec,
    deduplicated: DataFrame | None = None,
) -> DataFrame:
    """Upsert the loads in ``source`` into ``target`` and return the full result.

    Unchanged rows keep their timestamp, and keys missing from a load are retained. As in SQL MERGE, a key
    with a null component never matches, so such rows are always inserted.
    """
    return merge_with_stored_flag(target, source, spec, deduplicated).select(
        spec.target_columns
    )


def changed_rows(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return only the rows that ``upsert_changed`` inserts or updates."""
    return (
        merge_with_stored_flag(target, source, spec)
        .filter(F.isnull("is_stored"))
        .select(spec.target_columns)
    )


def mark_outdated(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Flag source rows older than their target row with ``is_outdated``. Merging them would undo later loads."""
    stored_times = target.filter(all_present(spec.keys)).select(
        *spec.keys, F.col(spec.time).alias("stored_time")
    )
    records = join_lookup(source, stored_times, spec.keys, "left")
    return records.select(
        *source.columns,
        is_true(F.col(spec.time) < F.col("stored_time")).alias("is_outdated")
    )


def pending_records(target: DataFrame, source: DataFrame, spec: MergeSpec) -> DataFrame:
    """Return the ``accepted_records`` that are not outdated."""
    flagged = mark_outdated(target, accepted_records(source, spec), spec)
    return flagged.filter(~F.col("is_outdated")).select(spec.source_columns)
