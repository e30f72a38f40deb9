"""Merge loads, extractions and newly discovered candidates into stored tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.operators.checks import StepCounts
from keyatlas.operators.frames import union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.profile import conform_profile
from keyatlas.operators.register import build_missing_entries
from keyatlas.operators.upsert import (
    PROFILE_MERGE,
    MergeSpec,
    changed_rows,
    mark_outdated,
    pending_records,
    deduplicate_by_key_and_load,
    rejected_records,
    upsert_changed,
)
from keyatlas.schemas import BIGINT, PROFILE, STRING, build_schema
from keyatlas.scratch import materialize
from keyatlas.sources.tables import StoredTable, keyed_table

log = logging.getLogger(__name__)

_REJECTED = build_schema(PROFILE, n_copies=BIGINT, reason=STRING)


class ProfileStore:
    """A profile stored in the ``output`` directory and populated from externally computed measures."""

    def __init__(self, spark: SparkSession, output: str):
        self.staging = StoredTable(spark, f"{output}/profile_staging", PROFILE)
        self.profile = StoredTable(spark, f"{output}/profile", PROFILE)
        self.rejected = StoredTable(spark, f"{output}/rejected_records", _REJECTED)

    def stage(
        self, records: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> None:
        """Conform ``records`` to the profile schema and append them to the staging table."""
        self._drop_merged()
        self.staging.append(conform_profile(records, column_mapping))

    def merge(self) -> DataFrame:
        """Merge all staged loads into the profile in time order, drop the staging table, and return the profile.

        Records that conflict within a load (``conflict``) or are older than their stored row (``outdated``)
        are written to the ``rejected`` table. After a failure, either the profile is unchanged and the records
        are still staged, or the merge was committed and will not be reapplied.
        """
        self._drop_merged()
        staged, rejected_dfs = self.staging.read(), []
        if self.profile.exists():
            flagged = materialize(
                mark_outdated(self.profile.read(), staged, PROFILE_MERGE)
            )
            outdated = (
                flagged.filter("is_outdated")
                .groupBy(PROFILE.names)
                .agg(F.count("*").alias("n_copies"))
            )
            rejected_dfs.append(outdated.withColumn("reason", F.lit("outdated")))
            staged = flagged.filter(~F.col("is_outdated")).drop("is_outdated")
        deduplicated = materialize(deduplicate_by_key_and_load(staged, PROFILE_MERGE))
        rejected_dfs.append(
            rejected_records(staged, PROFILE_MERGE, deduplicated).withColumn(
                "reason", F.lit("conflict")
            )
        )
        steps = StepCounts()
        steps.written(
            self.rejected.replace, union_all(rejected_dfs), rejected=F.count("*")
        )
        if n_rejected := steps["rejected"]:
            log.warning(
                "Rejected %d records that conflict or are outdated; see %s",
                n_rejected,
                self.rejected.path,
            )
        merged = upsert_changed(
            self.profile.read(), staged, PROFILE_MERGE, deduplicated
        )
        profile = self.profile.replace(merged, label=self.staging.last_label())
        self._drop_merged()
        return profile

    def _drop_merged(self) -> None:
        """Drop the staging table if already merged. The profile stores the label of the last staged write it merged."""
        if self.staging.last_label() == self.profile.last_label():
            self.staging.drop()


def merge_extractions(extractions: DataFrame, path: str, spec: MergeSpec) -> DataFrame:
    """Upsert extractions of a source table into its replica at ``path``, and return the replica.

    Only inserted and updated rows are written, and the merge is idempotent. The keys in ``spec`` are the
    table's primary key, so they are never null.
    """
    counter_field = {spec.counter: BIGINT} if spec.counter else {}
    schema = build_schema(
        extractions.select(spec.source_columns).schema.toNullable(), **counter_field
    )
    target = keyed_table(extractions.sparkSession, path, schema, spec.keys)
    stored = target.read()
    if target.exists():
        # Filter to the incoming keys so that a small extraction scans the stored rows without shuffling them.
        incoming_keys = extractions.select(*spec.keys).distinct()
        stored = materialize(
            join_lookup(stored, incoming_keys, spec.keys, "semi", spread_by=spec.keys)
        )
        extractions = materialize(pending_records(stored, extractions, spec))
    target.update(changed_rows(stored, extractions, spec))
    return target.read()


def add_open_entries(register: StoredTable, candidates: DataFrame) -> DataFrame:
    """Append an open entry for each unregistered candidate, and return the register with an ``is_new`` flag."""
    existing = register.read()
    added = register.append(build_missing_entries(candidates, existing))
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumn("is_new", F.lit(True))
    )
