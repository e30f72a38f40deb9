"""End-to-end discovery: read the registry, profile, link, score, label, and alert on unregistered lookups."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyatlas.operators.checks import StepCounts
from keyatlas.operators.frames import literal_frame
from keyatlas.operators.linking import link_profile
from keyatlas.operators.pointers import fill_owner_table, propagate
from keyatlas.operators.profile import with_load_timestamp
from keyatlas.operators.register import (
    conform_register,
    find_gaps,
    flagged_names,
    log_alert,
    select_candidates,
)
from keyatlas.operators.registry import trace_work_list
from keyatlas.operators.scoring import label_lookups, score_profile
from keyatlas.operators.upsert import (
    PROFILE_MERGE,
    mark_outdated,
    merge_with_stored_flag,
)
from keyatlas.plans.measuring import LandedTables, SourceTables
from keyatlas.rules import (
    COMPUTED_SCORE_LABELS,
    LabelRules,
    ProfileRules,
    RegistryRules,
    ScoreRules,
)
from keyatlas.schemas import (
    COLUMN_NAMES,
    GAPS,
    LINKED_PROFILE,
    LOOKUP_CATALOG,
    PROFILE,
    RUN_LOG,
    TABLE_NAMES,
)
from keyatlas.scratch import materialize, scratch_scope
from keyatlas.sources.exports import text_table, write_sorted_lines
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable
from keyatlas.sources.tables import StoredTable, keyed_table

log = logging.getLogger(__name__)

LOGGED_STEPS = (
    "selected",
    "distinct",
    "allowed",
    "tables_with_counts",
    "key_columns",
    "merged",
    "stored_profile",
    "gaps",
    "catalog",
    "export",
)


@dataclass(frozen=True)
class DiscoveryOptions:
    """Rules for each pipeline step, and flags for the optional steps.

    Attributes:
        normalize: function that normalizes column names for comparison.
        propagate: whether to copy each key's metadata to the rows that reference it before labelling.
        fill_owner: after labelling, point unlinked columns at their own table, at this level of detail.
        exact_register_names: whether register entries are matched case-sensitively.
        register_payload: the register column that specifies what to ingest.
        keep_intermediates: whether to retain the profile and linked profile after the catalog is written.
            If the profile is retained, ``load_ts`` records when a column's measures last changed.
    """

    registry: RegistryRules = RegistryRules()
    profile: ProfileRules = ProfileRules()
    scores: ScoreRules = ScoreRules()
    labels: LabelRules = COMPUTED_SCORE_LABELS
    normalize: Callable[[Column], Column] = F.lower
    propagate: bool = True
    fill_owner: Literal["table", "column"] | None = None
    exact_register_names: bool = False
    register_payload: str = "data_to_add"
    keep_intermediates: bool = True


class DiscoveryResult(NamedTuple):
    catalog: DataFrame
    gaps: DataFrame | None


class Discovery:
    """Discovery pipeline that stores its tables in the ``output`` directory.

    Each step reads the tables persisted by the previous step, so a run interrupted at any point can be
    safely restarted. The previous catalog stays readable until the new one is complete. The directories
    ``lookup_catalog``, ``register_gaps`` and ``lookup_names`` work with any Parquet or text reader.

    ``steps`` holds the output row count of each step completed so far. The counts are also logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        options: DiscoveryOptions = DiscoveryOptions(),
    ):
        self.spark = spark
        self.options = options
        self.steps = StepCounts()
        self.staging = StoredTable(spark, f"{output}/profile_staging", PROFILE)
        self.profile = StoredTable(spark, f"{output}/profile", PROFILE)
        self.linked = StoredTable(spark, f"{output}/linked_profile", LINKED_PROFILE)
        self.catalog = PublishedTable(spark, f"{output}/lookup_catalog", LOOKUP_CATALOG)
        self.gaps = PublishedTable(spark, f"{output}/register_gaps", GAPS)
        self.export = text_table(spark, f"{output}/lookup_names")
        self.run_log = keyed_table(
            spark, f"{output}/run_log", RUN_LOG, ["load_ts", "step"]
        )
        self._all_are_listed = False

    def run(
        self,
        inputs: Inputs,
        load_time: datetime | None = None,
        *,
        source: SourceTables | None = None,
        check_register: bool = True,
    ) -> DiscoveryResult:
        """Run all steps for the tables listed in the registry. ``load_time`` defaults to now."""
        with scratch_scope():
            self.merge_profile(self.measure(inputs, source), load_time)
            catalog = self.build_catalog()
            if not check_register:
                return DiscoveryResult(catalog, None)
            return DiscoveryResult(
                catalog,
                self.report_gaps(inputs.register(self.options.register_payload)),
            )

    def run_and_publish(
        self, inputs: Inputs, load_time: datetime | None = None, **options
    ) -> DiscoveryResult:
        """Call ``run`` with ``options``, export the flagged key names, and write the step counts to the run log."""
        load_time = load_time or datetime.now(UTC)
        self.steps.clear()
        result = self.run(inputs, load_time, **options)
        write_sorted_lines(flagged_names(result.catalog), self.export.path)
        self.steps.record(
            catalog=self.catalog.read().count(), export=self.export.read().count()
        )
        counts = [
            (load_time, step, self.steps[step])
            for step in LOGGED_STEPS
            if step in self.steps
        ]
        self.run_log.update(literal_frame(self.spark, counts, RUN_LOG).coalesce(1))
        return result

    def measure(self, inputs: Inputs, source: SourceTables | None = None) -> DataFrame:
        """Profile the listed tables' keys, without a load timestamp. ``source`` defaults to the landed tables."""
        source = source or LandedTables(inputs.catalog, inputs["source_rows"])
        registry_trace = trace_work_list(
            inputs["ingest_registry"], self.options.registry
        )
        step_metrics = {
            step: F.sum(step) for step in registry_trace.drop(*TABLE_NAMES).columns
        }
        work_list = (
            self.steps.written(materialize, registry_trace, **step_metrics)
            .filter(F.col("allowed") > 0)
            .select(*TABLE_NAMES)
        )
        return source.profile(work_list, self.options.profile, self.steps)

    def merge_profile(
        self, new_profile: DataFrame, load_time: datetime | None = None
    ) -> None:
        """Overwrite the staging table with ``new_profile`` and merge it into the stored profile.

        Stored entries are left unchanged if they are missing from ``new_profile`` or have a later load timestamp.
        """
        n_rows = F.count("*")
        staged = self.steps.written(
            self.staging.replace,
            with_load_timestamp(new_profile, load_time),
            key_columns=n_rows,
        )
        if not self.steps["key_columns"]:
            log.warning(
                "The registry lists no table that has a key column, so the catalog will be empty."
            )
        self._all_are_listed = not self.profile.exists()
        if self._all_are_listed:
            self.steps.written(
                self.profile.replace, staged, merged=n_rows, stored_profile=n_rows
            )
            return
        stored = self.profile.read()
        flagged = mark_outdated(stored, staged, PROFILE_MERGE)
        flagged = self.steps.written(
            materialize, flagged, outdated=F.count_if("is_outdated")
        )
        if n_outdated := self.steps["outdated"]:
            log.warning(
                "%d columns keep their stored measures, which are newer than this load.",
                n_outdated,
            )
        merged = merge_with_stored_flag(
            stored, flagged.filter(~F.col("is_outdated")), PROFILE_MERGE
        )
        self.steps.written(
            self.profile.replace,
            merged,
            merged=n_rows - F.count("is_stored"),
            stored_profile=n_rows,
        )

    def build_catalog(self) -> DataFrame:
        """Link, score and label the stored profile of the last profiled columns, replace the catalog, and clean up."""
        options = self.options
        active_profile = self.profile.read()
        if not self._all_are_listed:
            last_run_table = self.staging if self.staging.exists() else self.linked
            active_profile = materialize(
                active_profile.join(last_run_table.read(), list(COLUMN_NAMES), "semi")
            )
        linked = self.linked.replace(link_profile(active_profile, options.normalize))
        self.staging.drop()
        scored = score_profile(linked, options.scores)
        if options.propagate:
            scored = propagate(materialize(scored), has_copies=False)
        labelled = label_lookups(scored, options.labels)
        if options.fill_owner:
            labelled = fill_owner_table(
                materialize(labelled), include_column=options.fill_owner == "column"
            )
        catalog = self.steps.written(
            self.catalog.replace, labelled, catalog=F.count("*")
        )
        if not options.keep_intermediates:
            self.linked.drop()
            self.profile.drop()
        log.info("Wrote the lookup catalog to %s", self.catalog.path)
        return catalog

    def report_gaps(self, register: DataFrame) -> DataFrame:
        """Store the published catalog's candidates that lack a populated register entry, and log a one-line alert."""
        register = conform_register(register, self.options.register_payload)
        gaps = find_gaps(
            select_candidates(self.catalog.read()),
            register,
            self.options.exact_register_names,
        )
        gaps = self.steps.written(self.gaps.replace, gaps, gaps=F.count("*"))
        log_alert(gaps)
        return gaps
