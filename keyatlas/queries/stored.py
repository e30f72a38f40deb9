"""Jobs on a lookup catalog that was linked and scored upstream, and on the register of lookup keys."""

from pyspark.sql import DataFrame, SparkSession

from keyatlas.operators import pointers, register
from keyatlas.operators.scoring import label_lookups
from keyatlas.plans.merging import add_open_entries
from keyatlas.queries.common import output_folder, load_stored_candidates
from keyatlas.rules import LabelRules
from keyatlas.schemas import GAPS
from keyatlas.sources.exports import read_numbered_lines, write_sorted_lines
from keyatlas.sources.inputs import Inputs
from keyatlas.sources.published import PublishedTable
from keyatlas.sources.tables import StoredTable


def _get_or_create_table_copy(
    spark: SparkSession, folder: str, name: str, output: str | None
) -> StoredTable:
    """Return the table in ``output``, initializing it from input ``name`` if missing. Inputs are never modified."""
    table = StoredTable(spark, output_folder(spark, output, name))
    if not table.exists():
        table.replace(Inputs(spark, folder)[name])
    return table


def propagate_pk_info(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored catalog's denormalized primary key fields so all rows referencing a key are consistent.

    Keys without a pointer are first set to reference themselves. Pointers are followed one hop and must match
    exactly; nulls in the key's row also overwrite existing values.
    """
    table = _get_or_create_table_copy(spark, folder, "stored_catalog", output)
    return table.replace(pointers.propagate(table.read()))


def fill_owner_pk(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the stored catalog's non-key rows from another row of the same table that references a key.

    If any pointer, key measure or key metric field is null, all of them are replaced. The table's own primary
    key is the preferred source, so the pointer then indicates ownership rather than a foreign key reference.
    """
    table = _get_or_create_table_copy(spark, folder, "stored_catalog", output)
    return table.replace(pointers.fill_owner_key(table.read()))


def classify_lookups(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Set the lookup flag and class (STRONG, CANDIDATE or OTHER) on every row of the stored catalog.

    A row can only be STRONG or CANDIDATE if its key is referenced and is not in the large size class. The flag
    has its own threshold in ``rules``, between the two class thresholds, so a CANDIDATE may be unflagged.
    """
    table = _get_or_create_table_copy(spark, folder, "stored_catalog", output)
    return table.replace(label_lookups(table.read(), rules))


def report_unregistered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the register gaps: CANDIDATE keys with a missing or unfilled register entry.

    Name matching is case-insensitive. A key appears once per referencing catalog row and per unfilled entry.
    """
    inputs = Inputs(spark, folder)
    return register.find_gaps(load_stored_candidates(inputs), inputs["lookup_register"])


def summarize_register_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return a work queue with one row per unregistered or unfilled candidate and its referencing column count.

    Name matching is case-insensitive, and the variant that sorts first is returned. ``is_partial`` marks
    pointers with a missing name part.
    """
    inputs = Inputs(spark, folder)
    return register.summarize_gaps(
        label_lookups(inputs["stored_catalog"]), inputs["lookup_register"]
    )


def gap_alert_message(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the register gaps, log them as a single error line for monitoring, and return that line.

    If there are no gaps, log a success message and return an empty DataFrame. Gaps never fail the job.
    """
    table = PublishedTable(spark, output_folder(spark, output, "register_gaps"), GAPS)
    return register.log_alert(table.replace(report_unregistered(spark, folder)))


def export_lookup_names(
    spark: SparkSession, folder: str, output: str | None = None, shards: int = 1
) -> DataFrame:
    """Export the flagged lookup keys as sorted text for tools outside Spark, and return the numbered lines.

    Each line is ``database.schema.table.column``. A rerun overwrites the export. Increase ``shards`` to split a
    large export across files while preserving the global sort order.
    """
    names_df = register.flagged_names(
        label_lookups(Inputs(spark, folder)["stored_catalog"])
    )
    return read_numbered_lines(
        write_sorted_lines(
            names_df, output_folder(spark, output, "lookup_names"), shards
        )
    )


def sync_register(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert missing candidates into the register as unfilled entries to be completed manually.

    Existing entries are never modified, and inserted ones are marked ``is_new``. A rerun inserts nothing.
    """
    table = _get_or_create_table_copy(spark, folder, "lookup_register", output)
    return add_open_entries(table, load_stored_candidates(Inputs(spark, folder)))


def audit_register(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each register entry against the source and stored catalogs to find entries that need cleanup.

    ``status`` is the first match among ``incomplete``, ``unknown``, ``not_key`` and ``unfilled``, otherwise ``ok``.
    ``n_entries`` greater than 1 indicates duplicate entries for a key.
    """
    inputs = Inputs(spark, folder)
    return register.audit_entries(
        inputs["lookup_register"], inputs.catalog, inputs["stored_catalog"]
    )


def lookup_cutoff_sweep(
    spark: SparkSession, folder: str, step_percent: int = 5
) -> DataFrame:
    """Compute the lookup flag's precision and recall at each score threshold, for threshold tuning.

    Filled register entries are used as ground truth.
    """
    inputs = Inputs(spark, folder)
    return register.evaluate_cutoffs(
        inputs["stored_catalog"], inputs["lookup_register"], range(0, 101, step_percent)
    )


def audit_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the primary key pointer of each column in the stored catalog and assign a ``status``.

    ``ok`` and ``self`` are valid; ``partial``, ``dangling``, ``not_key`` and ``other_name`` are invalid.
    ``none`` means the column has no pointer.
    """
    return pointers.pointer_status(Inputs(spark, folder)["stored_catalog"])


def resolve_pointer_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each column to its root key by following pointers transitively.

    Propagation follows only one hop, so a column with ``hops`` greater than 1 has the metrics of an intermediate
    key. A chain that enters a cycle is marked ``loops`` and has no root.
    """
    return pointers.resolve_pointer_roots(Inputs(spark, folder)["stored_catalog"])
