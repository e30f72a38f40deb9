"""Detect drift between per-branch copies of lookup tables and consolidate them into master lookups."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.names import has_suffix
from keyatlas.operators.frames import top_per_group, union_all
from keyatlas.operators.joins import join_lookup
from keyatlas.operators.landed import latest_labels_by_code, non_null_values
from keyatlas.operators.ordering import with_row_numbers
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize

LABEL_SUFFIXES = ("name", "label", "description")

_LOOKUP_CODE_KEYS = ["lookup_name", "code"]
_MEMBER_KEYS = ["lookup_name", "folded_label"]
_KEY_IN_SCHEMA = ["database_name", "schema_name", "key_name"]


class LookupCopies:
    """Lookup table copies: small tables with a single-column primary key, a label column and at least one code.

    ``copies`` has one row per table, with the lowercased table name as ``lookup_name``. ``codes`` holds their codes,
    each with its latest label. Both come from a single scan of the landed rows.
    """

    def __init__(
        self,
        tables: DataFrame,
        columns: DataFrame,
        rows: DataFrame,
        max_rows: int,
        label_suffixes: Iterable[str] = LABEL_SUFFIXES,
    ):
        self.tables = tables
        self.columns = columns
        self.rows = rows
        is_key = F.isnotnull("pk_ordinal")
        column_id = F.col("column_id")
        layouts = columns.groupBy("object_id").agg(
            F.count("pk_ordinal").alias("n_key_columns"),
            F.min(F.when(is_key, column_id)).alias("key_column"),
            F.min(F.when(is_key, F.lower("column_name"))).alias("key_name"),
            F.min(
                F.when(~is_key & has_suffix("column_name", label_suffixes), column_id)
            ).alias("label_column"),
        )
        lookups = materialize(
            tables.filter(F.col("total_rows") <= max_rows)
            .join(
                layouts.filter("n_key_columns = 1 AND label_column IS NOT NULL"),
                "object_id",
            )
            .withColumn("lookup_name", F.lower("table_name"))
        )
        lookup_names = lookups.select("object_id", "lookup_name")
        self.codes = materialize(
            join_lookup(
                latest_labels_by_code(rows, lookups),
                lookup_names,
                ["object_id"],
                spread_by=["code"],
            )
        )
        self.copies = lookups.join(
            self.codes.select("object_id").distinct(), "object_id", "semi"
        )

    def differences(self) -> DataFrame:
        """Return each copy's ``missing``, ``extra`` and ``relabelled`` codes, relative to the majority of same-named copies.

        Copies are compared with the consensus rather than pairwise. Only codes present in at least half of the copies
        are checked against all of them, so the work is bounded by twice the number of code rows.
        """
        n_copies_with_code = F.col("n_holders")
        n_copies = F.col("n_copies")
        most_common_label = F.min(
            F.struct(-F.col("count"), F.isnull("label"), "label")
        )["label"]
        code_stats = (
            self.codes.groupBy(*_LOOKUP_CODE_KEYS, "label")
            .count()
            .groupBy(_LOOKUP_CODE_KEYS)
            .agg(
                most_common_label.alias("usual_label"),
                F.sum("count").alias("n_holders"),
            )
        )
        copies = materialize(self.copies.select("object_id", "lookup_name"))
        copy_counts = copies.groupBy("lookup_name").agg(F.count("*").alias("n_copies"))
        consensus = materialize(
            join_lookup(code_stats, copy_counts, ["lookup_name"], spread_by=["code"])
        )

        label_matches = F.col("label").eqNullSafe(F.col("usual_label"))
        status = F.when(2 * n_copies_with_code < n_copies, "extra").when(
            ~label_matches, "relabelled"
        )
        actual = join_lookup(
            self.codes, consensus, _LOOKUP_CODE_KEYS, spread_by=["object_id"]
        ).withColumn("status", status)

        expected = consensus.filter(
            (2 * n_copies_with_code >= n_copies) & (n_copies_with_code < n_copies)
        )
        expected_keys = join_lookup(
            copies,
            expected.select(_LOOKUP_CODE_KEYS),
            ["lookup_name"],
            spread_by=["object_id"],
        )
        missing_keys = expected_keys.join(
            self.codes, ["object_id", "code"], "anti"
        ).withColumn("status", F.lit("missing"))
        missing = join_lookup(
            missing_keys, expected, _LOOKUP_CODE_KEYS, spread_by=["object_id"]
        )
        return union_all([actual.filter(F.isnotnull("status")), missing]).select(
            "object_id",
            "code",
            "lookup_name",
            "status",
            "label",
            "usual_label",
            "n_holders",
            "n_copies",
        )

    def masters(self) -> DataFrame:
        """Return each lookup's distinct lowercased, trimmed labels, with a sequential ``master_id`` in label order."""
        distinct_labels = (
            self._folded_codes()
            .select(_MEMBER_KEYS)
            .filter(F.col("folded_label") != "")
            .distinct()
        )
        return with_row_numbers(
            distinct_labels, ["lookup_name"], "folded_label", "master_id"
        )

    def crosswalk(self, masters: DataFrame) -> DataFrame:
        """Map each copy's codes to their ``master_id``, which is null for a null or blank label."""
        matched = join_lookup(
            self._folded_codes(),
            masters,
            _MEMBER_KEYS,
            "left",
            spread_by=["object_id", "code"],
        )
        return matched.select("object_id", "code", "lookup_name", "master_id")

    def references(self, crosswalk: DataFrame) -> DataFrame:
        """Resolve the ``master_id`` of each landed value in columns named like the key of a copy in the same schema.

        If several copies match, use the lowest ID other than the column's own table, so two candidates are enough.
        """
        candidate_copies = top_per_group(
            self.copies, _KEY_IN_SCHEMA, ["object_id"], 2
        ).select(
            *_KEY_IN_SCHEMA,
            F.struct(F.col("object_id").alias("copy_id"), "lookup_name").alias("copy")
        )
        source_columns = self.columns.join(self.tables, "object_id").withColumn(
            "key_name", F.lower("column_name")
        )
        links = (
            join_lookup(
                source_columns, candidate_copies, _KEY_IN_SCHEMA, spread_by=COLUMN_ID
            )
            .filter(F.col("copy.copy_id") != F.col("object_id"))
            .groupBy(*COLUMN_ID)
            .agg(F.min("copy").alias("copy"))
        )
        values = non_null_values(self.rows, materialize(links), ["row_id"], ["copy"])
        values = values.select(
            "row_id", "column_id", "copy.*", F.col("value").alias("code")
        )
        master_ids = crosswalk.select(
            F.col("object_id").alias("copy_id"), "code", "master_id"
        )
        resolved = join_lookup(
            values, master_ids, ["copy_id", "code"], "left", spread_by=["row_id"]
        )
        return resolved.select(
            "row_id", "column_id", "lookup_name", "code", "master_id"
        )

    def _folded_codes(self) -> DataFrame:
        return self.codes.withColumn("folded_label", F.trim(F.lower("label"))).drop(
            "label"
        )
