"""Predict which table a column references, using declared foreign keys as training labels.

Candidate targets are generated by equi-joins on names and on values, then scored by a classifier.
A column without a declared foreign key may still be a reference, so it is only used as a negative example
when no declared foreign key has the same data type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyatlas.functions.compare import is_true
from keyatlas.functions.names import normalize_name
from keyatlas.learning.classifier import feature_array, predict, train
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.frames import union_all
from keyatlas.operators.inclusions import SOURCE_AND_TARGET, ValueSets
from keyatlas.operators.joins import join_lookup
from keyatlas.schemas import COLUMN_ID
from keyatlas.scratch import materialize
from keyatlas.tasks import small_tasks

# Maximum length of the suffix (e.g. "id", "ref" or "code") that may follow a table name in a column name.
_MAX_SUFFIX_LENGTH = 6


def learn_targets(
    catalog: CatalogViews,
    rows: DataFrame,
    held_out: Column,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Predict the target table of each column that is not a single-column primary key.

    The prediction is null if no candidate scores above ``min_confidence``. Declared foreign keys of
    ``held_out`` columns are masked up front to prevent label leakage.
    """
    columns = materialize(
        catalog.columns.withColumn("held_out", held_out).withColumn(
            "ref_object_id", F.when(~F.col("held_out"), F.col("ref_object_id"))
        )
    )
    sources = columns.filter(~F.col("is_whole_key"))
    targets = columns.filter("is_whole_key")
    with small_tasks(rows.sparkSession, rows):
        value_sets = ValueSets(columns, rows)
        shared_targets = _shared_targets(sources, targets)
        value_matches = [
            value_sets.likeliest_targets(),
            value_sets.likeliest_targets("database_name", shared_targets),
        ]
        candidates = (
            union_all([_match_targets_by_name(sources, targets), *value_matches])
            .groupBy(SOURCE_AND_TARGET)
            .agg(F.max("matched_length").alias("matched_length"))
        )
        examples = materialize(
            _featurize_candidates(value_sets.overlap(candidates), sources, targets)
        )
    model = train(
        examples.filter(F.isnotnull("label")),
        F.col("label"),
        len(_features()),
        regularization=0.001,
    )
    top_target = F.min_by(
        "target_object_id", F.struct(-F.col("probability"), "target_object_id")
    )
    predictions = (
        predict(model, examples.drop("label"))
        .filter(F.col("probability") > min_confidence)
        .groupBy(*COLUMN_ID)
        .agg(
            top_target.alias("predicted_object_id"),
            F.max("probability").alias("confidence"),
        )
    )
    return sources.select(*COLUMN_ID, "held_out").join(
        predictions, list(COLUMN_ID), "left"
    )


def _shared_targets(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all targets in schemas referenced by a declared cross-schema foreign key, e.g. a shared lookup schema."""
    fk_refs = (
        sources.select("ref_object_id", "schema_id")
        .dropna()
        .distinct()
        .toDF("object_id", "from_schema")
    )
    resolved = join_lookup(
        fk_refs,
        targets.select("object_id", "schema_id"),
        ["object_id"],
        spread_by=["from_schema"],
    )
    shared_schemas = (
        resolved.filter("from_schema != schema_id").select("schema_id").distinct()
    )
    shared_targets = join_lookup(
        targets, shared_schemas, ["schema_id"], "semi", spread_by=["object_id"]
    )
    return shared_targets.select(F.col("object_id").alias("target_object_id"))


def _match_targets_by_name(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate tables whose name occurs near the end of a column name, with the ``matched_length``.

    A table name resolves to the table in the column's own schema, falling back to the one with declared
    foreign keys from the most schemas.
    """
    fk_refs = sources.filter(F.isnotnull("ref_object_id")).groupBy(
        F.col("ref_object_id").alias("object_id")
    )
    tables = targets.join(
        fk_refs.agg(F.count_distinct("schema_id").alias("n_schemas")),
        "object_id",
        "left",
    ).select(
        "database_name",
        "schema_id",
        normalize_name("table_name").alias("part"),
        "object_id",
        "n_schemas",
    )
    schema_lookup = tables.groupBy("schema_id", "part").agg(
        F.min("object_id").alias("nearby")
    )
    most_referenced = F.min_by(
        "object_id", F.struct(-F.zeroifnull("n_schemas"), "object_id")
    )
    database_lookup = tables.groupBy("database_name", "part").agg(
        most_referenced.alias("anywhere")
    )

    name = F.col("name")
    columns = sources.select(
        *COLUMN_ID,
        "database_name",
        "schema_id",
        normalize_name("column_name").alias("name")
    )
    substrings = (
        columns.select("database_name", "name")
        .distinct()
        .withColumn(
            "last",
            F.explode(F.sequence(F.length(name) - _MAX_SUFFIX_LENGTH, F.length(name))),
        )
        .filter(F.col("last") >= 1)
        .withColumn("first", F.explode(F.sequence(F.lit(1), "last")))
        .select(
            "database_name",
            "name",
            F.substr(F.left(name, "last"), "first").alias("part"),
        )
    )
    name_matches = materialize(
        join_lookup(
            substrings, database_lookup, ["database_name", "part"], spread_by=["name"]
        )
    )
    column_matches = join_lookup(
        columns, name_matches, ["database_name", "name"], spread_by=COLUMN_ID
    )
    return join_lookup(
        column_matches,
        schema_lookup,
        ["schema_id", "part"],
        "left",
        spread_by=COLUMN_ID,
    ).select(
        *COLUMN_ID,
        F.coalesce("nearby", "anywhere").alias("target_object_id"),
        F.length("part").alias("matched_length")
    )


def _featurize_candidates(
    candidates: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each candidate pair with its ``features`` and ``label`` (null if unknown)."""
    type_flags = sources.groupBy("type_name").agg(
        F.max(F.isnotnull("ref_object_id")).alias("type_refers")
    )
    source_fields = join_lookup(sources, type_flags, ["type_name"], spread_by=COLUMN_ID)
    target_fields = targets.select(
        F.col("object_id").alias("target_object_id"),
        F.struct("schema_id", "column_name", "type_name").alias("target"),
    )
    # Window partitions stay small: a column has two value-based candidates and at most one per name substring.
    longest_match = F.max("matched_length").over(Window.partitionBy(*COLUMN_ID))
    pairs = candidates.withColumn("longest_match", longest_match).join(
        source_fields, list(COLUMN_ID)
    )
    label = F.when(
        F.col("type_refers"), F.col("ref_object_id") == F.col("target_object_id")
    ).otherwise(False)
    return join_lookup(
        pairs, target_fields, ["target_object_id"], spread_by=COLUMN_ID
    ).select(*SOURCE_AND_TARGET, label.alias("label"), feature_array(_features()))


def _features() -> list[Column]:
    containment = F.try_divide("n_shared", "n_distinct")
    has_no_name_match = F.isnull("longest_match").cast("int")
    return [
        F.isnotnull("matched_length"),
        F.col("matched_length") == F.col("longest_match"),
        is_true(F.zeroifnull("matched_length") < F.col("longest_match")),
        F.try_divide("matched_length", F.length(normalize_name("column_name"))),
        normalize_name("column_name").endswith(normalize_name("target.column_name")),
        F.col("schema_id") == F.col("target.schema_id"),
        F.col("object_id") == F.col("target_object_id"),
        F.col("type_name") == F.col("target.type_name"),
        F.col("type_refers"),
        containment,
        containment.isNull(),
        F.try_divide("n_shared", "n_target_values"),
        has_no_name_match * F.log1p("n_shared"),
        has_no_name_match * F.try_divide("n_shared", "n_target_values") * containment,
    ]
