"""Score lookup tables with a classifier trained on manually registered tables."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyatlas.functions.compare import is_true
from keyatlas.functions.names import is_key_name, normalize_name
from keyatlas.learning.classifier import feature_array, predict, train
from keyatlas.operators.catalog import CatalogViews
from keyatlas.operators.linking import links_by_column_name
from keyatlas.rules import ScoreRules
from keyatlas.schemas import REGISTER_NAMES, TABLE_NAMES
from keyatlas.scratch import materialize

_TEXT_TYPES = ("char", "nchar", "varchar", "nvarchar")
_MEASUREMENT_TYPES = (
    "date",
    "datetime",
    "datetime2",
    "decimal",
    "float",
    "money",
    "numeric",
)


def _features(rules: ScoreRules) -> list[Column]:
    name = normalize_name("table_name")
    total_rows = F.col("total_rows")
    return [
        total_rows.isNull(),
        F.log1p(F.greatest(total_rows, F.lit(0))),
        *(
            total_rows <= threshold
            for threshold in (0, 100, 1000, rules.small_max_rows)
        ),
        F.log1p("n_columns"),
        F.log1p("n_references"),
        F.log1p("n_measurements"),
        F.try_divide("n_texts", "n_columns"),
        F.col("has_whole_key"),
        F.col("has_name_column"),
        F.log1p("fan_in"),
        *(name.endswith(suffix) for suffix in rules.name_words),
    ]


def table_features(
    catalog: CatalogViews, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """Return every catalog table with ``features`` derived from its row count, columns, name and fan-in."""
    column_stats = catalog.columns.groupBy("object_id").agg(
        F.count("*").alias("n_columns"),
        F.count_if(is_key_name("column_name") & ~F.col("is_whole_key")).alias(
            "n_references"
        ),
        F.count_if(F.col("type_name").isin(*_MEASUREMENT_TYPES)).alias(
            "n_measurements"
        ),
        F.count_if(F.col("type_name").isin(*_TEXT_TYPES)).alias("n_texts"),
        F.max("is_whole_key").alias("has_whole_key"),
        F.max(F.lower("column_name").endswith("name")).alias("has_name_column"),
    )
    links_by_target = links_by_column_name(catalog).groupBy(
        F.col("target_object_id").alias("object_id")
    )
    return (
        catalog.tables.join(catalog.sizes, "object_id", "left")
        .join(column_stats, "object_id", "left")
        .join(links_by_target.agg(F.count("*").alias("fan_in")), "object_id", "left")
        .select(*catalog.tables.columns, feature_array(_features(rules)))
    )


def learn_lookup_tables(
    catalog: CatalogViews,
    register: DataFrame,
    held_out: Column,
    model_path: str,
    rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Return each table's ``probability`` of having a populated register entry, with its ``registered`` label.

    The model is trained on the tables that are not ``held_out``, saved to ``model_path`` (which must not
    already exist), and reloaded from there for scoring.
    """

    def build_join_key(name_columns: tuple[str, ...]) -> Column:
        return F.array(*map(F.lower, name_columns)).alias("table")

    positives = register.filter(F.isnotnull("data_to_add")).select(
        build_join_key(REGISTER_NAMES[:3]), F.lit(True).alias("found")
    )
    examples = materialize(
        table_features(catalog, rules)
        .select("*", build_join_key(TABLE_NAMES))
        .join(positives.distinct(), "table", "left")
        .select(
            "object_id",
            is_true("found").alias("registered"),
            held_out.alias("held_out"),
            "features",
        )
    )
    train(
        examples.filter(~F.col("held_out")), F.col("registered"), len(_features(rules))
    ).save(model_path)
    return predict(LogisticRegressionModel.load(model_path), examples)
