"""Test that the ML jobs generalise to held-out schemas."""

import random
from datetime import timedelta
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from keyatlas.learning.anomalies import find_anomalous_counts
from keyatlas.learning.classifier import (
    feature_array,
    is_held_out_schema,
    predict,
    train,
)
from keyatlas.learning.link_targets import learn_targets
from keyatlas.queries import models, models_sql
from keyatlas.schemas import PROFILE
from keyatlas.sources.inputs import Inputs
from tests.learnable_site import LearnableSite
from tests.odd_site import write_site
from tests.support import assert_rows, day, create_df, collect_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "made_up"])
def folder(request, folder, tmp_path_factory) -> str:
    if request.param == "sample":
        return folder
    return write_site(
        tmp_path_factory.mktemp("learnable"), LearnableSite(seed=1).tables
    )


@pytest.fixture
def observed_session(spark):
    """Return a session in which an earlier job has observed metrics, as a discovery run does."""
    session = spark.newSession()
    observation = Observation()
    session.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}
    return session


def assert_area_under_roc(
    labelled_scores: list[tuple[bool, float]], min_auc_by_count: dict[int, float]
) -> None:
    """Assert that ROC AUC meets the minimum for the minority class size, or skip if there are too few examples."""
    labels, scores = map(np.array, zip(*labelled_scores, strict=True))
    n_pos, n_neg = labels.sum(), (~labels).sum()
    if min(n_pos, n_neg) < min(min_auc_by_count):
        pytest.skip("too few held-out examples")
    auc = (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= max(
        min_auc
        for n_examples, min_auc in min_auc_by_count.items()
        if min(n_pos, n_neg) >= n_examples
    )


def test_lookup_score_ranks_registered_tables_first(spark, folder, tmp_path):
    rows = collect_rows(models.learn_lookup_score(spark, folder, tmp_path))
    assert_rows(
        [row[:3] for row in rows],
        collect_rows(run_sql(folder, models_sql.REGISTERED_TABLES)),
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    assert_area_under_roc(
        [(label, score) for _, label, held_out, score in rows if held_out],
        {10: 0.7, 100: 0.78},
    )


def test_key_columns_are_predicted_from_values(spark, folder):
    rows = collect_rows(models.learn_key_columns(spark, folder))
    assert_rows(
        [row[:4] for row in rows],
        collect_rows(run_sql(folder, models_sql.DECLARED_KEYS)),
    )
    assert all(0 <= row[4] <= 1 for row in rows)
    assert_area_under_roc(
        [(label, score) for _, _, label, held_out, score in rows if held_out],
        {50: 0.75},
    )


def test_link_targets_match_held_out_foreign_keys(spark, folder):
    predicted = {
        row[:3]: row[3:]
        for row in collect_rows(models.learn_link_targets(spark, folder))
    }
    declared = {
        row[:3]: row[3:]
        for row in collect_rows(run_sql(folder, models_sql.DECLARED_TARGETS))
    }
    databases = dict(collect_rows(run_sql(folder, models_sql.POSSIBLE_TARGETS)))
    assert predicted.keys() == declared.keys()
    hits, false_positives = [], []
    for column, (target, confidence) in predicted.items():
        true_target, type_name, database = declared[column]
        assert (
            confidence is None
            if target is None
            else (0 <= confidence <= 1 and databases[target] == database)
        )
        if column[2] and true_target is not None:
            hits.append(target == true_target)
        if type_name in ("date", "decimal", "bit"):
            false_positives.append(target is not None)
    assert mean(hits) >= 0.85
    assert mean(false_positives) <= 0.05


def test_clusters_are_compact_and_converged(spark, folder):
    rows = collect_rows(models.cluster_column_profiles(spark, folder))
    assert_rows(
        [row[:5] for row in rows],
        collect_rows(run_sql(folder, models_sql.VALUE_DISTRIBUTION_FEATURES)),
    )
    points = np.array([row[2:5] for row in rows])
    cluster_ids, assignments = np.unique([row[5] for row in rows], return_inverse=True)
    assert set(cluster_ids) <= set(range(5))
    assert len({row[2:] for row in rows}) == len({row[2:5] for row in rows})
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98


def test_held_out_foreign_keys_do_not_leak_into_predictions(spark, data_dir):
    inputs = Inputs(spark, data_dir / "sf0.001")
    held_out = is_held_out_schema(5)
    altered_columns_df = (
        inputs["cat_columns"]
        .join(inputs["cat_tables"], "object_id", "left")
        .withColumn(
            "ref_object_id",
            F.when(held_out, F.col("object_id")).otherwise(F.col("ref_object_id")),
        )
        .select(inputs["cat_columns"].columns)
    )
    altered_inputs = Inputs(spark, inputs.folder, cat_columns=altered_columns_df)
    original_rows, altered_rows = (
        collect_rows(learn_targets(i.catalog, i["source_rows"], held_out))
        for i in (inputs, altered_inputs)
    )
    assert sorted(original_rows) == sorted(altered_rows)


def test_column_with_opaque_name_links_to_lookup_in_another_schema(spark, tmp_path):
    site = LearnableSite(seed=2)
    site.add_common_lookup("Country", declared_in=range(20))
    currency_table_id, referencing_ids = site.add_common_lookup(
        "Money", declared_in=range(0)
    )
    predictions_df = models.learn_link_targets(spark, write_site(tmp_path, site.tables))
    opaque_columns_df = predictions_df.where(
        F.col("object_id").isin(referencing_ids) & (F.col("column_id") == 2)
    )
    assert_rows(
        opaque_columns_df.select("predicted_object_id"),
        [(currency_table_id,)] * len(referencing_ids),
    )


@pytest.mark.parametrize("job", [models.learn_lookup_score, models.learn_key_columns])
def test_held_out_labels_do_not_leak_into_probabilities(spark, tmp_path, job):
    tables = LearnableSite(seed=3).tables
    original = job(spark, write_site(tmp_path / "original", tables)).toArrow()
    held_out_ids = {
        object_id
        for object_id, held_out in collect_rows(original, "object_id", "held_out")
        if held_out
    }
    held_out_schemas = {
        f"s{schema_id}"
        for object_id, schema_id, _ in tables["cat_tables"]
        if object_id in held_out_ids
    }
    tables["lookup_register"] = [
        entry for entry in tables["lookup_register"] if entry[1] not in held_out_schemas
    ]
    if job is models.learn_key_columns:
        tables["cat_columns"] = [
            (*row[:4], 1) if row[0] in held_out_ids else row
            for row in tables["cat_columns"]
        ]
    altered = job(spark, write_site(tmp_path / "altered", tables)).toArrow()
    assert held_out_ids and sorted(
        collect_rows(original.drop("probability"))
    ) != sorted(collect_rows(altered.drop("probability")))
    assert_rows(
        collect_rows(altered, "object_id", "probability"),
        collect_rows(original, "object_id", "probability"),
    )


def test_single_class_or_empty_training_set_yields_probabilities(spark):
    examples_df = spark.range(4).select(feature_array([F.col("id")]))
    for train_df in (examples_df, examples_df.limit(0)):
        scores = collect_rows(
            predict(train(train_df, F.lit(True), n_features=1), examples_df)
        )
        assert len(scores) == 4 and all(0.5 <= score <= 1 for (score,) in scores)


def test_learn_link_targets_in_session_with_observed_metrics(
    observed_session, tmp_path
):
    predictions_df = models.learn_link_targets(
        observed_session, write_site(tmp_path, LearnableSite(seed=1).tables)
    )
    confidences = collect_rows(predictions_df.dropna(), "confidence")
    assert confidences and all(0.5 < confidence <= 1 for (confidence,) in confidences)


def test_learn_key_columns_in_session_with_observed_metrics(observed_session, tmp_path):
    scored_df = models.learn_key_columns(
        observed_session, write_site(tmp_path, LearnableSite(seed=1).tables)
    )
    assert_area_under_roc(
        collect_rows(scored_df.where("held_out"), "is_key", "probability"), {50: 0.75}
    )


def test_predict_matches_fitted_model_probabilities(observed_session):
    examples_df = observed_session.range(30).select(
        "id", feature_array([F.col("id"), F.col("id") % 4])
    )
    model = train(examples_df, F.col("id") % 20 > 8, n_features=2)
    expected = [
        (i, round(float(model.predictProbability(Vectors.dense(i, i % 4))[1]), 6))
        for i in range(30)
    ]
    assert_rows(predict(model, examples_df), expected)


def test_only_anomalous_loads_are_flagged(spark):
    rng = random.Random(3)
    records, expected_anomalies = [], []
    for table_id in range(150):
        size = rng.choice([40, 5000, 10**9])
        weekly_growth = rng.choice([1, 1.01, 1.25, 0.97])
        anomaly_week = rng.randrange(4, 10)
        factor = rng.choice([1, 1, 0, 0.1, 0.5, 2])
        for week in range(10):
            count = round(
                size
                * weekly_growth**week
                * rng.uniform(0.98, 1.02)
                * (factor if week == anomaly_week else 1)
            )
            records.append(
                (
                    "db",
                    "s",
                    str(table_id),
                    "Id",
                    1,
                    count,
                    None,
                    day(1) + timedelta(weeks=week),
                )
            )
        if factor != 1:
            expected_anomalies.append(
                (
                    str(table_id),
                    day(1) + timedelta(weeks=anomaly_week),
                    "fell" if factor < 1 else "jumped",
                )
            )
    records.append(("db", "s", "impossible", "Id", 1, None, -1, day(1)))
    flagged_df = find_anomalous_counts(create_df(spark, PROFILE, records)).select(
        "table_name", "load_ts", "reason"
    )
    assert_rows(flagged_df, [*expected_anomalies, ("impossible", day(1), "negative")])


def test_high_variance_column_is_not_flagged(spark):
    counts = {
        "swings": [1000, 1300, 900, 1250, 950, 1300, 600],
        "steady": [1000] * 6 + [600],
    }
    records = [
        ("db", "s", name, "Id", 1, n, None, day(1 + i))
        for name in counts
        for i, n in enumerate(counts[name])
    ]
    flagged_df = find_anomalous_counts(create_df(spark, PROFILE, records)).where(
        F.col("load_ts") == day(7)
    )
    assert_rows(
        flagged_df.select("table_name", "observed", "expected"),
        [("steady", 600, 1000.0)],
    )


def test_earlier_anomaly_does_not_mask_later_anomaly(spark):
    counts = [900, 0, 900, 900, 900, 0, 0, 900]
    records = [
        ("db", "s", "t", "Id", 1, n, None, day(1 + i)) for i, n in enumerate(counts)
    ]
    assert_rows(
        find_anomalous_counts(create_df(spark, PROFILE, records)).select("load_ts"),
        [(day(2),), (day(6),)],
    )
