import math
import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col, expr

from lapsewatch.models.base import prepare_for_fitting
from lapsewatch.models.logistic import LinearModel, LogisticLearner
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY
from lapsewatch.queries import training
from tests import brute_force
from tests.helpers import index_by_key, records, run_reference_query


def _to_features_and_labels(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    features = np.array(
        [[row[name] for name in DEFAULT_VOCABULARY.names] for row in rows], dtype=float
    )
    return features, np.array([row["churn_30d"] for row in rows])


def _compute_optimal_margins(
    train_rows: list[dict], scoring_rows: list[dict]
) -> np.ndarray:
    features, labels = _to_features_and_labels(train_rows)
    scales = brute_force.population_scales(features)
    weights = brute_force.fit_logistic(features / scales, labels)
    return (
        _to_features_and_labels(scoring_rows)[0] / scales @ weights[:-1] + weights[-1]
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build data where the first feature determines the label; the rest are noise, a constant and a scaled copy."""
    df = spark.range(600).selectExpr(
        "id AS user_id", "double(pmod(hash(id), 300)) AS days"
    )
    features_expr = (
        "array(days, double(pmod(hash(user_id, 1), 9)), 0.1D, 2 * days) AS features"
    )
    return prepare_for_fitting(
        df.selectExpr("user_id", features_expr, "int(days > 150) AS churn_30d")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_logistic_weights_minimise_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features, labels = _to_features_and_labels(
        run_reference_query(data_dir, "churn_features")
    )
    terms = index_by_key(training.fit_logistic_regression(spark, data_dir), "term")
    assert list(terms) == [*DEFAULT_VOCABULARY.names, "intercept"]
    scales = brute_force.population_scales(features)
    assert [term["scale"] for term in terms.values()] == pytest.approx([*scales, 1])

    scaled = features / scales
    weights = np.array([term["weight"] for term in terms.values()])
    optimal_weights = brute_force.fit_logistic(scaled, labels)
    actual_loss, optimal_loss = (
        brute_force.logistic_objective(scaled, labels, w)
        for w in (weights, optimal_weights)
    )
    assert actual_loss == pytest.approx(optimal_loss, rel=1e-6)


def test_constant_and_collinear_features_get_optimal_weights(planted):
    rows = planted.collect()
    features = np.array([r.features for r in rows])
    labels = np.array([r.churn_30d for r in rows])
    model = LogisticLearner().fit(planted)
    optimal_weights = brute_force.fit_logistic(
        features / brute_force.population_scales(features), labels
    )
    assert model.scales[2] == 1
    assert [*model.weights, model.intercept] == pytest.approx(optimal_weights, abs=1e-3)


def test_zero_variance_features_yield_intercept_only_model(spark):
    train_df = spark.range(4).selectExpr(
        "array(1D, 0D) AS features", "int(id > 0) AS churn_30d"
    )
    assert LogisticLearner().fit(train_df) == LinearModel(math.log(3), [1, 1], [0, 0])


def test_linear_model_scores_high_dimensional_features(spark):
    num_features = 1_100
    model = LinearModel(0.5, [2.0] * num_features, [1e-5] * num_features)
    features_expr = array_repeat(col("id").cast("double"), num_features)
    df = spark.range(4, 5).withColumn("features", features_expr)
    expected_margin = 0.5 + num_features * 1e-5 * 4 / 2
    assert model.with_raw_score(df, "score").first().score == pytest.approx(
        expected_margin
    )


@pytest.fixture(scope="module")
def noisy(planted):
    return planted.withColumn("churn_30d", expr("int(hash(user_id, 2) > 0)"))
