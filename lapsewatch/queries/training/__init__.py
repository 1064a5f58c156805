"""Sampling, model fitting, calibration, and end-to-end training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.risk import is_top_risk
from lapsewatch.models.base import FEATURES, as_examples, prepare_for_fitting
from lapsewatch.models.bundle import load_bundle, save_bundle
from lapsewatch.models.calibration import fit_calibrated
from lapsewatch.models.logistic import LogisticLearner
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import released_bundles
from lapsewatch.operators import metrics
from lapsewatch.operators.features import LABEL, churn_features, build_churn_labels
from lapsewatch.operators.layout import spread, union_all
from lapsewatch.operators.requests import build_deduplicated_responses
from lapsewatch.operators.scaling import apply_scales
from lapsewatch.operators.scoring import score_sparse, score_typed
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY
from lapsewatch.plans.feature_store import store_scales
from lapsewatch.plans.lifecycle import check_registry_health
from lapsewatch.queries.calendar import (
    RETRAINING_SNAPSHOT,
    TRAINING_SNAPSHOT,
    WALK_FORWARD_DAYS,
)
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import materialize, new_run_path

_PROBABILITY_COLUMNS = {
    "LogReg": "proba_logreg",
    "RandomForest": "proba_forest",
    "GBM": "proba_gbm",
}


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save per-feature scales, and return features scaled to unit standard deviation."""
    tables = Tables(spark, data_dir)
    features = materialize(
        churn_features(tables.users, tables.orders, TRAINING_SNAPSHOT).drop(LABEL)
    )
    scales = store_scales(
        features, DEFAULT_VOCABULARY.names, new_run_path(spark, "scales")
    )
    return apply_scales(features, scales)


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all customers and return its scales and weights."""
    tables = Tables(spark, data_dir)
    features = churn_features(tables.users, tables.orders, TRAINING_SNAPSHOT)
    model = LogisticLearner().fit(
        prepare_for_fitting(as_examples(features, DEFAULT_VOCABULARY.names))
    )
    return model.coefficients(spark, DEFAULT_VOCABULARY.names)
