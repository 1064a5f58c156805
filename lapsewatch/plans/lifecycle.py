"""Model version lifecycle: publishing, health checks and production monitoring."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.concurrency import parallel_map
from lapsewatch.models.base import Learner
from lapsewatch.models.bundle import Bundle, BundleError
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import released_bundles
from lapsewatch.operators.drift import build_training_profile
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.scoring import score_sparse
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.operators.vocabulary import Vocabulary
from lapsewatch.plans.monitoring import run_registry_monitoring
from lapsewatch.plans.scoring import log_customer_scores
from lapsewatch.plans.training import CANDIDATES, train_and_select
from lapsewatch.sources.sinks import read_prediction_log
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import materialize

# A minimal smoke test request that every healthy version must be able to score.
SMOKE_FEATURES = {"freq_180": 5, "spend_total": 10_000, "recency_days": 20}

_HEALTH_SCHEMA = """
    model_version BIGINT, best_model_name STRING, status STRING, model_loaded BOOLEAN,
    n_features_expected INT, threshold_top10 DOUBLE, zero_row_proba DOUBLE, smoke_proba DOUBLE,
    smoke_top10 BOOLEAN, is_current BOOLEAN"""


def with_rebuilt_profile(bundle: Bundle, users: DataFrame, orders: DataFrame) -> Bundle:
    """Return an externally trained bundle with a profile built from customers as of its training date."""
    customers = build_customer_features(
        users, orders, Snapshot(bundle.trained_on), Vocabulary()
    )
    return replace(bundle, profile=build_training_profile(materialize(customers)))


def _check_rejects_empty_features(spark: SparkSession, bundle: Bundle) -> None:
    request = spark.range(1, numPartitions=1).selectExpr(
        "id AS request_id", "current_timestamp() AS received_at", "id AS user_id"
    )
    empty_request = request.withColumn("body", lit(json.dumps({"features": {}})))
    if score_sparse(empty_request, bundle).select("reject_reason").first() != (
        "empty",
    ):
        raise BundleError(
            f"Model bundle {bundle.model_version} accepts an empty feature map."
        )


def check_registry_health(registry: ModelRegistry) -> DataFrame:
    """Reload every version, run its smoke tests and return a health report.

    Raises ``BundleError`` if there is no version, or one is incomplete or fails a test. The
    registry is not modified.
    """
    spark = registry.spark
    current_version = registry.current_version()
    if current_version is None:
        raise BundleError(f"No model bundle has been published at {registry.path}.")

    def check_version(version: int) -> dict:
        bundle = registry.load(version)
        _check_rejects_empty_features(spark, bundle)
        smoke_proba = bundle.smoke_test(spark, SMOKE_FEATURES)
        return {
            "model_version": version,
            "best_model_name": bundle.best_model_name,
            "status": "ok",
            "model_loaded": True,
            "n_features_expected": len(bundle.feature_cols),
            "threshold_top10": bundle.threshold_top10,
            "zero_row_proba": bundle.smoke_test(spark),
            "smoke_proba": smoke_proba,
            "smoke_top10": smoke_proba >= bundle.threshold_top10,
            "is_current": version == current_version,
        }

    return spark.createDataFrame(
        parallel_map(spark, check_version, registry.versions()), _HEALTH_SCHEMA
    )


def run_release_lifecycle(
    tables: Tables,
    snapshot: Snapshot,
    scoring_days: Sequence[date],
    as_of: date,
    folder: str,
    learners: Sequence[Learner] = CANDIDATES,
) -> DataFrame:
    """Train and publish a version, log its scores for all customers, and monitor that log.

    The version's ``trained_on`` date is the end of the label horizon. Returns its backtest and
    retraining decision per month. Reruns are idempotent: they add no versions or log rows.
    """
    spark = tables.spark
    users = tables.users
    orders = tables.orders
    registry = ModelRegistry(spark, f"{folder}/models")
    released = released_bundles(tables.releases)
    registry.adopt(released)
    if len(registry.versions()) > len(released):
        bundle = registry.load(registry.versions()[-1])
    else:
        best_bundle = train_and_select(
            users, orders, snapshot, learners=learners
        ).bundle
        bundle = registry.publish(replace(best_bundle, trained_on=snapshot.horizon_end))

    log_customer_scores(users, orders, scoring_days, bundle, folder)
    log = read_prediction_log(spark, f"{folder}/prediction_log")
    reports_folder = f"{folder}/monitoring"
    decisions = run_registry_monitoring(tables, log, registry, as_of, reports_folder)
    join_keys = ["month", "model_version"]
    backtest = spark.read.parquet(f"{reports_folder}/backtest").drop("precision_top10")
    version_metrics = (
        registry.facts().drop("trained_on").join(backtest, "model_version")
    )
    return version_metrics.join(decisions.drop("pr_auc", "recall_top10"), join_keys)
