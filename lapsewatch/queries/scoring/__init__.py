"""Scoring of requests and customers with the released models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from lapsewatch.models import releases
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.operators import requests, retention
from lapsewatch.operators.explanations import explain_risk_scores
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.scoring import (
    compare_bundles,
    replay_sparse,
    score_customers,
    with_model_inputs,
)
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.plans import scoring
from lapsewatch.queries.calendar import AS_OF, FIRST_BUILD
from lapsewatch.sources.sinks import read_prediction_log
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import new_run_path


def parse_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sparse requests into feature names and values, and quarantine invalid requests."""
    sparse_requests = Tables(spark, data_dir).read("sparse_requests")
    return scoring.run_sparse_parsing(
        sparse_requests, new_run_path(spark, "sparse-parsing")
    )


def validate_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed request's status and invalid fields, and quarantine rejected requests."""
    typed_requests = Tables(spark, data_dir).read("typed_requests")
    return scoring.run_typed_validation(
        typed_requests, new_run_path(spark, "typed-validation")
    )


def align_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model's input values for each sparse request, to explain its score."""
    tables = Tables(spark, data_dir)
    feature_cols = releases.released_bundle(tables.releases).feature_cols
    return requests.build_deduplicated_responses(
        tables.read("sparse_requests"), requests.sparse_model_inputs, feature_cols
    )


def encode_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each typed request as the 15 model inputs, including region and channel flags."""
    typed_requests = Tables(spark, data_dir).read("typed_requests")
    return requests.build_deduplicated_responses(
        typed_requests, requests.typed_model_inputs
    )


def sparse_feature_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sparse request features the current model drops and which it fills with zero."""
    tables = Tables(spark, data_dir)
    bundle = releases.released_bundle(tables.releases)
    decoded = requests.decode_sparse(
        requests.deduplicate_requests(tables.read("sparse_requests"))
    )
    return requests.audit_feature_names(decoded, bundle.feature_cols)


def score_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sparse requests with the current model, and write the responses as JSON."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "sparse-scoring")
    bundle = releases.released_bundle(tables.releases)
    return scoring.run_sparse_scoring(
        tables.read("sparse_requests"), bundle, folder
    ).select(
        "request_id",
        "reject_reason",
        "proba_churn",
        "is_top10_risk",
        "threshold_top10",
        "model_info.best_model_name",
        array_join("input_used_features", ",").alias("input_used_features"),
    )


def _score_typed(tables: Tables, folder: str) -> DataFrame:
    bundle = releases.released_bundle(tables.releases)
    return scoring.run_typed_scoring(tables.read("typed_requests"), bundle, folder)


def score_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the typed requests with the current model, and log each prediction."""
    responses = _score_typed(
        Tables(spark, data_dir), new_run_path(spark, "typed-scoring")
    )
    return responses.select(
        "request_id", "accepted", "proba_churn", "riesgo", "threshold_top10"
    )


def typed_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the typed requests, and read back the resulting CSV prediction log."""
    folder = new_run_path(spark, "typed-scoring")
    _score_typed(Tables(spark, data_dir), folder)
    return read_prediction_log(spark, f"{folder}/prediction_log")


def score_requests_by_live_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each sparse request with the version that was deployed when it was received."""
    tables = Tables(spark, data_dir)
    deployments = releases.get_deployments(tables.releases)
    return requests.build_deduplicated_responses(
        tables.read("sparse_requests"), replay_sparse, deployments
    )


def score_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with the current model, and write the scores by snapshot date."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "customer-scoring")
    bundle = releases.released_bundle(tables.releases)
    return scoring.run_customer_scoring(
        tables.users, tables.orders, AS_OF, bundle, folder
    )


def explain_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each high-risk customer's features by how much they raise the score."""
    tables = Tables(spark, data_dir)
    bundle = releases.released_bundle(tables.releases)
    features = build_customer_features(
        tables.users, tables.orders, Snapshot(AS_OF), bundle.vocabulary
    )
    return explain_risk_scores(with_model_inputs(features, bundle), bundle)


def compare_bundle_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the risk flags that differ between the current version and each released version."""
    tables = Tables(spark, data_dir)
    features = build_customer_features(tables.users, tables.orders, Snapshot(AS_OF))
    return compare_bundles(features, releases.released_bundles(tables.releases))


def bundle_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released bundle's health check metadata and its score for an all-zero row."""
    return releases.release_health(Tables(spark, data_dir).releases)


def bundle_rollback_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the releases in a registry, roll back once, and score with the restored version."""
    tables = Tables(spark, data_dir)
    registry = ModelRegistry(spark, new_run_path(spark, "registry"))
    registry.adopt(releases.released_bundles(tables.releases))
    registry.roll_back()
    bundle = registry.load()
    features = build_customer_features(
        tables.users, tables.orders, Snapshot(AS_OF), bundle.vocabulary
    )
    return score_customers(features, bundle)


def latest_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current risk per customer, then upsert the predictions logged later."""
    log = Tables(spark, data_dir).predictions
    table = scoring.CustomerRiskTable(spark, new_run_path(spark, "customer-risk"))
    table.apply(log.filter(col("logged_at") < FIRST_BUILD))
    table.apply(log.filter(col("logged_at") >= FIRST_BUILD))
    return table.read()


def retention_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk customers with no purchase since being flagged, ranked by call priority."""
    tables = Tables(spark, data_dir)
    return retention.build_priority_list(tables.predictions, tables.orders)
