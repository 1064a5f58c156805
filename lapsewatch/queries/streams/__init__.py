"""Queries that run the streaming jobs until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.releases import released_bundle
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.retention import get_lapses_as_of
from lapsewatch.operators.scoring import to_log_entries
from lapsewatch.queries.calendar import AS_OF, TRAINING_SNAPSHOT
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import new_run_path
from lapsewatch.streaming import customers, monitoring, scoring, service


def stream_score_sparse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sparse request exactly once as it arrives; return the stored responses."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "sparse-stream")
    bundle = released_bundle(tables.releases)
    responses = scoring.sparse_scoring(
        tables.stream("sparse_requests"), bundle, folder
    ).catch_up()
    return responses.select(
        "request_id", "received_at", "reject_reason", "proba_churn", "is_top10_risk"
    )


def stream_score_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each typed request exactly once as it arrives; return the prediction log."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "typed-stream")
    bundle = released_bundle(tables.releases)
    responses = scoring.build_typed_scoring_job(
        tables.stream("typed_requests"), bundle, folder
    ).catch_up()
    entries = to_log_entries(responses).drop("prediction_id", "model_version")
    return entries.select("request_id", *entries.drop("request_id").columns)


def stream_customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's last order date, frequency, spend and coupon use from the stream."""
    orders = Tables(spark, data_dir).stream("shop_orders")
    return customers.build_aggregates_job(
        orders, new_run_path(spark, "aggregates-stream")
    ).catch_up()


def stream_churn_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect every customer lapse (30 days without a repeat purchase) in the order stream."""
    orders = Tables(spark, data_dir).stream("shop_orders")
    lapses = customers.lapses(orders, new_run_path(spark, "lapses-stream")).catch_up()
    return get_lapses_as_of(lapses, AS_OF)


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily correct and incorrect risk flags from the prediction and order streams."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "outcomes-stream")
    log = tables.stream("prediction_log")
    orders = tables.stream("shop_orders")
    return monitoring.filter_matured_days(
        monitoring.build_flag_outcomes_job(log, orders, folder).catch_up(), AS_OF
    )


def stream_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a logged feature's mean drifted from its training baseline."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "drift-stream")
    training = build_customer_features(tables.users, tables.orders, TRAINING_SNAPSHOT)
    return monitoring.build_mean_drift_job(
        tables.stream("prediction_log"), training, folder
    ).catch_up()


def stream_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly health check success rate and number of failing replicas."""
    probes = Tables(spark, data_dir).stream("health_probes")
    return service.availability(
        probes, new_run_path(spark, "availability-stream")
    ).catch_up()


def stream_latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly prediction latency, with an approximate p95 against the 300 ms target."""
    log = Tables(spark, data_dir).stream("service_log")
    return service.latency(log, new_run_path(spark, "latency-stream")).catch_up()


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's error rate over a one-hour sliding window."""
    log = Tables(spark, data_dir).stream("service_log")
    return service.error_rate(log, new_run_path(spark, "errors-stream")).catch_up()
