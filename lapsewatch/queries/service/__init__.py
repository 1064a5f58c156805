"""Availability, latency and errors of the scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.releases import get_deployments
from lapsewatch.operators import health, service
from lapsewatch.plans.monitoring import run_service_report
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import new_run_path


def health_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each replica's daily availability as the share of time its health check passed."""
    return health.availability_by_replica(Tables(spark, data_dir).read("health_probes"))


def outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's outages, from the first failed health check to recovery."""
    return health.detect_outages(Tables(spark, data_dir).read("health_probes"))


def deployment_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether and when each replica began reporting a release's feature count and threshold."""
    tables = Tables(spark, data_dir)
    return health.verify_deployments(
        tables.read("health_probes"), get_deployments(tables.releases)
    )


def latency_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean and exact p95 prediction latency per replica and day against the 300 ms target."""
    return service.latency_by_replica(Tables(spark, data_dir).read("service_log"))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of requests that return a server error or an unexpected client error."""
    return service.errors_by_endpoint(Tables(spark, data_dir).read("service_log"))


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily service-wide availability, latency and error rate."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "service")
    return run_service_report(
        tables.read("service_log"), tables.read("health_probes"), folder
    )
