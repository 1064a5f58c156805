"""Latency and error rate metrics for the scoring service, computed from its call log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from lapsewatch.functions.dates import utc_day
from lapsewatch.functions.levels import UNKNOWN
from lapsewatch.functions.numeric import is_finite
from lapsewatch.operators.quantiles import Quantile, rank_values, value_counts

PREDICT_ENDPOINT = "/predict"
# Latency SLO: this quantile of prediction latency must stay below the target.
LATENCY_QUANTILE = 0.95
LATENCY_TARGET_MS = 300.0
# Status codes that the scorer itself returns when it rejects a request.
EXPECTED_ERROR_CODES = (400, 422)


def is_timed_prediction() -> Column:
    """Match calls to the prediction endpoint with a valid latency, regardless of status."""
    latency = col("latency_ms")
    return (col("endpoint") == PREDICT_ENDPOINT) & (latency >= 0) & is_finite(latency)


def is_error(expected_codes: Sequence[int] = EXPECTED_ERROR_CODES) -> Column:
    """Match 4xx and 5xx statuses that are not in ``expected_codes``."""
    status = col("status")
    return status.between(400, 599) & ~status.isin(list(expected_codes))


def _deduplicate_calls(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.select("log_id", utc_day("ts").alias("day"), *columns).distinct()


def _latency_aggregates() -> list[Column]:
    """Return the mean and p95 aggregate expressions over a group's ranked latencies."""
    mean = F.sum(col("value") * col("ties")) / F.sum("ties")
    return [mean.alias("mean_ms"), Quantile(LATENCY_QUANTILE).value.alias("p95_ms")]


def latency_by_replica(
    log: DataFrame, target_ms: float = LATENCY_TARGET_MS
) -> DataFrame:
    """Compute the mean and exact p95 prediction latency per replica and day."""
    group_keys = ["replica", "day"]
    calls = _deduplicate_calls(
        log.filter(is_timed_prediction()), "replica", "latency_ms"
    )
    slow_count = F.sum(when(col("value") >= target_ms, col("ties")).otherwise(0))
    return (
        rank_values(value_counts(calls, group_keys, "latency_ms"), group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum("ties").alias("requests"),
            slow_count.alias("slow_requests"),
            *_latency_aggregates(),
        )
        .withColumn("breach", col("p95_ms") >= target_ms)
    )


def errors_by_endpoint(
    log: DataFrame, expected_codes: Sequence[int] = EXPECTED_ERROR_CODES
) -> DataFrame:
    """Compute call counts by status category and the error rate per endpoint and day."""
    status = col("status")
    is_failure = is_error(expected_codes)
    endpoint = coalesce("endpoint", lit(UNKNOWN)).alias("endpoint")
    return (
        _deduplicate_calls(log, endpoint, status)
        .groupBy("endpoint", "day")
        .agg(
            count("*").alias("requests"),
            count_if(is_failure & (status >= 500)).alias("server_errors"),
            count_if(status.isin(list(expected_codes))).alias("expected_refusals"),
            count_if(is_failure & (status < 500)).alias("unexpected_client_errors"),
            count_if(status.isNull()).alias("no_status"),
            (count_if(is_failure) / count("*")).alias("error_rate"),
        )
    )


def daily_service_levels(
    log: DataFrame,
    availability: DataFrame,
    target_ms: float = LATENCY_TARGET_MS,
    expected_codes: Sequence[int] = EXPECTED_ERROR_CODES,
) -> DataFrame:
    """Compute the service-wide error rate, latency and availability per day.

    ``availability`` holds ``observed_seconds`` and ``ok_seconds`` per replica and day.
    """
    latency = when(is_timed_prediction(), col("latency_ms")).alias("value")
    # Calls without a valid latency are grouped under null with ties = 0, so they do not affect ranks.
    counts = (
        _deduplicate_calls(log, latency, is_error(expected_codes).alias("failed"))
        .groupBy("day", "value")
        .agg(
            count("value").alias("ties"),
            count("*").alias("calls"),
            count_if("failed").alias("errors"),
        )
    )
    call_metrics = (
        rank_values(counts, ["day"])
        .groupBy("day")
        .agg(
            F.sum("calls").alias("requests"),
            F.sum("errors").alias("errors"),
            *_latency_aggregates(),
        )
    )
    uptime = availability.groupBy("day").agg(
        (F.sum("ok_seconds") / F.sum("observed_seconds")).alias("availability")
    )
    return call_metrics.join(uptime, "day", "full").select(
        "day",
        zeroifnull("requests").alias("requests"),
        (col("errors") / col("requests")).alias("error_rate"),
        "mean_ms",
        "p95_ms",
        (col("p95_ms") >= target_ms).alias("latency_breach"),
        "availability",
    )
