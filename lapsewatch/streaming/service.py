"""Streaming service-level metrics over event-time windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, window

from lapsewatch.operators.approximate import RANK_ACCURACY
from lapsewatch.operators.health import with_probe_status
from lapsewatch.operators.service import (
    EXPECTED_ERROR_CODES,
    LATENCY_QUANTILE,
    LATENCY_TARGET_MS,
    is_error,
    is_timed_prediction,
)
from lapsewatch.sources.ledger import EventLedger, PeriodRanges
from lapsewatch.sources.store import KeyedTable
from lapsewatch.streaming.job import (
    StreamJob,
    with_optional_watermark,
    build_recompute_job,
)


def _with_window_start(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.select(col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def availability(
    probes: DataFrame, folder: str, late_limit: str | None = None
) -> StreamJob:
    """Build a job that computes the hourly probe success rate and failing replica count.

    Streaming aggregations do not support exact distinct counts, so the job stores counts per hour
    and replica, then re-aggregates the hours affected by each micro-batch.
    """
    spark = probes.sparkSession
    replica_table = KeyedTable(
        spark, f"{folder}/by_replica", ["window_start", "replica"]
    )
    hourly_table = KeyedTable(spark, f"{folder}/table", ["window_start"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = (
            replica_table.upsert(batch_df, batch_id).select("window_start").distinct()
        )
        hourly_metrics = (
            replica_table.read()
            .join(affected_hours, "window_start", "left_semi")
            .groupBy("window_start")
            .agg(
                F.sum("probes").alias("probes"),
                F.sum("ok_probes").alias("ok_probes"),
                (F.sum("ok_probes") / F.sum("probes")).alias("ok_share"),
                count_if(col("ok_probes") < col("probes")).alias("failing_replicas"),
            )
        )
        hourly_table.upsert(hourly_metrics, batch_id)

    counts = (
        with_probe_status(with_optional_watermark(probes, "ts", late_limit))
        .groupBy(window("ts", "1 hour"), "replica")
        .agg(count("*").alias("probes"), count_if("ok").alias("ok_probes"))
    )
    writer = (
        _with_window_start(counts)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(writer, folder, hourly_table.read)


def latency(
    log: DataFrame, folder: str, target_ms: float = LATENCY_TARGET_MS
) -> StreamJob:
    """Build a job for hourly mean and approximate p95 prediction latency, flagging p95 breaches."""
    ledger = EventLedger(log.sparkSession, f"{folder}/ledger", "log_id", "ts")

    def compute_metrics(hours: PeriodRanges) -> DataFrame:
        by_window = ledger.during(hours).groupBy(window("ts", "1 hour"))
        metrics = by_window.agg(
            count("*").alias("requests"),
            avg("latency_ms").alias("mean_ms"),
            percentile_approx("latency_ms", LATENCY_QUANTILE, RANK_ACCURACY).alias(
                "p95_ms"
            ),
        )
        return _with_window_start(metrics).withColumn(
            "breach", col("p95_ms") >= target_ms
        )

    latencies = log.filter(is_timed_prediction()).select("log_id", "ts", "latency_ms")
    return build_recompute_job(
        latencies, ledger, compute_metrics, ["window_start"], folder
    )


def error_rate(
    log: DataFrame, folder: str, expected: Sequence[int] = EXPECTED_ERROR_CODES
) -> StreamJob:
    """Build a job that computes the error rate over one-hour windows sliding every 15 minutes."""
    ledger = EventLedger(log.sparkSession, f"{folder}/ledger", "log_id", "ts")

    def compute_metrics(hours: PeriodRanges) -> DataFrame:
        # A request's windows start in the same or previous hour and can extend into the next.
        requests = ledger.during(hours.widened(before=1, after=1))
        counts = requests.groupBy(window("ts", "1 hour", "15 minutes")).agg(
            count("*").alias("requests"), count_if(is_error(expected)).alias("errors")
        )
        is_complete = hours.widened(before=1).hold(ledger.period_of("window_start"))
        rate = col("errors") / col("requests")
        return (
            _with_window_start(counts)
            .filter(is_complete)
            .withColumn("error_rate", rate)
        )

    statuses = log.select("log_id", "ts", "status")
    return build_recompute_job(
        statuses, ledger, compute_metrics, ["window_start"], folder
    )
