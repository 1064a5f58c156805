"""Availability, outages and release checks from the health probes of the service's replicas.

Probes are sorted within range blocks, so a high-volume replica is split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    in_utc_date_range,
    periods_since_epoch,
)
from lapsewatch.functions.strict_json import NUMBER, TEXT, parse_json_record
from lapsewatch.models.releases import Deployment
from lapsewatch.operators.layout import spread, union_all
from lapsewatch.operators.ordered import (
    WindowMeasure,
    accumulate,
    before,
    with_range_blocks,
)
from lapsewatch.sources.workspace import materialize

# Fields in a replica's health check response.
HEALTH_RESPONSE_FIELDS = {
    "status": TEXT,
    "n_features_expected": NUMBER,
    "threshold_top10": NUMBER,
}
THRESHOLD_TOLERANCE = 1e-9


def with_probe_status(probes: DataFrame) -> DataFrame:
    """Add the parsed response as ``answer``, and an ``ok`` flag for HTTP 200 with status "ok"."""
    response = when(
        col("http_status") == 200,
        parse_json_record(col("body"), HEALTH_RESPONSE_FIELDS),
    )
    parsed = spread(probes, ["probe_id"]).withColumn("answer", response)
    return parsed.withColumn("ok", col("answer.status").eqNullSafe("ok"))


def _accumulate_by_replica(
    probes: DataFrame, sort_cols: Sequence[Column], **measures: WindowMeasure
) -> DataFrame:
    """Compute window measures per replica, materializing probe statuses to parse each body once."""
    statuses = materialize(
        with_probe_status(probes).select("replica", "ts", "probe_id", "ok")
    )
    return accumulate(
        with_range_blocks(statuses, "replica", *sort_cols),
        ["replica"],
        sort_cols,
        **measures,
    )


def _get_probes_with_boundaries(
    probes: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return probes in the date range, plus each replica's nearest probe before and after it."""
    probe = struct("ts", "probe_id", "http_status", "body")
    dfs = [probes.filter(in_utc_date_range("ts", start_date, end_date))]
    for bounds, agg_func in (((start_date, None), F.max), ((None, end_date), F.min)):
        if any(bounds):
            out_of_range = probes.filter(~in_utc_date_range("ts", *bounds)).groupBy(
                "replica"
            )
            dfs.append(
                out_of_range.agg(agg_func(probe).alias("probe")).select(
                    "replica", "probe.*"
                )
            )
    return union_all(dfs)


def availability_by_replica(
    probes: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Compute uptime as a fraction of observed time, per replica and day in the inclusive range.

    A probe's state lasts until the replica's next probe. Intervals are split at day boundaries.
    """
    start = unix_micros("ts")
    end = col("end")
    day = col("day")
    newest_first = [desc("ts"), desc("probe_id")]
    relevant_probes = _get_probes_with_boundaries(probes, start_date, end_date)
    intervals = _accumulate_by_replica(
        relevant_probes, newest_first, end=before(start, F.min)
    ).filter(end > start)

    days = sequence(
        *(periods_since_epoch(bound, MICROS_PER_DAY) for bound in (start, end - 1))
    )
    overlap_micros = least(end, (day + 1) * MICROS_PER_DAY) - greatest(
        start, day * MICROS_PER_DAY
    )
    observed_micros = F.sum(overlap_micros)
    ok_micros = F.sum(when(col("ok"), overlap_micros).otherwise(0))
    return (
        intervals.withColumn("day", explode(days))
        .groupBy("replica", "day")
        .agg(
            (observed_micros / MICROS_PER_SECOND).alias("observed_seconds"),
            (ok_micros / MICROS_PER_SECOND).alias("ok_seconds"),
            (ok_micros / observed_micros).alias("availability"),
        )
        .withColumn("day", date_from_unix_date(day.cast("int")))
        .filter(day.between(start_date or day, end_date or day))
    )


def detect_outages(probes: DataFrame) -> DataFrame:
    """Return one row per run of a replica's consecutive failed probes, with its recovery time.

    Uses gaps-and-islands grouping: the failed probes in a run and the ok probe that ends it share
    the same count of preceding ok probes.
    """
    ok = col("ok")
    oldest_first = [asc("ts"), asc("probe_id")]
    with_run_ids = _accumulate_by_replica(
        probes, oldest_first, run=before(ok.cast("int"))
    )
    first_failure = F.min(when(~ok, struct("ts", "probe_id")))
    duration = unix_micros("recovered_at") - unix_micros("first.ts")
    return (
        with_run_ids.groupBy("replica", zeroifnull("run"))
        .agg(
            first_failure.alias("first"),
            F.max(when(ok, col("ts"))).alias("recovered_at"),
            count_if(~ok).alias("failed_probes"),
        )
        .filter("failed_probes > 0")
        .select(
            col("first.probe_id").alias("first_probe_id"),
            "replica",
            col("first.ts").alias("started_at"),
            "recovered_at",
            "failed_probes",
            (duration / MICROS_PER_SECOND).alias("duration_seconds"),
        )
    )


def verify_deployments(
    probes: DataFrame, deployments: Sequence[Deployment]
) -> DataFrame:
    """Check ok responses against the deployed feature count and threshold, per release and replica."""
    active_release = lit(None).cast(
        "struct<model_version: bigint, width: int, threshold: double>"
    )
    for deployment in deployments:
        if bundle := deployment.bundle:
            metadata = struct(
                lit(bundle.model_version).cast("bigint").alias("model_version"),
                lit(len(bundle.feature_cols)).alias("width"),
                lit(bundle.threshold_top10).alias("threshold"),
            )
            active_release = when(deployment.covers(col("ts")), metadata).otherwise(
                active_release
            )

    matches_release = (
        col("ok")
        & (col("answer.n_features_expected") == col("live.width"))
        & (
            F.abs(col("answer.threshold_top10") - col("live.threshold"))
            <= THRESHOLD_TOLERANCE
        )
    )
    return (
        with_probe_status(
            probes.withColumn("live", active_release).filter("live IS NOT NULL")
        )
        .select(
            "live.model_version",
            "replica",
            "ts",
            "ok",
            matches_release.alias("confirms"),
        )
        .groupBy("model_version", "replica")
        .agg(
            count("*").alias("probes"),
            count_if("ok").alias("ok_probes"),
            (count_if("ok") - count_if("confirms")).alias("stale_probes"),
            F.min(when(col("confirms"), col("ts"))).alias("first_confirmed_at"),
        )
    )
