"""Monitoring jobs. Outputs are partitioned by time, and reruns overwrite the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.concurrency import parallel_map
from lapsewatch.functions.dates import month_start, in_utc_date_range
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.operators import drift, signals
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.health import availability_by_replica
from lapsewatch.operators.layout import get_shuffle_partitions
from lapsewatch.operators.outcomes import label_outcomes, monthly_backtest
from lapsewatch.operators.service import (
    EXPECTED_ERROR_CODES,
    LATENCY_TARGET_MS,
    daily_service_levels,
)
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.sources.sinks import overwrite_partitions
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import materialize

_MONITORED_COLUMNS = (
    *(
        "prediction_id",
        "logged_at",
        "user_id",
        "model_version",
        "proba_churn",
        "riesgo",
    ),
    *drift.NUMERIC_FEATURES,
    *drift.CATEGORICAL_FEATURES,
)


def _repartition_by_time(df: DataFrame, *range_cols: str) -> DataFrame:
    """Range-partition so small periods produce one file and large ones are written in parallel."""
    return df.repartitionByRange(get_shuffle_partitions(df), *range_cols)


def run_service_report(
    log: DataFrame,
    probes: DataFrame,
    folder: str,
    first: date | None = None,
    last: date | None = None,
    target_ms: float = LATENCY_TARGET_MS,
    expected_codes: Sequence[int] = EXPECTED_ERROR_CODES,
) -> DataFrame:
    """Write the days ``first`` to ``last`` to ``folder/service_levels``, and return the table."""
    availability = availability_by_replica(probes, first, last)
    calls = log.filter(in_utc_date_range("ts", first, last))
    report = daily_service_levels(calls, availability, target_ms, expected_codes)
    return overwrite_partitions(
        _repartition_by_time(report, "day"), f"{folder}/service_levels", "day"
    )


def run_outcome_labelling(
    log: DataFrame, orders: DataFrame, as_of: date, folder: str
) -> DataFrame:
    """Write outcomes to ``folder/outcomes``, partitioned by prediction day, and return the table.

    Every day in ``log`` is relabelled to account for late-arriving orders.
    """
    outcomes = _repartition_by_time(
        label_outcomes(log, orders, as_of), "predicted_on", "prediction_id"
    )
    return overwrite_partitions(outcomes, f"{folder}/outcomes", "predicted_on")


def _run_monitoring(
    tables: Tables,
    log: DataFrame,
    releases: DataFrame,
    drift_builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    count_drifted: Callable[..., DataFrame],
    as_of: date,
    folder: str,
    policy: signals.RetrainPolicy,
    since: date | None,
) -> DataFrame:
    """Write the metric tables and retraining decisions, reusing one materialized, deduplicated log."""
    start_date = since and month_start(since)
    month = col("month")
    order_date = col("order_date")
    period_log = log.filter(in_utc_date_range("logged_at", start_date, as_of))
    predictions = materialize(period_log.select(*_MONITORED_COLUMNS).distinct())
    orders = tables.orders.filter(order_date <= as_of)
    recent_orders = orders.filter(order_date >= start_date) if start_date else orders
    metric_builders = {
        "backtest": partial(
            monthly_backtest, orders=recent_orders, as_of=as_of, has_copies=False
        ),
        "business_change": lambda _: signals.detect_business_changes(
            tables.users, orders, policy
        ),
        **drift_builders,
    }

    def write_metric_table(name: str) -> DataFrame:
        return overwrite_partitions(
            metric_builders[name](predictions), f"{folder}/{name}", "month"
        )

    backtest, changes, *drift_tables = parallel_map(
        tables.spark, write_metric_table, metric_builders
    )
    drift_counts = count_drifted(*drift_tables)
    decisions = signals.evaluate_retraining(
        backtest, releases, changes, drift_counts, policy
    )
    period_decisions = decisions.filter(month.between(start_date or month, as_of))
    return overwrite_partitions(period_decisions, f"{folder}/decisions", "month")


def run_model_monitoring(
    tables: Tables,
    baseline: Snapshot,
    as_of: date,
    folder: str,
    policy: signals.RetrainPolicy = signals.RetrainPolicy(),
    limits: drift.DriftThresholds = drift.DriftThresholds(),
    since: date | None = None,
) -> DataFrame:
    """Backtest, measure drift from ``baseline``, detect business changes, and evaluate retraining.

    Each result is written to a table in ``folder``, partitioned by month. If ``since`` is set, only
    its month and later ones are recomputed, and earlier partitions are kept. Returns the decisions.
    """
    customers = build_customer_features(tables.users, tables.orders, baseline)
    training = materialize(
        customers.select(*drift.NUMERIC_FEATURES, *drift.CATEGORICAL_FEATURES)
    )
    drift_builders = {
        "numeric_drift": partial(
            drift.moment_drift, training, limits=limits, has_copies=False
        ),
        "categorical_drift": partial(
            drift.mix_drift, training, limits=limits, has_copies=False
        ),
    }
    log = tables.predictions
    count_drifted = signals.drifted_feature_counts
    return _run_monitoring(
        tables,
        log,
        tables.releases,
        drift_builders,
        count_drifted,
        as_of,
        folder,
        policy,
        since,
    )


def run_registry_monitoring(
    tables: Tables,
    log: DataFrame,
    registry: ModelRegistry,
    as_of: date,
    folder: str,
    policy: signals.RetrainPolicy = signals.RetrainPolicy(),
    limits: drift.DriftThresholds = drift.DriftThresholds(),
    since: date | None = None,
) -> DataFrame:
    """Like ``run_model_monitoring``, for any prediction ``log`` and the versions in a registry.

    Each version is compared with its saved baseline metrics and training profile.
    """
    profiles = registry.profiles()
    drift_builders = {
        "drift": partial(drift.version_drift, profiles, limits=limits, has_copies=False)
    }
    count_drifted = signals.drifted_counts_by_version
    return _run_monitoring(
        tables,
        log,
        registry.facts(),
        drift_builders,
        count_drifted,
        as_of,
        folder,
        policy,
        since,
    )
