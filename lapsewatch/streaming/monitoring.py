"""Streaming model monitoring: feature drift and the risk flag's confusion matrix."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, collect_set, count, date_sub

from lapsewatch.functions.dates import MICROS_PER_DAY, utc_day
from lapsewatch.functions.numeric import is_out_of_range
from lapsewatch.functions.risk import is_labelled_high_risk
from lapsewatch.operators import drift
from lapsewatch.operators.layout import union_all
from lapsewatch.operators.outcomes import get_dated_predictions, with_outcome
from lapsewatch.operators.snapshot import HORIZON_DAYS
from lapsewatch.sources.ledger import EventLedger, PeriodRanges
from lapsewatch.sources.store import AppendTable, KeyedTable
from lapsewatch.streaming.job import StreamJob, build_recompute_job

_DAY_VERSION_KEYS = ["predicted_on", "model_version"]
_CONFUSION_CONDITIONS = {
    "true_positives": "flagged AND churned = 1",
    "false_positives": "flagged AND churned = 0",
    "false_negatives": "NOT flagged AND churned = 1",
    "true_negatives": "NOT flagged AND churned = 0",
}


def build_mean_drift_job(
    prediction_log: DataFrame,
    training_df: DataFrame,
    folder: str,
    limits: drift.DriftThresholds = drift.DriftThresholds(),
) -> StreamJob:
    """Build a job that compares each logged feature's daily mean with the training baseline.

    The baseline is computed on the first start and stays fixed across restarts.
    """
    spark = prediction_log.sparkSession
    baseline = KeyedTable(spark, f"{folder}/baseline", ["feature"])
    if not baseline.exists():
        baseline.replace(drift.compute_baseline_moments(training_df))
    baseline_df = broadcast(baseline.read())
    ledger = EventLedger(
        spark, f"{folder}/ledger", "prediction_id", "logged_at", MICROS_PER_DAY
    )

    def compute_drift(days: PeriodRanges) -> DataFrame:
        daily_means = (
            drift.unpivot_numeric_features(ledger.during(days), "logged_at")
            .groupBy(utc_day("logged_at").alias("day"), "feature")
            .agg(count("*").alias("n"), avg("value").alias("current_mean"))
        )
        shift = drift.mean_shift()
        has_drifted = is_out_of_range(shift, -limits.mean_shift, limits.mean_shift)
        return daily_means.join(baseline_df, "feature", "left").select(
            *daily_means.columns,
            shift.alias("mean_shift"),
            has_drifted.alias("drifted"),
        )

    monitored_features = prediction_log.select(
        "prediction_id", "logged_at", *drift.NUMERIC_FEATURES
    )
    return build_recompute_job(
        monitored_features, ledger, compute_drift, ["day", "feature"], folder
    )


def _build_ledger_entries(events: DataFrame, ledger: AppendTable) -> DataFrame:
    """Return a batch's distinct purchase days and any predictions not yet stored for their day."""
    entries = events.distinct()
    if not ledger.exists():
        return entries
    (prediction_days,) = (
        events.filter("prediction_id IS NOT NULL").agg(collect_set("day")).first()
    )
    existing_df = ledger.read().filter(col("day").isin(prediction_days))
    return entries.join(existing_df, ["user_id", "day", "prediction_id"], "left_anti")


def _compute_confusion_deltas(
    events: DataFrame, horizon_days: int, sign: int
) -> DataFrame:
    """Compute signed confusion matrix deltas from the predictions and orders in ``events``."""
    is_order = col("model_version").isNull()
    orders = events.filter(is_order).selectExpr("user_id", "day AS order_date")
    predictions = events.filter(~is_order).withColumnRenamed("day", "predicted_on")
    delta_exprs = [
        f"if({condition}, {sign}L, 0) AS {name}"
        for name, condition in _CONFUSION_CONDITIONS.items()
    ]
    return with_outcome(predictions, orders, horizon_days).selectExpr(
        *_DAY_VERSION_KEYS, *delta_exprs
    )


def _get_affected_events(
    prior_events: DataFrame, new_events: DataFrame, horizon_days: int
) -> DataFrame:
    """Return prior events relevant to ``new_events``. The date filter lets the scan skip old loads."""
    (cutoff_date,) = new_events.agg(date_sub(F.min("day"), horizon_days)).first()
    return prior_events.filter(col("day") >= cutoff_date).join(
        new_events.select("user_id"), "user_id", "left_semi"
    )


def build_flag_outcomes_job(
    prediction_log: DataFrame,
    orders: DataFrame,
    folder: str,
    horizon_days: int = HORIZON_DAYS,
) -> StreamJob:
    """Build a job that tracks the risk flag's confusion matrix by prediction day and model version.

    A stream-stream join cannot retract an outcome that a late order invalidates, so both streams
    are written to a ledger by customer and day. Each batch subtracts the affected customers'
    previous contributions from the counts and adds their recomputed ones.
    Use ``filter_matured_days`` to select the days whose horizon has ended.
    """
    spark = prediction_log.sparkSession
    ledger = AppendTable(spark, f"{folder}/ledger")
    counts = KeyedTable(spark, f"{folder}/table", _DAY_VERSION_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.append(
            _build_ledger_entries(batch_df, ledger).sortWithinPartitions("day"),
            batch_id,
        )
        applied_loads = counts.progress() or 0
        total_loads = ledger.loads()
        if applied_loads == total_loads:
            return
        new_events = ledger.read(applied_loads)
        if applied_loads:
            prior_events = _get_affected_events(
                ledger.read(0, applied_loads), new_events, horizon_days
            )
            additions = _compute_confusion_deltas(
                prior_events.unionByName(new_events), horizon_days, +1
            )
            deltas = union_all(
                [
                    counts.read(),
                    _compute_confusion_deltas(prior_events, horizon_days, -1),
                    additions,
                ]
            )
        else:
            deltas = _compute_confusion_deltas(new_events, horizon_days, +1)
        totals = deltas.groupBy(_DAY_VERSION_KEYS).agg(
            *(F.sum(name).alias(name) for name in _CONFUSION_CONDITIONS)
        )
        counts.replace(totals, total_loads)

    predictions = get_dated_predictions(prediction_log).select(
        "user_id",
        col("predicted_on").alias("day"),
        "prediction_id",
        "model_version",
        is_labelled_high_risk().alias("flagged"),
    )
    purchases = orders.selectExpr("user_id", "order_date AS day").dropna()
    events = predictions.unionByName(purchases, allowMissingColumns=True)
    return StreamJob(
        events.writeStream.foreachBatch(process_batch), folder, counts.read
    )


def filter_matured_days(
    counts: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Filter ``build_flag_outcomes_job`` output to days whose horizon has ended by ``as_of``."""
    return counts.filter(col("predicted_on") <= as_of - timedelta(horizon_days))
