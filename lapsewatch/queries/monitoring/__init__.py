"""Model monitoring: observed outcomes, drift, and retraining and rollback decisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import parallel_map
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import released_bundle, released_bundles
from lapsewatch.operators import approximate, drift, outcomes, patterns, signals
from lapsewatch.operators.explanations import permutation_importance
from lapsewatch.operators.features import churn_features, build_customer_features
from lapsewatch.operators.scoring import with_model_inputs
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.plans.lifecycle import run_release_lifecycle, with_rebuilt_profile
from lapsewatch.plans.monitoring import run_model_monitoring, run_outcome_labelling
from lapsewatch.plans.scoring import run_typed_replay
from lapsewatch.queries.calendar import AS_OF, SERVING_DAYS, TRAINING_SNAPSHOT
from lapsewatch.sources.sinks import read_prediction_log, overwrite_table
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import materialize, new_run_path

PROFILE_PERCENTILES = (5, 25, 50, 75, 95)
PATTERN_WINDOW_DAYS = 90
# Business requirements for the risk flag. Flagging 10% at random would give a recall of 0.10.
MIN_PRECISION = 0.80
MIN_RECALL = 0.12


def _load_training_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return (
        build_customer_features(tables.users, tables.orders, TRAINING_SNAPSHOT),
        tables.predictions,
    )


def label_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return, for each logged prediction, whether the customer bought within 30 days."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "outcomes")
    return run_outcome_labelling(tables.predictions, tables.orders, AS_OF, folder)


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics, precision and recall on observed outcomes, by version and month."""
    tables = Tables(spark, data_dir)
    return outcomes.monthly_backtest(tables.predictions, tables.orders, AS_OF)


def backtest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by region and by sales channel, to find where a version underperforms."""
    tables = Tables(spark, data_dir)
    return outcomes.segment_backtest(tables.predictions, tables.orders, AS_OF)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often request features differ from those the training pipeline would compute."""
    tables = Tables(spark, data_dir)
    return outcomes.compute_serving_skew(
        tables.predictions, tables.users, tables.orders
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged feature's monthly mean and standard deviation with the training data."""
    return drift.moment_drift(*_load_training_and_log(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly region and channel distributions with training, including unseen levels."""
    return drift.mix_drift(*_load_training_and_log(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged feature's monthly Kolmogorov-Smirnov distance from the training data."""
    return drift.compute_feature_ks_distances(*_load_training_and_log(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each version's scores and high-risk share, before outcomes are known."""
    return drift.compute_score_ks_distances(Tables(spark, data_dir).predictions)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of the logged features."""
    feature_values = drift.logged_values(Tables(spark, data_dir).predictions)
    return approximate.approx_percentiles(
        feature_values, ["month", "feature"], PROFILE_PERCENTILES
    )


def _build_historical_and_current_traits(tables: Tables) -> tuple[DataFrame, DataFrame]:
    users = tables.users
    orders = tables.orders
    window_days = PATTERN_WINDOW_DAYS
    return (
        patterns.build_historical_purchase_traits(
            users, orders, TRAINING_SNAPSHOT.day, window_days
        ),
        patterns.build_purchase_traits(
            users, orders, Snapshot(AS_OF, lookback_days=window_days)
        ),
    )


def new_purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current purchase patterns that were absent or rare throughout the training period."""
    return patterns.find_emerging_patterns(
        *_build_historical_and_current_traits(Tables(spark, data_dir))
    )


def new_pattern_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with emerging purchase patterns, whose scores are the least reliable."""
    historical, current = _build_historical_and_current_traits(Tables(spark, data_dir))
    materialized = materialize(current)
    return patterns.match_customers_to_patterns(
        materialized, patterns.find_emerging_patterns(historical, materialized)
    )


def business_change_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months with new products, new sales channels or a changed coupon campaign."""
    tables = Tables(spark, data_dir)
    return signals.detect_business_changes(tables.users, tables.orders)


def rollback_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a version clearly underperformed the earlier one serving in the same month."""
    return signals.evaluate_rollback(backtest_metrics(spark, data_dir))


def business_floor_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether risk flag precision or recall fell below the minimum for a viable campaign."""
    return signals.detect_floor_breaches(
        backtest_metrics(spark, data_dir), MIN_PRECISION, MIN_RECALL
    )


def retrain_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model monitoring job, and return its decision for each version and month."""
    folder = new_run_path(spark, "monitoring")
    return run_model_monitoring(
        Tables(spark, data_dir), TRAINING_SNAPSHOT, AS_OF, folder
    )


def score_log_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the releases, score and log the typed requests, and backtest the resulting log."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "serving")
    registry = ModelRegistry(spark, f"{folder}/models")
    registry.adopt(released_bundles(tables.releases))
    run_typed_replay(tables.read("typed_requests"), registry, folder)
    log = read_prediction_log(spark, f"{folder}/prediction_log")
    return overwrite_table(
        outcomes.backtest_log(log, tables.orders, AS_OF), folder, "backtest"
    )


def version_baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each release with its training profile, and measure its requests' drift from it."""
    tables = Tables(spark, data_dir)
    registry = ModelRegistry(spark, new_run_path(spark, "registry"))
    add_profile = partial(
        with_rebuilt_profile, users=tables.users, orders=tables.orders
    )
    registry.adopt(parallel_map(spark, add_profile, released_bundles(tables.releases)))
    return drift.version_drift(registry.profiles(), tables.predictions)


def monitor_trained_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a version, score and log all customers monthly, and decide whether to retrain it."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "release")
    return run_release_lifecycle(tables, TRAINING_SNAPSHOT, SERVING_DAYS, AS_OF, folder)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's permutation importance by average precision on recent outcomes."""
    tables = Tables(spark, data_dir)
    bundle = released_bundle(tables.releases)
    snapshot = Snapshot(SERVING_DAYS[-1])
    features = churn_features(tables.users, tables.orders, snapshot, bundle.vocabulary)
    return permutation_importance(with_model_inputs(features, bundle), bundle)
