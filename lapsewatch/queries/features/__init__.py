"""Customer features, labels and the tables derived from them."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import approximate, features, quality
from lapsewatch.operators.snapshot import HORIZON_DAYS, filter_history_orders
from lapsewatch.plans import feature_store
from lapsewatch.queries.calendar import (
    AS_OF,
    BACKFILL_DAYS,
    FIRST_BUILD,
    FIRST_TRADING_DAY,
    TRAINING_SNAPSHOT,
)
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import new_run_path


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15 features and the churn label for each customer at the training snapshot."""
    tables = Tables(spark, data_dir)
    return features.churn_features(tables.users, tables.orders, TRAINING_SNAPSHOT)


def churn_features_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features over a 180-day lookback, with a label that excludes the snapshot day."""
    tables = Tables(spark, data_dir)
    snapshot = replace(TRAINING_SNAPSHOT, lookback_days=180, rebuy_on_day=False)
    return features.churn_features(tables.users, tables.orders, snapshot)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last order date, frequency, spend and coupon use per customer at the training snapshot."""
    return features.aggregate_customer_orders(
        filter_history_orders(Tables(spark, data_dir).orders, TRAINING_SNAPSHOT)
    )


def horizon_rebuyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buyers in the training snapshot's horizon, including first-time buyers."""
    return features.get_repeat_buyers(Tables(spark, data_dir).orders, TRAINING_SNAPSHOT)


def category_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend and share of spend per purchased category."""
    return features.compute_category_shares(
        Tables(spark, data_dir).orders, TRAINING_SNAPSHOT
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and churned customers' spend by region and sales channel."""
    tables = Tables(spark, data_dir)
    return features.churn_by_segment(tables.users, tables.orders, TRAINING_SNAPSHOT)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and orders with each data quality issue that would distort features."""
    tables = Tables(spark, data_dir)
    return quality.build_quality_report(tables.users, tables.orders)


def approx_rolling_rebuyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and estimate distinct buyers in each day's horizon, for completed horizons."""
    orders = Tables(spark, data_dir).orders
    return approximate.approx_rolling_repeat_buyers(
        orders, FIRST_TRADING_DAY, AS_OF - timedelta(HORIZON_DAYS)
    )


def sorted_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every customer's numbered orders up to the training snapshot."""
    orders = Tables(spark, data_dir).orders
    return feature_store.store_history(
        orders, TRAINING_SNAPSHOT, new_run_path(spark, "history")
    )


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the feature vocabulary from the categorical levels in the data."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "vocabulary")
    return feature_store.store_vocabulary(
        tables.users, tables.orders, TRAINING_SNAPSHOT, folder
    )


def monthly_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return point-in-time features and labels for the first day of every month."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "backfill")
    return feature_store.backfill_snapshots(
        tables.users, tables.orders, BACKFILL_DAYS, folder
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot table, refresh it with orders loaded later, and return the changes."""
    orders = Tables(spark, data_dir).orders
    table = feature_store.SnapshotTable(
        spark, new_run_path(spark, "snapshot"), TRAINING_SNAPSHOT
    )
    table.refresh(orders, loaded_before=FIRST_BUILD)
    initial_customers = table.customers()
    table.refresh(orders)
    return table.changes_since(initial_customers)
