"""Ingest the weekly CSV extracts and merge them into users and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.changes import with_change_type
from lapsewatch.plans.ingest import ingest, refresh_orders, refresh_users
from lapsewatch.sources.extracts import ORDERS_FORMAT, USERS_FORMAT
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import new_run_path


def ingest_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user extracts into typed and quarantine tables, and return each line's status."""
    lines = Tables(spark, data_dir).read("user_csv_lines")
    return ingest(lines, USERS_FORMAT, new_run_path(spark, "user-extracts"))


def ingest_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order extracts into typed and quarantine tables, and return each line's status."""
    lines = Tables(spark, data_dir).read("order_csv_lines")
    return ingest(lines, ORDERS_FORMAT, new_run_path(spark, "order-extracts"))


def refresh_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user extracts, and return each user marked as inserted, updated or unchanged."""
    tables = Tables(spark, data_dir)
    merged = refresh_users(
        tables.users, tables.read("user_csv_lines"), new_run_path(spark, "users")
    )
    compare_cols = merged.drop(USERS_FORMAT.key).columns
    return with_change_type(merged, tables.users, USERS_FORMAT.key, compare_cols).drop(
        "earlier"
    )


def refresh_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected orders from the extracts, and return the merged table."""
    tables = Tables(spark, data_dir)
    folder = new_run_path(spark, "orders")
    return refresh_orders(tables.orders, tables.read("order_csv_lines"), folder)
