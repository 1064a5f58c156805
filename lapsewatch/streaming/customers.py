"""Customer tables maintained from the order stream. State is one small row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewatch.operators.features import aggregate_customer_orders
from lapsewatch.operators.retention import lapses_by_customer
from lapsewatch.operators.snapshot import HORIZON_DAYS
from lapsewatch.streaming.job import StreamJob, build_upsert_job


def build_aggregates_job(orders: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each customer's last order date, frequency, spend and coupon use."""
    return build_upsert_job(aggregate_customer_orders(orders), ["user_id"], folder)


def lapses(
    orders: DataFrame, folder: str, horizon_days: int = HORIZON_DAYS
) -> StreamJob:
    """Build a job that upserts each customer's lapses; query any date with ``get_lapses_as_of``.

    Every order, however late, recomputes the customer's full list of lapses, removing or shortening
    any that it invalidates.
    """
    return build_upsert_job(
        lapses_by_customer(orders, horizon_days), ["user_id"], folder
    )
