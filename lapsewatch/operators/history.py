"""Chronological order history per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, datediff, spark_partition_id

from lapsewatch.operators.ordered import (
    accumulate,
    before,
    with_range_blocks,
    row_number,
)
from lapsewatch.operators.snapshot import Snapshot, filter_history_orders


def number_order_history(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Number each customer's orders from 1 and add the days since the previous order.

    To avoid skew, high-volume accounts are split across tasks. Duplicate rows are split too, using
    their input partition ID as a tiebreaker. The output partitions are globally ordered.
    """
    sort_cols = [asc_nulls_last(name) for name in ("order_date", "order_id", "amount")]
    history = filter_history_orders(orders, snapshot).select(
        "user_id",
        "order_date",
        "order_id",
        "amount",
        spark_partition_id().alias("split"),
    )
    numbered = accumulate(
        with_range_blocks(history, "user_id", *sort_cols, "split"),
        ["user_id"],
        sort_cols,
        order_no=row_number(),
        previous_date=before(col("order_date"), F.max),
    )
    days_since_previous = datediff("order_date", "previous_date").alias(
        "days_since_previous"
    )
    return numbered.select(
        "user_id", "order_no", "order_date", "order_id", "amount", days_since_previous
    )
