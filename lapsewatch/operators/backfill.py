"""Backfill features and labels for multiple snapshots in a single pass over the orders."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, expr, lead, lit, when

from lapsewatch.operators.features import (
    LABEL,
    feature_columns,
    join_profiles,
    merge_total,
    order_total_aggregates,
)
from lapsewatch.operators.snapshot import HORIZON_DAYS, Snapshot
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def build_snapshot_features(
    users: DataFrame,
    orders: DataFrame,
    snapshot_dates: Iterable[date],
    horizon_days: int = HORIZON_DAYS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the output of ``churn_features`` for each date, tagged with ``snapshot_date``.

    Orders are aggregated by customer and *period* (the interval between consecutive snapshots), so
    the number of snapshots bounds the rows per customer. Running totals over the periods give each
    snapshot's history, and the first order in the customer's next period determines the label.
    """
    dates = sorted(set(snapshot_dates))
    if not dates:
        raise ValueError("At least one snapshot day is needed.")
    branches = " ".join(
        f"WHEN order_date <= DATE'{day}' THEN {i}" for i, day in enumerate(dates)
    )
    period = expr(f"CASE {branches} ELSE {len(dates)} END")
    in_date_range = Snapshot(dates[-1], horizon_days).in_history_or_horizon()
    period_totals_df = (
        orders.filter(col("user_id").isNotNull() & in_date_range)
        .groupBy("user_id", period.alias("period"))
        .agg(
            F.min("order_date").alias("first_date"),
            *order_total_aggregates(vocabulary.categories),
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("period")
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_cols = period_totals_df.drop("user_id", "period", "first_date").columns
    running_totals_df = period_totals_df.select(
        "user_id",
        "period",
        lead("period", default=len(dates)).over(user_window).alias("next_period"),
        lead("first_date").over(user_window).alias("next_date"),
        *(merge_total(name).over(cumulative_window).alias(name) for name in total_cols),
    )

    covered_dates = F.slice(
        lit(dates), expr("period + 1"), expr("next_period - period")
    )
    day = col("snapshot_date")
    retained = (col("last_date") == day) | (
        col("next_date") <= date_add(day, horizon_days)
    )
    return (
        join_profiles(running_totals_df, users)
        .withColumn("snapshot_date", explode(covered_dates))
        .select(
            day,
            "user_id",
            *feature_columns(day, vocabulary),
            when(retained, 0).otherwise(1).alias(LABEL),
        )
    )
