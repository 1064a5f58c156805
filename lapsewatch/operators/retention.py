"""Current churn risk per customer, outreach priority and lapse detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    date_add,
    desc,
    get,
    inline,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import utc_day
from lapsewatch.functions.risk import is_labelled_high_risk
from lapsewatch.operators.ordered import accumulate, with_range_blocks, row_number
from lapsewatch.operators.snapshot import HORIZON_DAYS

# Fields retained for each prediction. The first two form the sort key for recency.
PREDICTION_FIELDS = (
    "logged_at",
    "prediction_id",
    "model_version",
    "proba_churn",
    "riesgo",
)


def build_risk_summaries(predictions: DataFrame) -> DataFrame:
    """Summarize deduplicated predictions into each customer's ``latest`` two and total count.

    Spark also applies the rank limit before the shuffle, so a high-volume account shuffles only
    two rows from each task.
    """
    recency_window = Window.partitionBy("user_id").orderBy(
        *map(desc, PREDICTION_FIELDS[:2])
    )
    latest_df = (
        predictions.withColumn("age", F.row_number().over(recency_window))
        .filter("age <= 2")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list(struct(*PREDICTION_FIELDS)), asc=False).alias(
                "latest"
            )
        )
    )
    counts_df = predictions.groupBy("user_id").agg(count("*").alias("predictions"))
    return latest_df.join(counts_df, "user_id")


def merge_risk_summaries(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Merge each new summary with the stored one. The two must cover disjoint predictions."""
    previous_df = stored_df.selectExpr(
        "user_id", "latest AS earlier", "predictions AS earlier_count"
    )
    combined = concat("latest", coalesce("earlier", array()))
    return new_df.join(previous_df, "user_id", "left").select(
        "user_id",
        F.slice(sort_array(combined, asc=False), 1, 2).alias("latest"),
        (col("predictions") + zeroifnull("earlier_count")).alias("predictions"),
    )


def get_current_risk(summaries_df: DataFrame) -> DataFrame:
    """Return one flat row per customer, with their latest prediction and previous risk label."""
    latest = get("latest", 0)
    previous = get("latest", 1)
    output_fields = (
        "prediction_id",
        "logged_at",
        "model_version",
        "proba_churn",
        "riesgo",
    )
    return summaries_df.select(
        "user_id",
        *(latest[name].alias(name) for name in output_fields),
        previous["riesgo"].alias("previous_riesgo"),
        "predictions",
    )


def build_priority_list(log: DataFrame, orders: DataFrame) -> DataFrame:
    """Rank customers with a high-risk latest prediction and no order since, highest risk first."""
    flagged_df = (
        log.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(struct(*PREDICTION_FIELDS)).alias("last"))
        .select("user_id", "last.*")
        .filter(is_labelled_high_risk())
        .select("user_id", "proba_churn", utc_day("logged_at").alias("flagged_on"))
    )
    last_orders_df = orders.groupBy("user_id").agg(
        F.max("order_date").alias("last_date")
    )
    inactive_df = flagged_df.join(last_orders_df, "user_id", "left").filter(
        "last_date IS NULL OR last_date <= flagged_on"
    )
    sort_cols = [desc("proba_churn"), "user_id"]
    ranked_df = accumulate(
        with_range_blocks(inactive_df, *sort_cols), [], sort_cols, priority=row_number()
    )
    return ranked_df.select("user_id", "priority", "proba_churn", "flagged_on")


def lapses_by_customer(
    orders: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """List each customer's order dates that have no subsequent order within the horizon.

    Supports batch and streaming input. The set collected per customer is bounded by the number of
    days, regardless of order volume. The last order date is always included; ``get_lapses_as_of``
    checks whether its horizon has ended.
    """
    order_dates = col("days")

    def build_gap(order_date: Column, i: Column) -> Column:
        return struct(
            order_date.alias("last_order_date"),
            date_add(order_date, horizon_days).alias("churned_on"),
            get(order_dates, i + 1).alias("returned_on"),
        )

    def is_lapse(gap: Column) -> Column:
        return gap["returned_on"].isNull() | (gap["returned_on"] > gap["churned_on"])

    return (
        orders.dropna(subset=["user_id", "order_date"])
        .groupBy("user_id")
        .agg(sort_array(collect_set("order_date")).alias("days"))
        .select(
            "user_id",
            F.filter(transform(order_dates, build_gap), is_lapse).alias("lapses"),
        )
    )


def get_lapses_as_of(customer_lapses_df: DataFrame, as_of: date) -> DataFrame:
    """Explode ``lapses_by_customer`` output into one row per lapse, as known on ``as_of``."""
    lapses_df = customer_lapses_df.select("user_id", inline("lapses")).filter(
        col("churned_on") <= as_of
    )
    returned_on = col("returned_on")
    return lapses_df.withColumn("returned_on", when(returned_on <= as_of, returned_on))
