"""Retraining and rollback signals derived from the monitoring tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.levels import normalize_level
from lapsewatch.functions.numeric import exceeds
from lapsewatch.sources.workspace import materialize


@dataclass(frozen=True)
class RetrainPolicy:
    """Retraining thresholds. A model is due after ``max_age_months``, and degraded once a metric is
    below ``metric_floor`` times its baseline. A month-over-month coupon rate change greater than
    ``coupon_shift`` counts as a campaign shift.
    """

    max_age_months: int = 3
    metric_floor: float = 0.9
    coupon_shift: float = 0.1


def _false_if_null(flag: Column | str) -> Column:
    return coalesce(flag, lit(False))


def _count_new_levels(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Count the levels of ``column`` first seen in each month."""
    levels = df.select(normalize_level(column).alias("level"), "month").dropna()
    first_seen = levels.groupBy("level").agg(F.min("month").alias("month"))
    return first_seen.groupBy("month").agg(F.count("*").alias(output_column))


def detect_business_changes(
    users: DataFrame, orders: DataFrame, policy: RetrainPolicy = RetrainPolicy()
) -> DataFrame:
    """Detect new product categories, new sales channels and campaign shifts per month with orders."""
    dated_orders = orders.dropna(subset="order_date").withColumn(
        "month", trunc("order_date", "month")
    )
    sales = materialize(
        dated_orders.groupBy("month", "category").agg(
            F.count("*").alias("orders"),
            F.sum("coupon_flag").alias("coupons"),
            F.count("coupon_flag").alias("coupon_flags"),
        )
    )
    first_orders = dated_orders.groupBy("user_id").agg(F.min("month").alias("month"))
    monthly_stats = sales.groupBy("month").agg(
        F.sum("orders").alias("orders"),
        try_divide(F.sum("coupons"), F.sum("coupon_flags")).alias("coupon_rate"),
    )
    previous_rates = monthly_stats.select(
        add_months("month", 1).alias("month"), col("coupon_rate").alias("rate_before")
    )
    (first_month,) = sales.agg(F.min("month")).first()

    def new_level_count(name: str) -> Column:
        return (
            when(col("month") == first_month, 0).otherwise(zeroifnull(name)).alias(name)
        )

    is_campaign_shift = exceeds(
        F.abs(col("coupon_rate") - col("rate_before")), policy.coupon_shift
    )
    return (
        monthly_stats.join(previous_rates, "month", "left")
        .join(_count_new_levels(sales, "category", "new_categories"), "month", "left")
        .join(
            _count_new_levels(
                first_orders.join(users, "user_id"), "canal", "new_canals"
            ),
            "month",
            "left",
        )
        .select(
            "month",
            "orders",
            new_level_count("new_categories"),
            new_level_count("new_canals"),
            "coupon_rate",
            is_campaign_shift.alias("campaign_shift"),
        )
        .withColumn(
            "business_change", expr("new_categories + new_canals > 0 OR campaign_shift")
        )
    )


def drifted_feature_counts(
    numeric_drift: DataFrame, categorical_drift: DataFrame
) -> DataFrame:
    """Count the distinct features flagged in either drift table per month."""
    columns = ["month", "feature", "drifted"]
    drifted = (
        numeric_drift.select(columns)
        .union(categorical_drift.select(columns))
        .filter("drifted")
    )
    count = count_distinct("feature").cast("int")
    return drifted.groupBy("month").agg(count.alias("drifted_features"))


def drifted_counts_by_version(version_drift: DataFrame) -> DataFrame:
    """Count the features that drifted from each version's own training profile, per month."""
    count = count_if("drifted").cast("int").alias("drifted_features")
    return version_drift.groupBy("model_version", "month").agg(count)


def evaluate_retraining(
    backtest: DataFrame,
    releases: DataFrame,
    business_changes: DataFrame,
    drift_counts: DataFrame,
    policy: RetrainPolicy = RetrainPolicy(),
) -> DataFrame:
    """Return the retraining decision and its reasons per released version and backtested month.

    Model age, two consecutive degraded months or a business change each trigger retraining. Drift
    is informational only; ``drift_counts`` counts features per month, or per version and month.
    """
    month = col("month")

    def is_below_floor(metric: str, baseline: str) -> Column:
        return _false_if_null(col(metric) < policy.metric_floor * col(baseline))

    due_month = add_months(trunc("trained_on", "month"), policy.max_age_months)
    degraded = is_below_floor("pr_auc", "baseline_pr_auc") | is_below_floor(
        "recall_top10", "baseline_recall"
    )
    window = Window.partitionBy("model_version").orderBy(month)
    previous_month_degraded = lag(when(degraded, month)).over(window) == add_months(
        month, -1
    )
    baselines = releases.select(
        "model_version", "trained_on", "baseline_pr_auc", "baseline_recall"
    )
    signals = (
        backtest.join(baselines, "model_version")
        .join(business_changes.select("month", "business_change"), "month", "left")
        .join(drift_counts, drift_counts.drop("drifted_features").columns, "left")
        .select(
            "model_version",
            month,
            "pr_auc",
            "recall_top10",
            (month >= due_month).alias("age_due"),
            degraded.alias("degraded"),
            (degraded & _false_if_null(previous_month_degraded)).alias(
                "sustained_drop"
            ),
            _false_if_null("business_change").alias("business_change"),
            zeroifnull("drifted_features").alias("drifted_features"),
        )
    )
    retrain = expr("age_due OR sustained_drop OR business_change").alias("retrain")
    return signals.select(*signals.columns[:-1], retrain, "drifted_features")


def detect_floor_breaches(
    backtest: DataFrame, min_precision: float, min_recall: float, z_score: float = 2.0
) -> DataFrame:
    """Set ``below_floor`` per version and month if risk flag precision or recall is below its minimum.

    Months with few samples can breach a floor by chance, so ``beyond_chance`` flags shortfalls of
    more than ``z_score`` standard errors. Both floors must be strictly between 0 and 1.
    """

    def shortfall_z_score(metric: str, floor: float, sample_size_column: str) -> Column:
        return (floor - col(metric)) * sqrt(
            col(sample_size_column) / (floor * (1 - floor))
        )

    max_shortfall = greatest(
        shortfall_z_score("precision_top10", min_precision, "flagged"),
        shortfall_z_score("recall_top10", min_recall, "churners"),
    )
    return backtest.select(
        "model_version",
        "month",
        "precision_top10",
        "recall_top10",
        _false_if_null(max_shortfall > 0).alias("below_floor"),
        _false_if_null(max_shortfall > z_score).alias("beyond_chance"),
    )


def evaluate_rollback(
    backtest: DataFrame, policy: RetrainPolicy = RetrainPolicy()
) -> DataFrame:
    """Flag versions whose PR AUC regressed against the next lower version served in the same month."""
    window = Window.partitionBy("month").orderBy("model_version")
    with_previous = backtest.select(
        "model_version",
        "month",
        lag("model_version").over(window).alias("previous_version"),
        "predictions",
        lag("predictions").over(window).alias("previous_predictions"),
        "pr_auc",
        lag("pr_auc").over(window).alias("previous_pr_auc"),
    )
    regressed = col("pr_auc") < policy.metric_floor * col("previous_pr_auc")
    return with_previous.dropna(subset="previous_version").withColumn(
        "rollback", _false_if_null(regressed)
    )
