"""Evaluation of logged predictions against actual customer outcomes.

Predictions and orders are combined into a *timeline* with a few rows per customer and day: one for
the day's orders, and one for each salt (the ``lane`` column) that the day's predictions hash to. A
timeline's size is bounded by the number of days, however active the customer is. The predictions
are joined back on customer, day and salt, which spreads even a single skewed day over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    floor,
    get,
    lit,
    nullifzero,
    pmod,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from lapsewatch.functions.dates import in_utc_date_range, utc_day, utc_month
from lapsewatch.functions.levels import level_or_unknown
from lapsewatch.functions.numeric import is_finite
from lapsewatch.functions.risk import is_labelled_high_risk
from lapsewatch.operators.drift import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewatch.operators.features import (
    feature_columns,
    join_profiles,
    merge_total,
    order_total_aggregates,
)
from lapsewatch.operators.layout import union_all
from lapsewatch.operators.metrics import (
    RANKING_DECIMALS,
    compute_ranking_metrics,
    build_score_curve,
)
from lapsewatch.operators.snapshot import HORIZON_DAYS
from lapsewatch.operators.vocabulary import Vocabulary

_NUM_SALTS = 64
_CUSTOMER_DAY_KEYS = ["user_id", "predicted_on"]
_SALTED_KEYS = [*_CUSTOMER_DAY_KEYS, "lane"]


def _salt_predictions(predictions: DataFrame) -> DataFrame:
    """Add the salt column. Predictions without an id are pre-aggregated by day and need one salt."""
    if "prediction_id" not in predictions.columns:
        return predictions.withColumn("lane", lit(0))
    return predictions.withColumn("lane", pmod(F.hash("prediction_id"), _NUM_SALTS))


def _build_timeline(predictions: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the orders (null salt) with a key-only row per prediction, for the caller to aggregate."""
    valid_orders_df = orders.dropna(subset=["user_id", "order_date"])
    order_events_df = valid_orders_df.withColumn("predicted_on", col("order_date"))
    return union_all([order_events_df, predictions.select(_SALTED_KEYS)])


def _get_next_order_days(timeline_df: DataFrame) -> DataFrame:
    """Return the distinct salted prediction keys and the first order day after each.

    Like ``distinct``, ``collect_set`` deduplicates before the shuffle. Unlike ``distinct``, it
    shuffles by customer alone, so a window over the result needs no second shuffle.
    """
    # Each day has one timeline position for its orders, followed by one per salt.
    slots_per_day = 1 + _NUM_SALTS
    day_start = unix_date("predicted_on").cast("long") * slots_per_day
    encoded_df = timeline_df.withColumn(
        "position", day_start + coalesce(col("lane") + 1, lit(0))
    )
    positions_df = encoded_df.groupBy("user_id").agg(
        sort_array(collect_set("position")).alias("used")
    )

    def is_or_follows_prediction(position: Column, i: Column) -> Column:
        return (position % slots_per_day != 0) | (
            get("used", i - 1) % slots_per_day != 0
        )

    filtered_df = positions_df.withColumn(
        "position", explode(F.filter("used", is_or_follows_prediction))
    )
    day = date_from_unix_date(floor(col("position") / slots_per_day).cast("int"))
    salt = nullifzero(pmod("position", slots_per_day)).cast("int") - 1
    return filtered_df.select("user_id", day.alias("predicted_on"), salt.alias("lane"))


def _cumulative_window(*order: Column) -> WindowSpec:
    user_window = Window.partitionBy("user_id").orderBy(*order)
    return user_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def get_dated_predictions(log: DataFrame) -> DataFrame:
    """Return predictions with a non-null ``user_id``, adding their UTC date as ``predicted_on``."""
    return log.filter(col("user_id").isNotNull()).withColumn(
        "predicted_on", utc_day("logged_at")
    )


def get_matured_predictions(
    log: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the rows of ``get_dated_predictions`` whose horizon has ended by ``as_of``."""
    cutoff_date = as_of - timedelta(horizon_days)
    return get_dated_predictions(
        log.filter(in_utc_date_range("logged_at", last=cutoff_date))
    )


def with_outcome(
    predictions: DataFrame,
    orders: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the ``first_rebuy_date`` within the horizon after ``predicted_on``, and ``churned``.

    ``drop_copies`` deduplicates identical predictions. Duplicates do not affect the timeline,
    so it is built directly from the scan.
    """
    timeline_df = _get_next_order_days(
        _build_timeline(_salt_predictions(predictions), orders)
    )
    order_day = when(col("lane").isNull(), col("predicted_on"))
    lookahead_window = _cumulative_window(desc("predicted_on"), asc_nulls_last("lane"))
    rebuys_df = (
        timeline_df.select(
            *_SALTED_KEYS,
            F.min(order_day).over(lookahead_window).alias("first_rebuy_date"),
        )
        .filter("lane IS NOT NULL")
        .filter(datediff("first_rebuy_date", "predicted_on") <= horizon_days)
    )
    churned = col("first_rebuy_date").isNull().cast("int").alias("churned")
    salted_df = _salt_predictions(
        predictions.distinct() if drop_copies else predictions
    )
    joined_df = salted_df.join(rebuys_df, _SALTED_KEYS, "left")
    return joined_df.select(*predictions.columns, "first_rebuy_date", churned)


def label_outcomes(
    log: DataFrame,
    orders: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
    kept: Sequence[str] = (),
    has_copies: bool = True,
) -> DataFrame:
    """Return deduplicated matured predictions with their outcome and the ``kept`` log columns.

    Pass ``has_copies=False`` to save a shuffle when the log is known to have no duplicates.
    """
    predictions = get_matured_predictions(log, as_of, horizon_days).select(
        "prediction_id",
        *_CUSTOMER_DAY_KEYS,
        "model_version",
        "proba_churn",
        "riesgo",
        *kept,
    )
    return with_outcome(predictions, orders, horizon_days, drop_copies=has_copies)


def backtest(
    outcomes_df: DataFrame, by: Sequence[str], label: str = "churned"
) -> DataFrame:
    """Compute ranking metrics per group, plus precision and recall of the logged high-risk flags."""
    is_flagged = is_labelled_high_risk()
    flag_aggs = [
        count_if(is_flagged).alias("flags"),
        count_if(is_flagged & (col(label) == 1)).alias("hits"),
    ]
    curve_df = build_score_curve(outcomes_df, by, label=label, sums=flag_aggs)
    total_aggs = [F.sum("flags").alias("flagged"), F.sum("hits").alias("hits")]
    return compute_ranking_metrics(curve_df, by, *total_aggs).select(
        *by,
        col("customers").alias("predictions"),
        col("positives").alias("churners"),
        "flagged",
        "roc_auc",
        "pr_auc",
        try_divide("hits", "flagged").alias("precision_top10"),
        try_divide("hits", "positives").alias("recall_top10"),
    )


def monthly_backtest(
    log: DataFrame, orders: DataFrame, as_of: date, has_copies: bool = True
) -> DataFrame:
    """Run ``backtest`` per model version and prediction month."""
    outcomes_df = label_outcomes(log, orders, as_of, has_copies=has_copies)
    monthly_df = outcomes_df.withColumn("month", trunc("predicted_on", "month"))
    return backtest(monthly_df, ["model_version", "month"])


def backtest_log(log: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Run ``monthly_backtest`` for every version and month of an already deduplicated log.

    ``logged`` counts all entries, including those with a null ``user_id`` or no outcome yet.
    """
    monthly_groups = log.groupBy("model_version", utc_month("logged_at").alias("month"))
    rounded_df = log.withColumn("proba_churn", F.round("proba_churn", RANKING_DECIMALS))
    return (
        monthly_groups.agg(count("*").alias("logged"))
        .join(
            monthly_backtest(rounded_df, orders, as_of),
            ["model_version", "month"],
            "left",
        )
        .fillna(0, ["predictions", "churners", "flagged"])
    )


def segment_backtest(log: DataFrame, orders: DataFrame, as_of: date) -> DataFrame:
    """Run ``backtest`` per model version and level of each categorical feature."""
    outcomes_df = label_outcomes(log, orders, as_of, kept=CATEGORICAL_FEATURES)
    id_cols = ["model_version", "proba_churn", "riesgo", "churned"]
    levels_df = outcomes_df.unpivot(
        id_cols, list(CATEGORICAL_FEATURES), "feature", "level"
    )
    cleaned_df = levels_df.withColumn("level", level_or_unknown("level"))
    return backtest(cleaned_df, ["model_version", "feature", "level"])


def compute_serving_skew(
    log: DataFrame, users: DataFrame, orders: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count, per month and feature, the served values that differ from what training would compute."""
    logged_df = get_dated_predictions(log).select(
        "prediction_id", *_CUSTOMER_DAY_KEYS, *NUMERIC_FEATURES
    )
    predictions = _salt_predictions(logged_df)
    timeline_df = (
        _build_timeline(predictions, orders)
        .groupBy(_SALTED_KEYS)
        .agg(*order_total_aggregates())
    )
    history_window = _cumulative_window(asc("predicted_on"), asc_nulls_first("lane"))
    total_cols = timeline_df.drop(*_SALTED_KEYS).columns
    cumulative_df = timeline_df.withColumns(
        {name: merge_total(name).over(history_window) for name in total_cols}
    )
    expected_features = struct(
        *feature_columns(col("predicted_on"), Vocabulary())
    ).alias("rule")
    with_history_df = cumulative_df.filter("lane IS NOT NULL AND last_date IS NOT NULL")
    recomputed_df = join_profiles(with_history_df, users).select(
        *_SALTED_KEYS, expected_features
    )

    abs_diff_cols = [
        F.abs(col(name).cast("double") - col(f"rule.{name}")).alias(name)
        for name in NUMERIC_FEATURES
    ]
    abs_diff = col("gap")
    return (
        predictions.distinct()
        .join(recomputed_df, _SALTED_KEYS)
        .select(trunc("predicted_on", "month").alias("month"), *abs_diff_cols)
        .unpivot("month", list(NUMERIC_FEATURES), "feature", "gap")
        .filter(is_finite(abs_diff))
        .groupBy("month", "feature")
        .agg(
            count("*").alias("compared"),
            count_if(abs_diff > tolerance).alias("mismatched"),
            avg(when(abs_diff > tolerance, abs_diff)).alias("mean_abs_diff"),
        )
    )
