"""Approximate metrics from bounded-size sketches and histograms, for inputs too large to sort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from lapsewatch.functions.risk import RISK_QUANTILE
from lapsewatch.operators.layout import materialize_lookup
from lapsewatch.operators.metrics import (
    flag_top_risk,
    compute_ranking_metrics,
    build_score_curve,
)
from lapsewatch.operators.snapshot import HORIZON_DAYS
from lapsewatch.sources.workspace import materialize

# The quantile sketch has a relative rank error of at most 1/RANK_ACCURACY.
RANK_ACCURACY = 2_000
# HyperLogLog distinct counts with 2**14 registers have a standard error of 0.8%.
HLL_REGISTER_BITS = 14


def approx_risk_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Return each group's approximate risk threshold and exact customer count at or above it."""
    thresholds_df = scored_df.groupBy(*group_cols).agg(
        percentile_approx("proba_churn", quantile, RANK_ACCURACY).alias(
            "threshold_top10"
        )
    )
    return (
        flag_top_risk(scored_df, thresholds_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            F.max("threshold_top10").alias("threshold_top10"),
            count_if("is_top10_risk").alias("flagged"),
        )
    )


def binned_ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.005,
    num_bins: int = 2**14,
) -> DataFrame:
    """Estimate ROC AUC and average precision from a score histogram, to within ``tolerance``.

    Rows in the same bin are treated as tied. The histogram also bounds the resulting error, and
    groups whose error bound exceeds ``tolerance`` fall back to the exact computation.
    """
    score = col("proba_churn")
    histogram_df = scored_df.groupBy(
        *group_cols, floor(score * num_bins).alias("bin")
    ).agg(
        count("*").alias("ties"),
        F.sum("y_true").alias("tied_positives"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    bin_desc_window = Window.partitionBy(*group_cols).orderBy(desc("bin"))
    curve_df = histogram_df.withColumns(
        {
            "at_or_above": F.sum("ties").over(bin_desc_window),
            "true_positives": F.sum("tied_positives").over(bin_desc_window),
        }
    )

    positives, cum_tp, cum_count = map(
        col, ("tied_positives", "true_positives", "at_or_above")
    )
    negatives = col("ties") - positives
    is_order_ambiguous = col("mixed") & (positives > 0)
    best_precision = cum_tp / (cum_count - negatives)
    worst_precision = (cum_tp - positives + 1) / (cum_count - positives + 1)
    pr_error = F.sum(
        when(is_order_ambiguous, positives * (best_precision - worst_precision))
    )
    roc_error = F.sum(when(is_order_ambiguous, positives / 2 * negatives))
    error_bound = greatest(pr_error, try_divide(roc_error, F.sum(negatives)), lit(0.0))
    exceeds_tolerance = (error_bound > tolerance * F.sum(positives)).alias("too_coarse")

    estimates_df = materialize(
        compute_ranking_metrics(curve_df, group_cols, exceeds_tolerance)
    )
    within_tolerance_df = estimates_df.filter("NOT too_coarse").drop("too_coarse")
    fallback_keys_df = estimates_df.filter("too_coarse").select(*group_cols)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    fallback_df = scored_df.join(
        materialize_lookup(fallback_keys_df), list(group_cols), "left_semi"
    )
    return within_tolerance_df.unionByName(
        compute_ranking_metrics(build_score_curve(fallback_df, group_cols), group_cols)
    )


def approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and approximate percentile of ``value``, with exact count ``n``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = df.groupBy(*group_cols).agg(
        count("value").alias("n"),
        percentile_approx("value", quantiles, RANK_ACCURACY).alias("values"),
    )
    pairs = explode(map_from_arrays(lit(list(percentiles)), "values"))
    exploded_df = summary_df.select(
        *group_cols, "n", pairs.alias("percentile", "value")
    )
    return exploded_df.select(*group_cols, "percentile", "n", "value")


def approx_rolling_repeat_buyers(
    orders: DataFrame, start: date, end: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count orders and approximate distinct buyers in the horizon of each snapshot date.

    Snapshot dates run from ``start`` to ``end`` inclusive. One HyperLogLog sketch is built per
    order date and merged into every horizon that contains that date.
    """
    order_date = col("order_date")
    in_any_horizon = order_date.between(start, end + timedelta(horizon_days))
    daily_df = (
        orders.filter(col("user_id").isNotNull() & in_any_horizon)
        .groupBy(order_date)
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("buyers"),
        )
    )
    snapshot_dates = sequence(
        greatest(date_sub(order_date, horizon_days), lit(start)),
        least(order_date, lit(end)),
    )
    calendar_df = orders.sparkSession.range(
        0, (end - start).days + 1, numPartitions=1
    ).select(
        date_add(lit(start), col("id").cast("int")).alias("snapshot_date"),
        lit(0).alias("orders"),
    )
    return (
        daily_df.select(
            explode(snapshot_dates).alias("snapshot_date"), "orders", "buyers"
        )
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            F.sum("orders").alias("horizon_orders"),
            hll_sketch_estimate(hll_union_agg("buyers", True)).alias("rebuyers"),
        )
    )
