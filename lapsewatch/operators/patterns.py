"""Purchase patterns that are common now but were absent or rare when the model was trained.

Each active customer is described by a few coarse traits, for the current period and for every
equal-length period of the training history. Every trait combination is counted per period. A
combination whose share has multiplied, even relative to its peak training period, is an *emerging
pattern* (Dong and Li, 1999). Only the most general patterns are reported.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from lapsewatch.functions.levels import level_or_unknown
from lapsewatch.operators.features import (
    join_profiles,
    merge_total,
    order_total_aggregates,
    spend_features,
)
from lapsewatch.operators.layout import materialize_lookup, union_all
from lapsewatch.operators.snapshot import Snapshot, filter_history_orders
from lapsewatch.sources.workspace import materialize

TRAITS = ("main_category", "canal", "frequency", "basket", "coupon_use")

_CURRENT_PERIOD = -1


def _log2_bucket(value: Column) -> Column:
    """Bucket ``value`` as '<1', '1-2', '2-4', '4-8' and so on; upper bounds are exclusive."""
    lower_bound = F.pow(2, floor(log2(value))).cast("bigint")
    return when(value >= 1, concat_ws("-", lower_bound, 2 * lower_bound)).otherwise(
        "<1"
    )


def build_purchase_traits(
    users: DataFrame, orders: DataFrame, window: Snapshot
) -> DataFrame:
    """Return the ``TRAITS`` and total spend of every customer who ordered in the window."""
    period_orders_df = filter_history_orders(orders, window).withColumn(
        "period", lit(0)
    )
    return _compute_traits(users, period_orders_df).drop("period")


def build_historical_purchase_traits(
    users: DataFrame, orders: DataFrame, end_date: date, period_days: int
) -> DataFrame:
    """Compute purchase traits per ``period`` of ``period_days``, counting back from ``end_date``."""
    period = floor(datediff(lit(end_date), "order_date") / period_days)
    return _compute_traits(
        users,
        filter_history_orders(orders, Snapshot(end_date)).withColumn("period", period),
    )


def _compute_traits(users: DataFrame, orders: DataFrame) -> DataFrame:
    category = level_or_unknown("category").alias("category")
    category_totals_df = orders.groupBy("user_id", "period", category).agg(
        *order_total_aggregates()
    )
    total_cols = category_totals_df.drop("user_id", "period", "category").columns
    customer_totals_df = category_totals_df.groupBy("user_id", "period").agg(
        F.max(struct("spend", "category"))["category"].alias("main_category"),
        *(merge_total(name).alias(name) for name in total_cols),
    )
    rate = col("coupon_rate")
    coupon_use = (
        when(rate == 0, "never").when(rate < 0.5, "sometimes").otherwise("mostly")
    )
    features_df = join_profiles(customer_totals_df, users).select(
        "user_id", "period", "main_category", "canal", *spend_features()
    )
    return features_df.select(
        "user_id",
        "period",
        "main_category",
        level_or_unknown("canal").alias("canal"),
        _log2_bucket(col("freq_180")).alias("frequency"),
        _log2_bucket(col("spend_avg")).alias("basket"),
        coupon_use.alias("coupon_use"),
        "spend_total",
    )


def _explode_generalisations(df: DataFrame) -> DataFrame:
    """Emit one ``pattern`` row for each subset of the traits in ``own``, with nulls as wildcards."""
    bitmasks_df = df.withColumn(
        "open", explode(sequence(lit(0), lit(2 ** len(TRAITS) - 1)))
    )
    pattern = expr(
        "transform(own, (trait, at) -> if(getbit(open, at) = 1, NULL, trait))"
    )
    return bitmasks_df.withColumn("pattern", pattern).drop("open")


def _filter_most_general(patterns_df: DataFrame) -> DataFrame:
    """Drop every pattern that is a specialisation of another pattern in the input."""
    generalised_df = _explode_generalisations(
        patterns_df.selectExpr("pattern AS own")
    ).filter("pattern != own")
    redundant_df = generalised_df.join(patterns_df, "pattern", "left_semi").selectExpr(
        "own AS pattern"
    )
    return patterns_df.join(redundant_df, "pattern", "left_anti")


def _wilson_odds_lower_bound(
    successes: Column, failures: Column, z_score: float
) -> Column:
    """Return the lower bound of the Wilson interval for the odds ``successes / failures``."""
    margin = z_score * sqrt(
        successes / (successes + failures) * failures + z_score**2 / 4
    )
    return (successes + z_score**2 / 2 - margin) / (failures + z_score**2 / 2 + margin)


def find_emerging_patterns(
    training_df: DataFrame,
    current_df: DataFrame,
    min_growth: float = 3.0,
    z_score: float = 3.0,
) -> DataFrame:
    """Compare two ``build_purchase_traits`` tables and return one row per emerging pattern.

    A null trait is a wildcard. ``growth_at_least`` is a lower confidence bound on the ratio of the
    current customer share to the training share, which filters out sampling noise. If
    ``training_df`` has several ``period`` values, each pattern is compared with the period of its
    highest share. A pattern is emerging if the bound reaches ``min_growth``, or if it never
    occurred in training and the bound exceeds 1.
    """
    customers_df = union_all(
        [training_df, current_df.withColumn("period", lit(_CURRENT_PERIOD))]
    )
    trait_totals_df = customers_df.groupBy(
        zeroifnull("period").alias("period"), *TRAITS
    ).agg(count("*").alias("customers"), F.sum("spend_total").alias("spend"))
    sum_aggs = [F.sum(name).alias(name) for name in ("customers", "spend")]
    cube_df = materialize(
        trait_totals_df.cube("period", *TRAITS).agg(*sum_aggs).dropna(subset="period")
    )
    period_sizes_df = cube_df.groupBy("period").agg(F.max("customers").alias("size"))
    is_current = col("period") == _CURRENT_PERIOD
    totals = period_sizes_df.agg(
        *(F.sum(when(cond, col("size"))) for cond in (~is_current, is_current))
    ).first()
    training_total, current_total = (total or 1 for total in totals)

    period_share = struct(col("customers") / col("size"), "customers", "size")
    pattern_groups = cube_df.join(broadcast(period_sizes_df), "period").groupBy(*TRAITS)
    training_peak = F.max(when(~is_current, period_share))
    counts_df = pattern_groups.agg(
        zeroifnull(training_peak["customers"]).alias("training_customers"),
        F.sum(when(is_current, col("customers")).otherwise(0)).alias(
            "current_customers"
        ),
        F.sum(when(is_current, col("spend")).otherwise(0)).alias("current_spend"),
        coalesce(training_peak["size"], lit(training_total)).alias("size"),
    )
    training_count = col("training_customers")
    current_count = col("current_customers")
    growth = (
        _wilson_odds_lower_bound(current_count, training_count, z_score)
        * col("size")
        / current_total
    )
    emerging_df = counts_df.filter(
        (growth >= min_growth) | ((training_count == 0) & (growth > 1))
    )
    return _filter_most_general(
        materialize(emerging_df.withColumn("pattern", array(*TRAITS)))
    ).select(
        *counts_df.drop("size").columns,
        (training_count / col("size")).alias("training_share"),
        (current_count / current_total).alias("current_share"),
        growth.alias("growth_at_least"),
    )


def match_customers_to_patterns(
    current_df: DataFrame, patterns_df: DataFrame
) -> DataFrame:
    """Return the customers who match an emerging pattern, with their traits and match count."""
    pattern_keys_df = patterns_df.select(array(*TRAITS).alias("pattern"))
    distinct_traits_df = (
        current_df.select(*TRAITS).distinct().withColumn("own", array(*TRAITS))
    )
    matches_df = (
        _explode_generalisations(distinct_traits_df)
        .distinct()
        .join(pattern_keys_df, "pattern")
    )
    match_counts_df = matches_df.groupBy(*TRAITS).agg(count("*").alias("patterns"))
    matched_customers_df = current_df.join(
        materialize_lookup(match_counts_df), list(TRAITS)
    )
    return matched_customers_df.select(*current_df.columns, "patterns")
