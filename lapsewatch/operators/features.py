"""Per-customer features and the churn label at a snapshot.

Orders are scanned once and aggregated into *totals*: counts, exact sums and the last order date.
Totals are mergeable, so partial aggregation before the shuffle handles skew from high-volume
accounts, and the same totals serve backfills, incremental refreshes and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, try_divide, when

from lapsewatch.functions.customer import (
    arpu,
    fill_missing,
    recency_days,
    spend_share,
    tenure_days,
)
from lapsewatch.functions.levels import level_or_unknown, one_hot
from lapsewatch.operators.snapshot import (
    Snapshot,
    horizon_orders,
    filter_history_orders,
)
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY, Vocabulary

LABEL = "churn_30d"


def order_total_aggregates(
    categories: Sequence[str] = (), condition: Column | None = None
) -> list[Column]:
    """Return aggregate expressions for customer totals over the orders matching ``condition``."""

    def filtered_col(name: str) -> Column:
        return col(name) if condition is None else when(condition, col(name))

    amount = filtered_col("amount")
    coupon = filtered_col("coupon_flag")
    category = col("category")
    category_aggregates = [
        F.sum(when(category == level, amount)).alias(f"spend_{position}")
        for position, level in enumerate(categories)
    ]
    if categories:
        category_aggregates.append(
            F.sum(when(category.isNull(), amount)).alias("uncategorised_spend")
        )
    return [
        F.max(filtered_col("order_date")).alias("last_date"),
        count(filtered_col("order_id")).alias("freq_180"),
        F.sum(amount).alias("spend"),
        count(amount).alias("amounts"),
        F.sum(coupon).alias("coupons"),
        count(coupon).alias("coupon_flags"),
        *category_aggregates,
    ]


def merge_total(name: str) -> Column:
    """Return the aggregate expression that merges partial totals in column ``name``."""
    return F.max(name) if name in ("last_date", "rebought") else F.sum(name)


def spend_features() -> list[Column]:
    """Return the feature columns that depend only on order totals."""
    spend = col("spend").cast("double")
    return [
        col("freq_180"),
        fill_missing(spend).alias("spend_total"),
        fill_missing(try_divide(spend, col("amounts"))).alias("spend_avg"),
        fill_missing(try_divide("coupons", "coupon_flags")).alias("coupon_rate"),
    ]


def feature_columns(as_of_date: Column, vocabulary: Vocabulary) -> list[Column]:
    """Return all feature columns at ``as_of_date``, in model order, from totals joined to users."""
    tenure = tenure_days(col("signup_date"), as_of_date)
    categorised_spend = col("spend") - fill_missing(col("uncategorised_spend"))
    features = [
        *spend_features(),
        recency_days(col("last_date"), as_of_date),
        fill_missing(tenure),
        fill_missing(arpu(col("spend").cast("double"), tenure)),
        *(
            fill_missing(spend_share(col(f"spend_{position}"), categorised_spend))
            for position in range(len(vocabulary.categories))
        ),
        *(one_hot(col("region"), level) for level in vocabulary.regions),
        *(one_hot(col("canal"), level) for level in vocabulary.canals),
    ]
    return [
        feature.alias(name)
        for feature, name in zip(features, vocabulary.columns.values())
    ]


def compute_snapshot_totals(
    orders: DataFrame,
    snapshot: Snapshot,
    categories: Sequence[str] = (),
    extra_group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute history totals and the ``rebought`` flag per customer and ``extra_group_cols``.

    Customers who first buy in the horizon are included, with a null ``last_date``.
    """
    return (
        orders.filter(col("user_id").isNotNull() & snapshot.in_history_or_horizon())
        .groupBy("user_id", *extra_group_cols)
        .agg(
            *order_total_aggregates(categories, snapshot.in_history()),
            F.max(snapshot.in_horizon()).alias("rebought"),
        )
    )


def label_customers(totals: DataFrame) -> DataFrame:
    """Keep customers with order history, and label those without a repeat purchase as churned."""
    churned = (~col("rebought")).cast("int")
    return totals.filter(col("last_date").isNotNull()).withColumn(LABEL, churned)


def build_churn_labels(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    return label_customers(compute_snapshot_totals(orders, snapshot)).select(
        "user_id", LABEL
    )


def join_profiles(customers: DataFrame, users: DataFrame) -> DataFrame:
    """Left join signup date, region and channel, keeping customers with no matching user."""
    profiles = users.select("user_id", "signup_date", "region", "canal")
    return customers.join(profiles, "user_id", "left")


def churn_features(
    users: DataFrame,
    orders: DataFrame,
    snapshot: Snapshot,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the training table: one row of features and label per customer with order history."""
    customers = label_customers(
        compute_snapshot_totals(orders, snapshot, vocabulary.categories)
    )
    features = feature_columns(lit(snapshot.day), vocabulary)
    return join_profiles(customers, users).select("user_id", *features, LABEL)


def build_customer_features(
    users: DataFrame,
    orders: DataFrame,
    snapshot: Snapshot,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build the model features without a label, followed by the raw ``region`` and ``canal``."""
    history = filter_history_orders(orders, snapshot)
    totals = history.groupBy("user_id").agg(
        *order_total_aggregates(vocabulary.categories)
    )
    features = feature_columns(lit(snapshot.day), vocabulary)
    return join_profiles(totals, users).select("user_id", *features, "region", "canal")


def aggregate_customer_orders(orders: DataFrame) -> DataFrame:
    """Compute each customer's last order date, frequency, spend and coupon rate.

    Covers all dated orders, and accepts batch or streaming input.
    """
    totals = (
        orders.dropna(subset=["user_id", "order_date"])
        .groupBy("user_id")
        .agg(*order_total_aggregates())
    )
    return totals.select("user_id", "last_date", *spend_features())


def get_repeat_buyers(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return each buyer's first order date and order row count within the horizon."""
    return (
        horizon_orders(orders, snapshot)
        .groupBy("user_id")
        .agg(
            F.min("order_date").alias("first_rebuy_date"),
            count("*").alias("horizon_orders"),
        )
    )


def compute_category_shares(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute each customer's spend and share of spend per purchased category."""
    category_spend = (
        filter_history_orders(orders, snapshot)
        .filter(col("category").isNotNull())
        .groupBy("user_id", "category")
        .agg(fill_missing(F.sum("amount")).alias("spend"))
    )
    total = expr("sum(spend) OVER (PARTITION BY user_id)")
    return category_spend.withColumn("total", total).select(
        "user_id",
        "category",
        col("spend").cast("double"),
        spend_share(col("spend"), col("total")).alias("share"),
    )


def churn_by_segment(
    users: DataFrame, orders: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Compute the churn rate and churners' historical spend by region and sales channel."""
    customers = join_profiles(
        label_customers(compute_snapshot_totals(orders, snapshot)), users
    )
    churner_spend = F.sum(when(col(LABEL) == 1, col("spend"))).cast("double")
    return customers.groupBy(
        *(level_or_unknown(c).alias(c) for c in ("region", "canal"))
    ).agg(
        count("*").alias("customers"),
        F.sum(LABEL).alias("churners"),
        avg(LABEL).alias("churn_rate"),
        fill_missing(churner_spend).alias("churner_spend"),
    )
