"""Data quality checks for issues in users and orders that silently distort features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when, zeroifnull

from lapsewatch.operators.layout import union_all
from lapsewatch.operators.vocabulary import CHANNELS, CATEGORIES, REGIONS


def _is_unknown_level(column: str, levels: tuple[str, ...]) -> Column:
    return col(column).isNull() | ~col(column).isin(*levels)


def _summarize_checks(
    df: DataFrame, total_rows: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    counts = {"total_rows": total_rows, **failure_counts}
    summary_df = df.agg(
        *(zeroifnull(count).alias(name) for name, count in counts.items())
    )
    return summary_df.unpivot(
        "total_rows", list(failure_counts), "check_name", "failed_rows"
    )


def build_quality_report(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per check, with the failed and total row counts of the checked table."""
    buyers_df = orders.select("user_id", lit(True).alias("ordered")).distinct()
    user_checks_df = _summarize_checks(
        users.join(buyers_df, "user_id", "left"),
        F.count("*"),
        {
            "no_signup_date": count_if(col("signup_date").isNull()),
            "unknown_region": count_if(_is_unknown_level("region", REGIONS)),
            "unknown_canal": count_if(_is_unknown_level("canal", CHANNELS)),
            "never_ordered": count_if(col("ordered").isNull()),
        },
    )

    failure_conditions = {
        "null_field": greatest(*(col(name).isNull() for name in orders.columns)),
        "negative_amount": col("amount") < 0,
        "unknown_category": _is_unknown_level("category", CATEGORIES),
    }
    # Pre-aggregate by customer and day so that a high-volume account does not skew the join.
    daily_counts_df = orders.groupBy("user_id", "order_date").agg(
        F.count("*").alias("orders"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    accounts_df = users.select("user_id", "signup_date", lit(True).alias("known"))
    order_count = col("orders")
    order_checks_df = _summarize_checks(
        daily_counts_df.join(accounts_df, "user_id", "left"),
        F.sum(order_count),
        {
            **{name: F.sum(name) for name in failure_conditions},
            "unknown_user": F.sum(
                when(expr("user_id IS NOT NULL AND known IS NULL"), order_count)
            ),
            "before_signup": F.sum(when(expr("order_date < signup_date"), order_count)),
        },
    )

    duplicate_check_df = _summarize_checks(
        orders.groupBy("order_id").agg(F.count("*").alias("orders")),
        F.sum(order_count),
        {
            "repeated_order_id": F.sum(
                when(col("order_id").isNotNull(), order_count - 1)
            )
        },
    )
    report_df = union_all([user_checks_df, order_checks_df, duplicate_check_df])
    return report_df.select("check_name", "failed_rows", "total_rows")
