"""Column expressions for customer features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, datediff, lit, when

# Revenue per user is spend per 30-day month. The epsilon avoids division by zero at tenure 0.
DAYS_PER_MONTH = 30
TENURE_EPSILON = 1e-9


def recency_days(last_order_date: Column, as_of: Column) -> Column:
    """Return the number of days from the last order to ``as_of``."""
    return datediff(as_of, last_order_date)


def tenure_days(signup_date: Column, as_of: Column) -> Column:
    """Return the days from signup to ``as_of``, clamped at 0, or null without a signup date."""
    days = datediff(as_of, signup_date)
    return when(days < 0, 0).otherwise(days)


def arpu(spend: Column, tenure: Column) -> Column:
    """Return spend per month of tenure, or null if tenure is unknown."""
    return spend / (tenure / DAYS_PER_MONTH + TENURE_EPSILON)


def spend_share(spend: Column, total: Column) -> Column:
    """Return ``spend / total`` for exact amounts, treating a total of 0 as 1."""
    return spend.cast("double") / when(total == 0, 1.0).otherwise(total.cast("double"))


def fill_missing(value: Column) -> Column:
    """Replace a null feature value with 0."""
    return coalesce(value, lit(0))
