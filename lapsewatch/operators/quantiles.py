"""Exact quantiles that, unlike ``percentile``, do not collect a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, desc, least, lit, when

from lapsewatch.operators.ordered import (
    WindowMeasure,
    accumulate,
    with_range_blocks,
    overall,
    through,
)


def value_counts(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the rows per group and distinct value as ``ties``, along with any ``extra_aggs``."""
    return df.groupBy(*by, col(value_col).alias("value")).agg(
        count("*").alias("ties"), *extra_aggs
    )


def rank_values(
    counts_df: DataFrame, by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add the cumulative row count ``at_or_above`` and ``group_size`` to ``value_counts`` output.

    Additional measures accumulate in descending value order.
    """
    order = [desc("value")]
    ties = col("ties")
    blocks_df = with_range_blocks(counts_df, *by, *order)
    return accumulate(
        blocks_df,
        by,
        order,
        at_or_above=through(ties),
        group_size=overall(ties),
        **measures,
    )


class Quantile:
    """Aggregate expressions for a linearly interpolated quantile over a ``rank_values`` group.

    The position uses integer arithmetic, so an integral position returns an input value exactly.
    """

    def __init__(self, fraction: float):
        if not 0 <= fraction <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {fraction}.")
        ratio = Fraction(fraction).limit_denominator(100_000)
        group_size = col("group_size")
        denominator = lit(ratio.denominator)
        numerator = (group_size - 1) * ratio.numerator
        position = call_function("div", numerator, denominator)
        remainder = numerator % denominator
        count_below = group_size - col("at_or_above")

        def contains_index(index: Column) -> Column:
            return (count_below <= index) & (index < count_below + col("ties"))

        self._is_lower = contains_index(position)
        self._is_upper = contains_index(position + (remainder > 0).cast("int"))
        self._lower, upper = self._neighbours("value")
        interpolated = self._lower + (upper - self._lower) * (
            F.max(remainder) / denominator
        )
        self.value = least(interpolated, upper)

    def _neighbours(self, col_name: str) -> tuple[Column, Column]:
        column = col(col_name)
        return F.max(when(self._is_lower, column)), F.max(when(self._is_upper, column))

    def at_cut(self, col_name: str) -> Column:
        """Return ``col_name`` from the row with the lowest value at or above the quantile."""
        lower, upper = self._neighbours(col_name)
        return when(self._lower >= self.value, lower).otherwise(upper)
