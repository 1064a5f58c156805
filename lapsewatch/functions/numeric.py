"""Numeric helpers: finiteness checks, standard deviation, thresholds and exact SQL literals."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, stddev_pop, when

_TERMS_PER_SUM = 32


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value) < math.inf


def population_std(value: Column) -> Column:
    """Aggregate to the population standard deviation, which is exactly 0 if all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def exceeds(value: Column, threshold: float) -> Column:
    """Check ``value > threshold`` at nine decimals to ignore floating-point error; false for null."""
    return coalesce(F.round(value, 9) > threshold, lit(False))


def is_out_of_range(value: Column, low: float, high: float) -> Column:
    """Check whether the value is outside the closed interval; false for null."""
    return coalesce(~value.between(low, high), lit(False))


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal without losing precision."""
    return f"{float(value)!r}D"


def sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms, using partial sums to keep the expression tree shallow."""
    starts = range(0, len(terms), _TERMS_PER_SUM)
    return " + ".join(
        f"({' + '.join(terms[start : start + _TERMS_PER_SUM])})" for start in starts
    )


def double_array(values: Iterable[float]) -> Column:
    return expr(f"array({', '.join(map(double_sql, values))})")
