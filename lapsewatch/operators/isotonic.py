"""Per-group isotonic regression of a binary label on a score.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Scores
are therefore pooled in parallel within range blocks, and only the resulting pools are merged per
group. That step is small: pool churn rates are distinct fractions, so n rows yield at most about
n**(2/3) pools.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    get,
    least,
    lit,
    when,
)

from lapsewatch.functions.numeric import double_array
from lapsewatch.operators.ordered import BLOCK_COL, with_range_blocks


def _build_score_blocks(
    scored: DataFrame, group_cols: Sequence[str], score: str, label: str
) -> DataFrame:
    counts = scored.groupBy(*group_cols, score).agg(
        count("*").alias("customers"), F.sum(label).cast("bigint").alias("churners")
    )
    return with_range_blocks(counts, *group_cols, score)


def _find_pool_boundaries(
    cum_customers: np.ndarray, cum_churners: np.ndarray
) -> np.ndarray:
    """Return pool boundary indices, given cumulative counts over the spans starting at 0.

    Vectorized passes merge runs of non-increasing rates until a pass removes under 5% of the
    boundaries. A stack-based pass then merges the remaining violators.
    """
    candidates = np.arange(len(cum_customers))
    while True:
        rates = np.diff(cum_churners[candidates]) / np.diff(cum_customers[candidates])
        is_increasing = np.concatenate(([True], rates[1:] > rates[:-1], [True]))
        candidates = candidates[is_increasing]
        if is_increasing.mean() > 0.95:
            break

    def churn_rate(start: int, end: int) -> float:
        return (cum_churners[end] - cum_churners[start]) / (
            cum_customers[end] - cum_customers[start]
        )

    boundaries = [0]
    for end in candidates[1:]:
        while len(boundaries) > 1 and churn_rate(
            boundaries[-2], boundaries[-1]
        ) >= churn_rate(boundaries[-1], end):
            boundaries.pop()
        boundaries.append(end)
    return np.array(boundaries)


def _fit_pool_spans(
    blocks: DataFrame, group_cols: Sequence[str], score: str
) -> DataFrame:
    """Return the ``low`` and ``high`` score and the pool's ``rate`` per pool and range block."""

    def pool_adjacent_violators(spans: pd.DataFrame) -> pd.DataFrame:
        spans = spans.sort_values("low", ignore_index=True)
        cum_customers, cum_churners = (
            np.append(0, spans[name].cumsum()) for name in ("customers", "churners")
        )
        boundaries = _find_pool_boundaries(cum_customers, cum_churners)
        spans["rate"] = np.repeat(
            np.diff(cum_churners[boundaries]) / np.diff(cum_customers[boundaries]),
            np.diff(boundaries),
        )
        pooled = spans.groupby(
            [*group_cols, BLOCK_COL, "rate"], as_index=False, dropna=False
        )
        return pooled.agg(
            {"low": "min", "high": "max", "customers": "sum", "churners": "sum"}
        )

    spans = blocks.select(
        *group_cols,
        BLOCK_COL,
        col(score).alias("low"),
        col(score).alias("high"),
        "customers",
        "churners",
        lit(0.0).alias("rate"),
    )
    block_pools = spans.groupBy(*group_cols, BLOCK_COL).applyInPandas(
        pool_adjacent_violators, spans.schema
    )
    return block_pools.groupBy(*group_cols).applyInPandas(
        pool_adjacent_violators, spans.schema
    )


def fit_isotonic_knots(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "raw_score",
    label: str = "y_true",
) -> DataFrame:
    """Return the isotonic fit as knots (``x``, ``y``) at each pool's lowest and highest score."""
    spans = _fit_pool_spans(
        _build_score_blocks(scored, group_cols, score, label), group_cols, score
    )
    endpoints = array_distinct(array(F.min("low"), F.max("high")))
    pools = spans.groupBy(*group_cols, col("rate").alias("y")).agg(
        endpoints.alias("ends")
    )
    return pools.select(*group_cols, explode("ends").alias("x"), "y")


def fit_isotonic(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "raw_score",
    label: str = "y_true",
) -> DataFrame:
    """Return one row per group and distinct score, with its counts and ``calibrated`` value."""
    blocks = _build_score_blocks(scored, group_cols, score, label)
    pool_starts = _fit_pool_spans(blocks, group_cols, score).select(
        *group_cols, BLOCK_COL, col("low").alias(score), "rate"
    )
    # Rates increase with the score, so the running maximum is the rate of the score's own pool.
    running_max_rate = F.max("rate").over(
        Window.partitionBy(*group_cols, BLOCK_COL).orderBy(score)
    )
    return (
        blocks.unionByName(pool_starts, allowMissingColumns=True)
        .select(
            *group_cols,
            score,
            "customers",
            "churners",
            running_max_rate.alias("calibrated"),
        )
        .where(col("customers").isNotNull())
    )


def with_interpolated(
    df: DataFrame,
    score: str,
    knots_x: Sequence[float],
    knots_y: Sequence[float],
    output_col: str,
) -> DataFrame:
    """Linearly interpolate a score between knots, clamping outside them and preserving nulls.

    ``knots_x`` must be strictly increasing and ``knots_y`` non-decreasing. The segment is found by
    binary search, so the query plan size is independent of the number of knots.
    """
    splits = [-math.inf, *knots_x, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=score, outputCol="_passed", handleInvalid="keep"
    )
    right_index = col("_passed").cast("int")
    (x0, x1), (y0, y1) = (
        (get(knots, right_index - 1), get(knots, right_index))
        for knots in (double_array(knots_x), double_array(knots_y))
    )
    interpolated = least(y0 + (y1 - y0) * ((col(score) - x0) / (x1 - x0)), y1)
    clamped = when(right_index == 0, knots_y[0]).when(
        right_index >= len(knots_x), knots_y[-1]
    )
    return (
        bucketizer.transform(df)
        .withColumn(output_col, clamped.otherwise(interpolated))
        .drop("_passed")
    )
