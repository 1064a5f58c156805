"""Feature scaling to unit standard deviation, without centring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from lapsewatch.functions.numeric import population_std


def feature_scale(feature: Column) -> Column:
    """Aggregate to the population standard deviation, or 1 to leave a constant feature unscaled."""
    return coalesce(nullif(population_std(feature), lit(0.0)), lit(1.0))


def fit_scales(features_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``feature``, with its ``scale``."""
    scales_df = features_df.agg(
        *(feature_scale(col(name)).alias(name) for name in feature_cols)
    )
    return scales_df.unpivot([], list(feature_cols), "feature", "scale")


def apply_scales(features_df: DataFrame, scales: Mapping[str, float]) -> DataFrame:
    return features_df.withColumns(
        {name: col(name) / scale for name, scale in scales.items()}
    )
