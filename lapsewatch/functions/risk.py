"""Column expressions for the risk flag and its label (``riesgo``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Risk labels, and the score quantile used as the high-risk threshold.
HIGH_RISK = "ALTO"
LOW_RISK = "BAJO"
RISK_QUANTILE = 0.90


def is_top_risk(score: Column, threshold: Column | float) -> Column:
    """Check whether the score is at or above the threshold; null for a null score."""
    return score >= threshold


def risk_label(score: Column, threshold: Column | float) -> Column:
    """Map ``is_top_risk`` to a risk label; null for a null score."""
    is_high_risk = is_top_risk(score, threshold)
    return when(is_high_risk, HIGH_RISK).when(~is_high_risk, LOW_RISK)


def is_labelled_high_risk() -> Column:
    """Check whether the serving model version labelled a logged prediction as high risk."""
    return col("riesgo").eqNullSafe(HIGH_RISK)
