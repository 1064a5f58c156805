"""Exact evaluation metrics for churn scores, computed for many groups in one pass.

Most take the output of ``build_score_curve``, which has one row per group and distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from lapsewatch.functions.risk import RISK_QUANTILE, is_top_risk, risk_label
from lapsewatch.operators.layout import materialize_lookup
from lapsewatch.operators.ordered import overall, row_number, through
from lapsewatch.operators.quantiles import Quantile, rank_values, value_counts

# Candidate models in tie-breaking order.
CANDIDATE_ORDER = ("LogReg", "RandomForest", "GBM")
# Round newly computed scores before ranking so that floating-point noise does not break ties.
RANKING_DECIMALS = 9


def build_score_curve(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "proba_churn",
    label: str = "y_true",
    sums: Sequence[Column] = (),
) -> DataFrame:
    """Compute cumulative counts using each distinct score as the classification threshold.

    Returns the ``rank_values`` columns plus ``tied_positives`` (positives at the score),
    ``true_positives`` (at or above it), ``positives`` (group total) and ``point`` (descending rank
    of the score). ``sums`` are additional aggregates over the rows with that score.
    """
    counts = value_counts(
        scored, group_cols, score, F.sum(label).alias("tied_positives"), *sums
    )
    tied_positives = col("tied_positives")
    return rank_values(
        counts,
        group_cols,
        true_positives=through(tied_positives),
        positives=overall(tied_positives),
        point=row_number(),
    )


def compute_ranking_metrics(
    curve: DataFrame, group_cols: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute ROC AUC, counting ties as half, and PR AUC as non-interpolated average precision.

    ``roc_auc`` is null unless both classes are present. ``pr_auc`` is null without positives.
    """
    tied_positives = col("tied_positives")
    true_positives = col("true_positives")
    tied_negatives = col("ties") - tied_positives
    positives = F.sum(tied_positives)
    negatives = F.sum(tied_negatives)
    concordant_pairs = F.sum(tied_negatives * (true_positives - tied_positives / 2))
    precision_sum = F.sum(tied_positives * (true_positives / col("at_or_above")))
    return curve.groupBy(*group_cols).agg(
        F.sum("ties").alias("customers"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, positives).alias("pr_auc"),
        *extra_aggregates,
    )


def pr_curve(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return precision and recall at each distinct score, plus an endpoint with no rows flagged."""
    point_sql = """named_struct(
        'point', point, 'threshold', value, 'flagged', at_or_above,
        'true_positives', true_positives, 'precision', true_positives / at_or_above,
        'recall', try_divide(true_positives, positives))"""
    endpoint_sql = """named_struct(
        'point', 0L, 'threshold', double(NULL), 'flagged', 0L,
        'true_positives', 0L, 'precision', 1D, 'recall', 0D)"""
    points = expr(
        f"if(point = 1, array({endpoint_sql}, {point_sql}), array({point_sql}))"
    )
    return curve.select(*group_cols, inline(points))


def compute_risk_thresholds(
    scored: DataFrame, group_cols: Sequence[str], quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Compute each group's ``threshold_top10`` and the number of customers at or above it."""
    cutoff = Quantile(quantile)
    return (
        rank_values(value_counts(scored, group_cols, "proba_churn"), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("ties").alias("customers"),
            cutoff.value.alias("threshold_top10"),
            cutoff.at_cut("at_or_above").alias("flagged"),
        )
    )


def flag_top_risk(
    scored: DataFrame, thresholds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's threshold to its rows and derive the risk flag and label."""
    score = col("proba_churn")
    threshold = col("threshold_top10")
    return scored.join(
        materialize_lookup(thresholds.select(*group_cols, threshold)), list(group_cols)
    ).withColumns(
        {
            "is_top10_risk": is_top_risk(score, threshold),
            "riesgo": risk_label(score, threshold),
        }
    )


def compute_threshold_tradeoff(
    curve: DataFrame, group_cols: Sequence[str], top_percents: Sequence[int]
) -> DataFrame:
    """Compute threshold, precision, recall and lift when flagging each given top percentage."""

    def build_cutoff_stats(percent: int) -> Column:
        cutoff = Quantile((100 - percent) / 100)
        return struct(
            lit(percent).alias("top_percent"),
            cutoff.value.alias("threshold"),
            cutoff.at_cut("at_or_above").alias("flagged"),
            cutoff.at_cut("true_positives").alias("hits"),
        )

    group_stats = curve.groupBy(*group_cols).agg(
        F.sum("ties").alias("customers"),
        F.sum("tied_positives").alias("positives"),
        array(*map(build_cutoff_stats, top_percents)).alias("cuts"),
    )
    true_positives = col("hits")
    positives = col("positives")
    precision = true_positives / col("flagged")
    return group_stats.select(
        *group_cols, "customers", "positives", inline("cuts")
    ).select(
        *group_cols,
        "top_percent",
        "threshold",
        "flagged",
        precision.alias("precision"),
        try_divide(true_positives, positives).alias("recall"),
        try_divide(precision, positives / col("customers")).alias("lift"),
    )


def classification_report(
    curve: DataFrame, group_cols: Sequence[str], quantile: float = RISK_QUANTILE
) -> DataFrame:
    """Compute per-class, macro and weighted precision, recall and F1 at the risk threshold.

    Undefined ratios (0/0) are reported as 0.
    """
    cutoff = Quantile(quantile)
    confusion = curve.groupBy(*group_cols).agg(
        F.sum("ties").alias("total"),
        F.sum("tied_positives").alias("positives"),
        cutoff.at_cut("at_or_above").alias("flagged"),
        cutoff.at_cut("true_positives").alias("hits"),
    )
    class_metrics = confusion.selectExpr(
        *group_cols,
        """stack(2, '0', total - flagged - positives + hits, total - flagged, total - positives,
                    '1', hits, flagged, positives) AS (report_row, correct, predicted, support)""",
    ).selectExpr(
        "*",
        "coalesce(try_divide(correct, predicted), 0) AS precision",
        "coalesce(try_divide(correct, support), 0) AS recall",
        "coalesce(try_divide(2 * correct, predicted + support), 0) AS f1",
    )
    metric_cols = ("precision", "recall", "f1")
    support = col("support")

    def build_mean_row(name: str, weight: Column) -> Column:
        means = [
            (F.sum(col(metric) * weight) / F.sum(weight)).alias(metric)
            for metric in metric_cols
        ]
        return struct(
            lit(name).alias("report_row"), *means, F.sum(support).alias("support")
        )

    class_rows = collect_list(struct("report_row", *metric_cols, support))
    mean_rows = array(
        build_mean_row("macro", lit(1)), build_mean_row("weighted", support)
    )
    report = class_metrics.groupBy(*group_cols).agg(
        concat(class_rows, mean_rows).alias("rows"),
        (F.sum("correct") / F.sum(support)).alias("accuracy"),
    )
    return report.select(*group_cols, inline("rows"), "accuracy")


def rank_candidates(metrics: DataFrame, trial_cols: Sequence[str]) -> DataFrame:
    """Rank each trial's candidates by average precision and flag the best one."""
    priority = array_position(lit(list(CANDIDATE_ORDER)), col("candidate"))
    rank_window = Window.partitionBy(*trial_cols).orderBy(
        F.round("pr_auc", 9).desc_nulls_last(), priority == 0, priority, "candidate"
    )
    ranked = metrics.withColumn("place", F.row_number().over(rank_window))
    return ranked.withColumn("is_best", col("place") == 1)


def compute_calibration_curve(
    scored: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed churn in equal-width score bins."""
    score = col("proba_churn")
    label = col("y_true")
    bin_index = least(floor(score * num_bins), lit(num_bins - 1)).cast("int")
    return scored.groupBy(*group_cols, bin_index.alias("band")).agg(
        count("*").alias("customers"),
        avg(score).alias("mean_proba"),
        avg(label).alias("churn_rate"),
        avg((score - label) * (score - label)).alias("brier"),
    )
