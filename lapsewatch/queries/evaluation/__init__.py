"""Evaluation of the holdout scores of each training trial and candidate model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import approximate, isotonic, metrics
from lapsewatch.operators.layout import materialize_lookup
from lapsewatch.sources.sinks import export_scores
from lapsewatch.sources.tables import Tables
from lapsewatch.sources.workspace import new_run_path

CAMPAIGN_PERCENTS = (1, 5, 10, 20, 30, 50)

_GROUP_KEYS = ["run_id", "candidate"]


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("holdout_scores")


def _build_holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_score_curve(_read_holdout_scores(spark, data_dir), _GROUP_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    ranking_metrics = metrics.compute_ranking_metrics(
        _build_holdout_curve(spark, data_dir), _GROUP_KEYS
    )
    return ranking_metrics.select(*_GROUP_KEYS, "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision, the metric used for model selection."""
    ranking_metrics = metrics.compute_ranking_metrics(
        _build_holdout_curve(spark, data_dir), _GROUP_KEYS
    )
    return ranking_metrics.select(*_GROUP_KEYS, "customers", "positives", "pr_auc")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of the precision-recall curve."""
    return metrics.pr_curve(_build_holdout_curve(spark, data_dir), _GROUP_KEYS)


def risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact score threshold for the top risk decile."""
    return metrics.compute_risk_thresholds(
        _read_holdout_scores(spark, data_dir), _GROUP_KEYS
    )


def flag_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each holdout customer is in the top risk decile."""
    thresholds = risk_threshold(spark, data_dir)
    flagged = metrics.flag_top_risk(
        _read_holdout_scores(spark, data_dir), thresholds, _GROUP_KEYS
    )
    return flagged.select(
        *_GROUP_KEYS, "user_id", "proba_churn", "is_top10_risk", "riesgo"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy at the top-decile threshold."""
    return metrics.classification_report(
        _build_holdout_curve(spark, data_dir), _GROUP_KEYS
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trial's candidates by average precision and flag the best one."""
    ranking_metrics = metrics.compute_ranking_metrics(
        _build_holdout_curve(spark, data_dir), _GROUP_KEYS
    )
    return metrics.rank_candidates(
        ranking_metrics.select(*_GROUP_KEYS, "roc_auc", "pr_auc"), ["run_id"]
    )


def export_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scores and labels of each trial's best model as CSV, and read them back."""
    best_models = (
        select_best_model(spark, data_dir).filter("is_best").select(_GROUP_KEYS)
    )
    scores = _read_holdout_scores(spark, data_dir).join(
        materialize_lookup(best_models), _GROUP_KEYS, "left_semi"
    )
    exported = export_scores(scores, new_run_path(spark, "export"), per_run=True)
    return exported.select("run_id", "user_id", "candidate", "proba_churn", "y_true")


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn in ten score bins."""
    return metrics.compute_calibration_curve(
        _read_holdout_scores(spark, data_dir), _GROUP_KEYS
    )


def risk_cut_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate flagging different percentages of customers, for campaign sizing."""
    return metrics.compute_threshold_tradeoff(
        _build_holdout_curve(spark, data_dir), _GROUP_KEYS, CAMPAIGN_PERCENTS
    )


def fit_isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic mapping from each candidate's raw score to a churn probability."""
    return isotonic.fit_isotonic(_read_holdout_scores(spark, data_dir), _GROUP_KEYS)


def approx_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk threshold from a quantile sketch, without sorting the scores."""
    return approximate.approx_risk_thresholds(
        _read_holdout_scores(spark, data_dir), _GROUP_KEYS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision from a score histogram, to within 0.005."""
    ranking_metrics = approximate.binned_ranking_metrics(
        _read_holdout_scores(spark, data_dir), _GROUP_KEYS
    )
    return ranking_metrics.select(
        *_GROUP_KEYS, "positives", "negatives", "roc_auc", "pr_auc"
    )
