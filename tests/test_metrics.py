from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import explode

from lapsewatch.functions.numeric import double_array
from lapsewatch.operators import metrics
from lapsewatch.operators.isotonic import fit_isotonic_knots, with_interpolated
from lapsewatch.queries import evaluation
from tests import brute_force
from tests.helpers import records, read_rows


def _create_scored_df(spark, pairs):
    rows = [("g", score, label) for score, label in pairs]
    return spark.createDataFrame(rows, "g STRING, proba_churn DOUBLE, y_true INT")


def test_metrics_match_hand_computed_values(spark):
    pairs = [
        (0.9, 1),
        (0.8, 1),
        (0.8, 0),
        (0.6, 1),
        (0.4, 0),
        (0.4, 0),
        (0.3, 1),
        (0.1, 0),
    ]
    scored_df = _create_scored_df(spark, pairs)
    metrics_row = metrics.compute_ranking_metrics(
        metrics.build_score_curve(scored_df, ["g"]), ["g"]
    ).first()
    threshold_row = metrics.compute_risk_thresholds(scored_df, ["g"]).first()
    assert metrics_row.roc_auc == 0.71875
    assert metrics_row.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 4 + 4 / 7) / 4)
    assert (threshold_row.threshold_top10, threshold_row.flagged) == (
        pytest.approx(0.83),
        1,
    )


def test_ungrouped_roc_auc_matches_mllib(awkward):
    scored_df = awkward.read("holdout_scores")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="proba_churn", labelCol="y_true", numBins=0
    )
    metrics_row = metrics.compute_ranking_metrics(
        metrics.build_score_curve(scored_df, []), []
    ).first()
    assert metrics_row.roc_auc == pytest.approx(evaluator.evaluate(scored_df))


def test_range_partitioned_isotonic_fit_matches_max_min_formula(
    spark, awkward_dir, as_if_large
):
    inputs = defaultdict(list)
    fits = defaultdict(list)
    for row in read_rows(awkward_dir, "holdout_scores"):
        inputs[row["run_id"], row["candidate"]].append(
            (row["raw_score"], row["y_true"])
        )
    for row in records(evaluation.fit_isotonic_calibration(spark, awkward_dir)):
        fits[row["run_id"], row["candidate"]].append(list(row.values())[2:])

    assert fits.keys() == inputs.keys()
    for group, pairs in inputs.items():
        scores, labels = zip(*pairs)
        distinct_scores, expected = brute_force.fit_isotonic(scores, labels)
        raw_scores, customer_counts, churner_counts, calibrated_scores = zip(
            *sorted(fits[group])
        )
        assert list(raw_scores) == distinct_scores.tolist()
        assert (sum(customer_counts), sum(churner_counts)) == (len(labels), sum(labels))
        assert calibrated_scores == pytest.approx(expected)


def test_isotonic_knots_pool_ties_and_adjacent_violators(spark):
    scored_df = _create_scored_df(
        spark, [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.4, 1), (0.5, 1)]
    )
    knots = sorted(
        fit_isotonic_knots(scored_df, ["g"], "proba_churn").select("x", "y").collect()
    )
    assert knots == [(0.1, 0), (0.2, 1 / 3), (0.3, 1 / 3), (0.4, 1), (0.5, 1)]


@pytest.mark.parametrize("knots", [1, 2, 3, 4, 7, 8, 9, 500])
def test_interpolation_between_knots_matches_numpy(spark, knots):
    rng = np.random.default_rng(knots)
    xs = np.sort(rng.normal(size=knots))
    ys = np.sort(rng.random(knots).round(1))
    points = [*xs, *rng.normal(size=200, scale=2), -1e300, 1e300]
    points_df = spark.range(1).select(explode(double_array(points)).alias("x"))
    interpolated_df = with_interpolated(points_df, "x", xs.tolist(), ys.tolist(), "y")
    assert [row.y for row in interpolated_df.collect()] == pytest.approx(
        np.interp(points, xs, ys)
    )
