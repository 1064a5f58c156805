"""Check that approximate queries match the exact results within their stated error bounds."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from lapsewatch.queries import evaluation, features, monitoring, streams
from tests.brute_force import is_within_quantiles
from tests.helpers import index_by_key, records, run_reference_query, read_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _group_values_by(rows: list[dict], key_fn, value_col: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        if row[value_col] is not None:
            groups[key_fn(row)].append(row[value_col])
    return groups


def _candidate_key(row: dict) -> tuple:
    return row["run_id"], row["candidate"]


def test_approx_risk_threshold_within_tolerance(spark, data_dir):
    groups = _group_values_by(
        read_rows(data_dir, "holdout_scores"), _candidate_key, "proba_churn"
    )
    estimates = records(evaluation.approx_risk_threshold(spark, data_dir))
    assert sorted(map(_candidate_key, estimates)) == sorted(groups)
    for row in estimates:
        scores, threshold = groups[_candidate_key(row)], row["threshold_top10"]
        assert is_within_quantiles(threshold, scores, 0.898, 0.902)
        assert row["customers"] == len(scores)
        assert row["flagged"] == sum(score >= threshold for score in scores)


def test_approx_ranking_metrics_within_tolerance_with_skewed_bins(spark, data_dir):
    exact = {
        _candidate_key(row): row
        for row in run_reference_query(data_dir, "select_best_model")
    }
    counts = {
        _candidate_key(row): row for row in run_reference_query(data_dir, "roc_auc")
    }
    estimates = records(evaluation.approx_ranking_metrics(spark, data_dir))
    assert sorted(map(_candidate_key, estimates)) == sorted(exact)
    for row in estimates:
        for metric in ("roc_auc", "pr_auc"):
            assert row[metric] == pytest.approx(
                exact[_candidate_key(row)][metric], abs=0.005
            )
        for count_col in ("positives", "negatives"):
            assert row[count_col] == counts[_candidate_key(row)][count_col]


def test_approx_feature_quantiles_within_tolerance(spark, data_dir):
    def month_feature_key(row: dict) -> tuple:
        return row["month"], row["feature"]

    groups = _group_values_by(
        run_reference_query(data_dir, "logged_values"), month_feature_key, "value"
    )
    estimates = records(
        monitoring.approx_feature_quantiles(spark, data_dir).orderBy("percentile")
    )
    for row in estimates:
        values, quantile = groups[month_feature_key(row)], row["percentile"] / 100
        assert row["n"] == len(values)
        assert is_within_quantiles(
            row["value"], values, quantile - 0.01, quantile + 0.01
        )
    quantiles_by_group = _group_values_by(estimates, month_feature_key, "value")
    assert quantiles_by_group.keys() == groups.keys()
    assert all(
        len(values) == 5 and values == sorted(values)
        for values in quantiles_by_group.values()
    )


def test_approx_rolling_rebuyers_within_tolerance(spark, data_dir):
    buyers_by_date = _group_values_by(
        read_rows(data_dir, "shop_orders"), lambda r: r["order_date"], "user_id"
    )
    estimates = index_by_key(
        features.approx_rolling_rebuyers(spark, data_dir), "snapshot_date"
    )
    assert sorted(estimates) == [
        date(2024, 1, 1) + timedelta(days) for days in range(517)
    ]
    for day, row in estimates.items():
        horizon_user_ids = [
            user_id
            for days in range(31)
            for user_id in buyers_by_date[day + timedelta(days)]
        ]
        assert row["horizon_orders"] == len(horizon_user_ids)
        assert row["rebuyers"] == pytest.approx(
            len(set(horizon_user_ids)), rel=0.05, abs=2
        )


def test_approx_hourly_latency_within_tolerance(spark, data_dir):
    def truncate_to_hour(row: dict):
        return row["ts"].replace(minute=0, second=0, microsecond=0)

    latencies_by_hour = _group_values_by(
        run_reference_query(data_dir, "service_calls"), truncate_to_hour, "predict_ms"
    )
    estimates = index_by_key(
        streams.stream_latency_slo(spark, data_dir), "window_start"
    )
    assert estimates.keys() == latencies_by_hour.keys()
    for window_start, row in estimates.items():
        latencies = latencies_by_hour[window_start]
        assert row["requests"] == len(latencies)
        assert row["mean_ms"] == pytest.approx(sum(latencies) / len(latencies))
        assert is_within_quantiles(row["p95_ms"], latencies, 0.94, 0.96)
        assert row["breach"] == (row["p95_ms"] >= 300)
