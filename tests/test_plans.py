"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest

from lapsewatch.models.releases import get_deployments, released_bundle
from lapsewatch.operators.backfill import build_snapshot_features
from lapsewatch.operators.drift import logged_values
from lapsewatch.operators.features import churn_features, build_churn_labels
from lapsewatch.operators.layout import materialize_lookup
from lapsewatch.operators.outcomes import label_outcomes
from lapsewatch.operators.retention import build_risk_summaries
from lapsewatch.operators.scoring import (
    replay_sparse,
    score_customers,
    score_sparse,
    score_typed,
)
from lapsewatch.plans.ingest import refresh_orders
from lapsewatch.queries.calendar import AS_OF, BACKFILL_DAYS, TRAINING_SNAPSHOT
from lapsewatch.sources.extracts import ORDERS_FORMAT, parse_lines
from lapsewatch.sources.ledger import EventLedger
from tests.helpers import configured


def _explain_plan(df, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _count_plan_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_features_push_down_filter_and_scan_and_shuffle_each_table_once(
    small, as_if_large
):
    plan = _explain_plan(churn_features(small.users, small.orders, TRAINING_SNAPSHOT))
    assert (_count_plan_nodes(plan, "Scan"), _count_plan_nodes(plan, "Exchange")) == (
        2,
        2,
    )
    assert "LessThanOrEqual(order_date,2024-12-31)" in plan
    assert "partial_sum" in plan and "loaded_at" not in plan


def test_labels_prune_unused_columns(small):
    plan = _explain_plan(build_churn_labels(small.orders, TRAINING_SNAPSHOT))
    assert "ReadSchema: struct<user_id:bigint,order_date:date>" in plan


def test_backfill_scans_orders_once_for_all_snapshots(small, as_if_large):
    plan = _explain_plan(
        build_snapshot_features(small.users, small.orders, BACKFILL_DAYS)
    )
    assert (_count_plan_nodes(plan, "Scan"), _count_plan_nodes(plan, "Exchange")) == (
        2,
        3,
    )


@pytest.mark.parametrize(
    ("score", "name"),
    [(score_sparse, "sparse_requests"), (score_typed, "typed_requests")],
)
def test_scoring_decodes_request_body_once_without_shuffle_or_python_udf(
    small, score, name
):
    plan = _explain_plan(score(small.read(name), released_bundle(small.releases)))
    # A single decode applies regexp_replace twice: once for strings and once for decimals.
    assert plan.count("regexp_replace") == 2
    assert _count_plan_nodes(plan, "Exchange") == 0 and "Python" not in plan


def test_scoring_and_parsing_codegen_stays_within_jit_method_size_limit(spark, small):
    bundle = released_bundle(small.releases)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        dfs = [
            score_typed(small.read("typed_requests"), bundle),
            score_sparse(small.read("sparse_requests"), bundle),
            score_customers(
                churn_features(small.users, small.orders, TRAINING_SNAPSHOT), bundle
            ),
            parse_lines(small.read("order_csv_lines"), ORDERS_FORMAT),
        ]
        codegen_output = "".join(_explain_plan(df, "codegen") for df in dfs)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8_000


def test_replay_pushes_down_deployment_period_filters(small):
    plan = _explain_plan(
        replay_sparse(small.read("sparse_requests"), get_deployments(small.releases))
    )
    assert len(
        re.findall(r"PushedFilters: .*Than\w*\(received_at", plan)
    ) == _count_plan_nodes(plan, "Scan")


def test_latest_predictions_apply_window_group_limit_before_shuffle(small):
    assert re.search(
        r"row_number\(\), 2, Partial",
        _explain_plan(build_risk_summaries(small.predictions)),
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, as_if_large, limit, broadcast
):
    joined_df = spark.range(100).join(materialize_lookup(spark.range(10), limit), "id")
    assert ("BroadcastExchange" in _explain_plan(joined_df)) == broadcast
    assert joined_df.count() == 10


def test_log_without_duplicates_skips_deduplication_shuffle(small, as_if_large):
    log_df = small.predictions
    assert (
        _count_plan_nodes(
            _explain_plan(logged_values(log_df, has_copies=False)), "Exchange"
        )
        == 0
    )
    shuffles_with_dedup, shuffles_without_dedup = (
        _count_plan_nodes(
            _explain_plan(label_outcomes(log_df, small.orders, AS_OF, has_copies=flag)),
            "Exchange",
        )
        for flag in (True, False)
    )
    assert shuffles_without_dedup < shuffles_with_dedup


def test_outcomes_shuffle_timeline_once_after_partial_aggregation(small, as_if_large):
    plan = _explain_plan(
        label_outcomes(small.predictions, small.orders, AS_OF, has_copies=False)
    )
    # One shuffle for the timeline, and one for each side of the join back to the predictions.
    assert _count_plan_nodes(plan, "Exchange") == 3
    assert "partial_collect_set" in plan
    assert "ReadSchema: struct<user_id:bigint,order_date:date>" in plan


def test_merged_orders_are_read_with_single_scan_and_no_shuffle(
    small, folder, as_if_large
):
    plan = _explain_plan(
        refresh_orders(small.orders, small.read("order_csv_lines"), folder)
    )
    assert (_count_plan_nodes(plan, "Scan"), _count_plan_nodes(plan, "Exchange")) == (
        1,
        0,
    )


def test_ledger_pushes_down_period_filter_for_loaded_batch(spark, small, folder):
    ledger = EventLedger(spark, folder, "prediction_id", "logged_at")
    plan = _explain_plan(ledger.during(ledger.add(small.predictions.limit(1))))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(logged_at_period", plan)
