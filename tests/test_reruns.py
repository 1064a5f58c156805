"""Test that batch jobs are idempotent, resume after a failure, and handle late-arriving rows."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, to_date

from lapsewatch.models.releases import released_bundle
from lapsewatch.operators.backfill import build_snapshot_features
from lapsewatch.operators.signals import RetrainPolicy
from lapsewatch.plans.feature_store import (
    SnapshotTable,
    backfill_snapshots,
    store_history,
)
from lapsewatch.plans.monitoring import (
    run_model_monitoring,
    run_outcome_labelling,
    run_service_report,
)
from lapsewatch.plans.scoring import CustomerRiskTable, run_customer_scoring
from lapsewatch.queries.calendar import AS_OF, FIRST_BUILD, TRAINING_SNAPSHOT
from tests.helpers import assert_same_rows, run_reference_query, stopped_at_commit, utc

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def _files(folder: str, partition: str) -> set[Path]:
    files = set(Path(folder).glob(f"*/{partition}/*.parquet"))
    assert files
    return files


def test_backfill_resumes_and_overwrites_only_requested_snapshots(awkward, folder):
    inputs = awkward.users, awkward.orders
    expected_df = build_snapshot_features(*inputs, [MARCH, APRIL, MAY])
    backfill_snapshots(*inputs, [MARCH], folder)
    march_files = _files(folder, f"snapshot_date={MARCH}")
    with stopped_at_commit("_finished"):
        backfill_snapshots(*inputs, [APRIL], folder)
    for _ in range(2):
        resumed_df = backfill_snapshots(
            *inputs, [MARCH, APRIL, MAY], folder, resume=True
        )
        assert_same_rows(resumed_df, expected_df)

    may_files = _files(folder, f"snapshot_date={MAY}")
    assert_same_rows(backfill_snapshots(*inputs, [MAY], folder), expected_df)
    assert _files(folder, f"snapshot_date={MARCH}") == march_files
    assert not _files(folder, f"snapshot_date={MAY}") & may_files


def test_snapshot_table_ingests_each_load_exactly_once(spark, awkward, folder):
    snapshot_table = SnapshotTable(spark, folder, TRAINING_SNAPSHOT)
    for cutoff in (
        utc(2020, 1, 1),
        utc(2024, 6, 1),
        FIRST_BUILD,
        FIRST_BUILD,
        utc(2024, 9, 1),
    ):
        snapshot_table.refresh(awkward.orders, cutoff)
    first_build_df = snapshot_table.customers()
    with stopped_at_commit(folder):
        snapshot_table.refresh(awkward.orders)
    expected = run_reference_query(awkward.folder, "incremental_feature_refresh")
    for _ in range(2):
        SnapshotTable(spark, folder, TRAINING_SNAPSHOT).refresh(awkward.orders)
        assert_same_rows(snapshot_table.changes_since(first_build_df), expected)


def test_load_spanning_two_refreshes_is_fully_ingested(spark, awkward, folder):
    snapshot_table = SnapshotTable(spark, folder, TRAINING_SNAPSHOT)
    snapshot_table.refresh(awkward.orders.filter(F.hash("order_id") % 3 == 0))
    for _ in range(2):
        snapshot_table.refresh(awkward.orders)
    customers_df = snapshot_table.customers().withColumn(
        "spend_total", col("spend_total").cast("double")
    )
    expected = run_reference_query(awkward.folder, "incremental_feature_refresh")
    assert_same_rows(
        customers_df, [{c: row[c] for c in customers_df.columns} for row in expected]
    )


def test_stored_history_is_sorted_across_files(awkward, folder, as_if_large):
    store_history(awkward.orders, TRAINING_SNAPSHOT, folder)
    files = sorted(Path(folder, "history").glob("*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    sort_keys = [(row["user_id"], row["order_date"]) for row in rows]
    assert len(files) > 4
    assert sort_keys == sorted(sort_keys)


def test_customer_risk_is_independent_of_batch_boundaries(spark, awkward, folder):
    predictions_df = awkward.predictions
    risk_table = CustomerRiskTable(spark, folder)
    risk_table.apply(predictions_df.filter(col("logged_at") > FIRST_BUILD))
    with stopped_at_commit("/risk/"):
        risk_table.apply(predictions_df.filter("prediction_id < 500"))
    risk_table.apply(predictions_df.filter("prediction_id > 300"))
    expected = run_reference_query(awkward.folder, "latest_customer_risk")
    assert_same_rows(risk_table.read(), expected)
    risk_table.apply(predictions_df.filter("prediction_id < 500"))
    assert_same_rows(risk_table.read(), expected)


def test_rescoring_overwrites_only_target_snapshot(spark, awkward, folder):
    for snapshot_date, version in ((MARCH, 2), (MAY, 2), (MAY, 5)):
        bundle = released_bundle(awkward.releases, version)
        run_customer_scoring(
            awkward.users, awkward.orders, snapshot_date, bundle, folder
        )
    scores_df = spark.read.parquet(f"{folder}/scores").select(
        "snapshot_date", "model_version"
    )
    assert sorted(scores_df.distinct().collect()) == [(MARCH, 2), (MAY, 5)]


def test_relabelling_corrects_outcomes_after_late_orders(awkward, folder):
    on_time_orders_df = awkward.orders.filter(
        datediff(to_date("loaded_at"), "order_date") < 10
    )
    initial_df = run_outcome_labelling(
        awkward.predictions, on_time_orders_df, AS_OF, folder
    )
    initial_churn_count = initial_df.filter("churned = 1").count()
    corrected_df = run_outcome_labelling(
        awkward.predictions, awkward.orders, AS_OF, folder
    )
    assert corrected_df.filter("churned = 1").count() < initial_churn_count
    assert_same_rows(
        corrected_df, run_reference_query(awkward.folder, "label_prediction_outcomes")
    )


def test_single_day_service_report_rerun_includes_late_rows(awkward, folder):
    log_df = awkward.read("service_log")
    probes_df = awkward.read("health_probes")
    day = date(2025, 1, 3)
    is_late = col("ts").between(utc(2025, 1, 3), utc(2025, 1, 3, 12))
    run_service_report(log_df.filter(~is_late), probes_df, folder)
    other_day_files = _files(folder, "day=2025-01-02")
    report_df = run_service_report(log_df, probes_df, folder, first=day, last=day)
    assert_same_rows(
        report_df, run_reference_query(awkward.folder, "service_level_report")
    )
    assert _files(folder, "day=2025-01-02") == other_day_files


def test_incremental_monitoring_matches_full_run(awkward, folder):
    run_model_monitoring(awkward, TRAINING_SNAPSHOT, date(2025, 1, 15), folder)
    november_files = list(Path(folder, "decisions", "month=2024-11-01").iterdir())
    decisions_df = run_model_monitoring(
        awkward, TRAINING_SNAPSHOT, AS_OF, folder, since=date(2024, 12, 9)
    )
    assert_same_rows(
        decisions_df, run_reference_query(awkward.folder, "retrain_signal")
    )
    assert all(path.exists() for path in november_files)


def test_model_monitoring_applies_thresholds_and_overwrites_processed_months(
    awkward, folder
):
    lenient_policy = RetrainPolicy(max_age_months=99, metric_floor=0, coupon_shift=1)
    initial_rows = run_model_monitoring(
        awkward, TRAINING_SNAPSHOT, date(2024, 10, 15), folder, lenient_policy
    ).collect()
    assert max(row.month for row in initial_rows) == date(2024, 9, 1)
    assert not any(row.age_due or row.degraded for row in initial_rows)

    decisions_df = run_model_monitoring(awkward, TRAINING_SNAPSHOT, AS_OF, folder)
    assert_same_rows(
        decisions_df, run_reference_query(awkward.folder, "retrain_signal")
    )
    for table_name, query_name in (
        ("backtest", "backtest_metrics"),
        ("numeric_drift", "numeric_drift"),
    ):
        expected = [
            row
            for row in run_reference_query(awkward.folder, query_name)
            if row["month"] <= AS_OF
        ]
        actual_df = awkward.spark.read.parquet(f"{folder}/{table_name}")
        assert_same_rows(actual_df.select(*expected[0]), expected)
