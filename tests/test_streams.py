"""Test that streaming results are independent of micro-batch boundaries and restarts.

Input rows are in random order, so most arrive late and duplicates land in different batches.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.models.releases import released_bundle
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.retention import get_lapses_as_of
from lapsewatch.queries import streams
from lapsewatch.queries.calendar import AS_OF, TRAINING_SNAPSHOT
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming import customers, monitoring, scoring, service
from tests.helpers import (
    build_arrow_table,
    assert_same_rows,
    run_reference_query,
    stopped_at_commit,
    utc,
)

NUM_BATCHES = 3


class MicroBatchFeeder:
    """Split the ``source`` tables into Parquet files and stream one file per micro-batch."""

    def __init__(self, source: Tables, folder: str):
        self.source = source
        self.inbox = Tables(source.spark, f"{folder}/inbox")
        self.job_folder = f"{folder}/job"

    def put(self, table_name: str, batch_id: int, arrow_table) -> None:
        folder = Path(self.inbox.folder, f"{table_name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(arrow_table, folder / f"{batch_id}.parquet")

    def deliver(self, table_name: str, *batch_ids: int) -> None:
        arrow_table = pq.read_table(f"{self.source.folder}/{table_name}.parquet")
        for batch_id in batch_ids:
            self.put(table_name, batch_id, arrow_table[batch_id::NUM_BATCHES])

    def stream(self, table_name: str):
        return self.inbox.stream(table_name, files_per_batch=1)

    def forget_last_batch(self) -> None:
        """Simulate a failure after a batch is written but before its checkpoint commit."""
        commits_dir = Path(self.job_folder, "_checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()

    def run_with_restart(self, table_name: str, build_job):
        self.deliver(table_name, 0, 1)
        build_job(self.stream(table_name), self.job_folder).catch_up()
        self.forget_last_batch()
        self.deliver(table_name, 2)
        return build_job(self.stream(table_name), self.job_folder).catch_up()

    def assert_matches(self, result_df, query_name: str) -> None:
        expected = run_reference_query(self.source.folder, query_name)
        assert_same_rows(result_df.select(*expected[0]), expected)


@pytest.fixture
def feed(awkward, folder) -> MicroBatchFeeder:
    return MicroBatchFeeder(awkward, folder)


def _with_bundle(feed: MicroBatchFeeder, build_job):
    bundle = released_bundle(feed.source.releases)
    return lambda stream_df, folder: build_job(stream_df, bundle, folder)


def test_sparse_requests_get_exactly_one_response(feed):
    responses_df = feed.run_with_restart(
        "sparse_requests", _with_bundle(feed, scoring.sparse_scoring)
    )
    feed.assert_matches(responses_df, "stream_score_sparse_requests")


def test_late_orders_correct_lapses(feed):
    result_df = feed.run_with_restart("shop_orders", customers.lapses)
    feed.assert_matches(get_lapses_as_of(result_df, AS_OF), "stream_churn_lapses")


def test_availability(feed):
    result_df = feed.run_with_restart("health_probes", service.availability)
    feed.assert_matches(result_df, "stream_availability")


def test_error_rate(feed):
    result_df = feed.run_with_restart("service_log", service.error_rate)
    feed.assert_matches(result_df, "stream_error_rate")


def test_latency(spark, feed):
    single_batch_df = streams.stream_latency_slo(spark, feed.source.folder)
    assert_same_rows(
        feed.run_with_restart("service_log", service.latency), single_batch_df
    )


def test_mean_drift_keeps_initial_baseline_after_restart(feed):
    training_df = build_customer_features(
        feed.source.users, feed.source.orders, TRAINING_SNAPSHOT
    )
    baselines = iter([training_df, training_df.limit(3)])

    def build_job(stream_df, folder):
        return monitoring.build_mean_drift_job(stream_df, next(baselines), folder)

    feed.assert_matches(
        feed.run_with_restart("prediction_log", build_job), "stream_numeric_drift"
    )


@pytest.mark.parametrize(
    ("ahead", "behind"),
    [("prediction_log", "shop_orders"), ("shop_orders", "prediction_log")],
)
def test_flag_outcomes_are_independent_of_stream_arrival_order(feed, ahead, behind):
    def process_available():
        predictions_df = feed.stream("prediction_log")
        orders_df = feed.stream("shop_orders")
        return monitoring.build_flag_outcomes_job(
            predictions_df, orders_df, feed.job_folder
        ).catch_up()

    feed.deliver(ahead, 0, 1, 2)
    feed.deliver(behind, 0)
    with stopped_at_commit("/table/", after=1):
        process_available()
    process_available()
    feed.forget_last_batch()
    feed.deliver(behind, 1, 2)
    feed.put(behind, NUM_BATCHES, build_arrow_table(behind, []))
    feed.assert_matches(
        monitoring.filter_matured_days(process_available(), AS_OF),
        "stream_prediction_outcomes",
    )


def _run_stream(job):
    query = job.start("0 seconds")
    query.processAllAvailable()
    query.stop()
    return query


def test_duplicate_bursts_and_sixty_day_late_duplicates_count_once_without_state_store(
    feed,
):
    first_event, late_event, recent_event = (
        {"log_id": log_id, "ts": event_time}
        for log_id, event_time in enumerate(
            [utc(2025, 1, 1), utc(2025, 1, 2), utc(2025, 3, 5)]
        )
    )
    for batch_id, events in enumerate(
        [
            [first_event] * 50_000,
            [recent_event],
            [first_event, late_event, recent_event],
        ]
    ):
        feed.put("service_log", batch_id, build_arrow_table("service_log", events))
        job = service.error_rate(feed.stream("service_log"), feed.job_folder)
        assert not any(
            progress.stateOperators for progress in _run_stream(job).recentProgress
        )
    windows_per_event = 4
    assert [row.requests for row in job.read().collect()] == [1] * 3 * windows_per_event


def test_streams_do_not_keep_per_event_state(feed):
    source, folder = feed.source, feed.job_folder
    training_df = build_customer_features(
        source.users, source.orders, TRAINING_SNAPSHOT
    )
    predictions_df = source.stream("prediction_log")
    orders_df = source.stream("shop_orders")
    bundle = released_bundle(source.releases)
    jobs = [
        scoring.sparse_scoring(source.stream("sparse_requests"), bundle, f"{folder}/a"),
        service.latency(source.stream("service_log"), f"{folder}/b"),
        monitoring.build_mean_drift_job(predictions_df, training_df, f"{folder}/c"),
        monitoring.build_flag_outcomes_job(predictions_df, orders_df, f"{folder}/d"),
    ]
    for job in jobs:
        assert not any(
            progress.stateOperators for progress in _run_stream(job).recentProgress
        )
        assert not job.read().isEmpty()


def test_watermark_evicts_hourly_availability_state(feed):
    probes_df = feed.source.stream("health_probes")
    job = service.availability(probes_df, feed.job_folder, late_limit="1 day")
    query = _run_stream(job)
    (initial_state,), (final_state,) = (
        query.recentProgress[0].stateOperators,
        query.lastProgress.stateOperators,
    )
    assert final_state.numRowsTotal < initial_state.numRowsTotal / 2
    assert not job.read().isEmpty()
