"""Streaming scoring jobs. Each request gets exactly one response, regardless of retries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lapsewatch.models.bundle import Bundle
from lapsewatch.operators.layout import spread
from lapsewatch.operators.scoring import score_sparse, score_typed, with_model_metadata
from lapsewatch.sources.ledger import EventLedger
from lapsewatch.streaming.job import StreamJob


def _build_scoring_job(
    requests: DataFrame, score_requests: Callable[[DataFrame], DataFrame], folder: str
) -> StreamJob:
    """Build a scoring job that uses its response table as the ledger for deduplicating retries."""
    responses = EventLedger(
        requests.sparkSession, f"{folder}/answers", "request_id", "received_at"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        responses.add(batch_df, lambda df: score_requests(spread(df, ["request_id"])))

    return StreamJob(
        requests.writeStream.foreachBatch(process_batch), folder, responses.read
    )


def sparse_scoring(requests: DataFrame, bundle: Bundle, folder: str) -> StreamJob:
    """Build a job that scores sparse requests and appends the responses to ``folder/answers``."""
    return _build_scoring_job(
        requests,
        lambda df: with_model_metadata(score_sparse(df, bundle), bundle),
        folder,
    )


def build_typed_scoring_job(
    requests: DataFrame, bundle: Bundle, folder: str
) -> StreamJob:
    """Build a job that scores typed requests and appends the responses to ``folder/answers``.

    Accepted responses form the prediction log; ``to_log_entries`` converts them to its schema.
    """
    return _build_scoring_job(requests, lambda df: score_typed(df, bundle), folder)
