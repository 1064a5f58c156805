"""Batch scoring jobs, and the tables that sales tools read."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, when

from lapsewatch.models.bundle import Bundle
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import build_deployment_intervals
from lapsewatch.operators import retention
from lapsewatch.operators.features import build_customer_features
from lapsewatch.operators.layout import union_all
from lapsewatch.operators.requests import (
    build_deduplicated_responses,
    decode_sparse,
    status_columns,
    validate_typed,
    deduplicate_requests,
)
from lapsewatch.operators.scoring import (
    build_customer_log_entries,
    to_log_entries,
    replay_typed,
    score_customers,
    score_sparse,
    score_typed,
    with_model_metadata,
)
from lapsewatch.operators.snapshot import Snapshot
from lapsewatch.sources.ledger import EventLedger
from lapsewatch.sources.sinks import log_predictions, overwrite_table
from lapsewatch.sources.store import KeyedTable
from lapsewatch.sources.workspace import materialize


def get_quarantine_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a job's quarantine table: one row per rejected request, with its body and reason."""
    return KeyedTable(spark, f"{folder}/rejected", ["request_id"])


def _quarantine_rejected(df: DataFrame, folder: str, *extra_cols: str) -> None:
    rejected = df.filter(col("reject_reason").isNotNull())
    quarantine_rows = rejected.select(
        "request_id", "received_at", "body", "reject_reason", *extra_cols
    )
    get_quarantine_table(df.sparkSession, folder).upsert(quarantine_rows)


def run_sparse_parsing(requests: DataFrame, folder: str) -> DataFrame:
    """Return one row per valid request and supplied feature. Invalid bodies are quarantined."""
    decoded = decode_sparse(deduplicate_requests(requests))
    reject_reason = when(col("sent").isNull(), "invalid")
    validated = materialize(
        decoded.withColumn("reject_reason", reject_reason).select(
            *status_columns(), "sent"
        )
    )
    _quarantine_rejected(validated, folder)
    return validated.select("request_id", explode("sent").alias("feature", "value"))


def run_typed_validation(requests: DataFrame, folder: str) -> DataFrame:
    """Return the validation status of each typed request. Rejected requests are quarantined."""
    validated = materialize(build_deduplicated_responses(requests, validate_typed))
    _quarantine_rejected(validated, folder, "bad_fields")
    return validated.select("request_id", "reject_reason", "bad_fields")


def run_sparse_scoring(requests: DataFrame, bundle: Bundle, folder: str) -> DataFrame:
    """Deduplicate and score sparse requests, and return all responses.

    Accepted responses overwrite ``folder/responses`` as JSON lines. Rejected requests are quarantined.
    """
    responses = with_model_metadata(
        materialize(build_deduplicated_responses(requests, score_sparse, bundle)),
        bundle,
    )
    accepted = responses.filter("accepted").drop("accepted", "reject_reason", "body")
    accepted.write.json(f"{folder}/responses", mode="overwrite")
    _quarantine_rejected(responses, folder)
    return responses


def _store_typed_responses(responses: DataFrame, folder: str) -> DataFrame:
    materialized = materialize(responses)
    _quarantine_rejected(materialized, folder, "bad_fields")
    log_predictions(to_log_entries(materialized), f"{folder}/prediction_log")
    return materialized


def run_typed_scoring(requests: DataFrame, bundle: Bundle, folder: str) -> DataFrame:
    """Deduplicate and score typed requests, and return all responses.

    Predictions are appended to ``folder/prediction_log``, unless an earlier run has logged them.
    Rejected requests are quarantined.
    """
    return _store_typed_responses(
        build_deduplicated_responses(requests, score_typed, bundle), folder
    )


def run_typed_replay(
    requests: DataFrame, registry: ModelRegistry, folder: str
) -> DataFrame:
    """Like ``run_typed_scoring``, using the version deployed when each request was received."""
    deployments = build_deployment_intervals(map(registry.load, registry.versions()))
    return _store_typed_responses(
        build_deduplicated_responses(requests, replay_typed, deployments), folder
    )


def log_customer_scores(
    users: DataFrame,
    orders: DataFrame,
    days: Iterable[date],
    bundle: Bundle,
    folder: str,
) -> None:
    """Score every customer as of each day, and add the scores to ``folder/prediction_log``."""

    def build_log_entries(day: date) -> DataFrame:
        features = build_customer_features(
            users, orders, Snapshot(day), bundle.vocabulary
        )
        return build_customer_log_entries(features, bundle, day)

    log_predictions(
        materialize(union_all(map(build_log_entries, days))), f"{folder}/prediction_log"
    )


def run_customer_scoring(
    users: DataFrame, orders: DataFrame, day: date, bundle: Bundle, folder: str
) -> DataFrame:
    """Score every customer as of ``day``, overwriting that day's partition of ``folder/scores``."""
    features = build_customer_features(users, orders, Snapshot(day), bundle.vocabulary)
    scores = score_customers(features, bundle)
    return overwrite_table(scores, f"{folder}/scores", f"snapshot_date={day}")


class CustomerRiskTable:
    """One current risk row per customer, upserted from batches of the prediction log.

    Batches may overlap and arrive out of order. A ledger stores the previously unseen predictions
    from each batch, and the risk table tracks how many ledger batches have been applied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = EventLedger(
            spark, f"{folder}/ledger", "prediction_id", "logged_at"
        )
        self._summaries = KeyedTable(spark, f"{folder}/risk", ["user_id"])

    def apply(self, batch: DataFrame) -> None:
        customer_predictions = batch.filter(col("user_id").isNotNull())
        self._ledger.add(
            customer_predictions.select(*retention.PREDICTION_FIELDS, "user_id")
        )

        pinned_table = self._summaries.pinned()
        batch_count = self._ledger.loads()
        summaries = retention.build_risk_summaries(
            self._ledger.read(pinned_table.progress() or 0, batch_count)
        )
        if pinned_table.exists():
            summaries = retention.merge_risk_summaries(summaries, pinned_table.read())
        pinned_table.upsert(summaries, batch_count)

    def read(self) -> DataFrame:
        return retention.get_current_risk(self._summaries.read())
