"""Score requests and customers with a model bundle. Request scoring needs no shuffle and supports streaming."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from lapsewatch.functions.dates import truncate_to_seconds
from lapsewatch.functions.risk import is_top_risk, risk_label
from lapsewatch.models.base import FEATURES
from lapsewatch.models.bundle import Bundle, BundleError
from lapsewatch.models.releases import Deployment
from lapsewatch.operators.layout import union_all
from lapsewatch.operators.requests import (
    align_sparse,
    decode_sparse,
    decode_typed,
    encode_typed,
    status_columns,
)

# Request fields written to the prediction log exactly as the caller sent them.
LOGGED_FIELDS = (
    "freq_180",
    "spend_total",
    "recency_days",
    "tenure_days",
    "region",
    "canal",
)


def _is_accepted() -> Column:
    return col("reject_reason").isNull()


def _model_version_column(bundle: Bundle | None) -> Column:
    return lit(bundle and bundle.model_version).cast("bigint").alias("model_version")


def _score_decoded(decoded: DataFrame, bundle: Bundle) -> DataFrame:
    aligned = align_sparse(decoded, bundle.feature_cols)
    return bundle.score(
        aligned.withColumn(FEATURES, when(_is_accepted(), col("aligned")))
    ).select(
        *status_columns(),
        "proba_churn",
        is_top_risk(col("proba_churn"), bundle.threshold_top10).alias("is_top10_risk"),
        when(_is_accepted(), bundle.threshold_top10).alias("threshold_top10"),
    )


def score_sparse(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Score sparse requests. Rejected requests get a reject reason and null response columns."""
    return _score_decoded(decode_sparse(requests), bundle)


def with_model_metadata(responses: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the model's type, name and feature list to each accepted response."""
    model_info = struct(
        lit(type(bundle.model).__name__).alias("type"),
        lit(bundle.best_model_name).alias("best_model_name"),
    )
    metadata = {
        "model_info": model_info,
        "input_used_features": lit(list(bundle.feature_cols)),
    }
    return responses.withColumns(
        {name: when(_is_accepted(), value) for name, value in metadata.items()}
    )


def score_typed(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Score typed requests, keeping the fields that the prediction log needs."""
    vector = when(_is_accepted(), bundle.align(encode_typed(bundle.vocabulary)))
    return bundle.score(decode_typed(requests).withColumn(FEATURES, vector)).select(
        *status_columns(),
        "bad_fields",
        "proba_churn",
        risk_label(col("proba_churn"), bundle.threshold_top10).alias("riesgo"),
        when(_is_accepted(), bundle.threshold_top10).alias("threshold_top10"),
        *LOGGED_FIELDS,
        _model_version_column(bundle),
    )


def to_log_entries(responses: DataFrame) -> DataFrame:
    """Convert the accepted responses from ``score_typed`` to prediction log rows."""
    return responses.filter("accepted").select(
        truncate_to_seconds("received_at").alias("logged_at"),
        "proba_churn",
        "riesgo",
        *LOGGED_FIELDS,
        "user_id",
        "request_id",
        col("request_id").alias("prediction_id"),
        "model_version",
    )


def replay_typed(requests: DataFrame, deployments: Sequence[Deployment]) -> DataFrame:
    """Score each typed request with the bundle that was live when it was received, if any."""
    with_bundle = [deployment for deployment in deployments if deployment.bundle]
    if not with_bundle:
        raise BundleError("No model bundle has been deployed.")
    received_at = col("received_at")
    return union_all(
        score_typed(requests.filter(d.covers(received_at)), d.bundle)
        for d in with_bundle
    )


def replay_sparse(requests: DataFrame, deployments: Sequence[Deployment]) -> DataFrame:
    """Score each sparse request with the bundle that was live when it was received.

    Each deployment reads only its own time range, so each request body is decoded once.
    """
    decoded = decode_sparse(requests)

    def replay_deployment(deployment: Deployment) -> DataFrame:
        bundle = deployment.bundle
        deployment_requests = decoded.filter(deployment.covers(col("received_at")))
        if bundle is None:
            responses = deployment_requests.withColumns(
                {
                    "reject_reason": lit("no_model"),
                    "proba_churn": lit(None).cast("double"),
                    "is_top10_risk": lit(None).cast("boolean"),
                }
            )
        else:
            responses = _score_decoded(deployment_requests, bundle)
        return responses.select(
            "request_id",
            _model_version_column(bundle),
            "reject_reason",
            "proba_churn",
            "is_top10_risk",
        )

    return union_all(map(replay_deployment, deployments))


def with_model_inputs(features: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``FEATURES`` to a feature table that was built with the bundle's vocabulary."""
    values = {name: col(column) for name, column in bundle.vocabulary.columns.items()}
    return features.withColumn(FEATURES, bundle.align(values))


def _with_customer_score(features: DataFrame, bundle: Bundle) -> DataFrame:
    return bundle.score(with_model_inputs(features, bundle))


def score_customers(
    features: DataFrame, bundle: Bundle, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Score and label the rows of a feature table that was built with the bundle's vocabulary."""
    label = risk_label(col("proba_churn"), bundle.threshold_top10).alias("riesgo")
    scored = _with_customer_score(features, bundle)
    return scored.select(
        "user_id",
        _model_version_column(bundle),
        "proba_churn",
        label,
        *passthrough_columns,
    )


def build_customer_log_entries(
    features: DataFrame, bundle: Bundle, day: date
) -> DataFrame:
    """Score one day's ``build_customer_features`` output and return prediction log rows.

    The prediction id is a hash of customer, day and model version, so it is stable across reruns.
    """
    return score_customers(features, bundle, LOGGED_FIELDS).withColumns(
        {
            "logged_at": lit(datetime.combine(day, time.min, timezone.utc)),
            "request_id": lit(None).cast("bigint"),
            "prediction_id": xxhash64("user_id", lit(day), "model_version"),
        }
    )


def compare_bundles(features: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Compare each bundle's scores and risk flags with the highest version's, in a single pass.

    All bundles must share the vocabulary that ``features`` was built with.
    """
    if not bundles:
        raise BundleError("There is no model bundle to compare.")
    results = []
    for index, bundle in enumerate(
        sorted(bundles, key=lambda bundle: bundle.model_version)
    ):
        features = _with_customer_score(features, bundle).withColumnRenamed(
            "proba_churn", f"p{index}"
        )
        score = col(f"p{index}")
        flag = is_top_risk(score, bundle.threshold_top10)
        results.append(
            struct(
                _model_version_column(bundle), score.alias("score"), flag.alias("flag")
            )
        )
    return (
        features.select(results[-1].alias("current"), inline(array(*results)))
        .groupBy("model_version")
        .agg(
            count("*").alias("customers"),
            avg("score").alias("mean_proba"),
            count_if("flag").alias("flagged"),
            expr("count_if(flag AND NOT current.flag) AS newly_flagged"),
            expr("count_if(current.flag AND NOT flag) AS no_longer_flagged"),
            expr("avg(abs(score - current.score)) AS mean_abs_diff"),
        )
    )
