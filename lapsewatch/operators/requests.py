"""Decoding and validation of scoring requests. Invalid ones get a reject reason instead of raising.

A *sparse* body is ``{"features": {name: number, ...}}`` with arbitrary names. A *typed* body is a
flat object with a fixed schema. Decoding, aligning and encoding support batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    lower,
    nullif,
    posexplode_outer,
    size,
    trim,
    when,
    zeroifnull,
)

from lapsewatch.functions.levels import one_hot
from lapsewatch.functions.numeric import sum_sql
from lapsewatch.functions.strict_json import (
    LENIENT_NUMBER,
    LENIENT_INTEGER,
    TEXT,
    parse_json_number_map,
    parse_json_record,
)
from lapsewatch.operators.layout import spread
from lapsewatch.operators.vocabulary import (
    CHANNELS,
    REGIONS,
    DEFAULT_VOCABULARY,
    Vocabulary,
)
from lapsewatch.sources.workspace import materialize

# The fields of a typed request and their accepted types. All are required.
TYPED_FIELDS = {
    "freq_180": LENIENT_INTEGER,
    "spend_total": LENIENT_NUMBER,
    "spend_avg": LENIENT_NUMBER,
    "coupon_rate": LENIENT_NUMBER,
    "recency_days": LENIENT_INTEGER,
    "tenure_days": LENIENT_INTEGER,
    "arpu": LENIENT_NUMBER,
    "share_Accesorio": LENIENT_NUMBER,
    "share_Cerveza": LENIENT_NUMBER,
    "share_Destilado": LENIENT_NUMBER,
    "share_Vino": LENIENT_NUMBER,
    "region": TEXT,
    "canal": TEXT,
}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate a batch of requests. A retry is an exact duplicate of the original row."""
    return spread(requests, ["request_id"]).distinct()


def build_deduplicated_responses(
    requests: DataFrame, handler: Callable[..., DataFrame], *args
) -> DataFrame:
    """Return ``handler(requests, *args)`` with one row per request.

    Deduplication runs on the responses, which are much cheaper to shuffle than the request bodies.
    """
    return handler(spread(requests, ["request_id"]), *args).distinct()


def status_columns() -> list[Column | str]:
    """Return the leading columns of every response. Only a rejected request keeps its body."""
    is_accepted = col("reject_reason").isNull()
    body = when(~is_accepted, col("body")).alias("body")
    request_cols = ["request_id", "received_at", "user_id"]
    return [*request_cols, is_accepted.alias("accepted"), "reject_reason", body]


def _select_model_inputs(
    validated_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    is_accepted = col("reject_reason").isNull()
    input_cols = [
        when(is_accepted, value.cast("double")).alias(name)
        for name, value in features.items()
    ]
    return validated_df.select("request_id", "reject_reason", *input_cols)


def decode_sparse(requests: DataFrame) -> DataFrame:
    """Add ``sent``, a map of feature names to numbers. It is null if any value is non-numeric."""
    return requests.withColumn("sent", parse_json_number_map(col("body"), "features"))


def align_sparse(decoded_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``aligned``, the request's values in model feature order, and ``reject_reason``.

    Missing features default to 0 and unknown ones are dropped. A request whose values sum to 0 is
    rejected, because that nearly always means that its feature names do not match the model's.
    """
    feature_map = col("sent")
    aligned = array(*(coalesce(feature_map[name], lit(0.0)) for name in feature_cols))
    total = expr(sum_sql([f"aligned[{i}]" for i in range(len(feature_cols))]))
    reason = (
        when(feature_map.isNull(), "invalid")
        .when(size(feature_map) == 0, "empty")
        .when(total == 0, "zero_sum")
    )
    return decoded_df.withColumn("aligned", aligned).withColumn("reject_reason", reason)


def sparse_model_inputs(requests: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the status and standard features of each sparse request, as passed to the model.

    A feature is null if the request was rejected or the feature is not in ``feature_cols``.
    """
    aligned_features = {name: get("aligned", i) for i, name in enumerate(feature_cols)}
    features = {
        name: aligned_features.get(name, lit(None)) for name in DEFAULT_VOCABULARY.names
    }
    return _select_model_inputs(
        align_sparse(decode_sparse(requests), feature_cols), features
    )


def audit_feature_names(
    decoded_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Report which request features the model drops and which missing ones it fills with zero."""
    # The outer explode keeps Spark from inferring a filter that would decode each body twice.
    counts_df = materialize(
        decoded_df.select(posexplode_outer("sent").alias("place", "feature", "value"))
        .groupBy("feature")
        .agg(
            count("*").alias("sent"),
            count_if(col("value") != 0).alias("sent_non_zero"),
            count_if(col("place") == 0).alias("sent_first"),
        )
    )
    (request_count,) = counts_df.agg(zeroifnull(F.sum("sent_first"))).first()
    expected_df = decoded_df.sparkSession.tvf.explode(lit(list(feature_cols))).toDF(
        "feature"
    )
    is_known = col("feature").isin(list(feature_cols))
    return (
        counts_df.dropna(subset="feature")
        .join(expected_df, "feature", "full")
        .fillna(0)
        .select(
            "feature",
            is_known.alias("known"),
            "sent",
            "sent_non_zero",
            when(is_known, request_count - col("sent"))
            .otherwise(0)
            .alias("filled_with_zero"),
        )
    )


def decode_typed(requests: DataFrame) -> DataFrame:
    """Add the typed fields, ``reject_reason``, and the invalid field names as ``bad_fields``."""
    is_malformed = col("_record").isNull()
    invalid_names = [
        expr(f"if(_record.{name} IS NULL, '{name}', NULL)") for name in TYPED_FIELDS
    ]
    bad_fields = when(~is_malformed, nullif(concat_ws(",", *invalid_names), lit("")))
    reason = when(is_malformed, "malformed").when(
        col("bad_fields").isNotNull(), "bad_fields"
    )
    return (
        requests.withColumn("_record", parse_json_record(col("body"), TYPED_FIELDS))
        .select("*", "_record.*", bad_fields.alias("bad_fields"))
        .withColumn("reject_reason", reason)
        .drop("_record")
    )


def validate_typed(requests: DataFrame) -> DataFrame:
    """Return the status of each typed request, with its ``bad_fields``."""
    return decode_typed(requests).select(*status_columns(), "bad_fields")


def _one_hot_encode(
    field: str,
    levels: Sequence[str],
    known_levels: Sequence[str],
    canonical_flags: Sequence[str],
) -> dict[str, Column]:
    """Build one flag per level. Of levels equal after trimming and lowercasing, at most one is set."""
    prefix = f"{field}_"
    canonical_levels = [
        name.removeprefix(prefix) for name in canonical_flags if name.startswith(prefix)
    ]
    # Later spellings take precedence.
    level_lookup = {
        level.strip(" ").lower(): level
        for level in (*levels, *known_levels, *canonical_levels)
    }
    normalized_value = lower(trim(field))
    flags = {
        level: one_hot(normalized_value, key) for key, level in level_lookup.items()
    }
    return {prefix + level: flags.get(level, lit(0)) for level in levels}


def encode_typed(vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> dict[str, Column]:
    """Return the feature expressions for a decoded typed request, keyed by name.

    Regions and channels are matched ignoring case and surrounding spaces, and set the flag of their
    canonical spelling. An out-of-vocabulary level sets no flag, so it is treated as the baseline.
    """
    return {
        **{
            name: col(name)
            for name, field_type in TYPED_FIELDS.items()
            if field_type is not TEXT
        },
        **_one_hot_encode(
            "region", vocabulary.regions, REGIONS, vocabulary.usual_flags
        ),
        **_one_hot_encode("canal", vocabulary.canals, CHANNELS, vocabulary.usual_flags),
    }


def typed_model_inputs(requests: DataFrame) -> DataFrame:
    """Return each typed request's status and standard features; features are null if rejected."""
    return _select_model_inputs(decode_typed(requests), encode_typed())
