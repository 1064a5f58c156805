"""Per-customer risk explanations and permutation feature importance.

Both are model-agnostic, as they only use the bundle to score perturbed feature vectors. Input
customers must have a ``FEATURES`` column in the bundle's feature order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    floor,
    get,
    lit,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from lapsewatch.functions.numeric import double_array
from lapsewatch.functions.risk import is_top_risk
from lapsewatch.models.base import FEATURES
from lapsewatch.models.bundle import Bundle
from lapsewatch.operators.bulk_precision import compute_average_precision
from lapsewatch.operators.features import LABEL
from lapsewatch.operators.layout import spread, union_all
from lapsewatch.operators.metrics import RANKING_DECIMALS
from lapsewatch.operators.ordered import with_rank
from lapsewatch.operators.quantiles import Quantile, rank_values, value_counts
from lapsewatch.operators.sampling import SEED
from lapsewatch.sources.workspace import materialize

NUM_PERMUTATIONS = 8

_BASELINE_ID = -1
_CUSTOMERS_PER_BAND = 250_000


def _perturb_features(df: DataFrame, replacements: Column) -> DataFrame:
    """Emit one row per ``position``, replacing that ``value`` in ``FEATURES`` with ``other``."""
    position = col("position")
    suffix = F.slice(FEATURES, position + 2, size(FEATURES))
    perturbed = concat(F.slice(FEATURES, 1, position), array("other"), suffix)
    exploded = df.select("*", posexplode(replacements).alias("position", "other"))
    return exploded.withColumns({"value": get(FEATURES, position), FEATURES: perturbed})


def _feature_name(bundle: Bundle) -> Column:
    return get(lit(list(bundle.feature_cols)), col("position")).alias("feature")


def _compute_feature_medians(customers: DataFrame, width: int) -> list[float]:
    values = customers.select(posexplode(FEATURES).alias("position", "value"))
    ranked = rank_values(value_counts(values, ["position"], "value"), ["position"])
    medians = dict(ranked.groupBy("position").agg(Quantile(0.5).value).collect())
    return [medians.get(position, 0.0) for position in range(width)]


def explain_risk_scores(customers: DataFrame, bundle: Bundle) -> DataFrame:
    """Rescore high-risk customers with each feature in turn set to its median over all customers.

    ``reason_rank`` 1 is the feature whose replacement lowers the score most.
    """
    materialized = materialize(customers.select("user_id", FEATURES))
    scored = bundle.model.with_probability(materialized).withColumnRenamed(
        "proba_churn", "actual"
    )
    flagged = materialize(scored).filter(
        is_top_risk(col("actual"), bundle.threshold_top10)
    )
    medians = double_array(
        _compute_feature_medians(materialized, len(bundle.feature_cols))
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        F.round("proba_churn", RANKING_DECIMALS), "position"
    )
    ranked = bundle.score(_perturb_features(flagged, medians)).withColumn(
        "reason_rank", row_number().over(rank_window)
    )
    return ranked.select(
        "user_id",
        _feature_name(bundle),
        "value",
        col("other").alias("typical_value"),
        col("actual").alias("proba_churn"),
        col("proba_churn").alias("proba_if_typical"),
        "reason_rank",
    )


def _compute_band_boundaries(scored: DataFrame, num_customers: int) -> list[float]:
    """Scores that have about ``_CUSTOMERS_PER_BAND`` of the ``size`` customers between them."""
    quantiles = [
        rank / num_customers
        for rank in range(_CUSTOMERS_PER_BAND, num_customers, _CUSTOMERS_PER_BAND)
    ]
    return (
        scored.approxQuantile("proba_churn", quantiles, quantiles[0] / 10)
        if quantiles
        else []
    )


def permutation_importance(
    customers: DataFrame,
    bundle: Bundle,
    num_permutations: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in average precision when each feature's values are randomly permuted.

    Customers are ranked by a seeded hash. Each permutation is a cyclic shift, in which every
    customer gets the value of the customer at a fixed rank offset. This needs only a join on rank,
    and is independent of row order and cluster size.
    """
    sort_key = xxhash64("user_id", lit(seed)).alias("draw")
    hashed = customers.select("user_id", FEATURES, LABEL, sort_key)
    ranked = with_rank(hashed, "draw", "user_id").select("rank", FEATURES, LABEL)
    num_customers = ranked.count()
    offsets = [
        num_customers * (i + 1) // (num_permutations + 1)
        for i in range(num_permutations)
    ]
    exploded_offsets = posexplode(lit(offsets)).alias("shuffle", "step")
    targets = spread(ranked, ["rank"]).select("*", exploded_offsets)
    targets = targets.withColumn(
        "rank", (col("rank") + col("step")) % max(num_customers, 1)
    )
    sources = ranked.select("rank", col(FEATURES).alias("given"))
    perturbed = _perturb_features(targets.join(sources, "rank"), col("given"))

    trial = (col("position") * num_permutations + col("shuffle")).alias("trial")
    permuted = bundle.score(perturbed.select(trial, FEATURES, LABEL))
    baseline = bundle.score(
        ranked.select(lit(_BASELINE_ID).alias("trial"), FEATURES, LABEL)
    )
    scored = union_all([permuted, baseline])
    trial_metrics = compute_average_precision(
        scored, "proba_churn", LABEL, _compute_band_boundaries(baseline, num_customers)
    )
    position = floor(col("trial") / num_permutations).cast("int").alias("position")
    means = materialize(
        trial_metrics.groupBy(position).agg(avg("pr_auc").alias("mean"))
    )

    is_baseline = col("position") == _BASELINE_ID
    pr_auc = lit(means.filter(is_baseline).agg(F.max("mean")).first()[0]).cast("double")
    # Rounding makes the importance of a constant feature exactly 0.
    importance = F.round(pr_auc - col("mean"), 12)
    return means.filter(~is_baseline).select(
        _feature_name(bundle),
        lit(num_customers).cast("bigint").alias("customers"),
        pr_auc.alias("pr_auc"),
        (pr_auc - importance).alias("shuffled_pr_auc"),
        importance.alias("importance"),
    )
