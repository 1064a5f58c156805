"""Monthly drift of logged features and scores relative to a baseline.

The log is deduplicated so that each prediction counts once. Pass ``has_copies=False`` if it is
already free of duplicates, to skip the deduplication shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import utc_month
from lapsewatch.functions.levels import level_or_unknown
from lapsewatch.functions.numeric import (
    exceeds,
    is_finite,
    is_out_of_range,
    population_std,
)
from lapsewatch.functions.risk import is_labelled_high_risk
from lapsewatch.operators.layout import materialize_lookup, union_all
from lapsewatch.operators.ordered import (
    BLOCK_COL,
    accumulate,
    with_range_blocks,
    overall,
    through,
)
from lapsewatch.operators.quantiles import value_counts
from lapsewatch.sources.workspace import materialize

# Features recorded in the prediction log.
NUMERIC_FEATURES = ("freq_180", "spend_total", "recency_days", "tenure_days")
CATEGORICAL_FEATURES = ("region", "canal")

PROFILE_SCHEMA = """
    feature STRING, base_n BIGINT, base_mean DOUBLE, base_std DOUBLE, level STRING,
    base_share DOUBLE"""

_MONTH_FEATURE_KEYS = ["month", "feature"]


@dataclass(frozen=True)
class DriftThresholds:
    """A feature has drifted if its mean shifts by more than ``mean_shift`` baseline standard
    deviations, its standard deviation changes by more than a factor of ``std_ratio``, or the total
    variation distance of its level distribution exceeds ``mix_distance``.
    """

    mean_shift: float = 0.5
    std_ratio: float = 2.0
    mix_distance: float = 0.1


def _select_monthly_predictions(
    log: DataFrame, *columns: Column | str, has_copies: bool = True
) -> DataFrame:
    predictions = log.select(
        "prediction_id", utc_month("logged_at").alias("month"), *columns
    )
    return predictions.distinct() if has_copies else predictions


def unpivot_numeric_features(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot numeric features into ``feature`` and ``value`` rows, keeping only finite values."""
    doubles = df.select(
        *id_cols, *(col(name).cast("double") for name in NUMERIC_FEATURES)
    )
    values = doubles.unpivot(list(id_cols), list(NUMERIC_FEATURES), "feature", "value")
    return values.filter(is_finite(col("value")))


def logged_values(log: DataFrame, has_copies: bool = True) -> DataFrame:
    """Unpivot the numeric features of the deduplicated prediction log, keeping ``month``."""
    monthly = _select_monthly_predictions(log, *NUMERIC_FEATURES, has_copies=has_copies)
    return unpivot_numeric_features(monthly, "month")


def _compute_moments(
    values: DataFrame, group_cols: Sequence[str], count_col: str, prefix: str
) -> DataFrame:
    value = col("value")
    return values.groupBy(*group_cols).agg(
        count("*").alias(count_col),
        avg(value).alias(f"{prefix}_mean"),
        population_std(value).alias(f"{prefix}_std"),
    )


def _count_levels(df: DataFrame, *id_cols: str) -> DataFrame:
    levels = df.unpivot(list(id_cols), list(CATEGORICAL_FEATURES), "feature", "level")
    return levels.groupBy(
        *id_cols, "feature", level_or_unknown("level").alias("level")
    ).count()


def compute_baseline_moments(training: DataFrame) -> DataFrame:
    """Compute count, mean and population standard deviation per numeric training feature."""
    return _compute_moments(
        unpivot_numeric_features(training), ["feature"], "base_n", "base"
    )


def build_training_profile(training: DataFrame) -> DataFrame:
    """Build the drift baseline: one row per numeric feature and one per categorical ``level``."""
    counts = _count_levels(training)
    feature_totals = broadcast(
        counts.groupBy("feature").agg(F.sum("count").alias("base_n"))
    )
    shares = counts.join(feature_totals, "feature").selectExpr(
        "feature", "base_n", "level", "count / base_n AS base_share"
    )
    return union_all([compute_baseline_moments(training), shares])


def mean_shift() -> Column:
    """Return the mean shift in baseline standard deviations, or null for a constant baseline."""
    return try_divide(col("current_mean") - col("base_mean"), col("base_std"))


def _moment_drift_columns(limits: DriftThresholds) -> list[Column]:
    shift = mean_shift()
    ratio = try_divide("current_std", "base_std")
    mean_drifted = is_out_of_range(shift, -limits.mean_shift, limits.mean_shift)
    std_drifted = is_out_of_range(ratio, 1 / limits.std_ratio, limits.std_ratio)
    drifted = mean_drifted | std_drifted
    return [
        shift.alias("mean_shift"),
        ratio.alias("std_ratio"),
        drifted.alias("drifted"),
    ]


def moment_drift(
    training: DataFrame,
    log: DataFrame,
    limits: DriftThresholds = DriftThresholds(),
    has_copies: bool = True,
) -> DataFrame:
    """Compare each numeric feature's monthly mean and standard deviation with the training data."""
    current = _compute_moments(
        logged_values(log, has_copies), _MONTH_FEATURE_KEYS, "n", "current"
    )
    baseline_moments = broadcast(compute_baseline_moments(training))
    return current.join(baseline_moments, "feature", "left").select(
        *_MONTH_FEATURE_KEYS,
        "n",
        "base_mean",
        "base_std",
        "current_mean",
        "current_std",
        *_moment_drift_columns(limits),
    )


def version_drift(
    profiles: DataFrame,
    log: DataFrame,
    limits: DriftThresholds = DriftThresholds(),
    has_copies: bool = True,
) -> DataFrame:
    """Compute monthly feature drift for each model version against its own training profile.

    ``profiles`` is ``build_training_profile`` output plus a ``model_version`` column. Versions
    without a profile are excluded. Numeric features are evaluated as in ``moment_drift``, and
    categorical features as in ``mix_drift``.
    """
    version_month_keys = ["model_version", "month"]
    profile_keys = ["model_version", "feature"]
    group_cols = [*version_month_keys, "feature"]
    log_cols = ("model_version", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    predictions = _select_monthly_predictions(log, *log_cols, has_copies=has_copies)
    if has_copies:
        predictions = materialize(predictions)
    moments = _compute_moments(
        unpivot_numeric_features(predictions, *version_month_keys),
        group_cols,
        "n",
        "current",
    ).join(profiles, profile_keys)
    numeric = moments.select(
        *group_cols,
        "base_n",
        "n",
        "base_mean",
        "base_std",
        *_moment_drift_columns(limits),
    )

    counts = _count_levels(predictions, *version_month_keys)
    sizes = counts.groupBy(group_cols).agg(F.sum("count").alias("n"))
    sizes = materialize_lookup(
        sizes.join(profiles.select(*profile_keys, "base_n").distinct(), profile_keys)
    )
    shares = profiles.select(*profile_keys, "level", "base_share")
    joined = counts.join(shares, [*profile_keys, "level"], "left").join(
        sizes, group_cols
    )
    # Both distributions sum to 1, so total variation distance is the sum of positive differences.
    categorical = joined.groupBy(*group_cols, "base_n", "n").agg(
        expr("sum(greatest(count / n - zeroifnull(base_share), 0D)) AS distance"),
        expr("sum(if(base_share IS NULL, count, 0)) / n AS unseen_share"),
    )
    drifted = exceeds(col("distance"), limits.mix_distance)
    combined = union_all([numeric, categorical.withColumn("drifted", drifted)])
    return combined.select(*combined.drop("drifted").columns, "drifted")


def mix_drift(
    training: DataFrame,
    log: DataFrame,
    limits: DriftThresholds = DriftThresholds(),
    has_copies: bool = True,
) -> DataFrame:
    """Compare the monthly region and channel distributions with the training data.

    ``distance`` is the total variation distance between a feature's two distributions. Callers can
    send any text as a level, so levels are not assumed to have low cardinality.
    """
    monthly = _select_monthly_predictions(
        log, *CATEGORICAL_FEATURES, has_copies=has_copies
    )
    combined = union_all([monthly, training.select(*CATEGORICAL_FEATURES)])
    counts = materialize(_count_levels(combined, "month"))
    baseline = counts.filter("month IS NULL")
    current = counts.filter("month IS NOT NULL")
    (base_value_count,) = baseline.agg(F.sum("count")).first()
    base_share = col("count") * len(CATEGORICAL_FEATURES) / lit(base_value_count)

    def broadcast_monthly_aggregate(df: DataFrame, aggregate: Column) -> DataFrame:
        """Aggregate by month and feature. With two rows per month, this is safe to broadcast."""
        return broadcast(df.groupBy(_MONTH_FEATURE_KEYS).agg(aggregate))

    sizes = broadcast_monthly_aggregate(current, F.sum("count").alias("size"))
    shares = materialize(
        baseline.select("feature", "level", base_share.alias("base_share"))
        .join(sizes, "feature")
        .join(
            current.join(sizes, _MONTH_FEATURE_KEYS),
            [*_MONTH_FEATURE_KEYS, "size", "level"],
            "full",
        )
        .select(
            *_MONTH_FEATURE_KEYS,
            "level",
            zeroifnull("base_share").alias("base_share"),
            (zeroifnull("count") / col("size")).alias("current_share"),
            col("base_share").isNull().alias("unseen"),
        )
    )
    distances = broadcast_monthly_aggregate(
        shares, expr("sum(abs(current_share - base_share)) / 2 AS distance")
    )
    drifted = exceeds(col("distance"), limits.mix_distance)
    return shares.join(distances, _MONTH_FEATURE_KEYS).withColumn("drifted", drifted)


def _with_cdf_gap(counts: DataFrame, group_col: str, is_baseline: Column) -> DataFrame:
    """Add ``gap``, the absolute difference between the monthly and baseline empirical CDFs.

    ``counts`` holds monthly value counts split into range blocks. A month's maximum gap is its
    Kolmogorov-Smirnov distance from the group's baseline. The monthly CDF is a step function, so
    the maximum occurs at or just below one of the month's values. The baseline is therefore joined
    only on those values and is never replicated per month.
    """
    ties = col("ties")
    base_ties = col("base_ties")
    monthly = accumulate(
        counts, [group_col, "month"], ["value"], up_to=through(ties), n=overall(ties)
    )
    baseline_counts = counts.groupBy(group_col, BLOCK_COL, "value").agg(
        F.sum(when(is_baseline, ties).otherwise(0)).alias("base_ties")
    )
    baseline = accumulate(
        baseline_counts,
        [group_col],
        ["value"],
        base_up_to=through(base_ties),
        base_n=overall(base_ties),
    )
    gap_at_value = expr("abs(up_to / n - try_divide(base_up_to, base_n))")
    gap_below_value = expr(
        "abs((up_to - ties) / n - try_divide(base_up_to - base_ties, base_n))"
    )
    return monthly.join(baseline, [group_col, "value"]).withColumn(
        "gap", greatest(gap_at_value, gap_below_value)
    )


def compute_feature_ks_distances(training: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from training data per month and feature."""
    values = logged_values(log).unionByName(
        unpivot_numeric_features(training), allowMissingColumns=True
    )
    counts = with_range_blocks(
        value_counts(values, ["feature", "month"], "value"), "feature", "value"
    )
    is_training = col("month").isNull()
    return (
        _with_cdf_gap(counts, "feature", is_training)
        .filter(~is_training)
        .groupBy("month", "feature")
        .agg(
            F.max("base_n").alias("base_n"),
            F.max("n").alias("current_n"),
            F.max("gap").alias("ks_distance"),
        )
    )


def compute_score_ks_distances(log: DataFrame) -> DataFrame:
    """Summarise each version's monthly scores, with the KS distance from its first month."""
    group_cols = ["model_version", "month"]
    predictions = _select_monthly_predictions(
        log, "model_version", "proba_churn", is_labelled_high_risk().alias("flagged")
    )
    counts = with_range_blocks(
        value_counts(
            predictions, group_cols, "proba_churn", count_if("flagged").alias("flags")
        ),
        "model_version",
        "value",
    )
    first_months = counts.groupBy("model_version").agg(F.min("month").alias("debut"))
    is_first_month = col("month") == col("debut")
    joined = counts.join(materialize_lookup(first_months), "model_version")
    prediction_count = F.sum("ties")
    return (
        _with_cdf_gap(joined, "model_version", is_first_month)
        .groupBy(group_cols)
        .agg(
            prediction_count.alias("predictions"),
            (F.sum(col("value") * col("ties")) / prediction_count).alias("mean_proba"),
            (F.sum("flags") / prediction_count).alias("high_risk_share"),
            F.max(when(~is_first_month, col("gap"))).alias("ks_distance"),
        )
    )
