"""Load bundles from the releases table, which stores one calibrated logistic model per row."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, lit, size, timestamp_micros, unix_micros

from lapsewatch.models.base import FEATURES
from lapsewatch.models.bundle import Bundle, BundleError
from lapsewatch.models.calibration import CalibratedModel, Fold
from lapsewatch.models.logistic import LinearModel
from lapsewatch.operators.layout import union_all

MAX_RELEASES = 1_000


def _bundle_from_release(release: Row) -> Bundle:
    folds = [
        Fold(
            LinearModel(fold.intercept, fold.scales, fold.weights),
            fold.knots_x,
            fold.knots_y,
        )
        for fold in release.folds or []
    ]
    return Bundle(
        CalibratedModel(folds),
        release.feature_cols,
        release.threshold_top10,
        release.best_model_name,
        model_version=release.model_version,
        trained_on=release.trained_on,
        baseline_pr_auc=release.baseline_pr_auc,
        baseline_recall=release.baseline_recall,
        deployed_at=release.deployed_at,
    )


def _collect_releases(releases_df: DataFrame) -> list[Row]:
    epoch_micros_df = releases_df.withColumn("deployed_at", unix_micros("deployed_at"))
    rows = epoch_micros_df.orderBy("model_version").limit(MAX_RELEASES + 1).collect()
    if len(rows) > MAX_RELEASES:
        raise BundleError(
            f"More than {MAX_RELEASES} releases cannot be loaded at once."
        )
    return rows


def released_bundles(releases_df: DataFrame) -> list[Bundle]:
    """Return all released bundles in ascending version order."""
    return [_bundle_from_release(row) for row in _collect_releases(releases_df)]


def released_bundle(releases_df: DataFrame, version: int | None = None) -> Bundle:
    """Return the bundle for the given version, defaulting to the current (highest) version."""
    if version is not None:
        releases_df = releases_df.filter(col("model_version") == version)
    row = releases_df.orderBy(desc("model_version")).first()
    if row is None:
        version_suffix = "" if version is None else f" with version {version}"
        raise BundleError(f"No model bundle{version_suffix} has been released.")
    return _bundle_from_release(row)


@dataclass(frozen=True)
class Deployment:
    """The interval ``[since, until)``, in epoch microseconds, during which a bundle was live."""

    bundle: Bundle | None
    since: int | None
    until: int | None

    def covers(self, timestamp: Column) -> Column:
        in_interval = lit(True)
        if self.since is not None:
            in_interval &= timestamp >= timestamp_micros(lit(self.since))
        if self.until is not None:
            in_interval &= timestamp < timestamp_micros(lit(self.until))
        return in_interval


def get_deployments(releases_df: DataFrame) -> list[Deployment]:
    """Return the deployment intervals for all releases. See ``build_deployment_intervals``."""
    return build_deployment_intervals(released_bundles(releases_df))


def build_deployment_intervals(bundles: Iterable[Bundle]) -> list[Deployment]:
    """Split the timeline into intervals at each deployment. The first interval has no bundle.

    If several versions share a deployment timestamp, the highest version is live.
    """
    sorted_bundles = sorted(bundles, key=lambda bundle: bundle.model_version)
    bundle_by_timestamp = {
        b.deployed_at: b for b in sorted_bundles if b.deployed_at is not None
    }
    timestamps = sorted(bundle_by_timestamp)
    live_bundles = [None, *(bundle_by_timestamp[timestamp] for timestamp in timestamps)]
    return list(map(Deployment, live_bundles, [None, *timestamps], [*timestamps, None]))


def release_health(releases_df: DataFrame) -> DataFrame:
    """Return health check results for each release, including its score for an all-zero row.

    Raises ``BundleError`` if there are no releases or any release is incomplete.
    """
    bundles = released_bundles(releases_df)
    if not bundles:
        raise BundleError("No model bundle has been released.")
    version = col("model_version")

    def score_zero_row(bundle: Bundle) -> DataFrame:
        release_df = releases_df.filter(version == bundle.model_version)
        return bundle.score(release_df.withColumn(FEATURES, bundle.align({})))

    return union_all(map(score_zero_row, bundles)).select(
        version,
        lit("ok").alias("status"),
        lit(True).alias("model_loaded"),
        size("feature_cols").alias("n_features_expected"),
        "threshold_top10",
        col("proba_churn").alias("zero_row_proba"),
        (version == bundles[-1].model_version).alias("is_current"),
    )
