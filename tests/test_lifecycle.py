"""Tests for validating, explaining and monitoring registered model versions."""

from dataclasses import replace
from pathlib import Path
from shutil import copy

import numpy as np
import pytest
from lapsewatch.models.bundle import Bundle
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import released_bundle, released_bundles
from lapsewatch.operators.drift import version_drift
from lapsewatch.plans.lifecycle import check_registry_health
from lapsewatch.queries import monitoring
from lapsewatch.queries.calendar import SERVING_DAYS
from tests import brute_force
from tests.helpers import index_by_key, records, run_reference_query, write_table


def test_publish_fails_on_concurrent_rollback(spark, awkward, folder, monkeypatch):
    registry = ModelRegistry(spark, folder)
    bundles = released_bundles(awkward.releases)
    registry.adopt(bundles)
    monkeypatch.setattr(
        Bundle, "smoke_test", lambda *_: ModelRegistry(spark, folder).roll_back()
    )
    with pytest.raises(FileExistsError):
        registry.publish(bundles[0])
    assert (registry.versions()[-1], registry.current_version()) == (9, 5)


def test_feature_importance_approximates_mean_over_permutations(spark, small):
    bundle = released_bundle(small.releases)
    rng = np.random.default_rng(0)
    backfill_rows = run_reference_query(small.folder, "monthly_snapshot_backfill")
    rows = [row for row in backfill_rows if row["snapshot_date"] == SERVING_DAYS[-1]]
    feature_matrix = np.array(
        [[row[name] for name in bundle.feature_cols] for row in rows], float
    )

    def compute_pr_auc(values: np.ndarray) -> float:
        folds = bundle.model.folds
        margins = [
            f.model.intercept + values / f.model.scales @ f.model.weights for f in folds
        ]
        scores = np.mean(
            [np.interp(m, f.knots_x, f.knots_y) for m, f in zip(margins, folds)], 0
        )
        return brute_force.average_precision(
            scores.round(9), [row["churn_30d"] for row in rows]
        )

    def compute_shuffled_pr_auc(col_index: int) -> float:
        values = feature_matrix.copy()
        rng.shuffle(values[:, col_index])
        return compute_pr_auc(values)

    importances = index_by_key(
        monitoring.feature_importance(spark, small.folder), "feature"
    )
    for col_index, name in enumerate(bundle.feature_cols):
        expected = np.mean([compute_shuffled_pr_auc(col_index) for _ in range(20)])
        assert importances[name]["pr_auc"] == pytest.approx(
            compute_pr_auc(feature_matrix)
        )
        assert abs(importances[name]["shuffled_pr_auc"] - expected) < 0.5 / np.sqrt(
            len(rows)
        )
