import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lapsewatch.models.bundle import BundleError, load_bundle, save_bundle
from lapsewatch.models.calibration import CalibratedModel, Fold
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.models.releases import release_health, released_bundle, released_bundles
from lapsewatch.queries import scoring
from tests.helpers import assert_same_rows, stopped_at_commit, read_rows


@pytest.fixture(scope="module")
def bundles(awkward):
    return released_bundles(awkward.releases)


@pytest.fixture
def registry(spark, folder, bundles) -> ModelRegistry:
    registry = ModelRegistry(spark, folder)
    registry.adopt(bundles)
    return registry


def test_health_check_reports_metadata_and_zero_row_scores(spark, awkward_dir, bundles):
    expected = [
        {
            "model_version": release["model_version"],
            "status": "ok",
            "model_loaded": True,
            "n_features_expected": len(release["feature_cols"]),
            "threshold_top10": release["threshold_top10"],
            "zero_row_proba": np.mean(
                [
                    np.interp(f["intercept"], f["knots_x"], f["knots_y"])
                    for f in release["folds"]
                ]
            ),
            "is_current": release["model_version"] == 9,
        }
        for release in read_rows(awkward_dir, "model_bundles")
    ]
    assert_same_rows(scoring.bundle_health_check(spark, awkward_dir), expected)
    zero_row_scores = {row["model_version"]: row["zero_row_proba"] for row in expected}
    assert {b.model_version: b.smoke_test(spark) for b in bundles} == pytest.approx(
        zero_row_scores
    )


@pytest.mark.parametrize("load", [release_health, released_bundle, released_bundles])
@pytest.mark.parametrize("part", ["folds", "feature_cols", "threshold_top10"])
def test_incomplete_release_is_rejected(awkward, load, part):
    incomplete_df = awkward.releases.withColumn(
        part, when(col("model_version") != 9, col(part))
    )
    with pytest.raises(BundleError, match="bundle 9 lacks its"):
        load(incomplete_df)


def test_missing_bundle_fails_fast(spark, awkward, folder):
    operations = [
        lambda: release_health(awkward.releases.limit(0)),
        lambda: released_bundle(awkward.releases.limit(0)),
        lambda: released_bundle(awkward.releases, version=1),
        lambda: load_bundle(spark, folder),
        ModelRegistry(spark, folder).load,
        ModelRegistry(spark, folder).roll_back,
    ]
    for operation in operations:
        with pytest.raises(BundleError, match="No model bundle"):
            operation()


def test_save_rejects_overwrite_and_load_rejects_incomplete_manifest(
    spark, bundles, folder
):
    save_bundle(spark, bundles[0], f"{folder}/whole")
    with pytest.raises(FileExistsError):
        save_bundle(spark, bundles[1], f"{folder}/whole")
    assert load_bundle(spark, f"{folder}/whole") == bundles[0]

    manifest = json.loads(Path(folder, "whole", "manifest.json").read_text())
    del manifest["threshold_top10"]
    Path(folder, "manifest.json").write_text(json.dumps(manifest))
    with pytest.raises(BundleError, match="lacks threshold_top10"):
        load_bundle(spark, folder)


def test_rollback_activates_previous_version_and_retains_all_versions(
    registry, bundles
):
    assert [registry.roll_back() for _ in range(5)] == [5, 4, 3, 2, 2]
    registry.adopt(bundles)
    assert registry.load() == bundles[0]
    assert [registry.load(version) for version in registry.versions()] == bundles


def test_interrupted_rollback_preserves_current_version(registry):
    with stopped_at_commit("_journal"):
        registry.roll_back()
    assert registry.load().model_version == 9


def test_publish_rejects_bundle_that_fails_smoke_test(registry, bundles):
    out_of_range_fold = Fold(bundles[0].model.folds[0].model, [0.0], [1.5])
    with pytest.raises(BundleError, match="scores a zero row as 1.5"):
        registry.publish(
            replace(bundles[0], model=CalibratedModel([out_of_range_fold]))
        )
    assert registry.versions()[-1] == registry.current_version() == 9
    assert (
        registry.publish(bundles[0]).model_version == registry.current_version() == 10
    )
