"""Model bundles that package a model with the feature order and risk threshold used for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.concurrency import parallel_map
from lapsewatch.models.base import FEATURES, feature_vector
from lapsewatch.models.boosting import BoostedModel
from lapsewatch.models.calibration import CalibratedModel, Fold
from lapsewatch.models.forest import ForestModel
from lapsewatch.models.logistic import LinearModel
from lapsewatch.operators.drift import PROFILE_SCHEMA
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from lapsewatch.sources.files import RecordStore, Record

MANIFEST = "manifest.json"

_MODEL_KINDS = {
    model_cls.kind: model_cls for model_cls in (LinearModel, ForestModel, BoostedModel)
}
_PLAIN_FIELDS = (
    "feature_cols",
    "threshold_top10",
    "best_model_name",
    "model_version",
    "baseline_pr_auc",
    "baseline_recall",
)


class BundleError(RuntimeError):
    """Raised when a bundle is missing, is incomplete, or fails its smoke test."""


@dataclass(frozen=True)
class Bundle:
    """A calibrated model and the metadata needed for scoring and monitoring.

    ``vocabulary`` defines how features are built from orders. The baselines are the average
    precision and the recall at the threshold, measured on the holdout set. ``profile`` summarises
    the training data, so drift can be measured without reloading it. ``deployed_at`` is in
    microseconds since the epoch.
    """

    model: CalibratedModel
    feature_cols: Sequence[str]
    threshold_top10: float
    best_model_name: str
    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    model_version: int | None = None
    trained_on: date | None = None
    baseline_pr_auc: float | None = None
    baseline_recall: float | None = None
    deployed_at: int | None = None
    profile: DataFrame | None = field(default=None, compare=False)

    def __post_init__(self):
        required_parts = {
            "model": self.model is not None and len(self.model.folds) > 0,
            "feature list": bool(self.feature_cols),
            "threshold": self.threshold_top10 is not None,
        }
        missing = " and ".join(
            part for part, present in required_parts.items() if not present
        )
        if missing:
            raise BundleError(f"Model bundle {self.model_version} lacks its {missing}.")

    def align(self, features: Mapping[str, Column]) -> Column:
        """Build the feature vector, filling missing features with 0 and dropping unknown ones."""
        return feature_vector(features.get(name, lit(0)) for name in self.feature_cols)

    def score(self, df: DataFrame) -> DataFrame:
        """Score a batch or streaming DataFrame, replacing ``FEATURES`` with ``proba_churn``."""
        return self.model.with_probability(df).drop(FEATURES)

    def smoke_test(
        self, spark: SparkSession, values: Mapping[str, float] | None = None
    ) -> float:
        """Score one row and raise ``BundleError`` unless the result is a valid probability.

        Features not given in ``values`` default to 0.
        """
        vector = self.align(
            {name: lit(value) for name, value in (values or {}).items()}
        )
        sample_df = spark.range(1, numPartitions=1).select(vector.alias(FEATURES))
        (score,) = self.score(sample_df).first()
        if score is None or not 0 <= score <= 1:
            test_input = values or "a zero row"
            raise BundleError(
                f"Model bundle {self.model_version} scores {test_input} as {score}."
            )
        return score


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write a bundle to a new directory. The manifest is written last as the commit marker."""
    store = RecordStore(spark, path)
    if store.has(MANIFEST):
        raise FileExistsError(f"{path} already holds a model bundle.")

    def save_fold(k: int) -> Record:
        fold = bundle.model.folds[k]
        model_record = fold.model.save(spark, f"{path}/fold-{k}")
        return {"model": model_record, "knots_x": fold.knots_x, "knots_y": fold.knots_y}

    if bundle.profile is not None:
        bundle.profile.write.parquet(f"{path}/profile")
    manifest = {name: getattr(bundle, name) for name in _PLAIN_FIELDS} | {
        "deployed_at": bundle.deployed_at,
        "has_profile": bundle.profile is not None,
        "vocabulary": asdict(bundle.vocabulary),
        "trained_on": bundle.trained_on and bundle.trained_on.isoformat(),
        "folds": parallel_map(spark, save_fold, range(len(bundle.model.folds))),
    }
    store.create(MANIFEST, manifest)


def read_manifest(spark: SparkSession, path: str) -> Record:
    """Read a bundle's manifest. Raises ``BundleError`` if the bundle is missing or incomplete."""
    store = RecordStore(spark, path)
    if not store.has(MANIFEST):
        raise BundleError(
            f"No model bundle was found at {path}. Train and save one first."
        )
    manifest = store.read(MANIFEST)
    missing = sorted(
        {*_PLAIN_FIELDS, "vocabulary", "trained_on", "folds"} - manifest.keys()
    )
    kinds = [fold["model"]["kind"] for fold in manifest.get("folds", [])]
    artifacts = [
        f"fold-{k}" for k, kind in enumerate(kinds) if kind != LinearModel.kind
    ]
    artifacts += ["profile"] if manifest.get("has_profile") else []
    missing += [artifact for artifact in artifacts if not store.has(artifact)]
    if missing:
        raise BundleError(f"The model bundle at {path} lacks {', '.join(missing)}.")
    return manifest


def read_profile(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a saved bundle's training profile, or return ``None`` if it has none."""
    if not read_manifest(spark, path).get("has_profile"):
        return None
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{path}/profile")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle. Raises ``BundleError`` if it is missing or incomplete."""
    manifest = read_manifest(spark, path)

    def load_fold(k: int) -> Fold:
        fold = manifest["folds"][k]
        model = _MODEL_KINDS[fold["model"]["kind"]].load(
            spark, f"{path}/fold-{k}", fold["model"]
        )
        return Fold(model, fold["knots_x"], fold["knots_y"])

    levels = {group: tuple(values) for group, values in manifest["vocabulary"].items()}
    return Bundle(
        model=CalibratedModel(
            parallel_map(spark, load_fold, range(len(manifest["folds"])))
        ),
        vocabulary=Vocabulary(**levels),
        trained_on=manifest["trained_on"]
        and date.fromisoformat(manifest["trained_on"]),
        deployed_at=manifest.get("deployed_at"),
        profile=read_profile(spark, path),
        **{name: manifest[name] for name in _PLAIN_FIELDS},
    )
