"""Cross-validated isotonic calibration, which turns any learner's raw score into a probability."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from lapsewatch.concurrency import parallel_map
from lapsewatch.models.base import Learner, Model
from lapsewatch.operators.features import LABEL
from lapsewatch.operators.isotonic import fit_isotonic_knots, with_interpolated
from lapsewatch.operators.layout import union_all
from lapsewatch.operators.sampling import FOLDS


@dataclass(frozen=True)
class Fold:
    """A fitted model and the calibration knots that map its raw score (x) to a probability (y)."""

    model: Model
    knots_x: Sequence[float]
    knots_y: Sequence[float]

    def __post_init__(self):
        if (
            not self.knots_x
            or not self.knots_y
            or len(self.knots_x) != len(self.knots_y)
        ):
            raise ValueError(
                "A fold needs calibration knots, and as many x as y values."
            )


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble that averages the calibrated probabilities of its folds."""

    folds: Sequence[Fold]

    def with_fold_scores(self, df: DataFrame) -> DataFrame:
        """Add ``margin_k`` and ``proba_k`` per fold k, and the mean probability ``proba_churn``."""
        for k, fold in enumerate(self.folds):
            df = fold.model.with_raw_score(df, f"margin_{k}")
        for k, fold in enumerate(self.folds):
            df = with_interpolated(
                df, f"margin_{k}", fold.knots_x, fold.knots_y, f"proba_{k}"
            )
        proba_sum = expr(" + ".join(f"proba_{k}" for k in range(len(self.folds))))
        return df.withColumn("proba_churn", proba_sum / len(self.folds))

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``proba_churn`` without the per-fold columns. It is null for null features."""
        return self.with_fold_scores(df).select(*df.columns, "proba_churn")


def fit_calibrated(
    learners: Sequence[Learner], train_df: DataFrame, num_folds: int = FOLDS
) -> dict[str, CalibratedModel]:
    """Fit and calibrate each learner, and return the models keyed by learner name.

    For each value of the ``fold`` column in ``train_df``, the learner is trained on the other folds
    and calibrated on the held-out fold. Every model and calibrator pair is kept, and there is no
    refit on the full training set.
    """
    learner_folds = [(learner, k) for learner in learners for k in range(num_folds)]

    def fit_fold(learner_fold: tuple[Learner, int]) -> Model:
        learner, k = learner_fold
        return learner.fit(train_df.filter(col("fold") != k))

    models = parallel_map(train_df.sparkSession, fit_fold, learner_folds)
    out_of_fold_df = union_all(
        model.with_raw_score(train_df.filter(col("fold") == k), "raw_score").select(
            lit(pair_id).alias("pair"), "raw_score", LABEL
        )
        for pair_id, ((_, k), model) in enumerate(zip(learner_folds, models))
    )
    all_knots = sorted(
        fit_isotonic_knots(out_of_fold_df, ["pair"], label=LABEL).collect()
    )

    fitted_folds: dict[str, list[Fold]] = {learner.name: [] for learner in learners}
    for pair_id, ((learner, _), model) in enumerate(zip(learner_folds, models)):
        knots = [knot for knot in all_knots if knot.pair == pair_id]
        fitted_folds[learner.name].append(
            Fold(model, [k.x for k in knots], [k.y for k in knots])
        )
    return {name: CalibratedModel(folds) for name, folds in fitted_folds.items()}
