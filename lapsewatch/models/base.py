"""Shared interfaces and utilities for learners and fitted models."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from lapsewatch.operators.features import LABEL
from lapsewatch.sources.files import Record
from lapsewatch.sources.workspace import materialize

# Model input column: an array of doubles in the order the model expects.
FEATURES = "features"

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000


class SingleClassError(ValueError):
    """The training data does not contain both churned and retained customers."""


class Model(Protocol):
    def with_raw_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the uncalibrated score, which increases with churn risk; null for null features."""

    def save(self, spark: SparkSession, folder: str) -> Record:
        """Write artifacts too large for the manifest to ``folder``, and return the rest."""


class Learner(Protocol):
    name: str

    def fit(self, examples: DataFrame) -> Model:
        """Fit a model that predicts the label from ``FEATURES``."""


def feature_vector(values: Iterable[Column]) -> Column:
    return array(*(value.cast("double") for value in values))


def as_examples(features_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Assemble the given columns of a feature table into the ``FEATURES`` array."""
    feature_cols = list(columns)
    return features_df.withColumn(
        FEATURES, feature_vector(map(col, feature_cols))
    ).drop(*feature_cols)


def prepare_for_fitting(examples: DataFrame) -> DataFrame:
    """Repartition the examples based on their row count and materialize them.

    Learners make hundreds of passes, and each runs one task per partition regardless of its size.
    """
    materialized_df = materialize(examples)
    n_rows = materialized_df.count()
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    parallelism = min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    n_partitions = max(1, parallelism, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
    # A deterministic row order makes seeded bootstrap samples reproducible.
    return materialize(
        materialized_df.repartition(n_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
    )


def to_mllib_vectors(examples: DataFrame) -> DataFrame:
    """Convert examples to the ``features`` vector and ``label`` columns that MLlib expects."""
    vector = array_to_vector(col(FEATURES))
    return examples.select(
        vector.alias("features"), col(LABEL).cast("double").alias("label")
    )


@dataclass(frozen=True)
class TrainingSet:
    """The output of ``to_mllib_vectors``, with its row, churner and feature counts."""

    vectors: DataFrame
    size: int
    churners: int
    width: int

    @classmethod
    def of(cls, examples: DataFrame) -> TrainingSet:
        """Build a training set. Raises ``SingleClassError`` unless both classes are present."""
        n_rows, n_churners, n_features = examples.agg(
            count("*"), count_if(col(LABEL) == 1), F.max(F.size(FEATURES))
        ).first()
        if n_churners in (0, n_rows):
            raise SingleClassError(
                f"Cannot fit a churn model on one class: {n_churners} of {n_rows} customers churned."
            )
        return cls(to_mllib_vectors(examples), n_rows, n_churners, n_features)
