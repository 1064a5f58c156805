"""L2-regularised logistic regression on scaled features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, arrow_udf, col, expr, lit

from lapsewatch.functions.evaluation import isolate_codegen
from lapsewatch.functions.numeric import double_array, double_sql, sum_sql
from lapsewatch.models.base import FEATURES, TrainingSet, to_mllib_vectors
from lapsewatch.sources.files import Record

# Principal axes with variance below this threshold are treated as floating-point noise.
_NOISE_VARIANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose raw score is the margin: intercept + sum(weight * value / scale)."""

    intercept: float
    scales: Sequence[float]
    weights: Sequence[float]

    kind = "linear"

    def margin(self) -> Column:
        terms = [double_sql(self.intercept)] + [
            f"{double_sql(weight)} * {FEATURES}[{i}] / {double_sql(scale)}"
            for i, (weight, scale) in enumerate(
                zip(self.weights, self.scales, strict=True)
            )
        ]
        return isolate_codegen(expr(sum_sql(terms)))

    def with_raw_score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self.margin())

    def coefficients(
        self, spark: SparkSession, feature_cols: Sequence[str]
    ) -> DataFrame:
        """Return the ``scale`` and ``weight`` of each ``term``, including the intercept."""
        terms = arrays_zip(
            lit([*feature_cols, "intercept"]).alias("term"),
            double_array([*self.scales, 1]).alias("scale"),
            double_array([*self.weights, self.intercept]).alias("weight"),
        )
        return spark.tvf.inline(terms).toDF("term", "scale", "weight")

    def save(self, spark: SparkSession, path: str) -> Record:
        return {"kind": self.kind, **asdict(self)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, record: Record) -> LinearModel:
        return cls(record["intercept"], record["scales"], record["weights"])


def _population_scales(data: TrainingSet) -> tuple[np.ndarray, np.ndarray]:
    """Return population standard deviations (1 if constant) and a mask of non-constant features."""
    summary = Summarizer.metrics("min", "max", "variance").summary(col("features"))
    ((min_values, max_values, variance),) = data.vectors.select(summary).first()
    non_constant = min_values.toArray() < max_values.toArray()
    stddevs = np.sqrt(variance.toArray() * (data.size - 1) / data.size)
    return np.where(non_constant, stddevs, 1.0), non_constant


def _principal_axes(data: TrainingSet, non_constant: np.ndarray) -> np.ndarray:
    """Return a matrix whose columns are the principal axes of the scaled features."""
    corr = Correlation.corr(data.vectors, "features").first()[0].toArray()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.nan_to_num(corr[non_constant][:, non_constant])
    )
    axes = np.zeros((data.width, len(eigenvalues)))
    axes[non_constant] = eigenvectors
    return axes[:, eigenvalues > _NOISE_VARIANCE]


def _matmul(vectors: Column, matrix: np.ndarray) -> Column:
    """Multiply each vector in an array column by a matrix, one Arrow batch at a time."""
    input_dim, output_dim = matrix.shape

    def multiply_batch(batch: pa.Array) -> pa.Array:
        products = batch.flatten().to_numpy().reshape(-1, input_dim) @ matrix
        return pa.FixedSizeListArray.from_arrays(products.ravel(), output_dim).cast(
            batch.type
        )

    return arrow_udf(multiply_batch, "array<double>")(vectors)


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises the summed log loss plus ``1 / (2 * c)`` times the squared feature weights.

    A single high-volume account makes frequency and spend almost collinear, which costs the solver
    hundreds of passes over the data. The model is therefore fitted on the principal axes of the
    scaled features. This is a rotation, so it changes neither the loss nor the penalty.
    """

    c: float = 1.0
    max_iterations: int = 300
    name: str = "LogReg"

    def fit(self, train_df: DataFrame) -> LinearModel:
        data = TrainingSet.of(train_df)
        scales, non_constant = _population_scales(data)
        if not non_constant.any():
            log_odds = math.log(data.churners / (data.size - data.churners))
            return LinearModel(log_odds, scales.tolist(), [0.0] * data.width)

        axes = _principal_axes(data, non_constant)
        rotated_features = _matmul(col(FEATURES), axes / scales[:, np.newaxis])
        mllib_model = LogisticRegression(
            maxIter=self.max_iterations,
            # MLlib averages the loss over the rows, so divide the penalty by the row count too.
            regParam=1 / (self.c * data.size),
            standardization=False,
        ).fit(to_mllib_vectors(train_df.withColumn(FEATURES, rotated_features)))
        weights = axes @ mllib_model.coefficients.toArray()
        return LinearModel(mllib_model.intercept, scales.tolist(), weights.tolist())
