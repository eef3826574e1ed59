"""Adapters for using built-in Spark regressors, such as random forests, as model selection candidates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from panelcast.columns import PREDICTION
from panelcast.ml.design import VECTOR, DesignMatrix
from panelcast.ml.training import Model, TrainingSet
from panelcast.operators.staging import checkpoint
from panelcast.operators.temporal import CELL


@dataclass(eq=False)
class SparkModel(Model):
    """A fitted ``pyspark.ml`` regressor, wrapped in a single-stage pipeline so all types save and load the same way."""

    pipeline: PipelineModel

    def predict(self, matrix: DesignMatrix) -> DataFrame:
        return self.pipeline.transform(_with_features(matrix)).drop(VECTOR, CELL)

    def importances(self) -> list[float]:
        for attribute in ("coefficients", "featureImportances"):
            if (
                values := getattr(self.pipeline.stages[0], attribute, None)
            ) is not None:
                return values.toArray().tolist()
        return []


@dataclass(frozen=True, repr=False)
class SparkRegressor:
    """Wraps any ``pyspark.ml`` regressor. Its feature, label and prediction columns are set at fit time."""

    estimator: Estimator

    def fit(self, data: TrainingSet) -> SparkModel:
        estimator = (
            self.estimator.copy()
            .setFeaturesCol(VECTOR)
            .setLabelCol(data.label)
            .setPredictionCol(PREDICTION)
        )
        return SparkModel(
            data.inputs,
            PipelineModel([estimator.fit(data.derived(_materialize_labelled_vectors))]),
        )

    def __repr__(self) -> str:
        explicit_params = filter(self.estimator.isSet, self.estimator.params)
        settings = ", ".join(
            f"{param.name}={self.estimator.getOrDefault(param)!r}"
            for param in explicit_params
        )
        return f"{type(self.estimator).__name__}({settings})"


def _materialize_labelled_vectors(data: TrainingSet) -> DataFrame:
    """Checkpoint the labels and feature vectors, as Spark's regressors scan their input repeatedly before caching it."""
    return checkpoint(_with_features(data.matrix).select(data.label, VECTOR))


def _with_features(matrix: DesignMatrix) -> DataFrame:
    return matrix.with_vector().withColumn(VECTOR, array_to_vector(VECTOR))
