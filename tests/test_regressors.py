"""Test the regressors on plain matrices against closed-form solutions and Spark's built-in solvers."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.regression import DecisionTreeRegressor, IsotonicRegression
from pyspark.sql import functions as F
from panelcast.ml.builtin import SparkRegressor
from panelcast.ml.design import DesignMatrix
from panelcast.ml.linear import ConvergenceError, Ridge, TweedieLinear
from panelcast.ml.training import TrainingSet
from tests.brute_force import fit_ridge


def make_training_set(spark, features, labels, num_partitions=2, progress_dir=None):
    columns = {
        f"x{index}": column
        for index, column in enumerate(np.array(features, dtype=float).T)
    }
    table = pa.table(
        columns
        | {"label": np.array(labels, dtype=float), "row_id": np.arange(len(labels))}
    )
    matrix = DesignMatrix(
        spark.createDataFrame(table).repartition(num_partitions), list(columns)
    )
    return TrainingSet(matrix, "label", progress_dir=progress_dir)


def make_sequential_training_set(spark, num_rows, width, num_partitions):
    """Build a training set whose label is the row id and whose features are the id modulo different divisors."""
    features = {
        f"x{index}": F.expr(f"double(id % {300 + index})") for index in range(width)
    }
    df = spark.range(0, num_rows, 1, num_partitions).withColumns(
        features | {"label": F.expr("double(id)")}
    )
    return TrainingSet(DesignMatrix(df, list(features)), "label", "id")


def collect_predictions(model, training_set):
    return (
        model.transform(training_set.matrix.rows)
        .toArrow()
        .sort_by("row_id")["prediction"]
        .to_numpy()
    )


@pytest.fixture(scope="module")
def skewed():
    """Return features and zero-inflated labels whose mean depends on the first two features."""
    rng = np.random.default_rng(3)
    features = rng.integers(-5, 6, size=(600, 4)) / 5
    scale = 1000 * np.exp(features[:, 0] - 0.5 * features[:, 1])
    return features, scale * rng.gamma(2, size=600) * (rng.random(600) > 0.3)


def test_ridge_matches_closed_form_with_duplicate_constant_and_large_offset_features(
    spark, skewed, tiny_batches
):
    features, labels = skewed
    features = np.column_stack(
        [features, features[:, 0], np.full(600, 0.1), 1e7 + features[:, 1] ** 2]
    )
    with make_training_set(spark, features, labels) as training_set:
        for penalty in (1.0, 500.0):
            model = Ridge(penalty).fit(training_set)
            weights, intercept = fit_ridge(features, labels, penalty)
            assert_allclose(model.coefficients, weights, rtol=1e-6, atol=1e-6)
            assert model.intercept == pytest.approx(intercept)


def test_tweedie_linear_model_converges_to_zero_gradient_with_collinear_features(
    spark, skewed
):
    features, labels = skewed
    features = np.column_stack([features, features.sum(axis=1), np.ones(600)])
    with make_training_set(spark, features, labels) as training_set:
        predictions = collect_predictions(
            TweedieLinear(1.4, tolerance=1e-14).fit(training_set), training_set
        )
    assert_allclose(
        features.T @ (labels * predictions**-0.4),
        features.T @ predictions**0.6,
        rtol=1e-5,
    )


def test_tweedie_linear_model_raises_if_not_converged(spark, skewed):
    with make_training_set(spark, *skewed) as training_set, pytest.raises(
        ConvergenceError
    ):
        TweedieLinear(max_steps=2).fit(training_set)


def test_spark_regressors_report_feature_importances_when_available(spark, skewed):
    with make_training_set(spark, *skewed) as training_set:
        assert (
            np.argmax(
                SparkRegressor(DecisionTreeRegressor(maxDepth=2))
                .fit(training_set)
                .importances()
            )
            == 0
        )
        assert (
            SparkRegressor(IsotonicRegression()).fit(training_set).importances() == []
        )
    assert (
        repr(SparkRegressor(DecisionTreeRegressor(maxDepth=2)))
        == "DecisionTreeRegressor(maxDepth=2)"
    )
