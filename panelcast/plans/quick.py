"""Smoke-test versions of the boosting jobs, with ten trees and a two-candidate grid for hyperparameter searches.

These are enough to validate the data and setup, but the models are far from converged. For full-size training,
use the jobs of the same name in the other modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.ml.boosting import TweedieBoosting
from panelcast.ml.search import parameter_grid
from panelcast.plans import backtests, forecast, models, runs

BOOSTING = TweedieBoosting(trees=10)
GRID = parameter_grid(BOOSTING, power=(1.4, 1.5))


def contract_value_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return forecast.contract_value_forecast(spark, data_dir, grid=GRID, **options)


def train_forecast_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return forecast.train_forecast_model(spark, data_dir, grid=GRID, **options)


def audit_trained_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return forecast.audit_trained_model(spark, data_dir, grid=GRID, **options)


def score_proposals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return forecast.score_proposals(spark, data_dir, boosting=BOOSTING, **options)


def model_family_search(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return forecast.model_family_search(spark, data_dir, boosting=BOOSTING, **options)


def tweedie_boosting(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.tweedie_boosting(spark, data_dir, boosting=BOOSTING, **options)


def boosting_deviance_curve(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return models.boosting_deviance_curve(spark, data_dir, boosting=BOOSTING, **options)


def boosting_feature_importance(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return models.boosting_feature_importance(
        spark, data_dir, boosting=BOOSTING, **options
    )


def holdout_factor_backtest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return backtests.holdout_factor_backtest(
        spark, data_dir, boosting=BOOSTING, **options
    )


def month_end_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return runs.month_end_forecast(spark, data_dir, boosting=BOOSTING, **options)


def custom_series_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return runs.custom_series_forecast(spark, data_dir, boosting=BOOSTING, **options)
