"""Jobs that evaluate logged models on their out-of-time months and fit calibration factors to correct bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import CATEGORY, MODEL, PREDICTION, ROW_ID, SCORE_ID
from panelcast.ml.stages import Calibrator
from panelcast.operators import calibration
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import read_score_log, read_scores


def out_of_time_report(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each model's out-of-time R-squared, error and bias, plus its error after calibration."""
    scores = read_scores(spark, data_dir)
    return calibration.out_of_time_report(
        scores, [MODEL], settings.factor, settings.out_of_time_offset
    )


def calibrate_predictions(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the configured calibration factor to every logged prediction."""
    predictions = read_score_log(spark, data_dir).select(
        SCORE_ID, MODEL, ROW_ID, PREDICTION
    )
    return Calibrator(settings.factor).transform(predictions)


def monthly_calibration(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare raw and calibrated predicted volume with actual volume, per model and out-of-time month."""
    scores = read_scores(spark, data_dir)
    return calibration.monthly_calibration(
        scores, [MODEL], settings.factor, settings.out_of_time_offset
    )


def calibration_search(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's out-of-time error for factors from 50% to 150% and flag the best factor."""
    return calibration.factor_sweep(
        read_scores(spark, data_dir), [MODEL], settings.out_of_time_offset
    )


def category_calibration_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the best factor per model and category on earlier months and evaluate it on the out-of-time months."""
    scores = read_scores(spark, data_dir)
    return calibration.group_factor_backtest(
        scores, [MODEL], CATEGORY, settings.out_of_time_offset
    )


def rolling_recalibration(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Compute each model's monthly error with the factor refitted on a trailing window of ``months`` months."""
    return calibration.rolling_factor_backtest(
        read_scores(spark, data_dir), [MODEL], months
    )
