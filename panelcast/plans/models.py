"""Jobs that fit a single model on the training rows and return its predictions or diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import ACTUAL, AMOUNT, PREDICTION, ROW_ID, SPLIT
from panelcast.ml.boosting import TweedieBoosting
from panelcast.ml.forecaster import LOG_PREDICTION
from panelcast.ml.linear import Ridge, TweedieLinear
from panelcast.ml.training import Candidate
from panelcast.operators.splits import OUT_OF_TIME, TEST, TRAIN
from panelcast.plans.model_table import ModelTable, is_training_row
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import create_local_frame


def ridge_regression(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Fit the ridge baseline and return its predictions for the test and out-of-time contracts."""
    table = ModelTable.read(spark, data_dir, settings)
    return table.score(table.fit(Candidate(ridge)), TEST, OUT_OF_TIME).select(
        ROW_ID, SPLIT, ACTUAL, PREDICTION
    )


def ridge_feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Return the ten features with the largest coefficients in the ridge baseline."""
    return (
        ModelTable.read(spark, data_dir, settings)
        .fit(Candidate(ridge))
        .top_features(spark)
    )


def log_target_regression(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Fit a ridge model on the log target and return test and out-of-time predictions on the log and original scales."""
    table = ModelTable.read(spark, data_dir, settings)
    scored = table.score(
        table.fit(Candidate(ridge, log_target=True)), TEST, OUT_OF_TIME
    )
    return scored.select(ROW_ID, SPLIT, ACTUAL, LOG_PREDICTION, PREDICTION)


def tweedie_linear_model(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    model: TweedieLinear = TweedieLinear(),
) -> DataFrame:
    """Score all splits with a log-linear Tweedie model, which is cheap to fit and never predicts negative values."""
    table = ModelTable.read(spark, data_dir, settings)
    return table.score(table.fit(Candidate(model))).select(
        ROW_ID, SPLIT, ACTUAL, PREDICTION
    )


def tweedie_boosting(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    boosting: TweedieBoosting = TweedieBoosting(),
) -> DataFrame:
    """Fit boosted trees with Tweedie loss and return predictions for all splits, along with the number of trees."""
    table = ModelTable.read(spark, data_dir, settings)
    scored = table.score(table.fit(Candidate(boosting)))
    return scored.select(
        ROW_ID, SPLIT, ACTUAL, PREDICTION, F.lit(boosting.trees).alias("trees")
    )


def boosting_deviance_curve(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    boosting: TweedieBoosting = TweedieBoosting(),
) -> DataFrame:
    """Return the train and test deviance after each boosting iteration, for tuning the number of trees."""
    table = ModelTable.read(spark, data_dir, settings)
    forecaster = table.fit(Candidate(boosting))
    eval_df = table.split_rows(TRAIN, TEST).filter(F.col(AMOUNT) >= 0)
    matrix = forecaster.preparation.transform(eval_df, table.history, is_training_row())
    count_exprs = [
        f"sum(IF({SPLIT} = '{split}', rows, 0)) AS {split}_rows"
        for split in (TRAIN, TEST)
    ]
    deviance_exprs = [
        f"max(IF({SPLIT} = '{split}', deviance, NULL)) AS {split}_deviance"
        for split in (TRAIN, TEST)
    ]
    curves = forecaster.model.deviance_by_trees(matrix, AMOUNT, SPLIT)
    return curves.groupBy("trees").agg(*map(F.expr, count_exprs + deviance_exprs))


def boosting_feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    boosting: TweedieBoosting = TweedieBoosting(),
) -> DataFrame:
    """Rank all features of the boosted model by total split gain (loss reduction)."""
    gains = (
        ModelTable.read(spark, data_dir, settings)
        .fit(Candidate(boosting))
        .importances()
    )
    total_gain = sum(gains.values())
    ranked = enumerate(sorted(gains, key=lambda name: (-gains[name], name)), start=1)
    rows = [
        (
            name,
            gains[name],
            gains[name] / total_gain if total_gain else None,
            rank,
            rank <= 10,
        )
        for rank, name in ranked
    ]
    schema = "feature string, gain double, gain_share double, importance_rank int, in_top_ten boolean"
    return create_local_frame(spark, rows, schema)
