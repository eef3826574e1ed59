"""Backtests and multi-step forecasts that mirror how the models are used in production."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    ACTUAL,
    AMOUNT,
    CALIBRATED,
    CATEGORY,
    MONTH,
    PERIOD,
    PREDICTION,
    ROW_ID,
    SPLIT,
)
from panelcast.functions import errors
from panelcast.functions.dates import shift_month, timestamp_ntz_literal
from panelcast.ml.baseline import seasonal_baseline
from panelcast.ml.boosting import TweedieBoosting
from panelcast.ml.forecaster import Forecaster
from panelcast.ml.linear import Ridge
from panelcast.ml.recursive import recursive_forecast
from panelcast.ml.stages import Calibrator
from panelcast.ml.training import Candidate
from panelcast.operators.audit import volume_totals
from panelcast.operators.calibration import FACTOR, best_factors, volume_factors
from panelcast.operators.panel import MonthlySeries
from panelcast.operators.periods import exclude_period, get_out_of_time_cutoff
from panelcast.operators.splits import OUT_OF_TIME, TEST
from panelcast.operators.staging import checkpoint
from panelcast.plans.model_table import ModelTable
from panelcast.session import run_concurrently
from panelcast.settings import TIME_ORDER, DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import read_contracts, create_local_frame


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    candidate: Candidate = Candidate(Ridge()),
) -> DataFrame:
    """Simulate monthly retraining: refit before each out-of-time month and evaluate on that month."""
    table = ModelTable.read(spark, data_dir, settings)
    labelled_df = table.rows.dropna(subset=[PERIOD, AMOUNT])
    is_trainable = F.col(AMOUNT) >= 0
    counts_df = labelled_df.groupBy(MONTH).agg(F.count_if(is_trainable))
    history, trainable_counts = run_concurrently(
        spark, lambda: table.history, lambda: dict(counts_df.collect())
    )

    def backtest_month(month: date, train_size: int) -> tuple:
        is_earlier = F.col(PERIOD) < timestamp_ntz_literal(month)
        forecaster = Forecaster.fit(
            labelled_df.filter(is_earlier & is_trainable),
            history,
            settings.roles,
            candidate,
        )
        test_df = labelled_df.filter(
            ~is_earlier & (F.col(PERIOD) < timestamp_ntz_literal(shift_month(month, 1)))
        )
        scored_df = forecaster.score(test_df, history).withColumnRenamed(AMOUNT, ACTUAL)
        return (
            month,
            train_size,
            *scored_df.agg(
                *volume_totals(), errors.mae(), errors.wmape_signed()
            ).first(),
        )

    cutoff = (
        shift_month(max(trainable_counts), -settings.out_of_time_offset)
        if trainable_counts
        else None
    )
    test_months = [month for month in sorted(trainable_counts) if month >= cutoff]
    train_sizes = {
        month: sum(
            count
            for train_month, count in trainable_counts.items()
            if train_month < month
        )
        for month in test_months
    }
    results = run_concurrently(
        spark,
        *(
            partial(backtest_month, month, size)
            for month, size in train_sizes.items()
            if size
        ),
    )
    metrics_schema = "contracts bigint, actual_total double, predicted_total double, mae double, wmape double"
    return create_local_frame(
        spark, results, f"month date, train_rows bigint, {metrics_schema}"
    )


def holdout_factor_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    boosting: TweedieBoosting = TweedieBoosting(),
) -> DataFrame:
    """Fit the boosted model's calibration factor on the holdout set and evaluate it on the out-of-time months.

    The split is chronological, so the holdout immediately precedes the out-of-time months. Returns one row per
    ``factor_source``: no calibration, the configured factor, the factor that minimizes row-level holdout error,
    the factor that matches the holdout volume, and the best factor in hindsight, which is an upper bound on the
    gain from any factor. The factor is null if it cannot be estimated from the holdout.
    """
    table = ModelTable.read(spark, data_dir, replace(settings, row_order=TIME_ORDER))
    scored_df = table.score(table.fit(Candidate(boosting)), TEST, OUT_OF_TIME)
    eval_df = checkpoint(scored_df.select(SPLIT, ACTUAL, PREDICTION)).dropna()
    best_by_split, volume_by_split = (
        dict(fit_factors(eval_df, [SPLIT]).collect())
        for fit_factors in (best_factors, volume_factors)
    )
    factors = {
        "none": 1.0,
        "configured": settings.factor,
        "holdout": best_by_split.get(TEST),
        "holdout_volume": volume_by_split.get(TEST),
        "hindsight": best_by_split.get(OUT_OF_TIME),
    }
    exploded_factors = F.explode(
        F.map_from_arrays(F.lit(list(factors)), F.lit(list(factors.values())))
    )
    return (
        eval_df.filter(F.col(SPLIT) == OUT_OF_TIME)
        .select(ACTUAL, PREDICTION, exploded_factors.alias("factor_source", FACTOR))
        .withColumn(PREDICTION, F.col(FACTOR) * F.col(PREDICTION))
        .groupBy("factor_source", FACTOR)
        .agg(
            *volume_totals(),
            errors.wmape_signed().alias("wmape"),
            errors.bias_share().alias("bias_share"),
        )
        .withColumn("trees", F.lit(boosting.trees))
    )


def recursive_category_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    ridge: Ridge = Ridge(),
    horizon: int = 12,
) -> DataFrame:
    """Forecast each category's volume ``horizon`` months ahead, feeding each prediction into the next step's features."""
    series = MonthlySeries.from_rows(read_contracts(spark, data_dir), [CATEGORY])
    return recursive_forecast(series, settings.features, ridge, horizon)


def seasonal_baseline_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict out-of-time contracts using the historical mean for their category and month of year."""
    contracts = exclude_period(
        read_contracts(spark, data_dir), PERIOD, settings.excluded.whole_months()
    )
    is_before_cutoff = F.col(PERIOD) < timestamp_ntz_literal(
        get_out_of_time_cutoff(contracts, PERIOD, settings.out_of_time_offset)
    )
    scored_df = seasonal_baseline(
        contracts.filter(is_before_cutoff),
        contracts.filter(~is_before_cutoff),
        CATEGORY,
        AMOUNT,
    )
    calibrated_df = Calibrator(settings.factor).transform(scored_df)
    return calibrated_df.select(
        ROW_ID, MONTH, F.col(AMOUNT).alias(ACTUAL), PREDICTION, CALIBRATED, "basis"
    )
