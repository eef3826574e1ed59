"""Exploratory analysis of the model table: missing values, correlations, seasonality, distributions and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    AMOUNT,
    CATEGORY,
    CONTRACT_COUNT,
    CONTRACTS,
    MONTH,
    PERIOD,
    ROW_ID,
    AUXILIARY_MEASURES,
)
from panelcast.functions.rolling import LEVEL, RollingFeatures
from panelcast.operators import profiling
from panelcast.operators.bootstrap import bootstrap_mean_interval
from panelcast.operators.correlation import (
    compute_correlation_matrix,
    filter_distinct_pairs,
    rank_by_target_correlation,
    get_target_correlations,
)
from panelcast.operators.periods import exclude_period
from panelcast.operators.screening import compute_drift, compute_univariate_r2
from panelcast.operators.staging import stage
from panelcast.operators.temporal import FeatureHistory
from panelcast.plans.model_table import ModelTable
from panelcast.session import run_concurrently, new_run_dir
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.store import publish_reports
from panelcast.sources.tables import read_contracts


def explore_model_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the exploration reports and return each column's null count and correlation with the amount."""
    reports = build_exploration_reports(ModelTable.read(spark, data_dir, settings))
    return publish_reports(
        spark, reports, output_dir or new_run_dir(spark, "exploration")
    )["columns"]


def build_exploration_reports(table: ModelTable) -> dict[str, DataFrame]:
    """Build the ``columns``, ``correlations``, ``lag_nulls`` and ``seasonal_profile`` reports, keyed by name."""
    correlations_df, seasonal_df = run_concurrently(
        table.spark,
        lambda: stage(_compute_measure_correlations(table)).for_grouping(),
        lambda: _compute_seasonal_profile(table.rows),
    )
    null_counts_df = profiling.count_nulls(
        table.rows, [name for name in table.rows.columns if name != PERIOD]
    ).unionByName(
        profiling.count_nulls(
            table.history.attach(table.cells), table.history.features, weight=CONTRACTS
        )
    )
    return {
        "columns": null_counts_df.join(
            get_target_correlations(correlations_df, AMOUNT), "column_name", "left"
        ),
        "correlations": filter_distinct_pairs(correlations_df),
        "lag_nulls": _count_lag_nulls(table, table.history),
        "seasonal_profile": seasonal_df,
    }


def lag_nulls_by_month(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count contracts per month whose longest category lag is null, to help choose which months to exclude."""
    table = ModelTable.read(spark, data_dir, settings)
    return _count_lag_nulls(
        table, table.history_of(RollingFeatures(settings.features.shifts, widths=()))
    )


def correlation_pairs(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise correlations across all measures and features."""
    return filter_distinct_pairs(
        _compute_measure_correlations(ModelTable.read(spark, data_dir, settings))
    )


def level_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    family: str = f"{LEVEL}_",
) -> DataFrame:
    """Compute the correlation matrix of the amount and one feature ``family``, ranked by correlation with the amount."""
    table = ModelTable.read(spark, data_dir, settings)
    history = table.history_of(settings.features, family=family)
    return rank_by_target_correlation(
        compute_correlation_matrix(table.rows, [AMOUNT, *history.features], history),
        AMOUNT,
        "target_rank",
    )


def top_category_contracts(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the contracts in the top three categories by volume, ignoring the excluded period."""
    top_contracts = profiling.filter_to_top_groups(
        _read_modelled_contracts(spark, data_dir, settings), CATEGORY, AMOUNT
    )
    ranking_exprs = ["group_rank AS category_rank", "group_total AS category_total"]
    return top_contracts.selectExpr(ROW_ID, CATEGORY, MONTH, AMOUNT, *ranking_exprs)


def seasonal_profile(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the monthly mean contract amount of the top three categories, with a 95% confidence interval."""
    return _compute_seasonal_profile(
        _read_modelled_contracts(spark, data_dir, settings)
    )


def seasonal_bootstrap_interval(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the seasonal profile with bootstrap confidence intervals, which account for skewed amounts."""
    top_contracts = profiling.filter_to_top_groups(
        _read_modelled_contracts(spark, data_dir, settings), CATEGORY, AMOUNT
    )
    return bootstrap_mean_interval(
        top_contracts.dropna(subset=MONTH), [CATEGORY, MONTH], AMOUNT, ROW_ID
    )


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize zero inflation and tail heaviness per category, to guide the choice of loss function."""
    return profiling.summarize_distribution(
        read_contracts(spark, data_dir), [CATEGORY], AMOUNT
    )


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input column's univariate R-squared against the amount. A value near 1 indicates target leakage."""
    contracts = read_contracts(spark, data_dir)
    numeric_cols = [*AUXILIARY_MEASURES, CONTRACT_COUNT]
    categorical_cols = [
        name
        for name in contracts.columns
        if name not in (ROW_ID, PERIOD, MONTH, AMOUNT, *numeric_cols)
    ]
    return compute_univariate_r2(contracts, AMOUNT, numeric_cols, categorical_cols)


def feature_drift(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure drift in the amount and each feature between the development and out-of-time months."""
    table = ModelTable.read(spark, data_dir, settings)
    return compute_drift(table.rows, AMOUNT, table.history, table.cut)


def _read_modelled_contracts(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> DataFrame:
    return exclude_period(
        read_contracts(spark, data_dir), PERIOD, settings.excluded.whole_months()
    )


def _compute_measure_correlations(table: ModelTable) -> DataFrame:
    measure_cols = [name for name in AUXILIARY_MEASURES if name in table.rows.columns]
    return compute_correlation_matrix(
        table.rows, [AMOUNT, *measure_cols, *table.history.features], table.history
    )


def _count_lag_nulls(table: ModelTable, history: FeatureHistory) -> DataFrame:
    longest_lag_col = f"{LEVEL}_{table.settings.series[0]}_shift_{max(table.settings.features.shifts)}"
    null_counts_df = profiling.count_nulls_by_month(
        history.attach(table.all_cells), longest_lag_col, weight=CONTRACTS
    )
    return null_counts_df.withColumnsRenamed({"rows": CONTRACTS, "nulls": "null_lags"})


def _compute_seasonal_profile(contracts: DataFrame) -> DataFrame:
    top_contracts = profiling.filter_to_top_groups(contracts, CATEGORY, AMOUNT)
    return profiling.compute_mean_with_interval(
        top_contracts.dropna(subset=MONTH), [CATEGORY, MONTH], AMOUNT
    )
