"""Jobs that aggregate contracts into monthly time series and compute lag and rolling features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    AMOUNT,
    BORROWER,
    BRANCH,
    CATEGORY,
    CENTRAL,
    CODE_COLUMNS,
    CONTRACTS,
    COOPERATIVE,
    MONTH,
    PERIOD,
    PURPOSE,
    ROW_ID,
    TEXT_COLUMNS,
)
from panelcast.functions.dates import SEASON_FEATURES, cyclical_month
from panelcast.functions.rolling import (
    ACTIVE_COUNT,
    FREQUENCY,
    LEVEL,
    RATIO,
    VARIATION,
    VOLATILITY,
    RollingFeatures,
)
from panelcast.operators.panel import MonthlySeries, aggregate_period_totals
from panelcast.operators.profiling import estimate_panel_sizes
from panelcast.operators.temporal import (
    FeatureHistory,
    build_feature_panel,
    with_monthly_features,
    with_sequence_features,
)
from panelcast.plans.model_table import ModelTable
from panelcast.session import run_concurrently
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import read_contracts

BRANCH_FEATURES = RollingFeatures(
    shifts=(1, 3, 6), statistics=(LEVEL, VOLATILITY, RATIO, VARIATION)
)
BORROWER_FEATURES = RollingFeatures(statistics=(LEVEL, FREQUENCY, ACTIVE_COUNT))
SEQUENCE_FEATURES = RollingFeatures(
    statistics=(LEVEL, VOLATILITY, FREQUENCY, ACTIVE_COUNT)
)
LEVEL_FEATURES = RollingFeatures(statistics=(LEVEL, VOLATILITY))


def build_model_table(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each contract outside the excluded period to its category's seasonal, lag and rolling features.

    The count and share of excluded contracts are logged and written to the output directory as ``exclusions``.
    """
    table = ModelTable.read(spark, data_dir, settings)
    _, features_df = run_concurrently(
        spark, partial(table.check, output_dir), table.with_features
    )
    return features_df


def monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contract count and credit volume by category and month."""
    return aggregate_period_totals(read_contracts(spark, data_dir), [CATEGORY])


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's coverage of the shared calendar and its longest gap."""
    return MonthlySeries.from_rows(
        read_contracts(spark, data_dir), [CATEGORY]
    ).coverage()


def dense_cooperative_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense monthly panel of volume for every observed (cooperative, category) pair."""
    return (
        MonthlySeries.from_rows(
            read_contracts(spark, data_dir), [COOPERATIVE, CATEGORY]
        )
        .dense()
        .drop(CONTRACTS)
    )


def category_feature_panel(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a dense category-by-month panel with volume and all features."""
    series = MonthlySeries.from_rows(read_contracts(spark, data_dir), [CATEGORY])
    return build_feature_panel(series, settings.features).drop(CONTRACTS)


def branch_rolling_features(
    spark: SparkSession, data_dir: str, features: RollingFeatures = BRANCH_FEATURES
) -> DataFrame:
    """Build a dense branch-by-month panel with volume and short-term level and volatility features."""
    series = MonthlySeries.from_rows(read_contracts(spark, data_dir), [BRANCH])
    return build_feature_panel(series, features).drop(CONTRACTS, *SEASON_FEATURES)


def borrower_activity_features(
    spark: SparkSession, data_dir: str, features: RollingFeatures = BORROWER_FEATURES
) -> DataFrame:
    """Compute each contract's borrower volume and activity features over the preceding months."""
    contracts = read_contracts(spark, data_dir).select(ROW_ID, BORROWER, MONTH, AMOUNT)
    return with_monthly_features(contracts, BORROWER, features).drop(AMOUNT)


def contract_sequence_features(
    spark: SparkSession, data_dir: str, features: RollingFeatures = SEQUENCE_FEATURES
) -> DataFrame:
    """Compute features for each contract from the same borrower's previous contracts."""
    contracts = read_contracts(spark, data_dir).select(ROW_ID, BORROWER, PERIOD, AMOUNT)
    return with_sequence_features(contracts, BORROWER, [PERIOD, ROW_ID], features).drop(
        PERIOD
    )


def multi_series_features(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (PURPOSE, CENTRAL),
    features: RollingFeatures = LEVEL_FEATURES,
) -> DataFrame:
    """Join each contract to the historical features of several series, building a separate panel per key."""
    contracts = read_contracts(spark, data_dir)

    def build_history(key: str) -> FeatureHistory:
        return FeatureHistory.of(MonthlySeries.from_rows(contracts, [key]), features)

    features_df = contracts.select(ROW_ID, MONTH, *keys)
    for history in run_concurrently(
        spark, *(partial(build_history, key) for key in keys)
    ):
        features_df = history.attach(features_df).drop(*SEASON_FEATURES)
    return features_df.withColumns(cyclical_month(MONTH))


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of series and dense panel rows for each candidate key in a single pass."""
    return estimate_panel_sizes(
        read_contracts(spark, data_dir),
        [*TEXT_COLUMNS, *CODE_COLUMNS, BORROWER],
        PERIOD,
    )
