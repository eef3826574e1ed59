"""Jobs that split the contracts into train, test and out-of-time sets, and the train set into cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import AMOUNT, MONTH, PERIOD, POSITION, ROW_ID, SPLIT
from panelcast.operators import splits
from panelcast.operators.periods import exclude_period, get_out_of_time_cutoff
from panelcast.plans.model_table import ModelTable
from panelcast.settings import TIME_ORDER, DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import read_contracts


def dataset_split(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each dated contract's split and, for train and test rows, its position in the configured order."""
    numbered, _ = _load_numbered_splits(spark, data_dir, settings, settings.row_order)
    return numbered


def time_ordered_split(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign splits and validation folds chronologically, so that evaluation rows never predate the training rows."""
    numbered, train_count = _load_numbered_splits(spark, data_dir, settings, TIME_ORDER)
    folds = (
        splits.expanding_folds(train_count, settings.folds)
        if train_count > settings.folds
        else []
    )
    return numbered.withColumn("validation_fold", splits.get_validation_fold(folds))


def expanding_folds(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training and validation rows of each expanding-window fold."""
    numbered, train_count = _load_numbered_splits(
        spark, data_dir, settings, settings.row_order
    )
    folds = splits.expanding_folds(train_count, settings.folds, settings.gap)
    train_df = numbered.filter(f"{POSITION} < {train_count}")
    return splits.expand_fold_membership(train_df, folds).select(
        "fold", ROW_ID, POSITION, "fold_role"
    )


def target_mean_by_split(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean contract value of the development, train, test and out-of-time sets."""
    return splits.compute_mean_by_split(
        ModelTable.read(spark, data_dir, settings).split_rows(), AMOUNT
    )


def _load_numbered_splits(
    spark: SparkSession, data_dir: str, settings: ForecastSettings, order: Sequence[str]
) -> tuple[DataFrame, int]:
    contracts = exclude_period(
        read_contracts(spark, data_dir), PERIOD, settings.excluded.whole_months()
    )
    cutoff = get_out_of_time_cutoff(contracts, PERIOD, settings.out_of_time_offset)
    keys_df = contracts.select(*dict.fromkeys([ROW_ID, MONTH, *order]))
    numbered, train_count = splits.assign_splits_with_positions(
        keys_df, MONTH, cutoff, order, settings.holdout_share
    )
    return numbered.select(ROW_ID, MONTH, SPLIT, POSITION), train_count
