"""Preprocessing jobs: individual steps, fitted on data before the out-of-time cutoff, and the full pipeline."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    AMOUNT,
    CODE_COLUMNS,
    CONTRACT_COUNT,
    PERIOD,
    ROW_ID,
    AUXILIARY_MEASURES,
    SPLIT,
    TEXT_COLUMNS,
)
from panelcast.functions.dates import timestamp_ntz_literal
from panelcast.functions.sql import quoted
from panelcast.ml.design import DesignMatrix
from panelcast.ml.encoders import OrdinalEncoder, TargetEncoder, assign_fold
from panelcast.ml.persistence import save_preparation
from panelcast.ml.preparation import Preprocessor
from panelcast.ml.stages import MedianImputer, StandardScaler
from panelcast.operators.periods import get_out_of_time_cutoff
from panelcast.operators.profiling import approximate_medians
from panelcast.plans.model_table import ModelTable, is_training_row
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.store import publish_reports
from panelcast.sources.tables import read_contracts, create_local_frame

IS_FIT = "is_fit"


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the model inputs for every dated contract, with preprocessing fitted on the training rows only.

    If ``output_dir`` is set, also write the fitted ``preparation`` (see ``load_preparation``) and its ``inputs`` table.
    """
    preprocessor, matrix = prepare_inputs(ModelTable.read(spark, data_dir, settings))
    if output_dir:
        save_preparation(spark, preprocessor, f"{output_dir}/preparation")
        input_names_df = create_local_frame(
            spark, enumerate(preprocessor.inputs), "position int, input string"
        )
        publish_reports(spark, {"inputs": input_names_df}, output_dir)
    return matrix.with_columns().selectExpr(
        ROW_ID, SPLIT, AMOUNT, *map(quoted, preprocessor.inputs)
    )


def prepare_inputs(table: ModelTable) -> tuple[Preprocessor, DesignMatrix]:
    """Return the fitted preprocessor, which lists its inputs and can transform new rows, and the matrix for all splits."""
    preprocessor = Preprocessor.fit(
        table.training_rows(), table.history, table.settings.roles
    )
    return preprocessor, preprocessor.transform(
        table.split_rows(), table.history, is_training_row()
    )


def median_impute(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing values in the auxiliary measures with their exact medians."""
    contracts = _with_fit_flag(spark, data_dir, settings).select(
        ROW_ID, IS_FIT, *AUXILIARY_MEASURES
    )
    return _fit_transform(MedianImputer(AUXILIARY_MEASURES), contracts)


def approx_imputation_medians(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate the medians of the auxiliary measures with a quantile sketch, in one pass regardless of data size."""
    return approximate_medians(
        _with_fit_flag(spark, data_dir, settings).filter(IS_FIT), AUXILIARY_MEASURES
    )


def standard_scale(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Centre and scale the auxiliary measures and the contract count."""
    columns = [*AUXILIARY_MEASURES, CONTRACT_COUNT]
    contracts = _with_fit_flag(spark, data_dir, settings).select(
        ROW_ID, IS_FIT, *columns
    )
    return _fit_transform(StandardScaler(columns), contracts)


def ordinal_encode(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Encode the text columns as integer codes."""
    contracts = _with_fit_flag(spark, data_dir, settings).select(
        ROW_ID, IS_FIT, *TEXT_COLUMNS
    )
    return _fit_transform(OrdinalEncoder(TEXT_COLUMNS), contracts).drop(*TEXT_COLUMNS)


def target_encode(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Target-encode the central, cooperative and branch codes with their smoothed mean contract value."""
    contracts = _with_fit_flag(spark, data_dir, settings).select(
        ROW_ID, IS_FIT, AMOUNT, *CODE_COLUMNS
    )
    return _fit_transform(TargetEncoder(CODE_COLUMNS, AMOUNT), contracts).drop(
        IS_FIT, AMOUNT, *CODE_COLUMNS
    )


def target_encode_cross_fit(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return out-of-fold target encodings for the rows the encoder is fitted on."""
    fit_df = (
        _with_fit_flag(spark, data_dir, settings)
        .filter(IS_FIT)
        .select(ROW_ID, AMOUNT, *CODE_COLUMNS)
        .dropna(subset=AMOUNT)
    )
    encoder = TargetEncoder(CODE_COLUMNS, AMOUNT).fit(fit_df)
    return encoder.cross_fit(
        fit_df.withColumn("fold", assign_fold(ROW_ID, encoder.folds)), F.lit(True)
    ).drop(AMOUNT, *CODE_COLUMNS)


def _with_fit_flag(
    spark: SparkSession, data_dir: str, settings: ForecastSettings
) -> DataFrame:
    contracts = read_contracts(spark, data_dir)
    cutoff = get_out_of_time_cutoff(contracts, PERIOD, settings.out_of_time_offset)
    return contracts.withColumn(
        IS_FIT,
        F.col(PERIOD).isNotNull() & (F.col(PERIOD) < timestamp_ntz_literal(cutoff)),
    )


def _fit_transform(estimator: Estimator, contracts: DataFrame) -> DataFrame:
    return estimator.fit(contracts.filter(IS_FIT)).transform(contracts)
