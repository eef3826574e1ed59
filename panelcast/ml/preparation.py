"""Preprocessing of contracts into model inputs: fit on the training set, then applied to any dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import MONTH
from panelcast.functions.dates import DATE_PARTS
from panelcast.functions.numbers import moment_aggregates
from panelcast.functions.rolling import RollingFeatures
from panelcast.functions.sql import alias_expressions, quoted
from panelcast.ml.design import DesignMatrix
from panelcast.ml.encoders import (
    FOLD,
    OrdinalEncoder,
    TargetEncoder,
    TargetEncoderModel,
    OrdinalEncoderModel,
    assign_fold,
)
from panelcast.ml.roles import ColumnRoles
from panelcast.ml.stages import (
    DateParts,
    MedianImputer,
    MedianImputerModel,
    StandardScalerModel,
    column_moments,
)
from panelcast.operators.staging import stage
from panelcast.operators.temporal import FeatureHistory
from panelcast.session import run_concurrently

# Name templates for the model input columns, by feature type.
NUMERIC_INPUT = "tr_num__{}"
TEXT_INPUT = "tr_cat__{}"
DATE_INPUT = "tr_data__{}"
CODE_INPUT = "tr_cods__{}"


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessing pipeline.

    Imputes and standardises panel features, ordinal-encodes categorical columns, standardises the month and year,
    and target-encodes code columns. Works with any feature history that has the same ``series`` keys and ``recipe``.
    """

    recipe: RollingFeatures
    series: tuple[str, ...]
    medians: MedianImputerModel
    scales: StandardScalerModel
    vocabularies: OrdinalEncoderModel
    target_means: TargetEncoderModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, history: FeatureHistory, roles: ColumnRoles
    ) -> Preprocessor:
        """Fit in a single scan, aggregating by panel key, by each categorical column and by the code columns."""
        categorical_cols = roles.categorical(train_df.columns)
        encoder = _build_target_encoder(roles)
        groupings = [
            history.keys,
            *([name] for name in categorical_cols),
            [*roles.codes, FOLD],
        ]
        with_fold_df = train_df.withColumn(
            FOLD, assign_fold(roles.row_id, encoder.folds)
        )
        aggregates = {"count": "count(1)", **moment_aggregates(quoted(roles.label))}
        panel_stats_df, *category_dfs, code_stats_df = _aggregate_grouping_sets(
            with_fold_df, groupings, aggregates
        )
        numeric_models, vocabularies, target_means = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_imputer_and_scaler(
                panel_stats_df.select(*history.keys, "count"), history
            ),
            lambda: OrdinalEncoder(categorical_cols, TEXT_INPUT).fit_each(category_dfs),
            lambda: encoder.fit_summed(code_stats_df),
        )
        return cls(
            history.recipe,
            history.keys[:-1],
            *numeric_models,
            vocabularies,
            target_means,
        )

    def relabelled(self, train_df: DataFrame, roles: ColumnRoles) -> Preprocessor:
        """Return a copy for the same rows with a new label, refitting the target encoder (the only label-dependent stage)."""
        return replace(self, target_means=_build_target_encoder(roles).fit(train_df))

    @property
    def inputs(self) -> list[str]:
        """The names of the model inputs, in order."""
        return [
            *map(NUMERIC_INPUT.format, self.medians.medians),
            *map(TEXT_INPUT.format, self.vocabularies.tables),
            *map(DATE_INPUT.format, DATE_PARTS),
            *map(CODE_INPUT.format, self.target_means.tables),
        ]

    def transform(
        self,
        df: DataFrame,
        history: FeatureHistory,
        is_training_row: Column | None = None,
    ) -> DesignMatrix:
        """Build the design matrix. Rows matching ``is_training_row`` get cross-fitted target encodings."""
        encoder = self.target_means
        encoded_df = self.vocabularies.transform(df)
        encoded_df = (
            encoder.transform(encoded_df)
            if is_training_row is None
            else encoder.cross_fit(encoded_df, is_training_row)
        )
        encoded_cols = [
            *map(TEXT_INPUT.format, self.vocabularies.tables),
            *map(CODE_INPUT.format, encoder.tables),
        ]
        input_exprs = {name: f"double({quoted(name)})" for name in encoded_cols}
        input_exprs |= {
            DATE_INPUT.format(part): self.scales.scaled(part, part)
            for part in DATE_PARTS
        }
        select_exprs = [
            *map(quoted, df.columns),
            *(f"{sql} AS {quoted(name)}" for name, sql in input_exprs.items()),
        ]
        preprocessed_df = (
            DateParts(MONTH).transform(encoded_df).selectExpr(*select_exprs)
        )
        panel_exprs, panel_defaults = zip(
            *map(self._prepared_feature, self.medians.medians)
        )
        return DesignMatrix(
            preprocessed_df, self.inputs, history, panel_exprs, panel_defaults
        )

    def _prepared_feature(self, name: str) -> tuple[str, float]:
        """Return the SQL expression that imputes and scales a feature, and its result for a missing value.

        A feature with no values in the training set is always 0.
        """
        median, (mean, stddev) = self.medians.medians[name], self.scales.scales[name]
        if median is None:
            return "0D", 0.0
        return self.scales.scaled(name, self.medians.filled(name)), (median - mean) * (
            1 / stddev
        )


def _aggregate_grouping_sets(
    df: DataFrame, groupings: Sequence[Sequence[str]], aggregates: Mapping[str, str]
) -> list[DataFrame]:
    """Return one aggregated DataFrame per grouping set, all computed in a single pass."""
    columns = list(dict.fromkeys(chain.from_iterable(groupings)))
    grouping_ids = [
        sum(2**bit for bit, name in enumerate(reversed(columns)) if name not in keys)
        for keys in groupings
    ]
    sets = [
        list(map(quoted, keys)) for keys in dict(zip(grouping_ids, groupings)).values()
    ]
    staged = stage(
        df.groupingSets(sets, *map(quoted, columns)).agg(
            F.grouping_id().alias("_set"), *alias_expressions(**aggregates)
        )
    )
    return [
        staged.for_grouping().filter(f"_set = {grouping_id}")
        for grouping_id in grouping_ids
    ]


def _fit_imputer_and_scaler(
    counts_df: DataFrame, history: FeatureHistory
) -> tuple[MedianImputerModel, StandardScalerModel]:
    """Fit on one row per panel key, weighted by row count, since rows with the same key have identical features."""
    staged = stage(DateParts(MONTH).transform(history.attach(counts_df)))
    imputer, moments = run_concurrently(
        counts_df.sparkSession,
        lambda: MedianImputer(
            history.features, weight="count", most_rows=staged.rows
        ).fit(staged.for_grouping()),
        lambda: column_moments(
            staged.for_grouping(), [*history.features, *DATE_PARTS], weight="count"
        ),
    )
    return imputer, StandardScalerModel.of(
        {
            name: stats.filled(imputer.medians.get(name))
            for name, stats in moments.items()
        }
    )


def _build_target_encoder(roles: ColumnRoles) -> TargetEncoder:
    return TargetEncoder(roles.codes, roles.label, CODE_INPUT, roles.row_id)
