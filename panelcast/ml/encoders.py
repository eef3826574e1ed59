"""Categorical encoders. Their fitted state grows with the data, so it is kept in lookup tables and joined."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import ROW_ID
from panelcast.functions.numbers import (
    moment_aggregates,
    pooled_variance,
    weighted_mean,
)
from panelcast.functions.sql import double_array, alias_expressions, quoted
from panelcast.ml.stages import DataclassTransformer, DataclassEstimator
from panelcast.operators.joins import join_staged
from panelcast.operators.ordering import with_running_total
from panelcast.operators.reshaping import COLUMN, VALUE, unpivot_columns, union_all
from panelcast.operators.staging import StagedFrame, stage, stage_parts

MISSING_TEXT = "missing"
UNSEEN_CODE = -1
FOLD = "_fold"


@dataclass(eq=False)
class OrdinalEncoder(DataclassEstimator):
    """Assigns zero-based codes to each column's distinct strings, in code point order. Null is treated as 'missing'.

    ``output`` is a format string for the output column names.
    """

    columns: Sequence[str]
    output: str = "{}_code"

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        return self._number([unpivot_columns(dataset, self.columns, "string")])

    def fit_each(self, dfs: Sequence[DataFrame]) -> OrdinalEncoderModel:
        """Fit each column on its own DataFrame."""
        unpivoted_dfs = (
            unpivot_columns(df, [name], "string") for df, name in zip(dfs, self.columns)
        )
        return self._number(
            [
                df.withColumn(COLUMN, F.lit(index))
                for index, df in enumerate(unpivoted_dfs)
            ]
        )

    def _number(self, unpivoted_dfs: Sequence[DataFrame]) -> OrdinalEncoderModel:
        if not self.columns:
            return OrdinalEncoderModel({}, self.output)
        categories = union_all(unpivoted_dfs).fillna(MISSING_TEXT).distinct()
        # Index all columns in one pass, then subtract each column's offset so that its codes start at 0.
        offset_exprs = ", ".join(
            f"count_if({COLUMN} < {index})" for index in range(len(self.columns))
        )
        staged = stage(categories, starts=f"array({offset_exprs})")
        offset = F.get(F.lit(staged.measures["starts"]), COLUMN)
        indexed = with_running_total(staged, [COLUMN, VALUE], F.lit(1), "_code")
        tables = stage_parts(
            indexed.withColumn("_code", F.col("_code") - offset),
            COLUMN,
            len(self.columns),
        )
        return OrdinalEncoderModel(dict(zip(self.columns, tables)), self.output)


@dataclass(eq=False)
class OrdinalEncoderModel(DataclassTransformer):
    """Maps each category to its fitted code, and unseen categories to -1."""

    tables: dict[str, StagedFrame]
    output: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for name, table in self.tables.items():
            keyed = dataset.selectExpr(
                "*", f"coalesce(string({quoted(name)}), '{MISSING_TEXT}') AS {VALUE}"
            )
            code = (
                f"coalesce(_code, {UNSEEN_CODE}) AS {quoted(self.output.format(name))}"
            )
            dataset = join_staged(keyed, table, [VALUE]).selectExpr(
                f"* EXCEPT ({VALUE}, _code)", code
            )
        return dataset


@dataclass(eq=False)
class TargetEncoder(DataclassEstimator):
    """Learns each category's mean label, shrunk towards the overall mean according to its uncertainty.

    The category mean has weight V*n / (V*n + v), where V is the overall variance and n and v are the category's
    count and variance (Micci-Barreca, 2001). Null is its own category. Rows are assigned to ``folds`` by id, and
    out-of-fold encodings are also computed to prevent target leakage on training rows.
    """

    columns: Sequence[str]
    label: str
    output: str = "{}_encoded"
    row_id: str = ROW_ID
    folds: int = 5

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        grouped = dataset.groupBy(
            *map(quoted, self.columns), assign_fold(self.row_id, self.folds).alias(FOLD)
        )
        return self.fit_summed(
            grouped.agg(*alias_expressions(**moment_aggregates(quoted(self.label))))
        )

    def fit_summed(self, group_stats: DataFrame) -> TargetEncoderModel:
        """Fit from the label's ``moment_aggregates``, grouped by the categorical columns and ``FOLD``."""
        if not self.columns:
            return TargetEncoderModel(
                {}, [None] * (self.folds + 1), self.output, self.row_id
            )
        overall_expr = f"collect_list(IF({COLUMN} = {len(self.columns)}, array(_omitted, mean, variance), NULL))"
        moments = stage_parts(
            self._moments(group_stats), COLUMN, len(self.columns), overall=overall_expr
        )
        overall = {
            int(held_out): (mean, variance)
            for held_out, mean, variance in moments[0].measures["overall"]
        }
        means, variances = zip(
            *(overall.get(held_out, (None, None)) for held_out in range(self.folds + 1))
        )

        prior = f"{double_array(means)}[_omitted]"
        evidence = f"{double_array(variances)}[_omitted] * n"
        encoding = f"{prior} + (mean - {prior}) * try_divide({evidence}, {evidence} + variance) AS _encoding"
        tables = [
            replace(part, frame=part.frame.selectExpr(VALUE, "_omitted", encoding))
            for part in moments
        ]
        return TargetEncoderModel(
            dict(zip(self.columns, tables)), means, self.output, self.row_id
        )

    def _moments(self, group_stats: DataFrame) -> DataFrame:
        """Compute label moments per column, category and held-out fold ``_omitted``, where ``folds`` means none.

        An extra constant column yields the overall moments.
        """
        group_stats = group_stats.filter("n > 0").withColumn("_same", F.lit(None))
        types = {dict(group_stats.dtypes)[name] for name in self.columns}
        common_type = types.pop() if len(types) == 1 else "string"
        pooled = alias_expressions(
            n="sum(n)",
            mean=weighted_mean("mean", "n"),
            variance=pooled_variance("n", "mean", "spread"),
        )
        return (
            unpivot_columns(
                group_stats,
                [*self.columns, "_same"],
                common_type,
                keep=[FOLD, "n", "mean", "spread"],
            )
            .selectExpr("*", f"explode(sequence(0, {self.folds})) AS _omitted")
            .filter(f"_omitted != {FOLD}")
            .groupBy(COLUMN, VALUE, "_omitted")
            .agg(*pooled)
        )


@dataclass(eq=False)
class TargetEncoderModel(DataclassTransformer):
    """Maps each category to its fitted encoding, and unseen categories to the overall mean."""

    tables: dict[str, StagedFrame]
    overall_means: Sequence[float | None]
    output: str
    row_id: str

    @property
    def folds(self) -> int:
        return len(self.overall_means) - 1

    def cross_fit(self, dataset: DataFrame, is_training_row: Column) -> DataFrame:
        """Like ``transform``, but use out-of-fold encodings for the rows that the encoder was fitted on."""
        return self._encode(
            dataset,
            F.when(is_training_row, assign_fold(self.row_id, self.folds)).otherwise(
                self.folds
            ),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._encode(dataset, F.lit(self.folds))

    def _encode(self, dataset: DataFrame, held_out_fold: Column) -> DataFrame:
        encoded = dataset.withColumn("_omitted", held_out_fold)
        encoding = f"coalesce(_encoding, {double_array(self.overall_means)}[_omitted])"
        for name, table in self.tables.items():
            keyed = encoded.selectExpr(
                "*",
                f"CAST({quoted(name)} AS {dict(table.frame.dtypes)[VALUE]}) AS {VALUE}",
            )
            encoded = join_staged(keyed, table, [VALUE, "_omitted"]).selectExpr(
                f"* EXCEPT ({VALUE}, _encoding)",
                f"{encoding} AS {quoted(self.output.format(name))}",
            )
        return encoded.drop("_omitted")


def assign_fold(row_id: str, n_folds: int) -> Column:
    """Assign each row to a cross-fitting fold based on its id."""
    return F.pmod(row_id, F.lit(n_folds)).cast("int")
