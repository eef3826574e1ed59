"""Preprocessing stages whose fitted state is a few statistics per column. All work in a ``pyspark.ml.Pipeline``."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsWritable,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import CALIBRATED, PERIOD, PREDICTION
from panelcast.functions.dates import date_parts
from panelcast.functions.numbers import pooled_variance, weighted_mean
from panelcast.functions.sql import double, alias_expressions, quoted
from panelcast.ml.state import StateReader, StateWriter
from panelcast.operators.quantiles import compute_exact_quantiles
from panelcast.operators.reshaping import COLUMN, VALUE, unpivot_columns


@dataclass(eq=False)
class DataclassEstimator(Estimator):
    """An estimator that is configured by dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass(eq=False)
class DataclassTransformer(Transformer, MLReadable, MLWritable):
    """A transformer whose state is its dataclass fields. Supports ML persistence, standalone or in a pipeline."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def write(self) -> StateWriter:
        return StateWriter(self)

    @classmethod
    def read(cls) -> StateReader:
        return StateReader(cls)


@dataclass(eq=False)
class MedianImputer(DataclassEstimator):
    """Computes each column's exact, interpolated median, unlike Spark's ``Imputer``, which approximates it.

    Attributes:
        weight: A frequency weight column, holding the number of rows that each row represents.
        most_rows: The number of input rows, if known. Small inputs need one pass instead of two.
    """

    columns: Sequence[str]
    weight: str | None = None
    most_rows: int | None = None

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        long_df = unpivot_columns(
            dataset, self.columns, "double", keep=[self.weight] if self.weight else []
        )
        medians = dict(
            compute_exact_quantiles(
                long_df, [COLUMN], VALUE, {"median": 0.5}, self.weight, self.most_rows
            ).collect()
        )
        return MedianImputerModel(
            {name: medians.get(index) for index, name in enumerate(self.columns)}
        )


@dataclass(eq=False)
class MedianImputerModel(DataclassTransformer):
    """Fills nulls with the fitted medians. A column with no values at fit time becomes entirely null."""

    medians: dict[str, float | None]

    def filled(self, name: str) -> str:
        """Return the SQL expression for the imputed column."""
        median = self.medians[name]
        return (
            double(None)
            if median is None
            else f"coalesce({quoted(name)}, {double(median)})"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _replace_columns(
            dataset, {name: self.filled(name) for name in self.medians}
        )


class Moments(NamedTuple):
    """A column's non-null fraction, and the mean and population variance of its non-null values."""

    share: float = 0.0
    mean: float | None = None
    variance: float = 0.0

    def filled(self, fill_value: float | None) -> Moments:
        """Return the moments after imputing all nulls with ``fill_value``."""
        if self.mean is None or fill_value is None:
            return self
        null_fraction = 1 - self.share
        delta = fill_value - self.mean
        return Moments(
            1.0,
            self.mean + null_fraction * delta,
            self.share * (self.variance + null_fraction * delta * delta),
        )


def column_moments(
    dataset: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, Moments]:
    """Compute each column's moments. For a constant column, the mean is exactly its value and the variance exactly 0."""
    long_df = unpivot_columns(
        dataset, columns, "double", keep=[weight] if weight else []
    )
    weight_sql = "1"
    mean = f"avg({VALUE})"
    variance = f"var_pop({VALUE})"
    if weight:
        weight_sql = quoted(weight)
        mean = weighted_mean(VALUE, weight_sql)
        variance = pooled_variance(weight_sql, VALUE)
    is_non_constant = f"min({VALUE}) < max({VALUE})"
    aggregates = alias_expressions(
        share=f"sum(IF({VALUE} IS NULL, 0, {weight_sql})) / sum({weight_sql})",
        mean=f"IF({is_non_constant}, {mean}, min({VALUE}))",
        variance=f"IF({is_non_constant}, {variance}, 0D)",
    )
    moments = {
        index: Moments(*stats)
        for index, *stats in long_df.groupBy(COLUMN).agg(*aggregates).collect()
    }
    return {name: moments.get(index, Moments()) for index, name in enumerate(columns)}


@dataclass(eq=False)
class StandardScaler(DataclassEstimator):
    """Computes each column's mean and population standard deviation; Spark's scaler uses the sample standard deviation."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> StandardScalerModel:
        return StandardScalerModel.of(column_moments(dataset, self.columns))


@dataclass(eq=False)
class StandardScalerModel(DataclassTransformer):
    """Subtracts each column's mean and divides by its standard deviation. Nulls are preserved."""

    scales: dict[str, Sequence[float | None]]

    @classmethod
    def of(cls, moments: Mapping[str, Moments]) -> StandardScalerModel:
        """Build a scaler from column moments. Constant columns get a standard deviation of 1."""
        return cls(
            {
                name: [mean, math.sqrt(variance) or 1.0]
                for name, (_, mean, variance) in moments.items()
            }
        )

    def scaled(self, name: str, value_sql: str) -> str:
        """Return the SQL expression that standardises ``value_sql`` using the named column's statistics."""
        mean, stddev = self.scales[name]
        return f"({value_sql} - {double(mean)}) * {double(1 / stddev)}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _replace_columns(
            dataset, {name: self.scaled(name, quoted(name)) for name in self.scales}
        )


class DateParts(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a date column's month of the year as ``mes`` and its year as ``ano``."""

    def __init__(self, inputCol: str = PERIOD) -> None:
        super().__init__()
        self._set(inputCol=inputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(date_parts(self.getInputCol()))


class Calibrator(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Multiplies predictions by a fixed factor to correct for a level shift not seen in the training data."""

    factor = Param(
        Params._dummy(),
        "factor",
        "what every prediction is multiplied by",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        factor: float = 1.0,
        inputCol: str = PREDICTION,
        outputCol: str = CALIBRATED,
    ) -> None:
        super().__init__()
        self._set(factor=factor, inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(),
            self.getOrDefault(self.factor) * F.col(self.getInputCol()),
        )


def _replace_columns(dataset: DataFrame, expressions: dict[str, str]) -> DataFrame:
    if missing_cols := [name for name in expressions if name not in dataset.columns]:
        raise ValueError(
            f"The frame lacks columns that the stage was fitted on: {', '.join(missing_cols)}"
        )
    select_exprs = (
        f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
        for name in dataset.columns
    )
    return dataset.selectExpr(*select_exprs)
