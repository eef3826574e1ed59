"""Error metrics and value bucketing for scored rows with ``actual`` and ``prediction`` columns.

Division by zero always returns null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.columns import ACTUAL, PREDICTION
from panelcast.functions.sql import as_column

# Added to the denominator of the audit's WMAPE.
WMAPE_EPSILON = 0.0001

# Report labels: the direction of the bias, and the value segments from lowest to highest.
OVERESTIMATES = "Superestima (Otimista)"
UNDERESTIMATES = "Subestima (Pessimista)"
INACTIVE = "Inativos (Zero)"
SMALL = "Pequenos"
MEDIUM = "Médios"
TOP_DECILE = "Baleias (Top 10%)"

# Quantiles for the upper bound of the small segment and the lower bound of the top-decile segment.
SEGMENT_QUANTILES = {"p50": 0.5, "p90": 0.9}


@dataclass(frozen=True)
class Bands:
    """Contract value buckets. Lower edges are exclusive, and the last band has no upper bound."""

    lower_edges: tuple[float, ...] = (0, 10_000, 50_000, 200_000, 1_000_000)
    labels: tuple[str, ...] = ("0-10k", "10k-50k", "50k-200k", "200k-1M", "1M+")

    def __post_init__(self) -> None:
        if len(self.lower_edges) != len(self.labels) or list(
            self.lower_edges
        ) != sorted(set(self.lower_edges)):
            raise ValueError("Bands need rising lower edges and one label for each")

    def number(self, value: Column | str) -> Column:
        """Return the value's 1-based band number, or null if it is at or below the first edge."""
        value = as_column(value)
        band = F.lit(None).cast("int")
        for band_number, edge in enumerate(self.lower_edges, start=1):
            band = F.when(value > edge, band_number).otherwise(band)
        return band

    def label(self, band_number: Column | str) -> Column:
        """Return the label for a band number, or null if there is no such band."""
        return F.get(F.lit(list(self.labels)), as_column(band_number) - 1)


def value_segment(
    small_threshold: Column | str, top_decile_threshold: Column | str
) -> Column:
    """Classify the actual value as inactive, small, medium or top decile."""
    actual = F.col(ACTUAL)
    return (
        F.when(actual <= 0, INACTIVE)
        .when(actual <= as_column(small_threshold), SMALL)
        .when(actual > as_column(top_decile_threshold), TOP_DECILE)
        .otherwise(MEDIUM)
    )


def threshold_side(threshold: float) -> Column:
    """Label the actual value as 'below' or 'above' the threshold, or null if they are equal."""
    return F.when(F.col(ACTUAL) < threshold, "below").when(
        F.col(ACTUAL) > threshold, "above"
    )


def residual(prediction: Column | str = PREDICTION) -> Column:
    """Return the per-row residual: actual minus prediction."""
    return F.col(ACTUAL) - as_column(prediction)


def absolute_error(prediction: Column | str = PREDICTION) -> Column:
    """Return the absolute value of the per-row residual."""
    return F.abs(residual(prediction))


def percentage_error() -> Column:
    """Return the per-row absolute error as a percentage of the actual. The result has the sign of the actual."""
    return F.try_divide(100 * absolute_error(), ACTUAL)


def mae(prediction: Column | str = PREDICTION) -> Column:
    """Return the mean absolute error."""
    return F.avg(absolute_error(prediction))


def mse() -> Column:
    """Return the mean squared error."""
    error = residual()
    return F.avg(error * error)


def rmse() -> Column:
    """Return the root mean squared error."""
    return F.sqrt(mse())


def wmape_absolute() -> Column:
    """Return WMAPE relative to the sum of absolute actuals. It is defined even if every actual is zero."""
    return F.sum(absolute_error()) / (F.sum(F.abs(ACTUAL)) + WMAPE_EPSILON)


def wmape_signed(prediction: Column | str = PREDICTION) -> Column:
    """Return WMAPE relative to the signed sum of actuals."""
    return F.try_divide(F.sum(absolute_error(prediction)), F.sum(ACTUAL))


def bias() -> Column:
    """Return the mean of prediction minus actual, which has the opposite sign to the mean residual."""
    return F.avg(F.col(PREDICTION) - F.col(ACTUAL))


def bias_share() -> Column:
    """Return the bias as a fraction of the mean actual."""
    return F.try_divide(bias(), F.avg(ACTUAL))


def bias_label() -> Column:
    """Return the report label for the direction of the bias. Zero bias counts as an underestimate."""
    mean_bias = bias()
    return F.when(mean_bias > 0, OVERESTIMATES).when(mean_bias <= 0, UNDERESTIMATES)


def r2(mean_squared_error: Column, variance: Column, is_constant: Column) -> Column:
    """Return the coefficient of determination. Constant actuals score 1 if predicted exactly, otherwise 0."""
    is_perfect_fit = (mean_squared_error == 0).cast("double")
    return F.when(is_constant, is_perfect_fit).otherwise(
        1 - F.try_divide(mean_squared_error, variance)
    )
