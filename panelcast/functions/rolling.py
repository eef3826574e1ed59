"""Spark SQL expression builders for lag and rolling-window features of a time series.

A *shift* is the lag in time steps, and a *width* is the size of the rolling window that ends at that lag.
Features are built in successive projections: first a lag per shift and a few aggregates per shift and width,
each evaluated once, then the named features derived from them. The mean of an incomplete window is null.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

# Feature name prefixes, in output order.
LEVEL = "valor_total"
VOLATILITY = "volatilidade"
RATIO = "ratio"
VARIATION = "coef"
FREQUENCY = "frequencia"
ACTIVE_COUNT = "flag"
STATISTICS = (LEVEL, VOLATILITY, RATIO, VARIATION, FREQUENCY, ACTIVE_COUNT)

# Added to the denominators of the ratio and the coefficient of variation.
RATIO_EPSILON = 0.01

STEP = "_step"


@dataclass(frozen=True)
class RollingFeatures:
    """Specification of the lags and rolling statistics to derive from a series.

    Each shift produces the lagged value, and each combination of shift and width produces:

    * ``LEVEL`` and ``VOLATILITY``: mean and sample standard deviation, null unless the window is complete;
    * ``RATIO``: the mean divided by the lagged value;
    * ``VARIATION``: the coefficient of variation (standard deviation divided by the mean);
    * ``ACTIVE_COUNT``: the count of positive values, null if the window starts before the series;
    * ``FREQUENCY``: the same count, but defined as soon as the series has ``width`` steps.
    """

    shifts: tuple[int, ...] = (1, 12)
    widths: tuple[int, ...] = (3, 6, 12)
    statistics: tuple[str, ...] = STATISTICS

    def __post_init__(self) -> None:
        if not self.shifts or min((*self.shifts, *self.widths)) < 1:
            raise ValueError(
                "Shifts and widths must be at least 1, or a feature would see its own step"
            )
        if unknown := set(self.statistics) - set(STATISTICS):
            raise ValueError(f"Unknown statistics: {sorted(unknown)}")

    @property
    def reach(self) -> int:
        """The maximum lookback of any feature, in steps."""
        return max(self.shifts) + max(self.widths, default=1) - 1

    def names(self, series: str) -> list[str]:
        """Return the feature names for a series, in output order."""
        return list(self.derived(series))

    def over_rows(self, value: str, window: str) -> list[dict[str, str]]:
        """Return the lag and aggregate projections for a dense series, partitioned and ordered by ``window``.

        The series must have one row per step. Spark recomputes a sliding window for every row, so each width
        is aggregated only for the smallest shift, and the other shifts reuse those aggregates through ``lag``.
        """
        min_shift, *other_shifts = sorted(set(self.shifts))
        exprs = {
            f"_lag_{shift}": f"lag({value}, {shift}) OVER ({window})"
            for shift in self.shifts
        }
        exprs[STEP] = f"row_number() OVER ({window})"
        lagged_exprs = {}
        for width in self.widths:
            frame = _window_frame(window, "ROWS", min_shift, width)
            aggregates = {
                "mean": f"IF(count({value}) {frame} = {width}, sum({value}) {frame} / {width}, NULL)",
                "deviation": f"stddev_samp({value}) {frame}",
                "positives": f"count_if({value} > 0) {frame}",
            }
            for name, aggregate in aggregates.items():
                exprs[f"_{name}_{min_shift}_{width}"] = aggregate
                for shift in other_shifts:
                    lagged = f"lag(_{name}_{min_shift}_{width}, {shift - min_shift}) OVER ({window})"
                    lagged_exprs[f"_{name}_{shift}_{width}"] = lagged
        return [exprs, lagged_exprs]

    def over_calendar(self, value: str, partition_by: str) -> list[dict[str, str]]:
        """Return the lag and aggregate projection for a sparse series, treating missing steps as zero.

        The input must have a 1-based ``STEP`` column and at most one non-null value per step.
        """
        window = f"PARTITION BY {partition_by} ORDER BY {STEP}"
        exprs = {}
        for shift in self.shifts:
            frame = _window_frame(window, "RANGE", shift, 1)
            exprs[f"_lag_{shift}"] = (
                f"IF({STEP} > {shift}, coalesce(sum({value}) {frame}, 0D), NULL)"
            )
        for shift, width in product(self.shifts, self.widths):
            frame = _window_frame(window, "RANGE", shift, width)
            count = f"count({value}) {frame}"
            mean = f"avg({value}) {frame}"
            m2 = f"{count} * (var_pop({value}) {frame} + ({width} - {count}) / {width} * power({mean}, 2))"
            total = f"coalesce(sum({value}) {frame}, 0D)"
            exprs |= {
                f"_mean_{shift}_{width}": f"IF({STEP} >= {shift + width}, {total} / {width}, NULL)",
                f"_deviation_{shift}_{width}": f"sqrt(try_divide(coalesce({m2}, 0D), {width - 1}))",
                f"_positives_{shift}_{width}": f"count_if({value} > 0) {frame}",
            }
        return [exprs]

    def over_lookback(self, value: str, offset: str, step: str) -> dict[str, str]:
        """Return the lags and window statistics as group aggregates over one row per preceding step.

        ``offset`` is a row's distance from the current step (1 for the previous step), and ``step`` is an
        aggregate for the current 1-based step number. Values before the start of the series must be zero.
        """
        exprs = {STEP: step}
        for shift in self.shifts:
            exprs[f"_lag_{shift}"] = (
                f"IF({step} > {shift}, max(IF({offset} = {shift}, {value}, NULL)), NULL)"
            )
        for shift, width in product(self.shifts, self.widths):
            window_value = (
                f"IF({offset} BETWEEN {shift} AND {shift + width - 1}, {value}, NULL)"
            )
            exprs |= {
                f"_mean_{shift}_{width}": f"IF({step} >= {shift + width}, sum({window_value}) / {width}, NULL)",
                f"_deviation_{shift}_{width}": f"stddev_samp({window_value})",
                f"_positives_{shift}_{width}": f"count_if({window_value} > 0)",
            }
        return exprs

    def derived(self, series: str) -> dict[str, str]:
        """Map each feature name of a series to its expression over the lag and aggregate columns."""
        features = {}
        for shift in self.shifts:
            features[f"{LEVEL}_{series}_shift_{shift}"] = f"_lag_{shift}"
            for width in self.widths:
                mean = f"_mean_{shift}_{width}"
                stddev = f"IF({mean} IS NULL, NULL, _deviation_{shift}_{width})"
                positive_count = f"int(coalesce(_positives_{shift}_{width}, 0))"
                statistics = {
                    LEVEL: mean,
                    VOLATILITY: stddev,
                    RATIO: f"try_divide({mean}, _lag_{shift} + {RATIO_EPSILON}D)",
                    VARIATION: f"try_divide({stddev}, {mean} + {RATIO_EPSILON}D)",
                    FREQUENCY: f"IF({STEP} >= {width}, {positive_count}, NULL)",
                    ACTIVE_COUNT: f"IF({STEP} >= {shift + width}, {positive_count}, NULL)",
                }
                for statistic in self.statistics:
                    features[f"{statistic}_{series}_shift_{shift}_rolling_{width}"] = (
                        statistics[statistic]
                    )
        return features


def _window_frame(window: str, frame_type: str, shift: int, width: int) -> str:
    return f"OVER ({window} {frame_type} BETWEEN {shift + width - 1} PRECEDING AND {shift} PRECEDING)"
