"""Forecast configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from panelcast.columns import CATEGORY, MONTH, ROW_ID, VALUE
from panelcast.functions.rolling import RollingFeatures
from panelcast.ml.roles import ColumnRoles
from panelcast.operators.periods import Period

# Sort orders for the holdout split and cross-validation folds. With SERIES_ORDER the holdout mostly
# tests on unseen categories; with TIME_ORDER, on unseen months.
SERIES_ORDER = (CATEGORY, MONTH, ROW_ID)
TIME_ORDER = (MONTH, ROW_ID)


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for the target, features, dataset splits and prediction calibration.

    Attributes:
        features: The lag and rolling-window features computed for each series.
        excluded: Months used to compute features but excluded from modelling. Defaults to the first year,
            whose 12-month lags are all missing.
        out_of_time_offset: The number of months before the latest one that are also in the out-of-time set.
        holdout_share: The fraction of the remaining rows, from the end of ``row_order``, held out for the audit.
        row_order: ``SERIES_ORDER`` or ``TIME_ORDER``.
        folds: The number of expanding-window cross-validation folds.
        gap: The number of rows skipped between a fold's training and validation sets.
        factor: The calibration multiplier for predictions, to adjust for a market decline after the training period.
        roles: The modelling role of each contract column.
        target: The source column to predict. Jobs rename it to ``amount``.
        series: The series keys. Features are derived from monthly target totals, in a separate panel per key.
    """

    features: RollingFeatures = RollingFeatures()
    excluded: Period = Period(date(2020, 1, 1), date(2020, 12, 31))
    out_of_time_offset: int = 3
    holdout_share: float = 0.2
    row_order: tuple[str, ...] = SERIES_ORDER
    folds: int = 3
    gap: int = 0
    factor: float = 0.79
    roles: ColumnRoles = ColumnRoles()
    target: str = VALUE
    series: tuple[str, ...] = (CATEGORY,)

    def __post_init__(self) -> None:
        if not 0 <= self.holdout_share < 1 or self.out_of_time_offset < 0:
            raise ValueError(
                "The holdout share must lie from 0 to below 1, and the offset must not be negative"
            )
        if len(self.row_order) < 2 or self.row_order[-1] != ROW_ID:
            raise ValueError(
                f"A row order needs at least one coarse column and must end in {ROW_ID}"
            )
        if not self.series or self.target in self.series:
            raise ValueError(
                "There must be at least one series key, and the target cannot be one"
            )


DEFAULT_SETTINGS = ForecastSettings()
