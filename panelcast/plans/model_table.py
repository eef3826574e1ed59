"""The modelling dataset shared by all exploration and training jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    ACTUAL,
    AMOUNT,
    CONTRACTS,
    MONTH,
    PERIOD,
    ROW_ID,
    SPLIT,
    TOTAL,
)
from panelcast.functions.dates import date_literal, shift_month
from panelcast.functions.rolling import RollingFeatures
from panelcast.functions.sql import quoted
from panelcast.ml.forecaster import Forecaster
from panelcast.ml.training import Candidate
from panelcast.operators.panel import (
    MonthlySeries,
    aggregate_cell_totals,
    has_keys_and_month_sql,
)
from panelcast.operators.periods import (
    exclude_period,
    exclusion_audit,
    report_exclusions,
)
from panelcast.operators.profiling import require_unique
from panelcast.operators.quantiles import build_bracket_aggregates
from panelcast.operators.splits import TRAIN, label_splits, build_split_predicates
from panelcast.operators.staging import StagedFrame, stage
from panelcast.operators.temporal import FeatureHistory
from panelcast.session import run_concurrently
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import for_modelling, read_stored_contracts


def is_training_row() -> Column:
    """Return a predicate for train rows with a non-negative amount, as Tweedie and log-target models require."""
    return (F.col(SPLIT) == TRAIN) & (F.col(AMOUNT) >= 0)


class ModelTable:
    """The modelled contracts with their feature history and train, test and out-of-time splits.

    A single scan aggregates contract counts and totals per series and month. The features, the out-of-time
    cutoff and the excluded row count are all derived from these aggregates (cells). The contracts themselves
    remain a narrow scan with no shuffle, and are joined to their features only when a job needs both.

    Attributes:
        rows: The contracts outside the excluded period, without features.
        all_cells: Count and total grouped by series keys and month, including the excluded period and nulls.
        cells: ``all_cells`` without the excluded period.
        series: Monthly totals for each series key. Includes the excluded period, because later lags depend on it.
        cut: The first out-of-time month.
    """

    def __init__(
        self, contracts: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = contracts.sparkSession
        self.settings = settings
        self._excluded = settings.excluded.whole_months()
        month_exprs = (
            f"IF({quoted(key)} IS NULL, NULL, {MONTH})" for key in settings.series
        )
        staged = stage(
            aggregate_cell_totals(
                contracts, settings.series, **build_bracket_aggregates(ROW_ID)
            ),
            spans=f"array({', '.join(f'array(min({expr}), max({expr}))' for expr in month_exprs)})",
            last_modelled=F.max(F.when(self._excluded.misses(MONTH), F.col(MONTH))),
        )
        spans = staged.measures["spans"]
        last_modelled_month = staged.measures["last_modelled"]

        def get_monthly_totals(key: str) -> StagedFrame:
            totals = staged.frame.filter(has_keys_and_month_sql([key])).select(
                key, MONTH, CONTRACTS, TOTAL
            )
            if len(settings.series) > 1:
                totals = totals.groupBy(key, MONTH).agg(
                    *(F.sum(name).alias(name) for name in (CONTRACTS, TOTAL))
                )
            return replace(staged, frame=totals)

        self.rows = exclude_period(contracts, PERIOD, self._excluded)
        self.all_cells = staged.for_grouping()
        self.cells = exclude_period(self.all_cells, MONTH, self._excluded)
        self.series = [
            MonthlySeries(get_monthly_totals(key), (key,), *span)
            for key, span in zip(settings.series, spans)
        ]
        self.cut: date | None = last_modelled_month and shift_month(
            last_modelled_month, -settings.out_of_time_offset
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: ForecastSettings = DEFAULT_SETTINGS,
    ) -> ModelTable:
        """Load the contracts from ``data_dir``. Raises an error listing any missing target, series key or code columns."""
        required_columns = [*settings.series, settings.target, *settings.roles.codes]
        return cls.of_stored(
            read_stored_contracts(spark, data_dir, required_columns), settings
        )

    @classmethod
    def of_stored(
        cls, contracts: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
    ) -> ModelTable:
        """Build a model table from contracts in their storage schema."""
        return cls(for_modelling(contracts, settings.target), settings)

    @cached_property
    def history(self) -> FeatureHistory:
        """The feature panel, extended one month past the last contract so that proposals can be scored."""
        return self.history_of(self.settings.features, months_ahead=1)

    def history_of(
        self,
        feature_spec: RollingFeatures,
        months_ahead: int = 0,
        family: str = "",
        rows: DataFrame | None = None,
    ) -> FeatureHistory:
        """Build a panel for ``feature_spec``. With multiple series keys it covers ``rows``, by default the contracts."""
        tasks = (
            partial(FeatureHistory.of, series, feature_spec, months_ahead, family)
            for series in self.series
        )
        first, *others = run_concurrently(self.spark, *tasks)
        return (
            FeatureHistory.side_by_side(
                [first, *others], self.all_cells if rows is None else rows
            )
            if others
            else first
        )

    def history_for(
        self, forecaster: Forecaster, rows: DataFrame | None = None
    ) -> FeatureHistory:
        """Return the panel for scoring ``rows``, using the forecaster's lags and windows instead of the configured ones."""
        feature_spec = forecaster.preparation.recipe
        series_keys = forecaster.preparation.series
        if (forecaster.target, series_keys) != (
            self.settings.target,
            self.settings.series,
        ):
            raise ValueError(
                f"The model needs settings with the target {forecaster.target} and the series {series_keys}"
            )
        if feature_spec == self.settings.features and (
            rows is None or len(series_keys) == 1
        ):
            return self.history
        return self.history_of(feature_spec, months_ahead=1, rows=rows)

    @property
    def input_columns(self) -> list[str]:
        """The source columns required to score a row."""
        roles = self.settings.roles
        return list(
            dict.fromkeys(
                [
                    PERIOD,
                    *self.settings.series,
                    *roles.categorical(self.rows.columns),
                    *roles.codes,
                ]
            )
        )

    @cached_property
    def splits(self) -> dict[str, Column]:
        """Filter predicates keyed by split name."""
        row_order = self.settings.row_order
        holdout_share = self.settings.holdout_share
        development_cells = self.cells.filter(F.col(MONTH) < date_literal(self.cut))
        return build_split_predicates(
            self.rows, PERIOD, self.cut, row_order, holdout_share, development_cells
        )

    def split_rows(self, *split_names: str) -> DataFrame:
        """Return the rows of the given splits (all by default) with a ``split`` column."""
        return label_splits(
            self.rows, {name: self.splits[name] for name in split_names or self.splits}
        )

    def training_rows(self) -> DataFrame:
        """Return the training rows. The feature history is built concurrently, since every model also needs it."""
        _, rows = run_concurrently(
            self.spark, lambda: self.history, lambda: self.split_rows(TRAIN)
        )
        return rows.filter(is_training_row())

    def fit(self, candidate: Candidate, progress_dir: str | None = None) -> Forecaster:
        """Fit the candidate and its preprocessor on the training rows. A long fit resumes from ``progress_dir``."""
        forecaster = Forecaster.fit(
            self.training_rows(),
            self.history,
            self.settings.roles,
            candidate,
            progress_dir,
        )
        return replace(
            forecaster, factor=self.settings.factor, target=self.settings.target
        )

    def score(self, forecaster: Forecaster, *split_names: str) -> DataFrame:
        """Score the given splits (all by default), returning rows with ``actual``, ``prediction`` and ``calibrated``."""
        is_in_sample = (
            is_training_row() if not split_names or TRAIN in split_names else None
        )
        scored = forecaster.score(
            self.split_rows(*split_names), self.history_for(forecaster), is_in_sample
        )
        return scored.withColumnRenamed(AMOUNT, ACTUAL)

    def with_features(self) -> DataFrame:
        """Return the wide table of all modelled contracts joined to their features."""
        attribute_columns = [
            quoted(name)
            for name in self.rows.columns
            if name not in (ROW_ID, MONTH, PERIOD)
        ]
        return self.history.attach(
            self.rows.selectExpr(ROW_ID, MONTH, *attribute_columns)
        )

    def exclusions(self) -> DataFrame:
        """Return the count and share of contracts that fall in the excluded period."""
        return exclusion_audit(self.all_cells, MONTH, self._excluded, weight=CONTRACTS)

    def check(self, output_dir: str | None = None) -> None:
        """Validate that the monthly totals are unique per series and month, and report the exclusions."""
        for series in self.series:
            require_unique(series.totals.for_grouping(), [*series.keys, MONTH])
        report_exclusions(self.exclusions(), output_dir)
