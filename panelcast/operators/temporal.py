"""Lag and rolling features for fact rows, with three implementations suited to different kinds of series.

* ``FeatureHistory``: a dense monthly panel joined back to the rows. For a few high-volume series.
* ``with_monthly_features``: the same features without a dense panel. For high-cardinality, sparse series.
* ``with_sequence_features``: lags and windows measured in rows instead of months.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import AMOUNT, MONTH, TOTAL
from panelcast.functions.dates import (
    SEASON_FEATURES,
    date_literal,
    cyclical_month,
    calendar_months_between,
)
from panelcast.functions.rolling import STEP, RollingFeatures
from panelcast.functions.sql import join_quoted_names, quoted
from panelcast.operators.joins import join_staged, split_by_hot_keys
from panelcast.operators.ordering import with_positions
from panelcast.operators.panel import (
    IS_FILLED,
    MonthlySeries,
    aggregate_cell_totals,
    has_keys_and_month_sql,
)
from panelcast.operators.staging import StagedFrame, stage
from panelcast.session import run_concurrently, get_hot_key_threshold

# Surrogate key for a panel row, i.e. one combination of series key and month.
CELL = "_cell"


def build_feature_panel(
    series: MonthlySeries, features: RollingFeatures, months_ahead: int = 0
) -> DataFrame:
    """Build the dense panel with seasonal, lag and rolling features for each month."""
    if months_ahead > min(features.shifts):
        raise ValueError("Features reach only as far ahead as the smallest shift")
    dense_df = (
        series.dense(months_ahead).drop(IS_FILLED).withColumns(cyclical_month(MONTH))
    )
    expr_layers = features.over_rows(
        TOTAL, f"PARTITION BY {join_quoted_names(series.keys)} ORDER BY {MONTH}"
    )
    return _select_derived_features(
        dense_df, dense_df.columns, expr_layers, features.derived("_".join(series.keys))
    )


@dataclass(frozen=True)
class FeatureHistory:
    """A staged feature panel for looking up features by series key and month.

    Attributes:
        keys: The join keys: the series key columns followed by the month.
        features: The feature column names.
        recipe: The lag and window configuration used to compute the features.
    """

    panel: StagedFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    recipe: RollingFeatures

    @classmethod
    def of(
        cls,
        series: MonthlySeries,
        features: RollingFeatures,
        months_ahead: int = 0,
        name_filter: str = "",
    ) -> FeatureHistory:
        """Build a history from a series, computing only the features whose name contains ``name_filter``."""
        keys = (*series.keys, MONTH)
        feature_names = tuple(
            name
            for name in (*SEASON_FEATURES, *features.names("_".join(series.keys)))
            if name_filter in name
        )
        panel = build_feature_panel(series, features, months_ahead)
        indexed_df = panel.selectExpr(
            *map(quoted, keys + feature_names),
            f"monotonically_increasing_id() AS {CELL}",
        )
        return cls(stage(indexed_df), keys, feature_names, features)

    @classmethod
    def side_by_side(
        cls, histories: Sequence[FeatureHistory], df: DataFrame
    ) -> FeatureHistory:
        """Join several histories into one, covering the key combinations in rows of ``df`` with a non-null month.

        A null or unmatched key produces nulls only for that key's features.
        """
        keys = (*(key for history in histories for key in history.keys[:-1]), MONTH)
        panel = df.select(*keys).dropna(subset=MONTH).distinct()
        for history in histories:
            panel = history.attach(panel).drop(*SEASON_FEATURES)
        feature_names = (*SEASON_FEATURES, *panel.columns[len(keys) :])
        indexed_df = panel.withColumns(
            cyclical_month(MONTH) | {CELL: F.monotonically_increasing_id()}
        )
        return cls(
            stage(indexed_df.select(*keys, *feature_names, CELL)),
            keys,
            feature_names,
            histories[0].recipe,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the features onto ``df``. They are null where the key or month is missing from the panel."""
        return join_staged(df, self.panel, self.keys).drop(CELL)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key and month exist in the panel."""
        joined_df = join_staged(df, self.panel.only(*self.keys, CELL), self.keys)
        return joined_df.selectExpr(
            f"* EXCEPT ({CELL})", f"{CELL} IS NOT NULL AS {quoted(flag_col)}"
        )


def with_monthly_features(
    df: DataFrame, key: str, features: RollingFeatures, value_col: str = AMOUNT
) -> DataFrame:
    """Add features of each key's monthly totals, treating missing months as zero.

    Regular keys need a single shuffle. Rows with hot keys are not shuffled: they are pre-aggregated
    by month and the features are joined back. Rows with a null key or month get null features.
    """
    valid_df = df.filter(has_keys_and_month_sql([key]))
    first_month, (regular_df, hot_df) = run_concurrently(
        df.sparkSession,
        lambda: valid_df.agg(F.min(MONTH)).first()[0],
        lambda: split_by_hot_keys(valid_df, [key]),
    )

    def add_calendar_features(
        input_df: DataFrame, amount_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        # Put the monthly total on only the first row of each month so the windows do not double count it.
        window_spec = f"PARTITION BY {quoted(key)} ORDER BY {STEP}"
        is_first_in_month = f"NOT (lag({STEP}) OVER ({window_spec}) <=> {STEP})"
        month_total = f"sum({quoted(amount_col)}) OVER ({window_spec} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
        indexed_df = input_df.withColumn(
            STEP, calendar_months_between(date_literal(first_month), MONTH) + 1
        )
        totals_df = indexed_df.selectExpr(
            "*", f"IF({is_first_in_month}, {month_total}, NULL) AS _month_total"
        )
        return _select_derived_features(
            totals_df,
            keep_cols,
            features.over_calendar("_month_total", quoted(key)),
            features.derived(key),
        )

    result = add_calendar_features(regular_df, value_col, df.columns)
    if hot_df is not None:
        hot_features = stage(
            add_calendar_features(
                aggregate_cell_totals(hot_df, [key], value_col), TOTAL, [key, MONTH]
            )
        )
        result = result.unionByName(join_staged(hot_df, hot_features, [key, MONTH]))
    return result.unionByName(
        df.filter(f"NOT ({has_keys_and_month_sql([key])})"), allowMissingColumns=True
    )


def with_sequence_features(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    features: RollingFeatures,
    value_col: str = AMOUNT,
) -> DataFrame:
    """Add features computed from the preceding rows of each key. Rows with a null key get null features.

    ``order_by`` must end with a unique column. Hot keys are split into consecutive chunks that run in
    separate tasks. Each chunk is prefixed with copies of the preceding rows needed for its lookback.
    """
    regular_df, hot_df = split_by_hot_keys(df.filter(F.col(key).isNotNull()), [key])
    chunked_df = regular_df.selectExpr("*", "0L AS _piece", "false AS _is_lead_in")
    if hot_df is not None:
        chunk_size = max(get_hot_key_threshold(df.sparkSession), features.reach)
        numbered_df, _ = with_positions(hot_df, [key, *order_by], "_position")
        own_chunk = f"_position DIV {chunk_size}"
        last_chunk = f"(_position + {features.reach}) DIV {chunk_size}"
        replicated_df = numbered_df.selectExpr(
            "*", f"explode(sequence({own_chunk}, {last_chunk})) AS _piece"
        )
        chunked_df = chunked_df.unionByName(
            replicated_df.selectExpr(
                "* EXCEPT (_position)", f"_piece != {own_chunk} AS _is_lead_in"
            )
        )

    order_sql = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    expr_layers = features.over_rows(
        quoted(value_col), f"PARTITION BY {quoted(key)}, _piece ORDER BY {order_sql}"
    )
    result = _select_derived_features(
        chunked_df, [*df.columns, "_is_lead_in"], expr_layers, features.derived(key)
    )
    null_key_df = df.filter(F.col(key).isNull())
    return (
        result.filter("NOT _is_lead_in")
        .drop("_is_lead_in")
        .unionByName(null_key_df, allowMissingColumns=True)
    )


def _select_derived_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    expr_layers: Sequence[Mapping[str, str]],
    feature_exprs: Mapping[str, str],
) -> DataFrame:
    for layer in expr_layers:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in layer.items()))
    return df.selectExpr(
        *map(quoted, keep_cols),
        *(f"{sql} AS {quoted(name)}" for name, sql in feature_exprs.items()),
    )
