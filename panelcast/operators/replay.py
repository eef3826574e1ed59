"""Point-in-time category features, computed from the contracts and their correction feed.

Each version adds a delta to its category and month at its ``sent_at`` and retracts the previous version.
Totals as of any timestamp are running sums of those deltas, so the panel is never rebuilt per timestamp.
Rollups with a null month show whether a category exists; rollups with a null category show whether a
month is in the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import (
    AMOUNT,
    CATEGORY,
    CONTRACTS,
    FEED_ID,
    MONTH,
    ROW_ID,
    SENT_AT,
    TOTAL,
)
from panelcast.functions.dates import (
    date_literal,
    cyclical_month,
    calendar_months_between,
    timestamp_ntz_literal,
)
from panelcast.functions.rolling import STEP, RollingFeatures
from panelcast.functions.sql import alias_expressions
from panelcast.operators.feed import SIGNED_SUM_EXPRS, SIGNED_TOTAL_EXPR
from panelcast.operators.joins import join_staged
from panelcast.operators.panel import has_keys_and_month_sql
from panelcast.operators.staging import checkpoint, stage
from panelcast.operators.temporal import with_sequence_features

_LAG_1_FEATURES = RollingFeatures(shifts=(1,), widths=())


def with_point_in_time_features(
    df: DataFrame, contracts: DataFrame, versions: DataFrame, features: RollingFeatures
) -> DataFrame:
    """Add ``has_history`` and the features of each row's category and month as of its ``sent_at``.

    The as-of panel covers the contracts with all versions sent up to that time applied, extended by one month.
    ``contracts`` and ``versions`` must be in the ``for_modelling`` format.
    """
    deltas = checkpoint(_compute_deltas(contracts, versions))
    as_of_keys = [CATEGORY, MONTH, SENT_AT]
    category = F.col(CATEGORY)
    null_category = F.lit(None).cast("string")
    cell_keys = [
        *(
            _build_cell_key(category, F.add_months(MONTH, -lag))
            for lag in range(1, features.reach + 1)
        ),
        _build_cell_key(category, date_literal(None)),
        *(
            _build_cell_key(null_category, date_literal(month))
            for month in _find_candidate_boundary_months(deltas)
        ),
    ]
    keys_df = checkpoint(
        df.filter(has_keys_and_month_sql([CATEGORY])).select(as_of_keys).distinct()
    )
    lookups = keys_df.withColumn("cell", F.explode(F.array(*cell_keys)))
    as_of_totals = lookups.join(
        _compute_running_sums(deltas, lookups), ["cell", SENT_AT]
    ).select(
        *as_of_keys,
        calendar_months_between(f"cell.{MONTH}", MONTH).alias("back"),
        *alias_expressions(
            is_own=f"cell.{CATEGORY} IS NOT NULL",
            is_filled=f"{CONTRACTS} > 0",
            total=SIGNED_TOTAL_EXPR,
        ),
    )

    calendar_lag = "IF(NOT is_own AND is_filled, back, NULL)"
    aggregates = features.over_lookback(
        f"IF(is_own, {TOTAL}, NULL)", "back", f"(max({calendar_lag}) + 1)"
    )
    exists_sql = f"bool_or(is_own AND is_filled) AND min({calendar_lag}) <= 1"
    history_df = (
        as_of_totals.groupBy(*as_of_keys)
        .agg(*alias_expressions(**aggregates, _exists=exists_sql))
        .filter(f"_exists AND {STEP} >= 1")
    )
    seasonal_cols = (
        column.alias(name) for name, column in cyclical_month(MONTH).items()
    )
    panel = history_df.select(
        *as_of_keys,
        F.lit(True).alias("has_history"),
        *seasonal_cols,
        *alias_expressions(**features.derived(CATEGORY)),
    )
    return join_staged(df, stage(panel), as_of_keys).fillna(False, "has_history")


def _build_cell_key(category: Column, month: Column) -> Column:
    return F.struct(category.alias(CATEGORY), month.alias(MONTH))


def _sum_deltas(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in SIGNED_SUM_EXPRS)
    )


def _compute_deltas(contracts: DataFrame, versions: DataFrame) -> DataFrame:
    """Sum ``SIGNED_SUM_EXPRS`` per ``cell`` and ``sent_at``. Stored contracts are timestamped ``datetime.min``."""
    payload = F.struct(CATEGORY, MONTH, AMOUNT)
    baseline = contracts.select(
        ROW_ID,
        timestamp_ntz_literal(datetime.min).alias(SENT_AT),
        payload.alias("content"),
    )
    updates = stage(
        versions.groupBy(ROW_ID, SENT_AT).agg(
            F.max_by(payload, FEED_ID).alias("content")
        )
    )
    version_history = checkpoint(
        baseline.join(updates.only(ROW_ID).for_join(), ROW_ID, "left_semi").union(
            updates.frame
        )
    )
    lagged_df = with_sequence_features(
        version_history, ROW_ID, [SENT_AT], _LAG_1_FEATURES, "content"
    )

    additions = baseline.union(updates.frame).selectExpr(
        SENT_AT, "content.*", "1 AS sign"
    )
    retractions = lagged_df.selectExpr(
        SENT_AT, f"{_LAG_1_FEATURES.names(ROW_ID)[0]}.*", "-1 AS sign"
    )
    signed_df = (
        additions.union(retractions)
        .filter(has_keys_and_month_sql([CATEGORY]))
        .select("*", *alias_expressions(**SIGNED_SUM_EXPRS))
    )
    category = F.col(CATEGORY)
    month = F.col(MONTH)
    null = F.lit(None)
    cell_keys = F.array(
        _build_cell_key(category, month),
        _build_cell_key(category, null),
        _build_cell_key(null, month),
    )
    return _sum_deltas(
        _sum_deltas(signed_df, [CATEGORY, MONTH, SENT_AT]).withColumn(
            "cell", F.explode(cell_keys)
        ),
        ["cell", SENT_AT],
    )


def _find_candidate_boundary_months(deltas: DataFrame) -> list[date]:
    """Return the months that could start or end the calendar, excluding any between two that are never empty."""
    baseline_count = F.when(
        F.col(SENT_AT) == timestamp_ntz_literal(datetime.min), F.col(CONTRACTS)
    )
    count_lower_bound = F.sum(F.coalesce(baseline_count, F.least(CONTRACTS, F.lit(0))))
    min_counts = dict(
        deltas.filter(f"cell.{CATEGORY} IS NULL")
        .groupBy(f"cell.{MONTH}")
        .agg(count_lower_bound)
        .collect()
    )
    never_empty = [month for month, min_count in min_counts.items() if min_count > 0]
    return [
        month
        for month in min_counts
        if not never_empty or not min(never_empty) < month < max(never_empty)
    ]


def _compute_running_sums(deltas: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute each cell's running sums at every delta or lookup timestamp, partitioning by hour to limit skew."""
    events = deltas.unionByName(
        lookups.select("cell", SENT_AT), allowMissingColumns=True
    )
    hour = F.struct(F.col(SENT_AT).cast("date"), F.hour(SENT_AT))
    increments = checkpoint(
        _sum_deltas(events, ["cell", SENT_AT]).withColumn("hour", hour)
    )

    def sum_over_window(df: DataFrame, window: Window) -> DataFrame:
        return df.withColumns(
            {name: F.sum(name).over(window) for name in SIGNED_SUM_EXPRS}
        )

    preceding_hours = (
        Window.partitionBy("cell")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each hour's opening balance has a null timestamp, so it sorts before that hour's increments.
    opening_balances = sum_over_window(
        _sum_deltas(increments, ["cell", "hour"]), preceding_hours
    )
    combined_df = increments.unionByName(opening_balances, allowMissingColumns=True)
    return sum_over_window(
        combined_df, Window.partitionBy("cell", "hour").orderBy(SENT_AT)
    ).drop("hour")
