"""Target leakage and drift checks for model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import MONTH
from panelcast.functions.dates import date_literal
from panelcast.functions.numbers import (
    moment_aggregates,
    pooled_variance,
    weighted_mean,
)
from panelcast.functions.sql import alias_expressions, quoted
from panelcast.operators.reshaping import (
    COLUMN,
    VALUE,
    unpivot_columns,
    merge_column_summaries,
    aggregate_per_column,
    aggregate_per_value,
    union_all,
)
from panelcast.operators.temporal import FeatureHistory

# An R-squared above this threshold suggests target leakage.
LEAKAGE_R2_THRESHOLD = 0.98


def compute_univariate_r2(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    threshold: float = LEAKAGE_R2_THRESHOLD,
) -> DataFrame:
    """Compute each column's univariate R-squared against the target, and set ``alarm`` if it exceeds ``threshold``.

    Numeric columns use a linear fit; categorical columns use the target mean per category.
    """
    labelled_df = df.dropna(subset=target_col)
    target_sql = quoted(target_col)
    results = []
    if categorical_cols:
        categorical_r2 = f"try_divide({pooled_variance('n', 'mean')}, {pooled_variance('n', 'mean', 'spread')})"
        results.append(
            merge_column_summaries(
                aggregate_per_value(
                    labelled_df,
                    categorical_cols,
                    [target_col],
                    **moment_aggregates(target_sql),
                ),
                categorical_cols,
                used_rows="coalesce(sum(n), 0)",
                r2=f"IF(min(low) < max(high), {categorical_r2}, NULL)",
            )
        )
    if numeric_cols:
        paired_target = f"IF({{0}} IS NULL, NULL, {target_sql})"
        both_vary = (
            f"min({{0}}) < max({{0}}) AND min({paired_target}) < max({paired_target})"
        )
        linear_r2 = f"IF({both_vary}, regr_r2({target_sql}, {{0}}), NULL)"
        results.append(
            aggregate_per_column(
                labelled_df, numeric_cols, used_rows="count({0})", r2=linear_r2
            )
        )
    return union_all(results).withColumn(
        "alarm", F.coalesce(F.col("r2") > threshold, F.lit(False))
    )


def compute_drift(
    df: DataFrame, target_col: str, history: FeatureHistory, cutoff: date | None
) -> DataFrame:
    """Compute the mean shift of the target and each feature across the cutoff, in pre-cutoff standard deviations.

    All rows are weighted equally, but are pre-aggregated to one summary per panel cell.
    """
    moments = moment_aggregates(quoted(target_col))
    columns = [target_col, *history.features]
    cell_stats = (
        df.dropna(subset=MONTH)
        .groupBy(*history.keys)
        .agg(*alias_expressions(rows="count(1)", **moments))
    )
    cell_stats = history.attach(cell_stats).withColumn(
        "is_late", F.col(MONTH) >= date_literal(cutoff)
    )

    # The target (column 0) uses its aggregated moments. Features are constant within a cell, so have zero variance.
    feature_moments = {
        "n": "rows",
        "mean": VALUE,
        "spread": "0D",
        "low": VALUE,
        "high": VALUE,
    }
    summaries = (
        unpivot_columns(
            cell_stats,
            ["mean", *history.features],
            "double",
            keep=["is_late", "rows", *moments],
        )
        .filter(f"{VALUE} IS NOT NULL")
        .selectExpr(
            COLUMN,
            "is_late",
            *(
                f"IF({COLUMN} = 0, {name}, {feature_moments[name]}) AS {name}"
                for name in moments
            ),
        )
        .selectExpr(
            "*", "IF(is_late, NULL, n) AS early", "IF(is_late, n, NULL) AS late"
        )
    )
    is_constant = "min(IF(is_late, NULL, low)) = max(IF(is_late, NULL, high))"
    split_stats = merge_column_summaries(
        summaries,
        columns,
        dev_count="coalesce(sum(early), 0)",
        oot_count="coalesce(sum(late), 0)",
        dev_mean=weighted_mean("mean", "early"),
        oot_mean=weighted_mean("mean", "late"),
        dev_deviation=f"IF({is_constant}, 0D, sqrt({pooled_variance('early', 'mean', 'spread')}))",
    )
    return split_stats.selectExpr(
        "*", "try_divide(oot_mean - dev_mean, dev_deviation) AS drift"
    )
