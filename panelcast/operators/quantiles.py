"""Exact order statistics for groups of any size, without sorting or shuffling the input rows.

The first pass builds a log-scale histogram per group to locate the bucket containing each requested
rank. That bucket is the rank's *bracket*. Each later pass only considers values inside the brackets:
it splits an oversized bracket into finer buckets, or reads the result from one that fits in a single
task. Two passes are usually enough; each extra pass supports about a thousand times more rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import join_quoted_names, alias_expressions, quoted
from panelcast.operators.joins import join_staged
from panelcast.operators.staging import stage
from panelcast.session import get_hot_key_threshold

BUCKETS_PER_DOUBLING = 32
BUCKETS_PER_BRACKET = 1024

# The group's total weight. Available to rank expressions and included in the output.
GROUP_WEIGHT = "group_weight"

# Bracket columns: target ID, the target's rank within the bracket, row count, and min and max value.
TARGET = "_target"
RANK = "_rank"
ROWS = "_rows"
LOW = "_low"
HIGH = "_high"
_NUMBER = "_number"
_WEIGHT = "_weight"
_WHOLE = "_whole"


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with a column for each named quantile, linearly interpolated. Nulls are ignored.

    Args:
        weight_col: An integer frequency column giving the number of rows that each row represents.
        max_group_rows: The row count of the largest group, if measured. Groups known to fit in one task use
            Spark's ``percentile``, which needs only one pass but holds all of a group's values in memory.
    """
    if max_group_rows is not None and max_group_rows <= get_hot_key_threshold(
        df.sparkSession
    ):
        quantile_exprs = {
            name: f"percentile({_NUMBER}, {q}D, {_WEIGHT})"
            for name, q in quantiles.items()
        }
        return (
            _select_weighted_values(df, group_cols, value_col, weight_col)
            .groupBy(*group_cols)
            .agg(*alias_expressions(**quantile_exprs))
        )
    rank_exprs = {
        rank: sql
        for name, q in quantiles.items()
        for rank, sql in build_quantile_rank_exprs(name, q).items()
    }
    quantile_exprs = {
        name: interpolate_quantile_sql(name, q) for name, q in quantiles.items()
    }
    return find_values_at_ranks(
        df, group_cols, value_col, rank_exprs, weight_col
    ).select(*group_cols, *alias_expressions(**quantile_exprs))


def build_quantile_rank_exprs(name: str, q: float) -> dict[str, str]:
    """Return SQL for the ranks of the two values that quantile ``q`` lies between."""
    return {
        f"_{name}_below": f"floor({_quantile_position_sql(q)}) + 1",
        f"_{name}_above": f"ceil({_quantile_position_sql(q)}) + 1",
    }


def interpolate_quantile_sql(name: str, q: float) -> str:
    """Return SQL that interpolates quantile ``q`` between the values at the ``build_quantile_rank_exprs`` ranks."""
    lower, upper = map(quoted, build_quantile_rank_exprs(name, q))
    return f"{lower} + ({upper} - {lower}) * double({_quantile_position_sql(q)} % 1)"


def find_values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_exprs: Mapping[str, str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per group with the smallest value whose cumulative weight reaches each named rank.

    Each rank is a SQL expression over ``GROUP_WEIGHT``. Weights must be positive and default to 1 per row.
    """
    values_df = _select_weighted_values(df, group_cols, value_col, weight_col)
    # The join requires a key, so add a constant one when there are no grouping columns.
    join_keys = list(group_cols) or [_WHOLE]
    if not group_cols:
        values_df = values_df.withColumn(_WHOLE, F.isnan(_NUMBER))
    log_bucket = f"floor(log2(abs({_NUMBER})) * {BUCKETS_PER_DOUBLING})"
    stack_args = ", ".join(
        f"{index}, double({rank})" for index, rank in enumerate(rank_exprs.values())
    )
    buckets = _build_histogram(values_df, join_keys, f"signum({_NUMBER})", log_bucket)
    buckets = _with_cumulative_weight(buckets, join_keys, GROUP_WEIGHT)
    brackets = _select_rank_buckets(
        buckets.selectExpr(
            "*", f"stack({len(rank_exprs)}, {stack_args}) AS ({TARGET}, {RANK})"
        )
    )
    pivot_exprs = {
        name: f"max(IF({TARGET} = {index}, {LOW}, NULL))"
        for index, name in enumerate(rank_exprs)
    }
    return (
        _narrow_brackets(values_df, brackets, join_keys)
        .groupBy(*group_cols, GROUP_WEIGHT)
        .agg(*alias_expressions(**pivot_exprs))
    )


def resolve_brackets(
    df: DataFrame, group_cols: Sequence[str], value_col: str, brackets: DataFrame
) -> DataFrame:
    """Return the value at each bracket's rank, given brackets precomputed by another aggregation."""
    resolved_df = _narrow_brackets(
        _select_weighted_values(df, group_cols, value_col, None), brackets, group_cols
    )
    return resolved_df.selectExpr(
        TARGET, *map(quoted, group_cols), f"{LOW} AS {quoted(value_col)}"
    )


def build_bracket_aggregates(value_col: str) -> dict[str, str]:
    """Return the row count, min and max aggregates that define a bracket over ``value_col``."""
    return {
        ROWS: "count(1)",
        LOW: f"min({quoted(value_col)})",
        HIGH: f"max({quoted(value_col)})",
    }


def _quantile_position_sql(q: float) -> str:
    """Return SQL for a quantile's zero-based position, using decimal arithmetic to keep integer positions exact."""
    return f"({Decimal(str(q)):f}BD * ({GROUP_WEIGHT} - 1))"


def _select_weighted_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str | None
) -> DataFrame:
    non_null_df = df.filter(f"{quoted(value_col)} IS NOT NULL")
    weight_sql = quoted(weight_col) if weight_col else "1L"
    return non_null_df.selectExpr(
        *map(quoted, group_cols),
        f"{quoted(value_col)} AS {_NUMBER}",
        f"{weight_sql} AS {_WEIGHT}",
    )


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], *bucket_exprs: str
) -> DataFrame:
    """Compute the total weight, row count and value range of each bucket."""
    bucket_cols = {f"_bucket_{index}": sql for index, sql in enumerate(bucket_exprs)}
    aggregates = {_WEIGHT: f"sum({_WEIGHT})", **build_bracket_aggregates(_NUMBER)}
    return (
        values_df.groupBy(*keys, *alias_expressions(**bucket_cols))
        .agg(*alias_expressions(**aggregates))
        .drop(*bucket_cols)
    )


def _with_cumulative_weight(
    buckets: DataFrame, group_cols: Sequence[str], total_col: str = "_total"
) -> DataFrame:
    """Add the cumulative weight of preceding buckets, the group's total weight and a last-bucket flag."""
    window_spec = f"PARTITION BY {join_quoted_names(group_cols)} ORDER BY {LOW}"
    return buckets.selectExpr(
        "*",
        f"coalesce(sum({_WEIGHT}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _before",
        f"sum({_WEIGHT}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {total_col}",
        f"lead({LOW}) OVER ({window_spec}) IS NULL AS _is_last",
    )


def _select_rank_buckets(buckets: DataFrame) -> DataFrame:
    """Keep the bucket containing each target's rank, and make the rank relative to that bucket's start."""
    # Sums of fractional weights can differ slightly between passes, so any excess rank falls in the last bucket.
    matched_df = buckets.filter(
        f"_before < {RANK} AND ({RANK} <= _before + {_WEIGHT} OR _is_last)"
    )
    return matched_df.withColumn(RANK, F.expr(f"{RANK} - _before")).drop(
        "_before", "_total", "_is_last", _WEIGHT
    )


def _narrow_brackets(
    values_df: DataFrame, brackets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Iteratively narrow each bracket until it contains a single distinct value."""
    low, high = f"double({LOW})", f"double({HIGH})"
    is_oversized = (
        f"{ROWS} > {get_hot_key_threshold(values_df.sparkSession)} AND {low} < {high}"
    )
    sub_bucket = (
        f"floor((double({_NUMBER}) - {low}) / ({high} - {low}) * {BUCKETS_PER_BRACKET})"
    )
    bracket_keys = [name for name in brackets.columns if name not in (ROWS, LOW, HIGH)]
    while True:
        staged = stage(
            brackets,
            crowded=f"count_if({is_oversized})",
            low=f"min({LOW})",
            high=f"max({HIGH})",
        )
        candidates_df = values_df.filter(
            F.col(_NUMBER).between(staged.measures["low"], staged.measures["high"])
        )
        in_bracket_df = join_staged(candidates_df, staged, group_cols, "inner").filter(
            f"{_NUMBER} >= {LOW} AND {_NUMBER} <= {HIGH}"
        )
        buckets = _build_histogram(
            in_bracket_df, bracket_keys, f"IF({is_oversized}, {sub_bucket}, {_NUMBER})"
        ).repartition(*group_cols)
        brackets = _select_rank_buckets(
            _with_cumulative_weight(buckets, [*group_cols, TARGET])
        )
        if not staged.measures["crowded"]:
            return brackets
