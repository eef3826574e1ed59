"""Data profiling before modelling: null counts, key uniqueness, top groups and value distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import MONTH
from panelcast.functions.dates import calendar_months_between
from panelcast.functions.sql import alias_expressions, quoted
from panelcast.operators.joins import join_staged
from panelcast.operators.quantiles import (
    GROUP_WEIGHT,
    interpolate_quantile_sql,
    build_quantile_rank_exprs,
    find_values_at_ranks,
)
from panelcast.operators.reshaping import (
    merge_column_summaries,
    aggregate_per_column,
    aggregate_per_value,
)
from panelcast.operators.staging import stage

# The 97.5th percentile of the standard normal distribution, with the conventional rounding.
Z_95 = 1.96
# Approximate percentiles have a relative rank error of 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def count_nulls(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count the nulls in each column. ``weight`` is the count column of pre-aggregated input."""
    row_weight = quoted(weight) if weight else "1"
    return aggregate_per_column(
        df, columns, null_count=f"coalesce(sum(IF({{0}} IS NULL, {row_weight}, 0)), 0)"
    )


def count_nulls_by_month(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Count the total ``rows`` and the ``nulls`` in ``column`` per month. Rows with a null month are skipped."""
    row_weight = quoted(weight) if weight else "1"
    counts = alias_expressions(
        rows=f"sum({row_weight})",
        nulls=f"sum(IF({quoted(column)} IS NULL, {row_weight}, 0))",
    )
    return df.dropna(subset=MONTH).groupBy(MONTH).agg(*counts)


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return the null count and the exact number of distinct non-null values for every column."""
    return merge_column_summaries(
        aggregate_per_value(df, df.columns, rows="count(1)"),
        df.columns,
        null_count="sum(IF(is_null, rows, 0))",
        distinct_count="count_if(NOT is_null)",
        is_constant="count_if(NOT is_null) <= 1",
    )


def summarize_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate keys. Nulls are treated as equal."""
    key_counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_size"))
    return key_counts.selectExpr(
        "count(1) AS distinct_keys",
        "count_if(_size > 1) AS repeated_keys",
        "coalesce(sum(_size - 1), 0) AS surplus_rows",
        "coalesce(max(_size), 0) AS largest_group",
        "count_if(_size > 1) = 0 AS is_unique",
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with the number of duplicate rows if the keys are not unique."""
    if duplicate_count := summarize_duplicate_keys(df, keys).first()["surplus_rows"]:
        raise ValueError(
            f"{duplicate_count} surplus rows repeat a key of ({', '.join(keys)})"
        )


def get_top_groups(df: DataFrame, key: str, value: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` non-null keys by ``group_total``, the sum of ``value``, in descending order."""
    total = F.coalesce(F.sum(value), F.lit(0.0)).alias("group_total")
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(total)
        .orderBy(F.desc("group_total"), key)
        .limit(n)
    )


def filter_to_top_groups(df: DataFrame, key: str, value: str, n: int = 3) -> DataFrame:
    """Keep the rows of the top ``n`` groups and add ``group_rank`` and ``group_total``. The key filter is pushed down."""
    top_groups = get_top_groups(df, key, value, n).collect()
    keys = [row[key] for row in top_groups]
    totals = [row["group_total"] for row in top_groups]
    rank = F.array_position(
        F.lit(keys).cast(f"array<{dict(df.dtypes)[key]}>"), F.col(key)
    ).cast("int")
    total = F.get(F.lit(totals).cast("array<double>"), rank - 1)
    return df.filter(F.col(key).isin(keys)).withColumns(
        {"group_rank": rank, "group_total": total}
    )


def compute_mean_with_interval(
    df: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Compute the mean of each group's non-null values, with a normal-approximation 95% confidence interval."""
    aggs = alias_expressions(
        amounts="count(1)",
        mean_amount=f"avg({quoted(value)})",
        deviation=f"stddev({quoted(value)})",
    )
    means = df.dropna(subset=value).groupBy(*by).agg(*aggs)
    margin = f"{Z_95}D * deviation / sqrt(amounts)"
    return means.selectExpr(
        "*", f"mean_amount - {margin} AS ci_low", f"mean_amount + {margin} AS ci_high"
    )


def summarize_distribution(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Summarize each group's distribution: fraction of zeros, exact percentiles and the top decile's share of the sum."""
    non_null_df = df.dropna(subset=value)
    amount = quoted(value)
    top_decile_rank = f"{GROUP_WEIGHT} + 1 - ({GROUP_WEIGHT} + 9) DIV 10"
    ranks = (
        build_quantile_rank_exprs("p50", 0.5)
        | build_quantile_rank_exprs("p90", 0.9)
        | {"top_floor": top_decile_rank}
    )
    percentiles = alias_expressions(
        p50=interpolate_quantile_sql("p50", 0.5),
        p90=interpolate_quantile_sql("p90", 0.9),
    )
    thresholds = stage(
        find_values_at_ranks(non_null_df, by, value, ranks).select(
            *by, *percentiles, "top_floor"
        )
    )
    # Each top-decile value is the decile's minimum plus an excess, and no value outside the decile exceeds that minimum.
    top_decile_sum = f"((count(1) + 9) DIV 10) * max(top_floor) + sum(greatest({amount} - top_floor, 0))"
    aggs = alias_expressions(
        amounts="count(1)",
        zero_share=f"count_if({amount} = 0) / count(1)",
        negatives=f"count_if({amount} < 0)",
        mean_amount=f"avg({amount})",
        p50="max(p50)",
        p90="max(p90)",
        max_amount=f"max({amount})",
        top_tenth_share=f"try_divide({top_decile_sum}, sum({amount}))",
    )
    return join_staged(non_null_df, thresholds, by).groupBy(*by).agg(*aggs)


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null and null counts and its approximate median in a single pass."""
    return aggregate_per_column(
        df,
        columns,
        value_count="count({0})",
        missing_count="count_if({0} IS NULL)",
        approx_median=f"percentile_approx(double({{0}}), 0.5, {PERCENTILE_ACCURACY})",
    )


def estimate_panel_sizes(
    df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Estimate the number of series and the dense panel's row count for each candidate series key."""
    observed_period = f"IF({{0}} IS NULL, NULL, {quoted(period_col)})"
    # The HLL sketch ignores empty strings, so hash the values first.
    sketch = f"hll_sketch_agg(IF({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_REGISTER_BITS})"
    key_stats = aggregate_per_column(
        df.filter(F.col(period_col).isNotNull()),
        keys,
        contracts="count({0})",
        first_day=f"date(min({observed_period}))",
        last_day=f"date(max({observed_period}))",
        approx_series=f"hll_sketch_estimate({sketch})",
    )
    months = F.coalesce(calendar_months_between("first_day", "last_day") + 1, F.lit(0))
    return key_stats.select(
        F.col("column_name").alias("key_column"),
        "contracts",
        months.alias("calendar_months"),
        "approx_series",
        (F.col("approx_series") * months).alias("approx_panel_rows"),
    )
