"""SQL expression builders for non-finite values and for moments that can be merged across pre-aggregated groups.

``spread`` is the sum of squared deviations from the mean (M2). A *co-moment* is the sum of products of two
columns' deviations.
"""

from __future__ import annotations

from panelcast.functions.sql import double

_INFINITY = double(float("inf"))


def is_finite(value: str) -> str:
    """Return a finiteness predicate that supports Parquet pushdown. Spark orders NaN above infinity."""
    return f"({value} > -{_INFINITY} AND {value} < {_INFINITY})"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < {_INFINITY}, {value}, NULL)"


def moment_aggregates(value: str) -> dict[str, str]:
    """Return the ``n``, ``mean``, ``spread``, ``low`` and ``high`` aggregates of a group's non-null values."""
    return {
        "n": f"count({value})",
        "mean": f"avg({value})",
        "spread": f"var_pop({value}) * count({value})",
        "low": f"min({value})",
        "high": f"max({value})",
    }


def weighted_mean(value: str, weight: str) -> str:
    """Return the weighted mean of the non-null values."""
    return (
        f"try_divide(sum({weight} * {value}), sum(IF({value} IS NULL, NULL, {weight})))"
    )


def weighted_comoment(x: str, y: str, weight: str) -> str:
    """Return the weighted co-moment, computed in one pass without subtracting sums of squares.

    The weighted deviations of ``x`` sum to zero, so ``y`` can be centred on any constant.
    Centring it on its unweighted mean leaves two sums that ``regr_sxy`` computes in a numerically stable way.
    """
    return (
        f"(regr_sxy({weight} * {x}, {y})"
        f" - {weighted_mean(x, weight)} * regr_sxy(double({weight}), {y}))"
    )


def pooled_variance(count: str, mean: str, m2: str = "0") -> str:
    """Return the overall population variance from each group's count, mean and sum of squared deviations."""
    has_values = f"{count} > 0 AND {mean} IS NOT NULL"
    total_m2 = f"sum(IF({has_values}, {m2}, NULL)) + abs({weighted_comoment(mean, mean, count)})"
    return f"try_divide({total_m2}, sum(IF({has_values}, {count}, NULL)))"
