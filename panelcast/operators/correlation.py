"""Pearson correlations across many columns, using pairwise-complete observations.

Forty columns produce hundreds of pairs, too many for Spark's aggregate expressions, and
``pyspark.ml.stat.Correlation`` cannot skip nulls. Instead, each Arrow batch is reduced to its moments with a
few matrix products, and Spark merges the moments per column pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.arrays import Batches, as_matrix, map_batches
from panelcast.functions.numbers import weighted_comoment, weighted_mean
from panelcast.functions.sql import alias_expressions, quoted
from panelcast.operators.temporal import FeatureHistory
from panelcast.sources.tables import create_local_frame

_MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "spread_a", "spread_b", "cospread")


def compute_pair_moments(numeric_df: DataFrame, width: int) -> DataFrame:
    """Compute the count, means, sums of squared deviations and co-moment for column indices ``a <= b``.

    The input has ``width`` numeric values per row, as columns or as elements of array columns.
    Pairs that are never both non-null in the same row are omitted.
    """
    return _merge_moments(numeric_df.selectExpr("1D AS _rows", "*"), width, measures=0)


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], history: FeatureHistory | None = None
) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` for every ordered pair of columns.

    The correlation is null if either column is constant over the pair's rows.

    ``columns`` may include features from ``history``. These are never joined to individual rows: the rows are
    pre-aggregated per panel cell, within which a feature is constant, and only the aggregates are correlated.
    """
    if history is None:
        moments = compute_pair_moments(
            df.selectExpr(*map(_as_double, columns)), len(columns)
        )
    else:
        measures = [name for name in columns if name not in history.features]
        columns = [*measures, *(name for name in columns if name not in measures)]
        moments = _merge_moments(
            _summarize_panel_cells(df, measures, columns, history),
            len(columns),
            len(measures),
        )

    pearson = "least(greatest(cospread / (sqrt(spread_a) * sqrt(spread_b)), -1D), 1D)"
    correlations = moments.selectExpr(
        "a",
        "b",
        "n",
        f"IF(spread_a > 0 AND spread_b > 0, {pearson}, NULL) AS correlation",
    )
    indexed_columns = list(enumerate(columns))
    pairs = create_local_frame(
        df.sparkSession,
        [
            (min(a, b), max(a, b), name_a, name_b)
            for a, name_a in indexed_columns
            for b, name_b in indexed_columns
        ],
        "a int, b int, column_a string, column_b string",
    )
    # Safe to broadcast: there is one row per column pair, regardless of the input row count.
    matrix = pairs.join(F.broadcast(correlations), ["a", "b"], "left")
    return matrix.selectExpr(
        "column_a", "column_b", "bigint(coalesce(n, 0)) AS pair_count", "correlation"
    )


def filter_distinct_pairs(matrix: DataFrame) -> DataFrame:
    """Keep one row per unordered pair of columns, excluding the diagonal."""
    return matrix.filter(F.col("column_a") < F.col("column_b"))


def rank_by_target_correlation(matrix: DataFrame, target: str, name: str) -> DataFrame:
    """Rank correlations with the target in descending order. Other pairs get a null rank.

    Correlations are rounded to six decimals and ties are broken by name, so floating-point noise cannot reorder them.
    """
    rank_window = Window.partitionBy("column_b").orderBy(
        F.round("correlation", 6).desc_nulls_last(), "column_a"
    )
    return matrix.withColumn(
        name, F.when(F.col("column_b") == target, F.row_number().over(rank_window))
    )


def get_target_correlations(matrix: DataFrame, target: str) -> DataFrame:
    """Return each column's ranked correlation with the target, including the target itself."""
    ranked = rank_by_target_correlation(
        matrix.filter(F.col("column_b") == target), target, "correlation_rank"
    )
    return ranked.select(
        F.col("column_a").alias("column_name"),
        "pair_count",
        "correlation",
        "correlation_rank",
    )


def _as_double(name: str) -> str:
    return f"double({quoted(name)})"


def _summarize_panel_cells(
    df: DataFrame,
    measures: Sequence[str],
    columns: Sequence[str],
    history: FeatureHistory,
) -> DataFrame:
    """Aggregate the row count, column means and co-moments of the measures per panel cell and null pattern."""
    values = dict(zip(measures, map(_as_double, measures)))
    varies = {value: f"min({value}) < max({value})" for value in values.values()}
    means = {
        name: f"IF({varies[value]}, avg({value}), min({value}))"
        for name, value in values.items()
    }
    comoments = {
        f"_inner_{index}": f"IF({varies[first]} AND {varies[second]}, regr_sxy({first}, {second}), 0D)"
        for index, (first, second) in enumerate(
            combinations_with_replacement(values.values(), 2)
        )
    }
    cells = df.groupBy(*history.keys, *map(F.isnull, measures)).agg(
        *alias_expressions(_rows="count(1)", **means, **comoments)
    )
    return history.attach(cells).selectExpr(
        *map(_as_double, ["_rows", *columns]), *comoments
    )


def _merge_moments(summaries: DataFrame, width: int, measures: int) -> DataFrame:
    """Merge weighted summary rows into moments per column pair.

    Each row holds a weight, ``width`` values, and the within-cell co-moments of the first ``measures`` values.
    """
    schema = ", ".join(
        ["a int", "b int", *(f"{name} double" for name in _MOMENT_COLUMNS)]
    )
    batches = map_batches(
        summaries,
        partial(_compute_batch_moments, width=width, measures=measures),
        schema,
    )
    aggs = {
        "n": "sum(n)",
        "cospread": f"sum(cospread) + {weighted_comoment('mean_a', 'mean_b', 'n')}",
    }
    for mean, sum_sq in (("mean_a", "spread_a"), ("mean_b", "spread_b")):
        is_constant = f"max({sum_sq}) = 0 AND min({mean}) = max({mean})"
        aggs[mean] = weighted_mean(mean, "n")
        aggs[sum_sq] = (
            f"IF({is_constant}, 0D, sum({sum_sq}) + abs({weighted_comoment(mean, mean, 'n')}))"
        )
    return batches.groupBy("a", "b").agg(*alias_expressions(**aggs))


def _compute_batch_moments(batches: Batches, width: int, measures: int) -> Batches:
    for batch in batches:
        (weights,), values, cell_comoments = np.split(
            as_matrix(batch.columns), [1, 1 + width]
        )
        not_null = ~np.isnan(values)
        count, mean, sum_sq, comoment = _compute_pairwise_moments(
            values, not_null, weights
        )
        for (a, b), within_cell in zip(
            combinations_with_replacement(range(measures), 2), cell_comoments
        ):
            comoment[a, b] += within_cell.sum()
            if a == b:
                sum_sq[a] += not_null @ within_cell
        a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(count)))
        moments = [
            count[a, b],
            mean[a, b],
            mean[b, a],
            sum_sq[a, b],
            sum_sq[b, a],
            comoment[a, b],
        ]
        yield pa.record_batch([a, b, *moments], names=["a", "b", *_MOMENT_COLUMNS])


def _compute_pairwise_moments(
    values: np.ndarray, not_null: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the count, mean, sum of squared deviations and co-moment matrices.

    Entry [a, b] describes column a over the rows where b is also non-null. Columns that share a null
    pattern, as most features do, are grouped and handled in a single matrix product.
    """
    moments = count, mean, sum_sq, comoment = np.zeros((4, len(values), len(values)))
    columns_by_null_pattern = defaultdict(list)
    for column, pattern in enumerate(not_null):
        columns_by_null_pattern[pattern.tobytes()].append(column)
    for left, right in combinations_with_replacement(
        columns_by_null_pattern.values(), 2
    ):
        complete_rows = not_null[left[0]] & not_null[right[0]]
        if not complete_rows.any():
            continue
        columns = left if left is right else left + right
        means, products = _compute_dense_moments(
            values[columns].compress(complete_rows, axis=1), weights[complete_rows]
        )
        diagonal = products.diagonal()
        left_slice = slice(len(left))
        right_slice = slice(-len(right), None)
        for block, a, b in (
            (np.ix_(left, right), left_slice, right_slice),
            (np.ix_(right, left), right_slice, left_slice),
        ):
            count[block], comoment[block] = weights[complete_rows].sum(), products[a, b]
            mean[block], sum_sq[block] = means[a, None], diagonal[a, None]
    return moments


def _compute_dense_moments(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted means and co-moments. Shifting by the first row gives constant columns exactly zero variance."""
    deviations = values - values[:, :1]
    offsets = deviations @ weights / weights.sum()
    deviations -= offsets[:, None]
    deviations *= np.sqrt(weights)
    return values[:, 0] + offsets, deviations @ deviations.T
