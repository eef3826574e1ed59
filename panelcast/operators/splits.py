"""Out-of-time, holdout and expanding-window splits. All are based on row order, with no random sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import POSITION, SPLIT
from panelcast.functions.dates import timestamp_ntz_literal
from panelcast.operators.ordering import OrderedRows, with_positions

TRAIN = "train"
TEST = "test"
OUT_OF_TIME = "oot"
DEVELOPMENT = "development"
VALIDATION = "validation"


class Fold(NamedTuple):
    """A cross-validation fold that trains on positions ``[0, train_end)`` and validates on ``[start, end)``."""

    train_end: int
    start: int
    end: int


def compute_train_size(development_count: int, holdout_fraction: float) -> int:
    """Return the number of training rows left after reserving the holdout, whose size is rounded up."""
    return development_count - math.ceil(
        Fraction(str(holdout_fraction)) * development_count
    )


def expanding_folds(row_count: int, folds: int = 3, gap: int = 0) -> list[Fold]:
    """Build expanding-window folds with equal-sized validation blocks, the last ending at the final row.

    Each fold trains on all rows before its validation block except the last ``gap``.
    """
    if folds < 1 or gap < 0:
        raise ValueError(
            "Expanding folds need at least one fold and a gap that is not negative"
        )
    if row_count < folds + 1:
        raise ValueError(
            f"{folds} folds need at least {folds + 1} rows, but there are {row_count}"
        )
    block_size = row_count // (folds + 1)
    starts = range(row_count - folds * block_size, row_count, block_size)
    if starts[0] <= gap:
        raise ValueError(
            f"A gap of {gap} rows leaves the first fold nothing to train on"
        )
    return [Fold(start - gap, start, start + block_size) for start in starts]


def build_split_predicates(
    df: DataFrame,
    period_col: str,
    cutoff: date | None,
    order_by: Sequence[str],
    holdout_fraction: float,
    development_cells: DataFrame | None = None,
) -> dict[str, Column]:
    """Build a predicate per split: out-of-time on or after the cutoff, otherwise train then test in row order.

    The rows are not shuffled: only the first holdout row is looked up, and the predicates can be pushed down
    to the scan. Rows with a null period match no split. See ``OrderedRows`` for ordering and ``development_cells``.
    """
    is_development = F.col(period_col) < timestamp_ntz_literal(cutoff)
    development = OrderedRows.of(df.filter(is_development), order_by, development_cells)
    (is_train,) = development.before(
        [compute_train_size(development.count, holdout_fraction)]
    )
    return {
        TRAIN: is_development & is_train,
        TEST: is_development & ~is_train,
        OUT_OF_TIME: ~is_development,
    }


def label_splits(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Keep rows matching a predicate from ``build_split_predicates``, and add its name as the ``split`` column."""
    *other_splits, last_split = predicates
    label = F.coalesce(
        *(F.when(predicates[name], name) for name in other_splits), F.lit(last_split)
    )
    return df.filter(reduce(or_, predicates.values())).withColumn(SPLIT, label)


def assign_splits_with_positions(
    df: DataFrame,
    period_col: str,
    cutoff: date | None,
    order_by: Sequence[str],
    holdout_fraction: float,
) -> tuple[DataFrame, int]:
    """Return the dated rows with their ``split`` and position (null if out-of-time), and the training row count."""
    is_development = F.col(period_col) < timestamp_ntz_literal(cutoff)
    development_df, development_count = with_positions(
        df.filter(is_development), order_by
    )
    train_size = compute_train_size(development_count, holdout_fraction)
    development_df = development_df.withColumn(
        SPLIT, F.when(F.col(POSITION) < train_size, TRAIN).otherwise(TEST)
    )
    out_of_time_df = df.filter(~is_development).withColumn(SPLIT, F.lit(OUT_OF_TIME))
    return (
        development_df.unionByName(out_of_time_df, allowMissingColumns=True),
        train_size,
    )


def get_validation_fold(folds: Sequence[Fold]) -> Column:
    """Return the index of the fold whose validation range contains the row's position, or null if there is none."""
    fold_index = F.lit(None).cast("int")
    for index, fold in enumerate(folds):
        fold_index = F.when(
            F.col(POSITION).between(fold.start, fold.end - 1), index
        ).otherwise(fold_index)
    return fold_index


def expand_fold_membership(numbered_df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding the ``fold`` index and ``fold_role``."""
    position = F.col(POSITION)
    roles = [
        F.when(position < fold.train_end, TRAIN).when(
            position.between(fold.start, fold.end - 1), VALIDATION
        )
        for fold in folds
    ]
    return numbered_df.select(
        "*", F.posexplode(F.array(*roles)).alias("fold", "fold_role")
    ).dropna(subset="fold_role")


def compute_mean_by_split(df: DataFrame, value_col: str) -> DataFrame:
    """Compute the row count, non-null count and mean for each split, and for train and test combined."""
    split_totals = df.groupBy(SPLIT).agg(
        F.count("*").alias("rows"),
        F.count(value_col).alias("n"),
        F.sum(value_col).alias("sum"),
    )
    split_labels = F.array_compact(
        F.array(SPLIT, F.when(F.col(SPLIT) != OUT_OF_TIME, DEVELOPMENT))
    )
    return (
        split_totals.withColumn(SPLIT, F.explode(split_labels))
        .groupBy(SPLIT)
        .agg(
            F.sum("rows").alias("contracts"),
            F.sum("n").alias("amounts"),
            F.try_divide(F.sum("sum"), F.sum("n")).alias("mean_amount"),
        )
    )
