"""Edge-case tests for exact quantiles, row positions and split boundaries."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators.ordering import (
    OrderedRows,
    get_first_rows,
    build_sort_keys,
    get_last_rows_per_group,
    with_positions,
)
from panelcast.operators.quantiles import compute_exact_quantiles
from panelcast.operators.splits import (
    expanding_folds,
    expand_fold_membership,
    compute_train_size,
)
from panelcast.sources.tables import create_local_frame

QUANTILES = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}
_RNG = np.random.default_rng(1)
EDGE_CASE_SAMPLES = {
    "single": [4.0],
    "all equal": [2.5] * 100,
    "both zeros": [0.0, -0.0] * 40 + [1.0],
    "nearly equal": list(1e9 + _RNG.random(400) * 1e-3),
    "a cluster beside an outlier": [*(1 + _RNG.random(300) * 1e-9), 1.02],
    "all magnitudes": list(
        _RNG.choice([-1, 1], 300) * 10.0 ** _RNG.uniform(-300, 300, 300)
    ),
    None: [-3.0, -1.0, 8.0, 10.0],
}


def compute_reference_quantile(values, probability):
    sorted_values = sorted(values)
    position = Fraction(str(probability)) * (len(values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * float(position % 1)


@pytest.fixture(scope="module")
def shuffled(spark):
    """Return a DataFrame skewed towards one key, and its ids sorted by (key, id) with nulls last."""
    rows = [
        (key, 7 * index - 300)
        for index, key in enumerate(["b", "b", None, "b", "a", "b", ""] * 30)
    ]
    sorted_ids = [
        row_id
        for _, row_id in sorted(
            rows, key=lambda row: (row[0] is None, row[0] or "", row[1])
        )
    ]
    return (
        create_local_frame(spark, rows, "key string, id long").repartition(3),
        sorted_ids,
    )


def test_quantiles_are_exact_on_edge_case_distributions(spark, as_if_huge):
    rows = [
        (group, value)
        for group, values in EDGE_CASE_SAMPLES.items()
        for value in [*values, None]
    ]
    result = compute_exact_quantiles(
        create_local_frame(spark, rows, "group string, x double"),
        ["group"],
        "x",
        QUANTILES,
    ).collect()
    assert len(result) == len(EDGE_CASE_SAMPLES)
    for group, *quantiles in result:
        assert quantiles == [
            compute_reference_quantile(EDGE_CASE_SAMPLES[group], q)
            for q in QUANTILES.values()
        ]


@pytest.mark.parametrize("most_rows", [None, 3])
def test_quantiles_treat_weights_as_frequencies(spark, most_rows):
    df = create_local_frame(spark, [(1.0, 2), (5.0, 1), (9.0, 3)], "x double, n long")
    (result,) = compute_exact_quantiles(
        df, [], "x", QUANTILES, "n", most_rows
    ).collect()
    assert list(result) == list(
        np.quantile([1, 1, 5, 9, 9, 9], list(QUANTILES.values()))
    )


def test_positions_follow_sort_order_across_partitions(shuffled, as_if_huge):
    df, sorted_ids = shuffled
    indexed_df, row_count = with_positions(df, ["key", "id"])
    assert row_count == len(sorted_ids)
    assert sorted(indexed_df.select("row_position", "id").collect()) == list(
        enumerate(sorted_ids)
    )


def test_boundary_predicates_split_at_any_position_without_sorting(
    shuffled, as_if_huge
):
    df, sorted_ids = shuffled
    cutoffs = [0, 1, 30, 61, 179, 180, 195, 210]
    predicates = OrderedRows.of(df, ["key", "id"]).before(cutoffs)
    flags = dict(df.select("id", F.array(*predicates)).collect())
    assert [flags[row_id] for row_id in sorted_ids] == [
        [position < cutoff for cutoff in cutoffs] for position in range(210)
    ]


def test_first_and_last_rows_sort_nulls_last(shuffled):
    df, sorted_ids = shuffled
    assert [
        row.id for row in get_first_rows(df, ["key", "id"], 3).collect()
    ] == sorted_ids[:3]
    last_rows_df = get_last_rows_per_group(
        df, [], ["key", "id"], 3, "from_end"
    ).orderBy("from_end")
    assert [row.id for row in last_rows_df.collect()] == sorted_ids[:-4:-1]
    assert df.orderBy(build_sort_keys(["key"], ascending=False)).first().key == "b"


def test_holdout_size_rounds_up_without_floating_point_error():
    assert [compute_train_size(row_count, 0.2) for row_count in (0, 1, 5, 11)] == [
        0,
        0,
        4,
        8,
    ]
    assert compute_train_size(100, 0.07) == 93


def test_gap_separates_training_and_validation_rows(spark):
    membership_df = expand_fold_membership(
        spark.range(11).toDF("row_position"), expanding_folds(11, folds=2, gap=1)
    )
    ranges = (
        membership_df.groupBy("fold", "fold_role")
        .agg(F.min("row_position"), F.max("row_position"))
        .collect()
    )
    assert sorted(ranges) == [
        (0, "train", 0, 3),
        (0, "validation", 5, 7),
        (1, "train", 0, 6),
        (1, "validation", 8, 10),
    ]


@given(num_folds=st.integers(1, 10), extra_rows=st.integers(1, 10**12))
def test_validation_folds_are_contiguous_equal_sized_and_end_at_last_row(
    num_folds, extra_rows
):
    folds = expanding_folds(num_folds + extra_rows, num_folds)
    assert [fold.end for fold in folds] == [
        *(fold.start for fold in folds[1:]),
        num_folds + extra_rows,
    ]
    assert [fold.end - fold.start for fold in folds] == [
        (num_folds + extra_rows) // (num_folds + 1)
    ] * num_folds


@pytest.mark.parametrize(
    "rows, folds, gap", [(3, 3, 0), (8, 3, 2), (8, 0, 0), (8, 3, -1)]
)
def test_invalid_fold_parameters_raise(rows, folds, gap):
    with pytest.raises(ValueError):
        expanding_folds(rows, folds, gap)
