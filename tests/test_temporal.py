"""Tests for the dense panel and for dense, sparse and sequence-based lag and rolling features."""

from datetime import date

import numpy as np
import pytest
from numpy.testing import assert_allclose

from panelcast.functions.dates import SEASON_FEATURES
from panelcast.functions.rolling import RollingFeatures
from panelcast.operators import panel
from panelcast.operators.panel import MonthlySeries
from panelcast.operators.temporal import (
    FeatureHistory,
    build_feature_panel,
    with_monthly_features,
    with_sequence_features,
)
from panelcast.sources.tables import read_contracts, create_local_frame
from tests.comparison import assert_same_table

SHIFT_1_WIDTH_3_FEATURES = RollingFeatures(shifts=(1,), widths=(3,))
CUSTOM_ROLLING_FEATURES = RollingFeatures(shifts=(2, 5), widths=(1, 4))


@pytest.fixture(scope="module")
def gapped(spark):
    amounts = [("A", 1, 60), ("A", 1, 40), ("A", 3, 50), ("A", 4, 150), ("A", 6, 200)]
    amounts += [("B", 2, 10), ("B", 5, None), ("B", 6, 30), (None, 3, 999)]
    rows = [(key, date(2021, month, 1), amount) for key, month, amount in amounts]
    return create_local_frame(spark, rows, "key string, month date, amount double")


def test_features_for_series_with_gaps(gapped):
    features_df = build_feature_panel(
        MonthlySeries.from_rows(gapped, ["key"]), SHIFT_1_WIDTH_3_FEATURES
    ).orderBy("key", "month")
    actual = (
        features_df.select("total", *SHIFT_1_WIDTH_3_FEATURES.names("key"))
        .toPandas()
        .astype(float)
    )
    expected = [
        [100, None, None, None, None, None, None, None],
        [0, 100, None, None, None, None, None, None],
        [50, 0, None, None, None, None, 1, None],
        [150, 50, 50, 50, 0.9998, 0.9998, 2, 2],
        [0, 150, 66.666667, 76.376262, 0.444415, 1.145472, 2, 2],
        [200, 0, 66.666667, 76.376262, 6666.666667, 1.145472, 2, 2],
        [0, None, None, None, None, None, None, None],
        [10, 0, None, None, None, None, None, None],
        [0, 10, None, None, None, None, 1, None],
        [0, 0, 3.333333, 5.773503, 333.333333, 1.72687, 1, 1],
        [0, 0, 3.333333, 5.773503, 333.333333, 1.72687, 1, 1],
        [30, 0, 0, 0, 0, 0, 0, 0],
    ]
    assert_allclose(actual, np.array(expected, dtype=float), rtol=1e-6)


def test_attaching_features_preserves_all_rows(gapped):
    history = FeatureHistory.of(
        MonthlySeries.from_rows(gapped, ["key"]), SHIFT_1_WIDTH_3_FEATURES
    )
    rows = history.attach(history.mark(gapped, "is_known")).collect()
    (null_key_row,) = (row for row in rows if not row.is_known)
    assert (
        len(rows) == 9
        and null_key_row.amount == 999
        and {null_key_row[name] for name in history.features} == {None}
    )


def test_dense_panel_is_independent_of_partitioning(gapped, monkeypatch):
    series = MonthlySeries.from_rows(gapped, ["key"])
    single_task_table = series.dense(months_ahead=2).toArrow()
    assert (
        single_task_table.num_rows == 2 * 8
        and sum(single_task_table["total"].to_pylist()) == 540
    )
    monkeypatch.setattr(panel, "MOST_DENSE_ROWS_PER_TASK", 10)
    assert_same_table(series.dense(months_ahead=2).toArrow(), single_task_table)


def test_features_do_not_leak_current_or_future_months(gapped):
    def compute_features_through_april(df):
        features_df = build_feature_panel(
            MonthlySeries.from_rows(df, ["key"]), SHIFT_1_WIDTH_3_FEATURES
        )
        return features_df.where("month(month) <= 4").drop("total").toArrow()

    perturbed_df = gapped.selectExpr(
        "key", "month", "IF(month(month) >= 4, -7D, amount) AS amount"
    )
    assert_same_table(
        compute_features_through_april(perturbed_df),
        compute_features_through_april(gapped),
    )


def test_sparse_features_match_dense_panel(spark, odd_dir):
    df = read_contracts(spark, odd_dir).select(
        "row_id", "cod_agencia", "month", "amount"
    )
    dense_df = (
        FeatureHistory.of(
            MonthlySeries.from_rows(df, ["cod_agencia"]), CUSTOM_ROLLING_FEATURES
        )
        .attach(df)
        .drop(*SEASON_FEATURES)
    )
    assert_same_table(
        with_monthly_features(df, "cod_agencia", CUSTOM_ROLLING_FEATURES).toArrow(),
        dense_df.toArrow(),
    )


def test_splitting_hot_key_preserves_sequence_features(spark, as_if_huge):
    df = spark.range(200).selectExpr(
        "id", "IF(id % 9 = 0, 1, 2) AS key", "IF(id % 50 = 7, NULL, sin(id)) AS amount"
    )
    long_lag_features = RollingFeatures(shifts=(35,), widths=(5,))
    actual = (
        with_sequence_features(df, "key", ["id"], long_lag_features)
        .toPandas()
        .sort_values("id")
    )
    expected = actual.groupby("key").amount.transform(
        lambda amounts: amounts.rolling(5).mean().shift(35)
    )
    assert list(actual.id) == list(range(200))
    assert_allclose(actual.valor_total_key_shift_35_rolling_5, expected, atol=1e-12)


@pytest.mark.parametrize(
    "choices",
    [{"shifts": (0,)}, {"shifts": ()}, {"widths": (0,)}, {"statistics": ("median",)}],
)
def test_rejects_invalid_rolling_feature_options(choices):
    with pytest.raises(ValueError):
        RollingFeatures(**choices)


def test_rejects_horizon_beyond_smallest_shift(gapped):
    with pytest.raises(ValueError, match="smallest shift"):
        build_feature_panel(
            MonthlySeries.from_rows(gapped, ["key"]),
            SHIFT_1_WIDTH_3_FEATURES,
            months_ahead=2,
        )
