"""Compare the linear model jobs against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from panelcast.plans import backtests, models
from panelcast.plans.features_sql import CATEGORY_FEATURE_PANEL_SQL
from tests import brute_force
from tests.brute_force import model_rows, predict_ridge, training_rows
from tests.comparison import run_sql


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df):
    return df.toPandas().set_index("row_id").sort_index()


def test_ridge_regression(spark, data_dir):
    rows = model_rows(data_dir)
    holdout = rows[rows.split != "train"]
    scored = to_indexed_pandas(models.ridge_regression(spark, data_dir))
    assert scored.split.equals(holdout.split)
    assert_allclose(scored.actual, holdout.amount)
    assert_allclose(
        scored.prediction,
        predict_ridge(training_rows(rows), holdout),
        rtol=1e-7,
        atol=1e-4,
    )


def test_log_target_regression(spark, odd_dir):
    rows = model_rows(odd_dir)
    scored = to_indexed_pandas(models.log_target_regression(spark, odd_dir))
    expected = predict_ridge(training_rows(rows), rows[rows.split != "train"], log=True)
    assert_allclose(scored.prediction, expected.replace(np.inf, np.nan), rtol=1e-7)
    assert_allclose(
        scored.prediction.dropna(),
        np.expm1(scored.log_prediction[scored.prediction.notna()]),
    )


def test_ridge_feature_importance(spark, odd_dir):
    train = training_rows(model_rows(odd_dir))
    features = brute_force.prepare_features(train, train, train.amount)
    weights = dict(
        zip(
            features,
            brute_force.fit_ridge(features.to_numpy(), train.amount.to_numpy())[0],
        )
    )
    expected = sorted(
        weights, key=lambda name: (-float(f"{abs(weights[name]):.5g}"), name)
    )[:10]
    top_features = (
        models.ridge_feature_importance(spark, odd_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert list(top_features.feature) == expected
    assert_allclose(
        top_features.importance, [weights[name] for name in expected], rtol=1e-7
    )
    assert_allclose(top_features.abs_importance, top_features.importance.abs())


def test_tweedie_linear_model_minimizes_deviance(spark, data_dir):
    rows = model_rows(data_dir)
    train = training_rows(rows)
    scored = to_indexed_pandas(models.tweedie_linear_model(spark, data_dir))
    min_deviance = brute_force.min_log_linear_deviance(
        brute_force.prepare_features(train, train, train.amount), train.amount
    )
    assert scored.split.equals(rows.split)
    assert (scored.prediction[train.index] > 0).all() and not (
        scored.prediction < 0
    ).any()
    assert brute_force.tweedie_deviance(
        train.amount, scored.prediction
    ) == pytest.approx(min_deviance, rel=1e-4)


def test_rolling_origin_backtest(spark, odd_dir):
    rows = model_rows(odd_dir).dropna(subset="amount")
    expected = []
    for month in sorted(rows.month.unique())[-4:]:
        train = rows[(rows.month < month) & (rows.amount >= 0)]
        test = rows[rows.month == month]
        predicted = predict_ridge(train, test)
        actual = test.amount
        abs_errors = (actual - predicted).abs()
        expected.append(
            [
                len(train),
                len(test),
                actual.sum(),
                predicted.sum(),
                abs_errors.mean(),
                abs_errors.sum(),
            ]
        )
    result = (
        backtests.rolling_origin_backtest(spark, odd_dir)
        .toPandas()
        .set_index("month")
        .sort_index()
    )
    assert_allclose(
        result.assign(wmape=result.wmape * result.actual_total), expected, rtol=1e-7
    )


def test_recursive_category_forecast(spark, data_dir):
    panel = (
        run_sql(CATEGORY_FEATURE_PANEL_SQL, data_dir).to_pandas().sort_values("month")
    )
    train = panel.filter(like="total").dropna()
    weights, intercept = brute_force.fit_ridge(
        train.drop(columns="total").to_numpy(), train.total.to_numpy()
    )
    result = (
        backtests.recursive_category_forecast(spark, data_dir)
        .toPandas()
        .sort_values("horizon")
    )
    assert len(result) == 12 * panel.emitente_categoria.nunique()
    for category, series in panel.groupby("emitente_categoria"):
        history = list(series.total)[::-1]
        for _ in range(12):
            rolling_means = [
                np.mean(history[lag - 1 :][:window])
                for lag in (1, 12)
                for window in (1, 3, 6, 12)
            ]
            history.insert(0, max(0, intercept + weights @ rolling_means))
        category_result = result[result.emitente_categoria == category]
        assert_allclose(category_result.forecast, history[11::-1], rtol=1e-7, atol=1e-5)
        assert list(category_result.month) == list(
            pd.date_range(panel.month.max(), periods=13, freq="MS").date[1:]
        )


def test_backtests_return_no_rows_on_empty_input(spark, empty_dir):
    assert backtests.recursive_category_forecast(spark, empty_dir).count() == 0
    assert backtests.rolling_origin_backtest(spark, empty_dir).count() == 0
