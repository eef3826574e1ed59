"""Tests for the gradient boosting jobs: holdout accuracy, data leakage and invariance to file layout."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from panelcast.ml.training import Candidate
from panelcast.plans import backtests, quick
from panelcast.plans.model_table import ModelTable
from panelcast.settings import TIME_ORDER, DEFAULT_SETTINGS
from panelcast.sources.store import VersionedTable
from tests import brute_force
from tests.brute_force import model_rows, training_rows, tweedie_deviance
from tests.made_up_data import generate_edge_case_tables, make_table, write_tables

SMALL_BOOSTING_CONFIG = replace(quick.BOOSTING, trees=2, learning_rate=0.5)
SINGLE_FOLD_SETTINGS = replace(DEFAULT_SETTINGS, folds=1)


def to_indexed_pandas(df, key="row_id"):
    return df.toPandas().set_index(key).sort_index()


@pytest.fixture(scope="module")
def forecast_dir(spark, medium_dir, tmp_path_factory):
    """Run the end-to-end forecast and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    VersionedTable(spark, f"{output_dir}/result").write(
        quick.contract_value_forecast(spark, medium_dir, output_dir=output_dir)
    )
    return output_dir


@pytest.fixture
def report(spark, forecast_dir):
    return (
        lambda name: VersionedTable(spark, f"{forecast_dir}/{name}").latest().toPandas()
    )


def test_forecast_beats_mean_baseline_out_of_time(report, medium_dir):
    rows = model_rows(medium_dir)
    result = report("result").set_index("row_id").sort_index()
    assert_allclose(result.actual, rows.amount[rows.split == "oot"])
    assert (result.prediction > 0).all()
    assert_allclose(result.calibrated, 0.79 * result.prediction)
    baseline_deviance = tweedie_deviance(
        result.actual, training_rows(rows).amount.mean()
    )
    assert tweedie_deviance(result.actual, result.prediction) < 0.95 * baseline_deviance


def test_best_model_beats_mean_baseline_in_cross_validation(report, medium_dir):
    folds = brute_force.split_expanding_folds(
        training_rows(model_rows(medium_dir)).sort_values("row_position")
    )
    baseline_mae = np.mean(
        [
            (validation.amount - train.amount.mean()).abs().mean()
            for train, validation in folds
        ]
    )
    (leakage_check,) = report("audit/leakage_check").itertuples()
    assert leakage_check.score_kind == "error" and not leakage_check.alarm
    assert (
        leakage_check.reported_score
        == -report("audit/best_model").best_score.item()
        < baseline_mae
    )


def test_audit_reports_are_mutually_consistent(report, medium_dir):
    rows = model_rows(medium_dir)
    audit_rows = report("audit/rows").set_index("row_id").sort_index()
    assert audit_rows.actual.equals(rows.amount[rows.split == "test"].dropna())
    baseline_deviance = tweedie_deviance(
        audit_rows.actual, training_rows(rows).amount.mean()
    )
    assert (
        tweedie_deviance(audit_rows.actual, audit_rows.prediction) < baseline_deviance
    )
    assert report("audit/metrics").mae.item() == pytest.approx(
        audit_rows.abs_error.mean()
    )
    assert report("audit/months").predicted_total.sum() == pytest.approx(
        audit_rows.prediction.sum()
    )
    assert (
        report("audit/bands").contracts.sum()
        == audit_rows.band.count()
        == (audit_rows.actual > 0).sum()
    )
    assert set(report("audit/recent_rows").row_id) == set(
        audit_rows.sort_values(["month", "row_id"]).index[-100:]
    )
    assert len(report("audit/top_features")) == 10


def test_forecast_writes_exploration_and_out_of_time_reports(report):
    labeled_rows = report("result").dropna()
    metrics = report("out_of_time/metrics")
    assert metrics.r2.item() == pytest.approx(
        1 - metrics.mse.item() / labeled_rows.actual.var(ddof=0)
    )
    calibrated_error = (labeled_rows.actual - labeled_rows.calibrated).abs().sum()
    assert metrics.calibrated_wmape.item() == pytest.approx(
        calibrated_error / labeled_rows.actual.sum()
    )
    expected_row_counts = {
        "exclusions": 1,
        "split_means": 4,
        "columns": 54,
        "correlations": 946,
    }
    assert {
        name: len(report(f"exploration/{name}")) for name in expected_row_counts
    } == expected_row_counts
    assert len(report("out_of_time/months")) == 4


def test_predictions_ignore_holdout_targets_leaky_columns_and_file_layout(
    spark, odd_dir, tmp_path
):
    contracts = generate_edge_case_tables()["credit_contracts"].to_pylist()[::-1]
    last_month = max(row["periodo"] for row in contracts if row["periodo"]).replace(
        day=1, hour=0
    )
    for row in contracts:
        row.update(
            documento_pessoa=1,
            ticket_medio=2.0,
            valor_juros=3.0,
            valor_aliq_proagro=4.0,
            contagem_contratos=5,
        )
        if row["periodo"] and row["periodo"] >= last_month:
            row["soma_total_maximos"] = 7e6
    altered_dir = write_tables(
        tmp_path,
        {"credit_contracts": make_table("credit_contracts", contracts)},
        files=5,
    )
    original, altered = (
        to_indexed_pandas(quick.tweedie_boosting(spark, data_dir))
        for data_dir in (odd_dir, altered_dir)
    )
    assert original.split.equals(model_rows(odd_dir).split) and set(original.trees) == {
        10
    }
    assert_allclose(altered.prediction, original.prediction, rtol=1e-9)


def test_deviance_curve_starts_at_mean_baseline_and_decreases(spark, small_dir):
    rows = model_rows(small_dir)
    curve = to_indexed_pandas(quick.boosting_deviance_curve(spark, small_dir), "trees")
    train = training_rows(rows).amount
    test = rows.amount[(rows.split == "test") & (rows.amount >= 0)]
    assert list(curve.index) == list(range(11))
    expected_first_row = [
        len(train),
        len(test),
        tweedie_deviance(train, train.mean()),
        tweedie_deviance(test, train.mean()),
    ]
    assert_allclose(curve.loc[0], expected_first_row)
    assert curve.train_deviance.is_monotonic_decreasing
    assert curve.train_deviance[10] < 0.9 * curve.train_deviance[0]


def test_only_informative_feature_ranks_first(spark, odd_dir):
    ranking = to_indexed_pandas(
        quick.boosting_feature_importance(spark, odd_dir), "importance_rank"
    )
    assert (
        ranking.feature[1] == "tr_cat__finalidade" and ranking.feature.nunique() == 48
    )
    assert ranking.gain.is_monotonic_decreasing and ranking.gain.min() >= 0
    assert (
        ranking.gain_share.sum() == pytest.approx(1) and ranking.in_top_ten.sum() == 10
    )


def test_hindsight_factor_has_lowest_wmape(spark, odd_dir):
    result = to_indexed_pandas(
        backtests.holdout_factor_backtest(
            spark, odd_dir, boosting=SMALL_BOOSTING_CONFIG
        ),
        "factor_source",
    )
    rows = model_rows(odd_dir)
    assert (result.factor["none"], result.factor["configured"]) == (1, 0.79)
    assert_allclose(result.actual_total, rows.amount[rows.split == "oot"].sum())
    assert_allclose(
        result.predicted_total, result.factor * result.predicted_total["none"]
    )
    assert result.wmape.idxmin() == "hindsight"


def test_fitted_factors_match_brute_force_and_ignore_out_of_time_targets(
    spark, odd_dir, tmp_path
):
    table = ModelTable.read(
        spark, odd_dir, replace(DEFAULT_SETTINGS, row_order=TIME_ORDER)
    )
    holdout = to_indexed_pandas(
        table.score(table.fit(Candidate(SMALL_BOOSTING_CONFIG)), "test")
    ).dropna(subset="actual")
    ratios = sorted((holdout.actual / holdout.prediction).clip(lower=0))
    best_factor = min(
        ratios,
        key=lambda factor: (holdout.actual - factor * holdout.prediction).abs().sum(),
    )

    contracts = generate_edge_case_tables()["credit_contracts"].to_pylist()
    for row in contracts:
        if row["periodo"] and row["periodo"].date() >= table.cut:
            row["soma_total_maximos"] = 7e7
    altered_dir = write_tables(
        tmp_path, {"credit_contracts": make_table("credit_contracts", contracts)}
    )
    result = to_indexed_pandas(
        backtests.holdout_factor_backtest(
            spark, altered_dir, boosting=SMALL_BOOSTING_CONFIG
        ),
        "factor_source",
    )
    assert result.factor["holdout"] == pytest.approx(best_factor)
    assert result.factor["holdout_volume"] == pytest.approx(
        holdout.actual.sum() / holdout.prediction.sum()
    )
    assert result.factor["hindsight"] > 100 and set(result.trees) == {2}
