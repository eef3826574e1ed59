"""Tests that run jobs on small synthetic inputs with hand-computed expected values."""

from datetime import datetime

import pytest
from pytest import approx

from panelcast.cli import discover_jobs
from tests.made_up_data import make_table, write_tables

CONTRACT_COLUMNS = "row_id periodo emitente_categoria finalidade cod_central cod_cooperativa soma_total_maximos"
CONTRACTS = [
    (1, datetime(2021, 1, 1), "a", "x", 1, 10, 10.0),
    (2, datetime(2021, 1, 1), "a", "y", 1, 11, 30.0),
    (3, datetime(2021, 2, 1), "a", "x", 1, 10, 0.0),
    (4, datetime(2021, 2, 1), "b", "y", 2, 20, 40.0),
    (5, datetime(2022, 1, 1), "a", "x", 2, 20, 60.0),
    (6, datetime(2022, 1, 1), "b", "y", 2, 20, 100.0),
]
SCORE_COLUMNS = "score_id modelo row_id periodo valor_real valor_previsto"
SCORES = [
    (1, "m", 1, datetime(2021, 1, 1), 1000.0, 2000.0),
    (2, "m", 2, datetime(2021, 1, 1), 1200.0, 2400.0),
    (3, "m", 4, datetime(2021, 2, 1), 100.0, 300.0),
    (4, "m", 9, datetime(2021, 6, 1), 0.5, 0.0),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job and indexes the selected columns by the space-joined key values."""
    table_data = {
        "credit_contracts": (CONTRACT_COLUMNS, CONTRACTS),
        "scored_contracts": (SCORE_COLUMNS, SCORES),
    }
    tables = {
        name: make_table(name, [dict(zip(columns.split(), row)) for row in rows])
        for name, (columns, rows) in table_data.items()
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def run_job(job_name, keys, *columns):
        result_rows = (
            discover_jobs()[job_name](spark, data_dir)
            .selectExpr(f"concat_ws(' ', {keys})", *columns)
            .collect()
        )
        return {row[0]: row[1:] for row in result_rows}

    return run_job


def test_series_coverage(run):
    columns = (
        "calendar_months",
        "observed_months",
        "filled_months",
        "active_months",
        "longest_gap",
    )
    assert run("series_coverage", "emitente_categoria", *columns) == {
        "a": (13, 3, 10, 2, 10),
        "b": (13, 2, 11, 2, 10),
    }


def test_amount_distribution(run):
    actual = run(
        "amount_distribution",
        "emitente_categoria",
        "zero_share",
        "p50",
        "p90",
        "top_tenth_share",
    )
    assert actual == {
        "a": approx((0.25, 20, 51, 0.6)),
        "b": approx((0, 70, 94, 100 / 140)),
    }


def test_seasonal_baseline(run):
    actual = run(
        "seasonal_baseline_backtest", "row_id, basis", "prediction", "calibrated"
    )
    assert actual == {"5 season": approx((20, 15.8)), "6 overall": approx((20, 15.8))}


def test_feature_drift(run):
    actual = run(
        "feature_drift",
        "column_name",
        "dev_count",
        "oot_count",
        "dev_mean",
        "oot_mean",
        "drift",
    )
    assert actual["amount"] == approx((4, 2, 20, 80, 60 / 250**0.5))
    assert actual["valor_total_emitente_categoria_shift_1"] == approx((2, 2, 20, 0, -1))


def test_leakage_screen(run):
    # The amounts have a mean of 40 and a total sum of squares of 6600.
    actual = run("leakage_screen", "column_name", "used_rows", "r2")
    assert actual["emitente_categoria"] == approx((6, (4 * 15**2 + 2 * 30**2) / 6600))
    assert actual["produto"] == approx((6, 0)) and actual["ticket_medio"] == (0, None)


def test_multi_series_features(run):
    actual = run(
        "multi_series_features",
        "row_id",
        "valor_total_finalidade_shift_1",
        "valor_total_cod_central_shift_1",
    )
    assert [actual[row_id] for row_id in "1345"] == [
        (None, None),
        (10, 40),
        (30, 0),
        (0, 0),
    ]


def test_hierarchy_reconciliation(run):
    keys = "org_level, cod_central, cod_cooperativa"
    actual = run("hierarchy_reconciliation", keys, "scored_rows", "gap", "gap_share")
    assert actual["all"] == approx((4, 2399.5, 2399.5 / 2300.5))
    assert (actual["central 1"], actual["cooperative 2 20"], actual["central"]) == (
        (2, 2200, 1),
        (1, 200, 2),
        (1, 0.5, 1),
    )


def test_rolling_recalibration(run):
    actual = run(
        "rolling_recalibration",
        "month(month)",
        "factor",
        "raw_wmape",
        "calibrated_wmape",
    )
    assert actual == {"1": (1, 1, 1), "2": (0.5, 2, 0.5), "6": (1, 1, 1)}


def test_log_scatter_density(run):
    actual = run(
        "log_scatter_density", "actual_cell, prediction_cell", "points", "log_actual"
    )
    assert actual == {"30 33": approx((2, 3.0395906)), "20 24": (1, 2)}
