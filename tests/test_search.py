"""Tests for fitting on preprocessed contracts: resumable grid search and forecaster persistence."""

from dataclasses import dataclass, field, replace

import pytest

from panelcast.functions.rolling import RollingFeatures
from panelcast.ml.linear import LinearModel
from panelcast.ml.search import grid_search
from panelcast.ml.training import Candidate
from panelcast.plans.model_table import ModelTable
from panelcast.plans.preparation import design_matrix
from panelcast.settings import DEFAULT_SETTINGS

SETTINGS = replace(DEFAULT_SETTINGS, features=RollingFeatures((1,), ()), folds=1)


@dataclass(frozen=True)
class ConstantRegressor:
    """Stub regressor that predicts a constant and records each fit, or raises if `fails` is set."""

    value: float
    fits: list = field(repr=False)
    fails: bool = field(default=False, repr=False)

    def fit(self, training_set):
        if self.fails:
            raise RuntimeError("stopped")
        self.fits.append(self.value)
        return LinearModel(
            training_set.inputs, [0.0] * len(training_set.inputs), self.value
        )


@pytest.fixture(scope="module")
def table(spark, odd_dir):
    return ModelTable.read(spark, odd_dir, SETTINGS)


def test_interrupted_grid_search_resumes_without_repeating_fits(table, tmp_path):
    train_df, fit_calls = table.training_rows(), []

    def run_search(df, should_fail=False):
        overflow_candidate = Candidate(
            ConstantRegressor(1000.0, fit_calls, should_fail), log_target=True
        )
        grid = [
            Candidate(ConstantRegressor(9e9, fit_calls)),
            Candidate(ConstantRegressor(20_000.0, fit_calls)),
            overflow_candidate,
        ]
        fit_calls.clear()
        return grid_search(df, table.history, grid, SETTINGS, str(tmp_path))

    with pytest.raises(RuntimeError, match="stopped"):
        run_search(train_df, should_fail=True)
    result = run_search(train_df)
    assert fit_calls == [
        1000.0,
        20_000.0,
    ], "only the unfinished candidate and the winner's refit"
    assert result.best == 1 and result.fold_errors[2] == [None]

    run_search(train_df.filter("row_id % 2 = 0"))
    assert len(fit_calls) == 4, "scores of other rows do not count"
