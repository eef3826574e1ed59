"""Tests that the approximate jobs match exact results within their stated error bounds."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from panelcast.operators import bootstrap
from panelcast.operators.bootstrap import bootstrap_mean_interval
from panelcast.operators.profiling import approximate_medians, estimate_panel_sizes
from panelcast.plans import audits, exploration, features, preparation
from panelcast.plans.audits_sql import VALID_SCORES_SQL
from panelcast.plans.contracts_sql import MONTHLY_CONTRACTS_SQL
from panelcast.plans.exploration_sql import SEASONAL_PROFILE_SQL
from tests.comparison import assert_same_table, run_sql


def assert_near_quantile(estimate, values, quantile):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1.001 - quantile) * len(values) + 1


def compute_confidence_interval(spark, values, partitions=3, **options):
    df = spark.createDataFrame(
        pa.table({"id": range(len(values)), "key": ["a"] * len(values), "x": values})
    )
    (row,) = bootstrap_mean_interval(
        df.repartition(partitions), ["key"], "x", "id", **options
    ).collect()
    return row.ci_low, row.ci_high


def assert_covers_95_percent(interval, means):
    low, high = interval
    assert np.quantile(means, 0.005) - 1e-9 <= low <= np.quantile(means, 0.06) + 1e-9
    assert np.quantile(means, 0.94) - 1e-9 <= high <= np.quantile(means, 0.995) + 1e-9


def test_imputation_medians(spark, odd_dir):
    cutoff_filter = "QUALIFY month < max(month) OVER () - INTERVAL 3 MONTH"
    fit_rows = run_sql(
        f"SELECT * FROM ({MONTHLY_CONTRACTS_SQL}) {cutoff_filter}", odd_dir
    ).to_pandas()
    result = preparation.approx_imputation_medians(spark, odd_dir).collect()
    assert len(result) == 3
    for row in result:
        values = fit_rows[row.column_name].dropna()
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(fit_rows) - len(values),
        )
        assert_near_quantile(row.approx_median, values, 0.5)


def test_segment_limits(spark, odd_dir):
    actuals = run_sql(VALID_SCORES_SQL, odd_dir).to_pandas().groupby("modelo").actual
    result = audits.approx_segment_limits(spark, odd_dir).collect()
    assert {row.modelo: row.scored_rows for row in result} == actuals.count().to_dict()
    for row in result:
        values = actuals.get_group(row.modelo)
        assert_near_quantile(row.p50, values, 0.5)
        assert_near_quantile(row.p90, values, 0.9)
        positive_values = values[values > 0]
        expected_counts = (
            len(values) - len(positive_values),
            (positive_values <= row.p50).sum(),
            (positive_values > row.p90).sum(),
        )
        assert (row.inactive_rows, row.small_rows, row.whale_rows) == expected_counts


def test_panel_sizes(spark, odd_dir):
    contracts = run_sql(MONTHLY_CONTRACTS_SQL, odd_dir).to_pandas(date_as_object=False)
    result = features.approx_panel_size(spark, odd_dir).collect()
    assert len(result) == 7
    for row in result:
        valid_contracts = contracts.dropna(subset=[row.key_column, "month"])
        months = valid_contracts.month.dt.to_period("M")
        assert (row.contracts, row.calendar_months) == (
            len(valid_contracts),
            (months.max() - months.min()).n + 1,
        )
        assert row.approx_series == valid_contracts[row.key_column].nunique()
        assert row.approx_panel_rows == row.approx_series * row.calendar_months


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert {
        row[1:] for row in features.approx_panel_size(spark, empty_dir).collect()
    } == {(0, 0, 0, 0)}
    assert {
        row[1:]
        for row in preparation.approx_imputation_medians(spark, empty_dir).collect()
    } == {(0, 0, None)}
    assert audits.approx_segment_limits(spark, empty_dir).count() == 0
    assert exploration.seasonal_bootstrap_interval(spark, empty_dir).count() == 0


def test_sketches_stay_accurate_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr(
        "power(id, 3) AS x", "TIMESTAMP_NTZ '2021-01-01' AS period"
    )
    assert_near_quantile(
        approximate_medians(df, ["x"]).first().approx_median,
        np.arange(300_000.0) ** 3,
        0.5,
    )
    assert estimate_panel_sizes(
        df, ["x"], "period"
    ).first().approx_series == pytest.approx(300_000, rel=0.03)


def test_bootstrap_intervals_contain_exact_means(spark, odd_dir):
    result = exploration.seasonal_bootstrap_interval(spark, odd_dir).toArrow()
    assert_same_table(
        result.select(range(4)), run_sql(SEASONAL_PROFILE_SQL, odd_dir).select(range(4))
    )
    assert all(
        row["ci_low"] - 1e-6 <= row["mean_amount"] <= row["ci_high"] + 1e-6
        for row in result.to_pylist()
    )


def test_bootstrap_matches_exact_resampling_distribution(spark):
    values = [0.0, 0.0, 3.0, 10.0, 25.0, 400.0]
    interval = compute_confidence_interval(spark, values)
    assert_covers_95_percent(interval, np.mean(list(product(values, repeat=6)), axis=1))
    assert compute_confidence_interval(spark, values, partitions=1) == interval
    assert compute_confidence_interval(spark, [0.1] * 7) == (0.1, 0.1)


@pytest.mark.parametrize("chunk_rows", [500, 10_000], ids=["in chunks", "whole"])
def test_bootstrap_matches_reference_for_large_group(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(bootstrap, "CHUNK_ROWS", chunk_rows)
    rng = np.random.default_rng(5)
    values = rng.gamma(2, size=3000)
    means = [rng.choice(values, 3000).mean() for _ in range(5000)]
    assert_covers_95_percent(compute_confidence_interval(spark, values), means)


def test_large_skewed_group_is_resampled_without_normal_approximation(spark):
    values = np.repeat([0.0, 60_000.0], [57_000, 3_000])
    interval = compute_confidence_interval(spark, values)
    assert_covers_95_percent(
        interval, np.random.default_rng(0).binomial(60_000, 0.05, 20_000)
    )
    assert interval == pytest.approx(
        np.rint(interval), abs=1e-6
    ), "a resampled mean counts whole draws"
    assert interval != compute_confidence_interval(spark, values, seed=1)


def test_chunk_draw_counts_follow_multinomial_distribution():
    draws = np.diff(
        [
            bootstrap.count_draws_before(end, 1000, 20_000, [1])
            for end in (0, 100, 433, 1000)
        ],
        axis=0,
    )
    probabilities = np.array([0.1, 0.333, 0.567])
    assert (draws.sum(axis=0) == 1000).all() and draws.mean(axis=1) == pytest.approx(
        1000 * probabilities, rel=0.005
    )
    assert np.cov(draws) == pytest.approx(
        1000 * (np.diag(probabilities) - np.outer(probabilities, probabilities)),
        rel=0.1,
    )
