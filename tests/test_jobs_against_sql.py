"""Compare each job that can be expressed in SQL against its reference query."""

import pytest

from panelcast.cli import discover_jobs
from panelcast.plans import (
    audits_sql,
    backtests_sql,
    calibration_sql,
    contracts_sql,
    exploration_sql,
    features_sql,
    maintenance_sql,
    preparation_sql,
    restatements_sql,
    splitting_sql,
    streams_sql,
)
from tests.comparison import assert_same_table, run_sql

SQL_BY_JOB = {
    "build_model_table": features_sql.MODEL_TABLE_SQL,
    "explore_model_table": exploration_sql.MODEL_TABLE_PROFILE_SQL,
    "audit_scored_models": audits_sql.MODEL_METRICS_SQL,
    "ingest_contract_feed": maintenance_sql.VALIDATED_FEED_SQL,
    "merge_contract_feed": maintenance_sql.MERGED_CONTRACTS_SQL,
    "refresh_feature_panel": maintenance_sql.REFRESHED_FEATURE_PANEL_SQL,
    "restate_model_audit": restatements_sql.RESTATED_MONTHS_SQL,
    "load_contracts": contracts_sql.LOAD_CONTRACTS_SQL,
    "monthly_category_totals": features_sql.MONTHLY_CATEGORY_TOTALS_SQL,
    "duplicate_key_report": contracts_sql.DUPLICATE_KEY_REPORT_SQL,
    "series_coverage": features_sql.SERIES_COVERAGE_SQL,
    "dense_cooperative_panel": features_sql.DENSE_COOPERATIVE_PANEL_SQL,
    "category_feature_panel": features_sql.CATEGORY_FEATURE_PANEL_SQL,
    "branch_rolling_features": features_sql.BRANCH_ROLLING_FEATURES_SQL,
    "borrower_activity_features": features_sql.BORROWER_ACTIVITY_FEATURES_SQL,
    "contract_sequence_features": features_sql.CONTRACT_SEQUENCE_FEATURES_SQL,
    "multi_series_features": features_sql.MULTI_SERIES_FEATURES_SQL,
    "calendar_features": contracts_sql.CALENDAR_FEATURES_SQL,
    "exclude_period": contracts_sql.EXCLUDE_PERIOD_SQL,
    "exclusion_audit": contracts_sql.EXCLUSION_AUDIT_SQL,
    "sorted_row_positions": contracts_sql.SORTED_ROW_POSITIONS_SQL,
    "dataset_split": splitting_sql.DATASET_SPLIT_SQL,
    "time_ordered_split": splitting_sql.TIME_ORDERED_SPLIT_SQL,
    "expanding_folds": splitting_sql.EXPANDING_FOLDS_SQL,
    "target_mean_by_split": splitting_sql.TARGET_MEAN_BY_SPLIT_SQL,
    "column_roles": contracts_sql.COLUMN_ROLES_SQL,
    "lag_nulls_by_month": exploration_sql.LAG_NULLS_BY_MONTH_SQL,
    "correlation_pairs": exploration_sql.CORRELATION_PAIRS_SQL,
    "level_correlation_matrix": exploration_sql.LEVEL_CORRELATION_MATRIX_SQL,
    "top_category_contracts": exploration_sql.TOP_CATEGORY_CONTRACTS_SQL,
    "seasonal_profile": exploration_sql.SEASONAL_PROFILE_SQL,
    "amount_distribution": exploration_sql.AMOUNT_DISTRIBUTION_SQL,
    "leakage_screen": exploration_sql.LEAKAGE_SCREEN_SQL,
    "feature_drift": exploration_sql.FEATURE_DRIFT_SQL,
    "median_impute": preparation_sql.MEDIAN_IMPUTE_SQL,
    "standard_scale": preparation_sql.STANDARD_SCALE_SQL,
    "ordinal_encode": preparation_sql.ORDINAL_ENCODE_SQL,
    "target_encode": preparation_sql.TARGET_ENCODE_SQL,
    "target_encode_cross_fit": preparation_sql.TARGET_ENCODE_CROSS_FIT_SQL,
    "design_matrix": preparation_sql.DESIGN_MATRIX_SQL,
    "seasonal_baseline_backtest": backtests_sql.SEASONAL_BASELINE_BACKTEST_SQL,
    "row_errors": audits_sql.ROW_ERRORS_SQL,
    "metrics_by_category": audits_sql.METRICS_BY_CATEGORY_SQL,
    "value_segments": audits_sql.VALUE_SEGMENTS_SQL,
    "segment_metrics": audits_sql.SEGMENT_METRICS_SQL,
    "error_by_band": audits_sql.ERROR_BY_BAND_SQL,
    "monthly_reconciliation": audits_sql.MONTHLY_RECONCILIATION_SQL,
    "hierarchy_reconciliation": audits_sql.HIERARCHY_RECONCILIATION_SQL,
    "model_head_to_head": audits_sql.MODEL_HEAD_TO_HEAD_SQL,
    "threshold_split": audits_sql.THRESHOLD_SPLIT_SQL,
    "log_scatter_points": audits_sql.LOG_SCATTER_POINTS_SQL,
    "log_scatter_density": audits_sql.LOG_SCATTER_DENSITY_SQL,
    "prediction_extents": audits_sql.PREDICTION_EXTENTS_SQL,
    "last_scored_rows": audits_sql.LAST_SCORED_ROWS_SQL,
    "best_model_summary": audits_sql.BEST_MODEL_SUMMARY_SQL,
    "leakage_alarm": audits_sql.LEAKAGE_ALARM_SQL,
    "out_of_time_report": calibration_sql.OUT_OF_TIME_REPORT_SQL,
    "calibrate_predictions": calibration_sql.CALIBRATED_PREDICTIONS_SQL,
    "monthly_calibration": calibration_sql.MONTHLY_CALIBRATION_SQL,
    "calibration_search": calibration_sql.CALIBRATION_SEARCH_SQL,
    "category_calibration_backtest": calibration_sql.CATEGORY_CALIBRATION_BACKTEST_SQL,
    "rolling_recalibration": calibration_sql.ROLLING_RECALIBRATION_SQL,
    "stream_monthly_totals": streams_sql.STANDING_TOTALS_SQL,
    "stream_error_monitor": streams_sql.MONTHLY_ERRORS_SQL,
    "stream_proposal_features": streams_sql.PROPOSAL_FEATURES_SQL,
}

# One job for each code path that is specific to large or skewed input.
SIZE_DEPENDENT_JOBS = [
    "build_model_table",
    "borrower_activity_features",
    "contract_sequence_features",
    "merge_contract_feed",
    "refresh_feature_panel",
    "restate_model_audit",
    "dataset_split",
    "design_matrix",
    "amount_distribution",
    "value_segments",
    "last_scored_rows",
    "category_calibration_backtest",
    "stream_proposal_features",
]

# Unlike their reference SQL, these jobs return one row per column or column pair even on empty input.
FIXED_ROW_COUNTS = {
    "explore_model_table": 54,
    "correlation_pairs": 946,
    "level_correlation_matrix": 81,
    "feature_drift": 41,
}


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_same_table(
        discover_jobs()[job_name](spark, data_dir).toArrow(),
        run_sql(SQL_BY_JOB[job_name], data_dir),
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_sample_data(spark, small_dir, name):
    assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_input_code_paths(spark, odd_dir, as_if_huge, name):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_handles_empty_tables(spark, empty_dir, name):
    if name in FIXED_ROW_COUNTS:
        assert (
            discover_jobs()[name](spark, empty_dir).toArrow().num_rows
            == FIXED_ROW_COUNTS[name]
        )
    elif name == "expanding_folds":
        with pytest.raises(ValueError, match="at least 4 rows"):
            discover_jobs()[name](spark, empty_dir)
    else:
        assert_job_matches_sql(spark, name, empty_dir)
