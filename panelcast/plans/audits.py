"""Jobs that audit the logged predictions and hyperparameter searches of any model, wherever it was trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import (
    ACTUAL,
    CATEGORY,
    CODE_COLUMNS,
    MODEL,
    PERIOD,
    POSITION,
    PREDICTION,
    ROW_ID,
    SCORE_ID,
)
from panelcast.operators import audit
from panelcast.operators.matchups import compare_models_pairwise
from panelcast.operators.trials import select_best_trials, check_leakage
from panelcast.session import new_run_dir
from panelcast.sources.store import publish_reports
from panelcast.sources.tables import (
    read_score_log,
    read_scores,
    read_stored_contracts,
    read_trials,
)

# The lender's organisational levels, from the top down, mapped to their code columns.
ORG_LEVEL_COLUMNS = dict(zip(("central", "cooperative", "branch"), CODE_COLUMNS))


def audit_scored_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all audit reports for the logged predictions, and return each model's summary error metrics.

    Writes ``metrics`` and the tables from ``audit.build_audit_reports`` to the output directory.
    """
    scores_df = read_scores(spark, data_dir).drop("scored_at", ROW_ID, CATEGORY)
    reports = audit.build_audit_reports(scores_df, [MODEL], [PERIOD, SCORE_ID])
    reports["metrics"] = audit.error_metrics(
        read_score_log(spark, data_dir), [MODEL]
    ).drop("bias_share")
    return publish_reports(
        spark, reports, output_dir or new_run_dir(spark, "log-audit")
    )["metrics"]


def row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's residual, absolute error, percentage error and value band."""
    return audit.with_errors(_read_score_values(spark, data_dir))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error and bias metrics per model and category."""
    return audit.error_metrics(read_scores(spark, data_dir), [MODEL, CATEGORY]).drop(
        "skipped_rows", "mse"
    )


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored contract as inactive, small, medium or whale using exact percentiles of its model's actuals."""
    return audit.with_segments(_read_score_values(spark, data_dir), [MODEL]).drop(
        PREDICTION
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and value segment."""
    return audit.segment_metrics(
        audit.with_segments(_read_score_values(spark, data_dir), [MODEL]), [MODEL]
    )


def approx_segment_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's segment boundaries with a quantile sketch, and count the rows in each outer segment."""
    return audit.approximate_segment_limits(
        _read_score_values(spark, data_dir), [MODEL]
    )


def error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's percentage and absolute error by contract value band."""
    return audit.error_by_band(read_scores(spark, data_dir), [MODEL])


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's actual and predicted volume by month, including the overall error across all months."""
    return audit.monthly_reconciliation(read_scores(spark, data_dir), [MODEL])


def hierarchy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's actual and predicted volume at the branch, cooperative, central and lender levels."""
    contracts = read_stored_contracts(spark, data_dir)
    return audit.hierarchy_reconciliation(
        read_scores(spark, data_dir), [MODEL], contracts, ROW_ID, ORG_LEVEL_COLUMNS
    )


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models using only the contracts scored by both."""
    return compare_models_pairwise(
        read_scores(spark, data_dir), MODEL, ROW_ID, SCORE_ID
    )


def threshold_split(
    spark: SparkSession, data_dir: str, threshold: float = audit.THRESHOLD
) -> DataFrame:
    """Split the scored contracts at ``threshold`` so small and large ones can be inspected separately."""
    return audit.threshold_split(_read_score_values(spark, data_dir), threshold)


def log_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-transformed actuals and predictions so small and large contracts can be compared."""
    return audit.compute_log_points(_read_score_values(spark, data_dir)).drop(
        ACTUAL, PREDICTION
    )


def log_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the log-transformed points into a 2D histogram so they can be plotted at any data volume."""
    return audit.compute_log_density(read_scores(spark, data_dir), [MODEL])


def prediction_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of each model's actuals and predictions, and its negative predictions."""
    return audit.compute_value_ranges(read_scores(spark, data_dir), [MODEL])


def last_scored_rows(
    spark: SparkSession, data_dir: str, count: int = audit.RECENT_ROWS
) -> DataFrame:
    """Return the latest ``count`` predictions per model, by period and score ID."""
    recent_df = audit.get_recent_rows(
        read_scores(spark, data_dir), [MODEL], [PERIOD, SCORE_ID], count
    )
    return recent_df.select(SCORE_ID, MODEL, POSITION, PERIOD, ACTUAL, PREDICTION)


def best_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each logged search, with its score, parameters and target transformation."""
    return select_best_trials(
        read_trials(spark, data_dir).select("*", "params.*").drop("params")
    )


def leakage_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's best score, flagging scores high enough to suggest target leakage."""
    return check_leakage(read_trials(spark, data_dir))


def _read_score_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scores(spark, data_dir).select(SCORE_ID, MODEL, ACTUAL, PREDICTION)
