"""Monthly error metrics per model, updated as predictions are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import MODEL, MONTH
from panelcast.operators.audit import error_metrics
from panelcast.sources.store import VersionedTable
from panelcast.streaming.sinks import build_batch_writer, start

_MONTHLY_ERRORS_SCHEMA = (
    f"{MODEL} string, {MONTH} date, scored_rows bigint, "
    "mae double, rmse double, wmape double, bias double, bias_label string"
)


def start_error_monitor(
    scores_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``monthly_errors``. State is one row per model and month, so no watermark is needed."""
    metrics_df = error_metrics(scores_df.dropna(subset=MONTH), [MODEL, MONTH]).drop(
        "skipped_rows", "mse", "bias_share"
    )
    return start(
        build_batch_writer(metrics_df, f"{output_dir}/monthly_errors").outputMode(
            "complete"
        ),
        output_dir,
        interval,
    )


def read_monthly_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the error metrics as of the last committed micro-batch."""
    return VersionedTable(spark, f"{output_dir}/monthly_errors").latest(
        _MONTHLY_ERRORS_SCHEMA
    )
