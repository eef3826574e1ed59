"""Streaming queries run as batch jobs: process the input that arrived since the last run and return the result.

Rerun a job with the same output directory to resume it. For a long-running query, call the matching
``start_*`` function in ``panelcast.streaming`` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.ml.linear import Ridge
from panelcast.ml.persistence import load_forecaster, save_forecaster
from panelcast.ml.training import Candidate
from panelcast.plans.model_table import ModelTable
from panelcast.session import new_run_dir
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import read_feed, read_proposals, read_scores
from panelcast.streaming import monitor, proposals, totals


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly category totals from each contract's latest version, including late and corrected records."""
    output_dir = output_dir or new_run_dir(spark, "monthly-totals")
    totals.start_monthly_totals(
        read_feed(spark, data_dir, stream=True), output_dir
    ).awaitTermination()
    return totals.read_monthly_totals(spark, output_dir)


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's monthly error and bias metrics from the prediction log."""
    output_dir = output_dir or new_run_dir(spark, "error-monitor")
    monitor.start_error_monitor(
        read_scores(spark, data_dir, stream=True), output_dir
    ).awaitTermination()
    return monitor.read_monthly_errors(spark, output_dir)


def stream_proposal_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate incoming proposals and join them to the features for their category and month."""
    output_dir = output_dir or new_run_dir(spark, "proposal-features")
    history = ModelTable.read(spark, data_dir, settings).history
    proposals_df = read_proposals(spark, data_dir, stream=True)
    proposals.start_proposal_features(
        proposals_df, history, output_dir
    ).awaitTermination()
    return proposals.read_proposal_features(spark, history, output_dir)


def stream_score_proposals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    candidate: Candidate = Candidate(Ridge()),
) -> DataFrame:
    """Score incoming proposals and return the expected credit volume by sent date and month.

    The first run fits and saves the model. Later runs reuse it, so all totals come from the same model.
    """
    if len(settings.series) > 1:
        raise ValueError(
            "A stream is scored from a fixed panel, which needs a single series key"
        )
    output_dir = output_dir or new_run_dir(spark, "proposal-scores")
    table = ModelTable.read(spark, data_dir, settings)
    model_dir = f"{output_dir}/model"
    proposals_df = read_proposals(
        spark, data_dir, stream=True, inputs=table.input_columns
    )
    if not VersionedTable(spark, model_dir).versions():
        save_forecaster(spark, table.fit(candidate), model_dir, settings, candidate)
    forecaster = load_forecaster(spark, model_dir)
    proposals.start_expected_volume(
        proposals_df, forecaster, table.history_for(forecaster), output_dir
    ).awaitTermination()
    return proposals.read_expected_volume(spark, output_dir)
