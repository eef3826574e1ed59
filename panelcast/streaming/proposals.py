"""Streaming feature enrichment and scoring of proposals, using a static feature history and model.

Redeliveries are deduplicated in Spark's state store, which is disk-backed because it must retain every id.
Joins run inside each micro-batch, where row counts can be used to detect hot keys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import (
    CALIBRATED,
    CATEGORY,
    MONTH,
    PREDICTION,
    PROPOSAL_ID,
    SENT_AT,
)
from panelcast.functions.arrays import Batches, map_batches
from panelcast.functions.sql import alias_expressions
from panelcast.ml.forecaster import Forecaster
from panelcast.operators.temporal import FeatureHistory
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import create_local_frame
from panelcast.streaming.sinks import build_batch_writer, start_with_rocksdb_state

_VOLUME_SUMS = {
    "proposals": "1L",
    "predicted_total": PREDICTION,
    "calibrated_total": CALIBRATED,
}
_VOLUME_SCHEMA = f"sent_date date, {MONTH} date, proposals bigint, predicted_total double, calibrated_total double"


def deduplicate_proposals(proposals_df: DataFrame) -> DataFrame:
    """Deduplicate proposals by id. State never expires, since a redelivery may arrive at any time.

    Spark's streaming deduplication shuffles all duplicates of an id to one task, so each Arrow batch
    is deduplicated first to keep a heavily repeated proposal from stalling the query.
    """

    def deduplicate_within_batches(batches: Batches) -> Batches:
        return (
            batch.take(np.unique(batch[PROPOSAL_ID], return_index=True)[1])
            for batch in batches
        )

    return map_batches(
        proposals_df, deduplicate_within_batches, proposals_df.schema
    ).dropDuplicates([PROPOSAL_ID])


def start_proposal_features(
    proposals_df: DataFrame,
    history: FeatureHistory,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated proposals to ``proposal_features``, with category features and a ``has_history`` flag."""
    deduplicated_df = deduplicate_proposals(
        proposals_df.select(PROPOSAL_ID, CATEGORY, MONTH)
    )
    writer = build_batch_writer(
        deduplicated_df,
        f"{output_dir}/proposal_features",
        lambda df, _: _with_features(df, history),
    )
    return start_with_rocksdb_state(
        proposals_df.sparkSession, writer, output_dir, interval
    )


def read_proposal_features(
    spark: SparkSession, history: FeatureHistory, output_dir: str
) -> DataFrame:
    """Read the enriched proposals from all committed micro-batches."""
    features_df = VersionedTable(spark, f"{output_dir}/proposal_features").appended()
    if features_df is not None:
        return features_df
    return _with_features(
        create_local_frame(
            spark, [], f"{PROPOSAL_ID} bigint, {CATEGORY} string, {MONTH} date"
        ),
        history,
    )


def start_expected_volume(
    proposals_df: DataFrame,
    forecaster: Forecaster,
    history: FeatureHistory,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``expected_volume`` with the count and predicted value of dated proposals, by sent date and month."""
    volume_table = VersionedTable(
        proposals_df.sparkSession, f"{output_dir}/expected_volume"
    )

    def update_volume(batch_df: DataFrame, batch_id: int) -> DataFrame:
        scored_df = forecaster.score(batch_df, history).select(
            *alias_expressions(sent_date=f"date({SENT_AT})", **_VOLUME_SUMS), MONTH
        )
        combined_df = scored_df.unionByName(
            volume_table.numbered(batch_id - 1, _VOLUME_SCHEMA)
        )
        return combined_df.groupBy("sent_date", MONTH).agg(
            *(F.sum(name).alias(name) for name in _VOLUME_SUMS)
        )

    writer = build_batch_writer(
        deduplicate_proposals(proposals_df.dropna(subset=MONTH)),
        volume_table.path,
        update_volume,
    )
    return start_with_rocksdb_state(
        proposals_df.sparkSession, writer, output_dir, interval
    )


def read_expected_volume(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the expected volume as of the last committed micro-batch."""
    return VersionedTable(spark, f"{output_dir}/expected_volume").latest(_VOLUME_SCHEMA)


def _with_features(proposals_df: DataFrame, history: FeatureHistory) -> DataFrame:
    return history.attach(history.mark(proposals_df, "has_history"))
