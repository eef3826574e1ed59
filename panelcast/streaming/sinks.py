"""Helpers for starting streaming queries that can be stopped at any time and resumed with exactly-once output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.operators.staging import checkpoint
from panelcast.session import temporary_settings
from panelcast.sources.store import VersionedTable

# RocksDB with bounded memory. Changelog checkpointing uploads each batch's changes instead of the store's files.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, such as '1 minute'. If None, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query with unbounded state on RocksDB. The query copies the session configuration at startup."""
    with temporary_settings(spark, ROCKSDB_STATE_SETTINGS):
        return start(writer, output_dir, interval)


def build_batch_writer(
    stream_df: DataFrame,
    path: str,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> DataStreamWriter:
    """Build an idempotent writer that saves each transformed micro-batch as a table version keyed by batch id."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state each time a batch is evaluated, so materialise it exactly once, even on replay.
        batch_df, table = checkpoint(batch_df), VersionedTable(
            batch_df.sparkSession, path
        )
        if not table.has(batch_id):
            table.write(transform(batch_df, batch_id), version=batch_id)

    return stream_df.writeStream.foreachBatch(write_batch)
