"""Truncate lineage between the steps of a long job by checkpointing to reliable storage and freeing shuffle files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.operators.staging import checkpoint
from panelcast.session import temporary_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory and let Spark clean up the shuffle files that produced it.

    Spark otherwise retains them until its next garbage collection, so a job would need enough disk space
    for the shuffle files of all its steps at once.
    """
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # The setting is captured when a DataFrame is created.
        df_with_cleanup = df.select("*")
    return checkpoint(df_with_cleanup)
