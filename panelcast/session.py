"""Spark session utilities: recommended configuration, the shared directory and size thresholds."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_KEY = "spark.panelcast.broadcastBytes"
GROUP_ROWS_KEY = "spark.panelcast.groupRows"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark clean up the checkpoints of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A hyperparameter search plans the same queries for every fold. These three settings avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile longer methods, so with many features Spark should generate several short ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column operation costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8
_checkpoint_dir_lock = threading.Lock()
_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across several tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "50000"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only a local session without that
    setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if shared_dir is None:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="panelcast-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the shared directory, for a job run without an output directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session configuration inside the block and restore the previous values on exit."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps that launch Spark jobs in a thread pool, and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
