"""Versioned output tables with atomic commits, so an interrupted or retried job cannot corrupt them.

A write never modifies existing files. It writes a new subdirectory and then adds a commit marker, and
readers see only committed subdirectories. Cleaning up old versions is left to the directory's owner.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import run_concurrently

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered versions, read as snapshots (``latest``) or as an append-only log (``appended``).

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def versions(self, version: int | None = None) -> list[tuple[int, str]]:
        """List the number and directory of each committed version, oldest first, optionally filtered by ``version``."""
        fs, pattern = _resolve_hadoop_path(
            self.spark,
            f"{self.path}/v{'' if version is None else f'{version:08d}-'}*/{_COMMIT_MARKER}",
        )
        version_dirs = [
            marker.getPath().getParent().toString()
            for marker in fs.globStatus(pattern) or ()
        ]
        return sorted(
            (int(version_dir.rsplit("/v", 1)[1].split("-")[0]), version_dir)
            for version_dir in version_dirs
        )

    def has(self, version: int) -> bool:
        """Return whether the given version is committed."""
        return bool(self.versions(version))

    def commit(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Call ``write_fn`` with a new version directory, then commit it. Defaults to the next version number."""
        if version is None:
            version = max((number for number, _ in self.versions()), default=-1) + 1
        version_dir = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        write_fn(version_dir)
        fs, marker = _resolve_hadoop_path(self.spark, f"{version_dir}/{_COMMIT_MARKER}")
        fs.create(marker).close()
        return version_dir

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version and return a DataFrame that reads it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.commit(df.write.parquet, version)
        )

    def latest_folder(self) -> str:
        """Return the directory of the latest version."""
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing complete is stored in {self.path}")
        return versions[-1][1]

    def latest(self, schema: str | None = None) -> DataFrame:
        """Read the latest version. If there is none, return an empty DataFrame when ``schema`` is given, else raise."""
        if schema is None:
            return self.spark.read.parquet(self.latest_folder())
        return self.spark.read.schema(schema).parquet(
            *(version_dir for _, version_dir in self.versions()[-1:])
        )

    def appended(self, version_range: range | None = None) -> DataFrame | None:
        """Read the union of all versions, or of those in ``version_range``. Return None if there are none."""
        version_dirs = [
            path
            for number, path in self.versions()
            if version_range is None or number in version_range
        ]
        return self.spark.read.parquet(*version_dirs) if version_dirs else None

    def numbered(self, version: int, schema: str) -> DataFrame:
        """Read one version without opening the others. Return an empty DataFrame if it does not exist."""
        return self.spark.read.schema(schema).parquet(
            *(version_dir for _, version_dir in self.versions(version)[-1:])
        )


def publish_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each report as a new version of the table with the same name, and return the written DataFrames."""
    write_fns = [
        partial(VersionedTable(spark, f"{output_dir}/{name}").write, df)
        for name, df in reports.items()
    ]
    published = dict(zip(reports, run_concurrently(spark, *write_fns)))
    log.info("Wrote %s to %s", ", ".join(reports), output_dir)
    return published


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file on any Hadoop-compatible file system, without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by ``write_json``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
