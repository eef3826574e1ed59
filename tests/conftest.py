from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark import RDD, cloudpickle
from pyspark.sql import SparkSession

from panelcast.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, build_session
from tests.made_up_data import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return os.path.join(sample_data, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data) -> str:
    return os.path.join(sample_data, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: table[:0] for name, table in generate_edge_case_tables().items()},
    )


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the code paths for large and skewed data."""
    with configured(
        spark,
        {
            BROADCAST_BYTES_KEY: "0",
            GROUP_ROWS_KEY: "30",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield


@pytest.fixture
def tiny_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size so that results must be merged across many batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        yield


@pytest.fixture
def collected_bytes(spark, monkeypatch) -> list[int]:
    """Record the serialized size of each ``RDD.collect`` and ``DataFrame.toArrow`` result."""
    sizes = []

    def with_size_tracking(collect):
        def collect_and_measure(dataset):
            result = collect(dataset)
            sizes.append(len(cloudpickle.dumps(result)))
            return result

        return collect_and_measure

    for cls, method_name in ((RDD, "collect"), (type(spark.range(0)), "toArrow")):
        monkeypatch.setattr(
            cls, method_name, with_size_tracking(getattr(cls, method_name))
        )
    return sizes


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
