"""Scalability tests: column pruning, predicate pushdown, shuffle avoidance and skew handling."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.cli import discover_jobs
from panelcast.functions.rolling import RollingFeatures
from panelcast.ml.preparation import Preprocessor
from panelcast.operators.joins import (
    MAX_ID_RANGES,
    find_hot_keys,
    build_id_range_filter,
    join_staged,
)
from panelcast.operators.staging import stage
from panelcast.operators.temporal import with_sequence_features
from panelcast.plans import model_table
from panelcast.plans.model_table import ModelTable
from panelcast.settings import DEFAULT_SETTINGS
from panelcast.sources.tables import read_stored_contracts, create_local_frame
from tests.comparison import assert_same_table
from tests.conftest import configured


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_largest_partition_fraction(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), F.hash("*"))
        .toPandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize(
    "name", ["build_model_table", "median_impute", "value_segments", "ridge_regression"]
)
def test_fitted_values_are_applied_without_shuffle_or_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(r" Exchange|Cartesian|NestedLoop|Python|Arrow", plan)


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_dir, plan_of):
    plan = plan_of(discover_jobs()["prediction_extents"](spark, odd_dir))
    assert (
        "ReadSchema: struct<modelo:string,valor_real:double,valor_previsto:double>"
        in plan
    )
    assert "LessThan(valor_real,Infinity)" in plan and plan.count(" Exchange") == 1


def test_holdout_boundary_filter_is_pushed_down(spark, odd_dir, plan_of):
    pushed_filters = plan_of(ModelTable.read(spark, odd_dir).split_rows("test")).split(
        "PushedFilters"
    )[1]
    assert all(
        column in pushed_filters
        for column in ("(emitente_categoria,", "(periodo,", "(row_id,")
    )


def test_broadcast_depends_on_measured_bytes_not_row_count(spark, plan_of):
    df = spark.range(10)
    narrow, wide = (
        stage(df.withColumn("text", F.repeat(F.lit("x"), length)))
        for length in (1, 10_000)
    )
    with configured(spark, {"spark.panelcast.broadcastBytes": "50000"}):
        assert "BroadcastHashJoin" in plan_of(join_staged(df, narrow, ["id"]))
        assert "SortMergeJoin" in plan_of(join_staged(df, wide, ["id"]))
        assert wide.only("id").fits_broadcast and not wide.fits_one_task


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_handling_preserves_join_result(spark, as_if_huge, how):
    left_df = spark.range(0, 900, 1, 6).selectExpr(
        "id", "elt(int(id % 4) + 1, '1', '2', NULL, string(id))::long AS key"
    )
    right_df = (
        spark.range(30)
        .where("id != 2")
        .selectExpr("nullif(int(id), 0) AS key", "-id AS value")
    )
    expected_df = left_df.join(
        right_df, left_df.key.eqNullSafe(right_df.key), how
    ).drop(right_df.key)
    assert find_hot_keys(left_df, ["key"]).count() == 3
    assert_same_table(
        join_staged(left_df, stage(right_df), ["key"], how).toArrow(),
        expected_df.toArrow(),
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_huge):
    df = spark.range(0, 2000, 1, 16).selectExpr(
        "id", "id DIV 2000 AS key", "double(id) AS amount"
    )
    assert (
        get_largest_partition_fraction(
            join_staged(
                df, stage(spark.range(5).selectExpr("id AS key", "1 AS x")), ["key"]
            )
        )
        < 0.5
    )
    assert (
        get_largest_partition_fraction(
            with_sequence_features(df, "key", ["id"], RollingFeatures((1,), ()))
        )
        < 0.5
    )


@pytest.fixture
def scans(spark, monkeypatch):
    """Return an accumulator that counts scans of the contracts table."""
    scan_count = spark.sparkContext.accumulator(0)

    def read_and_count(*args):
        contracts_df = read_stored_contracts(*args).coalesce(1)
        return contracts_df.mapInArrow(
            lambda batches: scan_count.add(1) or batches, contracts_df.schema
        )

    monkeypatch.setattr(model_table, "read_stored_contracts", read_and_count)
    return scan_count


def test_preprocessor_fits_in_single_scan(spark, odd_dir, scans):
    table = ModelTable.read(spark, odd_dir)
    train_df = table.training_rows()
    scans_before = scans.value
    Preprocessor.fit(train_df, table.history, DEFAULT_SETTINGS.roles)
    assert scans.value - scans_before == 1


def test_id_range_filter_is_selective_and_pushed_down(spark, tmp_path, plan_of):
    ids = [*range(100, 110), *range(50_000, 50_010), *range(7, 100_000, 1900)]
    predicate = build_id_range_filter(
        create_local_frame(spark, zip([*ids, None]), "id long"), "id"
    )
    spark.range(100_000).write.parquet(f"{tmp_path}/ids")
    filtered_df = spark.read.parquet(f"{tmp_path}/ids").where(predicate)
    assert "LessThanOrEqual(id,50009)" in plan_of(filtered_df).split("PushedFilters")[1]
    assert {row.id for row in filtered_df.collect()} == set(ids)

    sparse_ids_df = spark.range(10 * MAX_ID_RANGES).selectExpr("xxhash64(id) AS id")
    assert (
        sparse_ids_df.where(build_id_range_filter(sparse_ids_df, "id")).count()
        == 10 * MAX_ID_RANGES
    )
    assert filtered_df.where(build_id_range_filter(spark.range(0), "id")).isEmpty()


def test_size_estimate_accounts_for_numeric_array_length(spark):
    vectors_df = spark.range(10).selectExpr(
        "id", "IF(id > 0, array_repeat(1 / 3, 1000), NULL) AS vector"
    )
    assert 9 * 8000 < stage(vectors_df).size < 9 * 10_000
