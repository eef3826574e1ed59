"""Tests for input table readers, versioned storage and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from panelcast.plans import contracts, features
from panelcast.plans.features_sql import MODEL_TABLE_SQL
from panelcast.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    new_run_dir,
    get_shared_dir,
)
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import SCHEMAS, read_stored_contracts
from tests.comparison import assert_same_table, run_sql
from tests.conftest import configured
from tests.made_up_data import generate_edge_case_tables, write_tables


@pytest.mark.parametrize("table", SCHEMAS)
def test_declared_schemas_match_parquet_schemas(spark, small_dir, table):
    path = f"{small_dir}/{table}.parquet"
    assert (
        spark.read.schema(SCHEMAS[table]).parquet(path).schema
        == spark.read.parquet(path).schema
    )


@pytest.mark.parametrize(
    "absent", ["periodo", "emitente_categoria", "soma_total_maximos", "cod_agencia"]
)
def test_load_contracts_reports_missing_column(spark, tmp_path, absent):
    data_dir = write_tables(
        tmp_path,
        {
            "credit_contracts": generate_edge_case_tables()["credit_contracts"].drop(
                [absent]
            )
        },
    )
    with pytest.raises(ValueError, match=absent):
        contracts.load_contracts(spark, data_dir)


def test_known_columns_match_case_insensitively_and_extra_columns_become_features(
    spark, tmp_path
):
    table = generate_edge_case_tables()["credit_contracts"].append_column(
        "Safra", pa.array(["verão"] * 1500)
    )
    title_case_table = table.rename_columns(list(map(str.title, table.column_names)))
    data_dir = write_tables(tmp_path, {"credit_contracts": title_case_table})
    assert read_stored_contracts(spark, data_dir).columns == table.column_names
    assert ("Safra", "categorical", 0, 1, True) in contracts.column_roles(
        spark, data_dir
    ).collect()


@pytest.mark.parametrize("form", ["nanoseconds", "text"])
def test_alternative_period_types_produce_same_model_table(
    spark, odd_dir, tmp_path, form
):
    table = generate_edge_case_tables()["credit_contracts"]
    period_strings = pa.array(
        [f" {period}" if period else "n/d" for period in table["periodo"].to_pylist()]
    )
    period_column = (
        period_strings if form == "text" else table["periodo"].cast(pa.timestamp("ns"))
    )
    data_dir = write_tables(
        tmp_path / "data",
        {"credit_contracts": table.set_column(1, "periodo", period_column)},
    )
    expected = run_sql(MODEL_TABLE_SQL, odd_dir)
    assert_same_table(
        features.build_model_table(spark, data_dir, output_dir=str(tmp_path)).toArrow(),
        expected,
    )
    report = VersionedTable(spark, f"{tmp_path}/exclusions").latest().first()
    assert (report.kept_rows, report.removed_rows) == (
        len(expected),
        len(table) - len(expected),
    )


def test_versioned_table_reads_latest_version_or_append_log(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.appended() is None and table.latest("id long").count() == 0
    for version in range(3):
        table.write(spark.range(version, version + 1))
    assert table.latest().collect() == [(2,)]
    assert sorted(table.appended().collect()) == [(0,), (1,), (2,)]
    assert table.appended(range(1, 2)).collect() == [(1,)]


def test_run_dir_is_under_configured_checkpoint_dir(spark, tmp_path):
    get_shared_dir(spark)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert new_run_dir(spark, "job").startswith(f"{tmp_path}/job-")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
