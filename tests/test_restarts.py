"""Tests for incremental input, failure recovery and idempotency in streaming and maintenance jobs."""

import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from panelcast.plans import maintenance, maintenance_sql, streams, streams_sql
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import read_scores
from panelcast.streaming import monitor, totals
from tests import brute_force
from tests.comparison import assert_same_table, run_sql
from tests.made_up_data import generate_edge_case_tables, make_table, write_tables


def write_incremental_batches(data_dir, table_name, num_batches):
    """Append to one table in batches, yielding the data directory after each batch."""
    tables = generate_edge_case_tables()
    incremental_table = tables.pop(table_name)
    write_tables(data_dir, tables)
    batch_size = -(-incremental_table.num_rows // num_batches)
    for offset in range(0, incremental_table.num_rows, batch_size):
        yield write_tables(
            data_dir, {table_name: incremental_table.slice(offset, batch_size)}
        )


def fail_next_write(monkeypatch, table_name, after_commit):
    """Make the next write to a table fail after its files are written, either before or after the commit."""
    original_commit = VersionedTable.commit

    def failing_commit(self, write_fn, version=None):
        if not self.path.endswith(table_name):
            return original_commit(self, write_fn, version)
        monkeypatch.setattr(VersionedTable, "commit", original_commit)

        def write_and_maybe_fail(version_dir):
            write_fn(version_dir)
            if not after_commit:
                raise RuntimeError("stopped")

        original_commit(self, write_and_maybe_fail, version)
        raise RuntimeError("stopped")

    monkeypatch.setattr(VersionedTable, "commit", failing_commit)


def test_monthly_totals_are_correct_after_restarts_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(totals, "BATCHES_PER_COMPACTION", 2)
    output_dir = str(tmp_path / "output")
    failure_points = [
        ("totals", False),
        ("versions", True),
        ("versions", False),
        ("totals", True),
    ]
    for data_dir, failure_point in zip(
        write_incremental_batches(tmp_path / "data", "contract_feed", 4), failure_points
    ):
        fail_next_write(monkeypatch, *failure_point)
        with pytest.raises(StreamingQueryException, match="stopped"):
            streams.stream_monthly_totals(spark, data_dir, output_dir)
        resumed_df = streams.stream_monthly_totals(spark, data_dir, output_dir)
        assert_same_table(
            resumed_df.toArrow(), run_sql(streams_sql.STANDING_TOTALS_SQL, data_dir)
        )
    assert VersionedTable(spark, f"{output_dir}/standing").has(2)


def test_retracted_amount_leaves_no_floating_point_error(spark, tmp_path):
    def make_message(feed_id, row_id, amount):
        header = {
            "feed_id": feed_id,
            "sent_at": pd.Timestamp(2024, 1, 1),
            "row_id": row_id,
            "periodo": "2023-05-01",
        }
        return header | {"emitente_categoria": "a", "soma_total_maximos": amount}

    initial_batch = [
        make_message(1, 1, 0.1),
        make_message(2, 2, 1e15),
        make_message(3, 3, 1e300),
    ]
    for batch in (initial_batch, [make_message(4, 2, 0.0), make_message(5, 3, None)]):
        data_dir = write_tables(
            tmp_path / "data", {"contract_feed": make_table("contract_feed", batch)}
        )
        (month_row,) = streams.stream_monthly_totals(
            spark, data_dir, str(tmp_path / "output")
        ).collect()
    assert (month_row.contracts, month_row.total) == (3, 0.1)


def test_error_monitor_counts_replayed_batch_once(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "output")
    for data_dir, after_commit in zip(
        write_incremental_batches(tmp_path / "data", "scored_contracts", 2),
        (False, True),
    ):
        fail_next_write(monkeypatch, "monthly_errors", after_commit)
        with pytest.raises(StreamingQueryException, match="stopped"):
            streams.stream_error_monitor(spark, data_dir, output_dir)
        resumed_df = streams.stream_error_monitor(spark, data_dir, output_dir)
        assert_same_table(
            resumed_df.toArrow(), run_sql(streams_sql.MONTHLY_ERRORS_SQL, data_dir)
        )


def test_running_monitor_processes_new_files(spark, tmp_path):
    batches = write_incremental_batches(tmp_path / "data", "scored_contracts", 2)
    output_dir = str(tmp_path / "output")
    query = monitor.start_error_monitor(
        read_scores(spark, next(batches), stream=True), output_dir, interval="1 second"
    )
    try:
        query.processAllAvailable()
        data_dir = next(batches)
        query.processAllAvailable()
    finally:
        query.stop()
    errors_df = monitor.read_monthly_errors(spark, output_dir)
    assert_same_table(
        errors_df.toArrow(), run_sql(streams_sql.MONTHLY_ERRORS_SQL, data_dir)
    )


def test_redelivered_proposal_is_deduplicated_across_restarts(spark, tmp_path):
    for data_dir in write_incremental_batches(tmp_path / "data", "credit_proposals", 2):
        features_df = streams.stream_proposal_features(
            spark, data_dir, str(tmp_path / "output")
        )
        assert_same_table(
            features_df.toArrow(), run_sql(streams_sql.PROPOSAL_FEATURES_SQL, data_dir)
        )
    assert any(
        (tmp_path / "output/progress/state").rglob("*.changelog")
    ), "the ids are kept in RocksDB"
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_streaming_scores_match_batch_scores(spark, tmp_path):
    for data_dir in write_incremental_batches(tmp_path / "data", "credit_proposals", 2):
        result = streams.stream_score_proposals(
            spark, data_dir, str(tmp_path / "output")
        ).toPandas()
    assert len(VersionedTable(spark, f"{tmp_path}/output/model").versions()) == 1

    proposals = brute_force.load_proposal_rows(data_dir)
    train = brute_force.training_rows(brute_force.model_rows(data_dir))
    daily_scores = brute_force.predict_ridge(train, proposals).groupby(
        [proposals.sent_at.dt.date, proposals.month.dt.date]
    )
    result = result.set_index(["sent_date", "month"]).sort_index()
    assert result.proposals.to_dict() == daily_scores.count().to_dict()
    assert_allclose(result.predicted_total, daily_scores.sum(), rtol=1e-7)
    assert_allclose(result.calibrated_total, 0.79 * daily_scores.sum(), rtol=1e-7)


def test_feed_ingestion_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for data_dir in write_incremental_batches(tmp_path / "data", "contract_feed", 2):
        maintenance.ingest_contract_feed(spark, data_dir, output_dir)
    status_df = maintenance.ingest_contract_feed(spark, data_dir, output_dir).select(
        "feed_id", "status"
    )
    for name, condition in {
        "messages": "status = 'ok'",
        "quarantine": "status != 'ok'",
    }.items():
        stored_df = VersionedTable(spark, f"{output_dir}/{name}").appended()
        assert (
            "produto" in stored_df.columns
            and len(VersionedTable(spark, f"{output_dir}/{name}").versions()) == 2
        )
        assert_same_table(
            stored_df.select(status_df.columns).toArrow(),
            status_df.where(condition).toArrow(),
        )


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    fail_next_write(monkeypatch, "contracts", after_commit=False)
    with pytest.raises(RuntimeError, match="stopped"):
        maintenance.merge_contract_feed(spark, odd_dir, output_dir)
    assert VersionedTable(spark, f"{output_dir}/contracts").versions() == []
    merged = maintenance.merge_contract_feed(spark, odd_dir, output_dir).toArrow()
    assert_same_table(merged, run_sql(maintenance_sql.MERGED_CONTRACTS_SQL, odd_dir))

    merged_dir = write_tables(
        tmp_path / "merged", generate_edge_case_tables() | {"credit_contracts": merged}
    )
    remerged = maintenance.merge_contract_feed(spark, merged_dir, output_dir).toArrow()
    assert_same_table(remerged.drop(["origin"]), merged.drop(["origin"]))
    assert set(remerged["origin"].to_pylist()) == {"kept", "updated"}


def test_panel_refresh_handles_incremental_feed_and_is_idempotent(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    for data_dir in write_incremental_batches(tmp_path / "data", "contract_feed", 2):
        maintenance.refresh_feature_panel(spark, data_dir, output_dir)
    refreshed_df = maintenance.refresh_feature_panel(spark, data_dir, output_dir)
    assert_same_table(
        refreshed_df.toArrow(),
        run_sql(maintenance_sql.REFRESHED_FEATURE_PANEL_SQL, data_dir),
    )


def test_correction_can_remove_category_and_shrink_month_range(spark, tmp_path):
    contracts = [
        {
            "row_id": 1,
            "periodo": pd.Timestamp(2023, 1, 1),
            "emitente_categoria": "gone",
            "soma_total_maximos": 5.0,
        },
        {
            "row_id": 2,
            "periodo": pd.Timestamp(2023, 3, 1),
            "emitente_categoria": "stays",
            "soma_total_maximos": 7.0,
        },
    ]
    correction = {
        "feed_id": 1,
        "sent_at": pd.Timestamp(2024, 1, 1),
        "periodo": "2023-04-09",
        "emitente_categoria": "new",
    }
    rows_by_table = {
        "credit_contracts": contracts,
        "contract_feed": [contracts[0] | correction],
    }
    data_dir = write_tables(
        tmp_path, {name: make_table(name, rows) for name, rows in rows_by_table.items()}
    )
    panel_df = maintenance.refresh_feature_panel(spark, data_dir).selectExpr(
        "emitente_categoria", "month(month)", "total"
    )
    assert sorted(panel_df.collect()) == [
        ("new", 3, 0),
        ("new", 4, 5),
        ("stays", 3, 7),
        ("stays", 4, 0),
    ]
