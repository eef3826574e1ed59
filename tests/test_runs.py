"""Integration tests for jobs that consume each other's output: merge, training, scoring, restatement and replay."""

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from numpy.testing import assert_allclose
from panelcast.plans import audits, maintenance_sql, quick, restatements
from panelcast.plans.streams_sql import PROPOSAL_FEATURES_SQL
from panelcast.sources.store import VersionedTable
from tests.brute_force import model_rows, training_rows, tweedie_deviance
from tests.comparison import assert_same_table, run_sql
from tests.made_up_data import generate_edge_case_tables, make_table, write_tables


def read_latest_version(spark, path):
    return VersionedTable(spark, str(path)).latest()


def test_audit_jobs_read_restated_score_log(spark, odd_dir, tmp_path):
    restated_df = restatements.restate_model_audit(spark, odd_dir, str(tmp_path)).where(
        "restated_rows > 0"
    )
    audit_df = audits.monthly_reconciliation(spark, str(tmp_path)).select(
        "modelo", "month", "actual_total"
    )
    expected_df = restated_df.selectExpr(
        "modelo", "month", "restated_total AS actual_total"
    )
    assert_same_table(audit_df.toArrow(), expected_df.toArrow())
    assert {
        row.row_id
        for row in read_latest_version(spark, tmp_path / "unmatched_scores").collect()
    } == {99_999}


def assert_replay_matches_sequential_merges(spark, tables, base_dir):
    result = restatements.point_in_time_replay(
        spark, write_tables(base_dir / "all", tables)
    ).toArrow()
    assert len(result) == len(pc.unique(tables["credit_proposals"]["proposal_id"]))
    for index, as_of in enumerate(pc.unique(result["sent_at"])):
        snapshot = tables | {
            "contract_feed": tables["contract_feed"].filter(
                pc.field("sent_at") <= as_of
            )
        }
        merged = run_sql(
            maintenance_sql.MERGED_CONTRACTS_SQL,
            write_tables(base_dir / f"known{index}", snapshot),
        )
        proposals = tables["credit_proposals"].filter(pc.field("sent_at") == as_of)
        merged_dir = write_tables(
            base_dir / f"merged{index}",
            {"credit_contracts": merged, "credit_proposals": proposals},
        )
        replayed = result.filter(pc.field("sent_at") == as_of).drop(["sent_at"])
        assert_same_table(replayed, run_sql(PROPOSAL_FEATURES_SQL, merged_dir))


def test_replayed_features_match_point_in_time_merges(spark, tmp_path, as_if_huge):
    assert_replay_matches_sequential_merges(
        spark, generate_edge_case_tables(), tmp_path
    )


def test_replay_tracks_month_range_and_category_changes(spark, tmp_path):
    def make_contract(row_id, month, category, amount):
        period = pd.Timestamp(2023, month, 1)
        return {
            "row_id": row_id,
            "periodo": period,
            "emitente_categoria": category,
            "soma_total_maximos": amount,
        }

    def make_timestamp(hour):
        return pd.Timestamp(2024, 1, 1, hour)

    contracts = [
        make_contract(1, 2, "gone", 5.0),
        make_contract(2, 4, "stays", 0.1),
        make_contract(3, 4, "stays", 1e17),
    ]
    corrections = [
        make_contract(1, 6, "new", 0.2),
        make_contract(3, 9, "stays", 0.7),
        make_contract(2, 3, None, 1.0),
    ]
    corrections += [
        make_contract(3, 5, "stays", 0.3),
        make_contract(4, 1, "gone", None),
    ]
    proposal_grid = product(range(6), ("gone", "stays", "new"), range(1, 12))
    rows_by_table = {
        "credit_contracts": contracts,
        "contract_feed": [
            row
            | {
                "feed_id": hour,
                "sent_at": make_timestamp(hour),
                "periodo": str(row["periodo"]),
            }
            for hour, row in enumerate(corrections, start=1)
        ],
        "credit_proposals": [
            make_contract(None, month, category, None)
            | {"proposal_id": proposal_id, "sent_at": make_timestamp(hour)}
            for proposal_id, (hour, category, month) in enumerate(proposal_grid)
        ],
    }
    assert_replay_matches_sequential_merges(
        spark,
        {name: make_table(name, rows) for name, rows in rows_by_table.items()},
        tmp_path,
    )
