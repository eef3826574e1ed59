"""Tests for the audit and calibration reports, using ten rows with hand-computed expected values."""

from datetime import date

import pytest

from panelcast.functions.errors import Bands
from panelcast.operators import audit
from panelcast.operators.matchups import compare_models_pairwise
from panelcast.sources.tables import create_local_frame

MONTHS = [1, 1, 1, 2, 2, 2, 3, 3, 3, 3]
ACTUALS = [
    0,
    5_000,
    10_000,
    50_000,
    100_000,
    200_000,
    1_000_000,
    2_000_000,
    -1_000,
    20_000,
]
PREDICTIONS = [
    1_000,
    4_000,
    15_000,
    40_000,
    130_000,
    150_000,
    1_200_000,
    2_500_000,
    500,
    20_000,
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = zip(
        range(1, 11), (date(2021, month, 1) for month in MONTHS), ACTUALS, PREDICTIONS
    )
    return create_local_frame(
        spark, rows, "row_id long, month date, actual double, prediction double"
    )


@pytest.fixture(scope="module")
def reports(scored):
    return audit.build_audit_reports(scored, [], ["month", "row_id"])


def test_error_metrics(scored):
    *metrics, label = audit.error_metrics(scored).first()
    expected = [
        10,
        0,
        79_850,
        29_352_925_000,
        171_326.953513,
        0.235824,
        67_650,
        0.199911,
    ]
    assert metrics == pytest.approx(expected, rel=1e-5)
    assert label == "Superestima (Otimista)"


def test_boundary_values_get_lower_band_and_null_threshold_side(reports):
    rows = reports["rows"].orderBy("row_id").toPandas()
    assert (
        list(rows.band.fillna("-"))
        == "- 0-10k 0-10k 10k-50k 50k-200k 50k-200k 200k-1M 1M+ - 10k-50k".split()
    )
    assert "".join(rows.segment.str[0]) == "IPPMMMMBIP"
    assert "".join(rows.side.fillna("-").str[0]) == "bbbb-aaabb"
    assert (rows.p50[0], rows.p90[0]) == pytest.approx((35_000, 1_100_000))


def test_errors_per_band(reports):
    bands = (
        reports["bands"]
        .orderBy("band_order")
        .select("mape", "mae", "contracts", "mean_band_mape")
        .collect()
    )
    expected = [
        (35, 3_000, 2),
        (10, 5_000, 2),
        (27.5, 40_000, 2),
        (20, 200_000, 1),
        (25, 500_000, 1),
    ]
    assert bands == [(*band, 23.5) for band in expected]


def test_errors_cancel_within_a_month(reports):
    months = reports["months"].orderBy("month").toPandas()
    assert list(months.gap) == [5_000, 30_000, 701_500]
    assert months.monthly_wmape[0] == pytest.approx(0.217642, rel=1e-5)


def test_recent_rows_keep_global_row_position(scored):
    recent_df = audit.get_recent_rows(scored, [], ["month", "row_id"], count=5).select(
        "row_id", "row_position"
    )
    assert sorted(recent_df.collect()) == [
        (row_id, row_id - 1) for row_id in range(6, 11)
    ]


def test_pairwise_comparison_aggregates_across_batches(spark, tiny_batches):
    rows = [
        (subject, f"m{model}", 0, model % 2)
        for subject in range(90)
        for model in range(subject // 30, 4)
    ]
    scored = create_local_frame(
        spark, rows, "subject long, model string, actual double, prediction double"
    )
    stats_by_pair = {
        row[:2]: row[2:]
        for row in compare_models_pairwise(
            scored, "model", "subject", "subject"
        ).collect()
    }
    assert len(stats_by_pair) == 6
    assert (stats_by_pair["m0", "m1"], stats_by_pair["m1", "m3"]) == (
        (30, 0, 1, 30, 0, 0),
        (60, 1, 1, 0, 0, 60),
    )


@pytest.mark.parametrize(
    "edges, labels", [((0, 5), ("one",)), ((5, 0), ("one", "two"))]
)
def test_bands_reject_missing_labels_and_unsorted_edges(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)
