"""Tests for correlations, table profiling and uniqueness checks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from panelcast.operators.correlation import compute_correlation_matrix
from panelcast.operators.profiling import (
    count_distinct_values,
    require_unique,
    filter_to_top_groups,
)
from panelcast.plans import contracts
from panelcast.sources.tables import create_local_frame


def test_correlations_drop_nulls_pairwise_and_are_stable_under_large_offset(
    spark, tiny_batches
):
    rng = np.random.default_rng(2)
    signal = rng.integers(100, size=300).astype(float)
    pdf = pd.DataFrame(
        {"signal": signal, "echo": signal + rng.integers(50, size=300), "constant": 0.1}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["absent"] = np.nan
    pdf["constant beside echo"] = pdf.signal.where(pdf.echo.isna(), 7)
    df = spark.createDataFrame(pa.Table.from_pandas(pdf + 1e9)).repartition(3)

    result = (
        compute_correlation_matrix(df, list(pdf))
        .toPandas()
        .pivot(index="column_a", columns="column_b")
    )
    not_null = pdf.notna().astype(int)
    assert_allclose(result.correlation.loc[list(pdf), list(pdf)], pdf.corr(), atol=1e-7)
    assert_allclose(result.pair_count.loc[list(pdf), list(pdf)], not_null.T @ not_null)


def test_distinct_count_merges_signed_zeros_and_treats_empty_string_as_non_null(spark):
    df = create_local_frame(
        spark, [(0.0, ""), (-0.0, " "), (None, None)], "`a.b` double, text string"
    )
    assert sorted(count_distinct_values(df).collect()) == [
        ("a.b", 1, 1, True),
        ("text", 1, 2, False),
    ]


def test_top_groups_break_ties_by_name_and_keep_all_their_rows(spark):
    rows = [("b", 5.0), ("a", 5.0), ("a", None), ("c", None), ("d", -1.0), (None, 99.0)]
    top_groups_df = filter_to_top_groups(
        create_local_frame(spark, rows, "key string, x double"), "key", "x"
    ).drop("x")
    assert sorted(top_groups_df.collect()) == [
        ("a", 1, 5),
        ("a", 1, 5),
        ("b", 2, 5),
        ("c", 3, 0),
    ]


def test_strict_uniqueness_check_raises_with_duplicate_count(spark, odd_dir):
    require_unique(spark.range(5), ["id"])
    with pytest.raises(ValueError, match="6 surplus rows"):
        contracts.duplicate_key_report(spark, odd_dir, strict="whole_row")
