"""Tests for period parsing, calendar arithmetic and date range exclusion."""

import logging
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from panelcast.functions.dates import (
    cyclical_month,
    month_offset,
    calendar_months_between,
    parse_period,
    shift_month,
)
from panelcast.operators.periods import (
    Period,
    exclude_period,
    exclusion_audit,
    get_out_of_time_cutoff,
)
from panelcast.plans import contracts
from panelcast.sources.tables import create_local_frame

YEAR_2020 = Period(date(2020, 1, 1), date(2020, 12, 31))


def evaluate_expression(spark, expression, values, data_type):
    return [
        row[0]
        for row in create_local_frame(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_parses_only_valid_iso_dates(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2024-02-29 ": datetime(2024, 2, 29),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        # This local time does not exist in the session time zone (DST gap).
        "2023-09-24 02:30:00": datetime(2023, 9, 24, 2, 30),
    }
    # Intentionally malformed test inputs.
    invalid_inputs = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "2024-02-29 23:59",
        "2024-02-29 23:59:60",
        "2024-02-29Z",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, parse_period("x"), [*valid_cases, *invalid_inputs], "string"
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark, odd_dir):
    parsed = evaluate_expression(
        spark, parse_period("x", strict=True), ["2024-01-02", None], "string"
    )
    assert parsed == [datetime(2024, 1, 2), None]
    with pytest.raises(SparkRuntimeException, match="Unparsable period"):
        contracts.exclude_period(spark, odd_dir, strict=True)


def test_month_offset_clamps_to_month_end(spark):
    dates = [date(2021, 5, 31), date(2021, 4, 30), None]
    assert evaluate_expression(spark, month_offset("x", -3), dates, "date") == [
        date(2021, 2, 28),
        date(2021, 1, 30),
        None,
    ]
    assert evaluate_expression(
        spark, calendar_months_between(month_offset("x", -15), "x"), dates, "date"
    ) == [15, 15, None]
    assert [shift_month(date(2021, 1, 31), months) for months in (-1, 12)] == [
        date(2020, 12, 1),
        date(2022, 1, 1),
    ]


def test_sine_encoding_is_exactly_equal_for_symmetric_months(spark):
    months = [date(2021, month, 1) for month in (1, 5, 6, 12)]
    assert evaluate_expression(
        spark, cyclical_month("x")["periodo_sin"], [*months, None], "date"
    ) == [0.5, 0.5, 0, 0, None]


def test_period_ends_at_midnight_unless_expanded_to_whole_months(spark):
    in_range = [datetime(2020, 1, 1), datetime(2020, 12, 31)]
    last_day_noon = datetime(2020, 12, 31, 12)
    out_of_range = [datetime(2019, 12, 31, 23), datetime(2021, 1, 1), None]
    df = create_local_frame(
        spark, zip([*in_range, last_day_noon, *out_of_range]), "x timestamp_ntz"
    )
    assert [row.x for row in exclude_period(df, "x", YEAR_2020).collect()] == [
        last_day_noon,
        *out_of_range,
    ]
    assert [
        row.x for row in exclude_period(df, "x", YEAR_2020.whole_months()).collect()
    ] == out_of_range
    assert exclusion_audit(df, "x", YEAR_2020).first() == (6, 2, 4, 1, 2 / 6)
    assert get_out_of_time_cutoff(df, "x", 3) == date(2020, 10, 1)


def test_exclusion_job_logs_removed_row_count(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "panelcast"):
        remaining_count = contracts.exclude_period(spark, odd_dir).count()
    assert f"removes {450 - remaining_count} of 450 rows" in caplog.text
