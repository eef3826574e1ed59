"""Jobs that load the contracts and run data quality checks before downstream processing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    BORROWER,
    CATEGORY,
    FEED_ID,
    PERIOD,
    POSITION,
    ROW_ID,
    VALUE,
)
from panelcast.functions.dates import (
    cyclical_month,
    date_parts,
    month_offset,
    parse_period,
)
from panelcast.operators import periods
from panelcast.operators.feed import PARSED_PERIOD
from panelcast.operators.ordering import get_first_rows, with_positions
from panelcast.operators.profiling import (
    count_distinct_values,
    summarize_duplicate_keys,
    require_unique,
)
from panelcast.operators.reshaping import union_all
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.tables import read_feed, read_stored_contracts


def load_contracts(
    spark: SparkSession, data_dir: str, preview_rows: int = 3
) -> DataFrame:
    """Load all contracts with non-finite values set to null, flagging the first ``preview_rows`` as a preview."""
    contracts = read_stored_contracts(spark, data_dir)
    max_preview_id = (
        get_first_rows(contracts.select(ROW_ID), [ROW_ID], preview_rows)
        .agg(F.max(ROW_ID))
        .scalar()
    )
    return contracts.withColumn(
        "in_preview", F.coalesce(F.col(ROW_ID) <= max_preview_id, F.lit(False))
    )


def duplicate_key_report(
    spark: SparkSession, data_dir: str, strict: str = ""
) -> DataFrame:
    """Report duplicate keys at each grain: 'category_period', 'borrower_period' and 'whole_row'.

    If ``strict`` names a grain that is not unique, the job fails with the number of duplicate rows.
    """
    contracts = read_stored_contracts(spark, data_dir)
    keys_by_grain = {
        "category_period": [CATEGORY, PERIOD],
        "borrower_period": [BORROWER, PERIOD],
        "whole_row": [name for name in contracts.columns if name != ROW_ID],
    }
    if strict:
        require_unique(contracts, keys_by_grain[strict])
    reports = {
        grain: summarize_duplicate_keys(contracts, keys)
        for grain, keys in keys_by_grain.items()
    }
    return union_all(
        report.select(F.lit(grain).alias("grain"), "*")
        for grain, report in reports.items()
    )


def column_roles(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each stored column's modelling role, null count and distinct count."""
    contracts = read_stored_contracts(spark, data_dir)
    roles = replace(settings.roles, label=VALUE)
    role_map = F.map_from_arrays(
        F.lit(contracts.columns),
        F.lit([roles.role_of(name) for name in contracts.columns]),
    )
    counts_df = count_distinct_values(contracts)
    return counts_df.select(
        "column_name",
        role_map[F.col("column_name")].alias("column_role"),
        *counts_df.columns[1:],
    )


def calendar_features(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each contract's month, year, cyclical month encoding and date shifted back by the out-of-time offset."""
    offset_date = month_offset(PERIOD, -settings.out_of_time_offset)
    features = (
        date_parts(PERIOD) | cyclical_month(PERIOD) | {"offset_date": offset_date}
    )
    return (
        read_stored_contracts(spark, data_dir)
        .withColumns(features)
        .select(ROW_ID, *features)
    )


def sorted_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contract a zero-based row index, ordered by category and period."""
    contracts = read_stored_contracts(spark, data_dir).select(ROW_ID, CATEGORY, PERIOD)
    indexed_df, _ = with_positions(contracts, [CATEGORY, PERIOD, ROW_ID], POSITION)
    return indexed_df


def exclude_period(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Drop feed rows in the excluded period, reporting their count in the log and the ``exclusions`` table.

    Rows with an unparseable date are kept, or fail the job if ``strict`` is set.
    """
    parsed_period = parse_period(PERIOD, strict).alias(PARSED_PERIOD)
    feed = read_feed(spark, data_dir).select(FEED_ID, ROW_ID, PERIOD, parsed_period)
    periods.report_exclusions(
        periods.exclusion_audit(feed, PARSED_PERIOD, settings.excluded), output_dir
    )
    return periods.exclude_period(feed, PARSED_PERIOD, settings.excluded)


def exclusion_audit(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the contracts that fall in the excluded period."""
    return periods.exclusion_audit(
        read_stored_contracts(spark, data_dir), PERIOD, settings.excluded
    )
