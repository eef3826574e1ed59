"""Jobs that apply the contract feed to stored tables. All are idempotent and safe to restart."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import (
    AMOUNT,
    CATEGORY,
    CONTRACTS,
    FEED_ID,
    MONTH,
    PERIOD,
    ROW_ID,
    TOTAL,
    VALUE,
)
from panelcast.operators import feed
from panelcast.operators.feed import ACCEPTED, PARSED_PERIOD, STATUS, VERSION_ORDER
from panelcast.operators.joins import build_id_range_filter
from panelcast.operators.panel import MonthlySeries
from panelcast.operators.staging import checkpoint
from panelcast.operators.temporal import build_feature_panel
from panelcast.session import run_concurrently, new_run_dir
from panelcast.settings import DEFAULT_SETTINGS, ForecastSettings
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import (
    MERGED_CONTRACTS,
    for_modelling,
    read_contracts,
    read_feed,
    read_stored_contracts,
)


def ingest_contract_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new feed messages to ``messages`` or ``quarantine``, and return every message's validation status."""
    output_dir = output_dir or new_run_dir(spark, "ingest")
    messages = checkpoint(feed.validate_messages(read_feed(spark, data_dir)))

    def append_new_rows(table_name: str, df: DataFrame) -> None:
        table = VersionedTable(spark, f"{output_dir}/{table_name}")
        if (existing := table.appended()) is not None:
            df = checkpoint(
                df.join(
                    existing.filter(build_id_range_filter(df, FEED_ID)),
                    FEED_ID,
                    "left_anti",
                )
            )
        if existing is None or not df.isEmpty():
            table.write(df.sortWithinPartitions(FEED_ID))

    run_concurrently(
        spark,
        partial(
            append_new_rows, "messages", messages.filter(F.col(STATUS) == ACCEPTED)
        ),
        partial(
            append_new_rows, "quarantine", messages.filter(F.col(STATUS) != ACCEPTED)
        ),
    )
    return messages.select(
        FEED_ID,
        ROW_ID,
        PERIOD,
        PARSED_PERIOD,
        F.col(VALUE).alias(AMOUNT),
        "deliveries",
        STATUS,
    )


def merge_contract_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed versions into the contracts, write the result to ``contracts``, and return it.

    ``output_dir`` can then be used as the ``data_dir`` of any job that reads the contracts.
    """
    merged = feed.upsert(
        read_stored_contracts(spark, data_dir),
        feed.filter_valid_messages(read_feed(spark, data_dir)),
    )
    return VersionedTable(
        spark, f"{output_dir or new_run_dir(spark, 'merge')}/{MERGED_CONTRACTS}"
    ).write(merged)


def refresh_feature_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the stored ``feature_panel`` from the feed, creating the table first if it does not exist.

    The contracts must be the snapshot from before the feed was applied, because they identify the original
    month of each corrected contract. The feed may have grown since the last refresh.
    """
    panel_table = VersionedTable(
        spark, f"{output_dir or new_run_dir(spark, 'refresh')}/feature_panel"
    )
    contracts = read_contracts(spark, data_dir)
    if panel_table.versions():
        stored_panel = panel_table.latest()
    else:
        stored_panel = panel_table.write(
            build_feature_panel(
                MonthlySeries.from_rows(contracts, [CATEGORY]), settings.features
            )
        )
    stored_totals = stored_panel.filter(F.col(CONTRACTS) > 0).select(
        CATEGORY, MONTH, CONTRACTS, TOTAL
    )
    messages = read_feed(spark, data_dir).select(
        *VERSION_ORDER, ROW_ID, PERIOD, CATEGORY, VALUE
    )
    totals = feed.update_totals(
        stored_totals,
        contracts,
        for_modelling(feed.filter_valid_messages(messages)),
        [CATEGORY],
    )
    return panel_table.write(
        build_feature_panel(
            MonthlySeries.from_totals(totals, [CATEGORY]), settings.features
        )
    ).drop(CONTRACTS)
