"""Apply the change feed of new and corrected contracts. Each message contains the full new version of a contract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import (
    AMOUNT,
    CONTRACTS,
    FEED_ID,
    MONTH,
    ORIGIN,
    PERIOD,
    ROW_ID,
    SENT_AT,
)
from panelcast.functions.dates import parse_period
from panelcast.operators.joins import join_staged
from panelcast.operators.panel import aggregate_period_totals
from panelcast.operators.staging import stage

PARSED_PERIOD = "parsed_period"
STATUS, ACCEPTED = "status", "ok"
# Sort order that determines the latest version of a contract.
VERSION_ORDER = (SENT_AT, FEED_ID)

# Deltas that a version adds to or retracts from its month, depending on ``sign``. Amounts are summed as decimals so
# that retractions leave no rounding error. Amounts that overflow the decimal are summed separately, and that sum is
# ignored once the last such contract is retracted.
SIGNED_SUM_EXPRS = {
    CONTRACTS: "bigint(sign)",
    "exact_sum": f"try_cast(sign * {AMOUNT} AS decimal(28, 12))",
    "oversized": f"IF(abs({AMOUNT}) >= 1E16, bigint(sign), 0)",
    "oversized_sum": f"IF(abs({AMOUNT}) >= 1E16, sign * {AMOUNT}, 0)",
}
SIGNED_TOTAL_EXPR = (
    "double(coalesce(exact_sum, 0)) + IF(oversized > 0, oversized_sum, 0)"
)


def validate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages and add their ``deliveries`` count, parsed period and validation ``status``."""
    # Redeliveries are exact duplicates, so grouping by every column collapses them before the shuffle.
    messages = feed.groupBy(*feed.columns).agg(F.count("*").alias("deliveries"))
    status = (
        F.when(F.isnull(ROW_ID), "no_row_id")
        .when(F.isnull(PARSED_PERIOD), "bad_period")
        .otherwise(ACCEPTED)
    )
    return messages.withColumn(PARSED_PERIOD, parse_period(PERIOD)).withColumn(
        STATUS, status
    )


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Parse the period and drop messages with a null ``row_id`` or an invalid period."""
    return feed.withColumn(PERIOD, parse_period(PERIOD)).dropna(subset=[ROW_ID, PERIOD])


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each contract. Partial aggregation deduplicates each partition before the shuffle."""
    payload = F.struct(*(name for name in versions.columns if name != ROW_ID))
    latest = versions.groupBy(ROW_ID).agg(
        F.max_by(payload, F.struct(*VERSION_ORDER)).alias("latest")
    )
    return latest.select(ROW_ID, "latest.*")


def upsert(contracts: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert the latest version of each contract as a whole row, and tag every row with its ``origin``.

    ``contracts`` must be unique on ``row_id``, which rules out hot keys. If the changed IDs are small enough to
    broadcast, the contracts are not shuffled.
    """
    changes = stage(get_latest_versions(versions).drop(*VERSION_ORDER))
    changed_ids = changes.only(ROW_ID)
    unchanged = contracts.join(changed_ids.for_join(), ROW_ID, "left_anti").withColumn(
        ORIGIN, F.lit("kept")
    )
    matched_ids = contracts.join(
        changed_ids.for_join(), ROW_ID, "left_semi"
    ).selectExpr(ROW_ID, "true AS _existed")
    # The matched IDs are a subset of the changed IDs, so the size of the latter is a valid upper bound.
    flagged = changes.frame.join(
        replace(changed_ids, frame=matched_ids).for_join(), ROW_ID, "left"
    )
    upserted = flagged.selectExpr(
        "* EXCEPT (_existed)", f"IF(_existed, 'updated', 'inserted') AS {ORIGIN}"
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def update_totals(
    totals: DataFrame, contracts: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Incrementally update the monthly contract totals with new contract versions.

    ``totals`` may already include any subset of ``versions``. Only the (key, month) cells that contain or
    previously contained a changed contract are recomputed. Subtracting old amounts instead would not be
    idempotent, and would leave rounding errors that make an emptied month look active.
    """
    cell_keys = [*keys, MONTH]
    contracts = contracts.select(ROW_ID, *cell_keys, AMOUNT)
    changes = stage(get_latest_versions(versions).select(contracts.columns))
    changed_ids = changes.only(ROW_ID).for_join()
    superseded = contracts.join(changed_ids, ROW_ID, "left_semi")
    affected_cells = stage(
        superseded.select(cell_keys).union(versions.select(cell_keys)).distinct()
    )
    unchanged = join_staged(contracts, affected_cells, cell_keys, "left_semi").join(
        changed_ids, ROW_ID, "left_anti"
    )
    recomputed = aggregate_period_totals(unchanged.unionByName(changes.frame), keys)
    return join_staged(totals, affected_cells, cell_keys, "left_anti").unionByName(
        recomputed
    )
