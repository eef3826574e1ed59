"""Exclude a time range from a table and compute its out-of-time cutoff."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import month_start, shift_month
from panelcast.functions.sql import quoted
from panelcast.sources.store import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. A date without a time is treated as midnight."""

    start: date
    end: date

    def whole_months(self) -> Period:
        """Expand the period to the first instant of its start month and the last instant of its end month."""
        next_month = datetime.combine(shift_month(self.end, 1), time())
        return Period(
            shift_month(self.start, 0), next_month - timedelta(microseconds=1)
        )

    def misses(self, column: str) -> Column:
        """Return a predicate that is true where ``column`` is null or outside the period."""
        timestamp, (start, end) = quoted(column), (
            f"TIMESTAMP_NTZ '{bound}'" for bound in (self.start, self.end)
        )
        return F.expr(
            f"{timestamp} IS NULL OR {timestamp} < {start} OR {timestamp} > {end}"
        )


def exclude_period(df: DataFrame, column: str, period: Period) -> DataFrame:
    """Filter out rows within the period. Rows with a null timestamp are kept."""
    return df.filter(period.misses(column))


def exclusion_audit(
    df: DataFrame, column: str, period: Period, weight: str | None = None
) -> DataFrame:
    """Return a one-row summary of what ``exclude_period`` removes. ``weight`` is the count column of pre-aggregated input."""
    row_weight = F.col(weight) if weight else F.lit(1)

    def count_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_weight)), F.lit(0))

    kept_count = count_if(period.misses(column))
    removed_count = count_if(~period.misses(column))
    return df.agg(
        (kept_count + removed_count).alias("total_rows"),
        removed_count.alias("removed_rows"),
        kept_count.alias("kept_rows"),
        count_if(F.col(column).isNull()).alias("undated_rows"),
        F.try_divide(removed_count, kept_count + removed_count).alias("removed_share"),
    )


def report_exclusions(audit: DataFrame, output_dir: str | None = None) -> None:
    """Log the result of ``exclusion_audit``, and write it to the ``exclusions`` table if ``output_dir`` is set."""
    if output_dir:
        audit = VersionedTable(audit.sparkSession, f"{output_dir}/exclusions").write(
            audit
        )
    counts = audit.first()
    removed_pct = 100 * (counts["removed_share"] or 0)
    log.info(
        "The excluded period removes %d of %d rows (%.1f%%)",
        counts["removed_rows"],
        counts["total_rows"],
        removed_pct,
    )


def get_out_of_time_cutoff(df: DataFrame, column: str, offset: int) -> date | None:
    """Return the month ``offset`` months before the latest one, or None if ``column`` has no non-null values.

    Rows on or after the cutoff are out-of-time, so an offset of 3 holds out four calendar months.
    """
    latest_month = df.agg(month_start(F.max(column))).first()[0]
    return latest_month and shift_month(latest_month, -offset)
