"""Monthly time series: totals per key and month, aligned to a calendar shared by all keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import AMOUNT, CONTRACTS, MONTH, TOTAL
from panelcast.functions.dates import date_literal, calendar_months_between
from panelcast.functions.sql import alias_expressions, quoted
from panelcast.operators.staging import StagedFrame, stage

IS_FILLED = "is_filled"

# Gap filling multiplies the row count, so tasks are sized by their maximum output rather than their input.
MOST_DENSE_ROWS_PER_TASK = 400_000


def aggregate_cell_totals(
    rows: DataFrame, keys: Sequence[str], value: str = AMOUNT, **extra_aggs: str
) -> DataFrame:
    """Count rows and sum ``value`` per key and month, including null keys and months. All-null values sum to 0.

    ``extra_aggs`` are additional aggregates, given as SQL expressions.
    """
    aggregates = {
        CONTRACTS: "count(1)",
        TOTAL: f"coalesce(sum({quoted(value)}), 0D)",
        **extra_aggs,
    }
    return rows.groupBy(*keys, MONTH).agg(*alias_expressions(**aggregates))


def aggregate_period_totals(
    rows: DataFrame, keys: Sequence[str], value: str = AMOUNT
) -> DataFrame:
    """Apply ``aggregate_cell_totals`` to the rows whose keys and month are all non-null."""
    return aggregate_cell_totals(rows.filter(has_keys_and_month_sql(keys)), keys, value)


def has_keys_and_month_sql(keys: Sequence[str]) -> str:
    """Return a SQL predicate that checks that the series keys and the month are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in (*keys, MONTH))


@dataclass(frozen=True)
class MonthlySeries:
    """Observed monthly totals for a set of series, with the first and last month across all of them."""

    totals: StagedFrame
    keys: tuple[str, ...]
    first: date | None
    last: date | None

    @classmethod
    def from_rows(
        cls, rows: DataFrame, keys: Sequence[str], value: str = AMOUNT
    ) -> MonthlySeries:
        return cls.from_totals(aggregate_period_totals(rows, keys, value), keys)

    @classmethod
    def from_totals(cls, totals: DataFrame, keys: Sequence[str]) -> MonthlySeries:
        staged = stage(totals, first=f"min({MONTH})", last=f"max({MONTH})")
        return cls(staged, tuple(keys), **staged.measures)

    def dense(self, months_ahead: int = 0) -> DataFrame:
        """Return one row per series and calendar month, filling missing months with zeros.

        Each observed month is exploded to cover the gap after it, and the first month of a series also covers
        the gap before it. This avoids a join, and a task holds at most one calendar's worth of rows per series.
        """
        series_window = Window.partitionBy(*self.keys).orderBy(MONTH)
        start = F.when(
            F.row_number().over(series_window) == 1, date_literal(self.first)
        ).otherwise(F.col(MONTH))
        stop = F.coalesce(
            F.lead(MONTH).over(series_window),
            F.add_months(date_literal(self.last), months_ahead + 1),
        )
        offset_bounds = {
            "_from": calendar_months_between(MONTH, start),
            "_to": calendar_months_between(MONTH, stop),
        }
        return (
            self._by_series()
            .withColumns(offset_bounds)
            .selectExpr("*", "explode(sequence(_from, _to - 1)) AS _offset")
            .selectExpr(
                *map(quoted, self.keys),
                f"add_months({MONTH}, _offset) AS {MONTH}",
                f"IF(_offset = 0, {CONTRACTS}, 0) AS {CONTRACTS}",
                f"IF(_offset = 0, {TOTAL}, 0D) AS {TOTAL}",
                f"_offset != 0 AS {IS_FILLED}",
            )
        )

    def coverage(self) -> DataFrame:
        """Summarize each series' coverage of the shared calendar and its longest gap."""
        previous_month = F.lag(MONTH).over(
            Window.partitionBy(*self.keys).orderBy(MONTH)
        )
        with_gaps = self._by_series().withColumn(
            "_gap", calendar_months_between(previous_month, MONTH) - 1
        )
        calendar_months = (
            calendar_months_between(date_literal(self.first), date_literal(self.last))
            + 1
        )
        observed_months = F.count("*").cast("int")
        return with_gaps.groupBy(*self.keys).agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            calendar_months.alias("calendar_months"),
            observed_months.alias("observed_months"),
            (calendar_months - observed_months).alias("filled_months"),
            F.count_if(F.col(TOTAL) > 0).cast("int").alias("active_months"),
            F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"),
        )

    def _by_series(self) -> DataFrame:
        """Partition the totals by series, so that all per-series windows and aggregates reuse the partitioning."""
        calendar_months = (self.last - self.first).days // 30 + 1 if self.first else 0
        num_partitions = (
            self.totals.rows * calendar_months // MOST_DENSE_ROWS_PER_TASK + 1
        )
        if num_partitions == 1:
            return self.totals.for_grouping()
        max_partitions = int(
            self.totals.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return self.totals.frame.repartition(
            min(num_partitions, max_partitions), *self.keys
        )
