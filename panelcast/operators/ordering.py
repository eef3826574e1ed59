"""Row positions under a global sort order: ascending, nulls last, strings in code point order.

The last sort column must be unique. Range partitioning uses the full sort key, so a single
large group is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import MONTH, PERIOD, POSITION
from panelcast.functions.dates import shift_month, timestamp_ntz_literal
from panelcast.functions.sql import alias_expressions, quoted
from panelcast.operators.quantiles import (
    HIGH,
    LOW,
    RANK,
    ROWS,
    TARGET,
    build_bracket_aggregates,
    resolve_brackets,
)
from panelcast.operators.staging import StagedFrame, checkpoint, stage

# monotonically_increasing_id() stores the row number within the partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1
_TOP_K_BUCKETS = 256
_RANGE_ID = "_range"


def build_sort_keys(columns: Sequence[str], ascending: bool = True) -> list[Column]:
    """Build sort keys that put nulls last in either direction."""
    return [
        F.asc_nulls_last(name) if ascending else F.desc_nulls_last(name)
        for name in columns
    ]


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in sort order."""
    return df.orderBy(build_sort_keys(order_by)).limit(n)


def get_last_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Return the last ``n`` rows of each group, with their 1-based rank from the end in ``output_col``.

    Each task keeps its local top-k, which is reduced again per bucket before a group is shuffled to a single task.
    """
    reverse_order = [F.desc_nulls_first(column) for column in order_by]
    candidates = df.withColumn("_shortlist", F.spark_partition_id() % _TOP_K_BUCKETS)
    for partition_cols in ([*by, "_shortlist"], by):
        reverse_rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*reverse_order)
        )
        candidates = candidates.withColumn(output_col, reverse_rank).filter(
            F.col(output_col) <= n
        )
    return candidates.drop("_shortlist")


def with_positions(
    df: DataFrame, order_by: Sequence[str], output_col: str = POSITION
) -> tuple[DataFrame, int]:
    """Add a consecutive 0-based row index, and return the result along with the row count."""
    sort_keys = build_sort_keys(order_by)
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    local_index = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    return _add_partition_offsets(
        sorted_df.withColumns(
            {_RANGE_ID: F.spark_partition_id(), output_col: local_index}
        ),
        output_col,
        F.lit(1),
    )


def with_running_total(
    table: StagedFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the running total of the integer ``weight``, excluding the current row."""
    sort_keys = build_sort_keys(order_by)
    is_single_partition = table.fits_one_task
    df = (
        table.for_grouping()
        if is_single_partition
        else table.frame.repartitionByRange(*sort_keys)
    )
    preceding_window = (
        Window.partitionBy(_RANGE_ID)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(_RANGE_ID, F.spark_partition_id())
    df = df.withColumn(
        output_col, F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))
    )
    return (
        df.drop(_RANGE_ID)
        if is_single_partition
        else _add_partition_offsets(df, output_col, weight)[0]
    )


def _add_partition_offsets(
    df: DataFrame, total_col: str, weight: Column
) -> tuple[DataFrame, int]:
    """Convert per-partition running totals to global ones, and also return the grand total."""
    # Spark resamples range boundaries for every job, so checkpoint the partitions before measuring them.
    df = checkpoint(df)
    sizes = dict(df.groupBy(_RANGE_ID).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset_sql = f"array({', '.join(f'{value}L' for value in offsets)})[{_RANGE_ID}]"
    return (
        df.withColumn(total_col, F.expr(f"{quoted(total_col)} + {offset_sql}")).drop(
            _RANGE_ID
        ),
        offsets[-1],
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered by a few low-cardinality columns and a unique numeric column, splittable at any position.

    The rows are never sorted. A table of *cells*, the distinct combinations of the low-cardinality columns,
    identifies the cell containing a position, and only that cell is searched for the row. The split is then
    a simple predicate on the sort key.
    """

    rows: DataFrame
    order_by: tuple[str, ...]
    cells: StagedFrame

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], cells: DataFrame | None = None
    ) -> OrderedRows:
        """Create an instance from ``df`` and its sort columns.

        Passing ``cells`` avoids a scan if it holds ``build_bracket_aggregates`` of the unique column,
        grouped by the leading sort columns or at a finer grain.
        """
        *cell_keys, unique_col = order_by
        if cells is not None and set(cell_keys) <= set(cells.columns):
            aggs = {ROWS: f"sum({ROWS})", LOW: f"min({LOW})", HIGH: f"max({HIGH})"}
        else:
            cells = df
            aggs = build_bracket_aggregates(unique_col)
        return cls(
            df,
            tuple(order_by),
            stage(
                cells.groupBy(*cell_keys).agg(*alias_expressions(**aggs)),
                count=f"sum({ROWS})",
            ),
        )

    @property
    def count(self) -> int:
        return self.cells.measures["count"] or 0

    def before(self, positions: Sequence[int]) -> list[Column]:
        """Return, for each position, a predicate that matches exactly the rows before it."""
        keys = self._keys_at(
            sorted({position for position in positions if 0 < position < self.count})
        )
        return [
            self._precedes(keys[position]) if position in keys else F.lit(position > 0)
            for position in positions
        ]

    def _keys_at(self, positions: Sequence[int]) -> dict[int, list[str | None]]:
        """Return the sort key at each position, cast to strings to avoid time zone conversion on collect."""
        if not positions:
            return {}
        *cell_keys, unique_col = self.order_by
        brackets = (
            with_running_total(self.cells, cell_keys, F.col(ROWS), "_start")
            .selectExpr(
                "*",
                f"explode(array({', '.join(f'{position}L' for position in positions)})) AS {TARGET}",
            )
            .selectExpr("* EXCEPT (_start)", f"{TARGET} - _start + 1 AS {RANK}")
            .filter(f"{RANK} >= 1 AND {RANK} <= {ROWS}")
        )
        resolved = resolve_brackets(self.rows, cell_keys, unique_col, brackets)
        string_casts = ", ".join(f"string({quoted(name)})" for name in self.order_by)
        return dict(resolved.selectExpr(TARGET, f"array({string_casts})").collect())

    def _precedes(self, sort_key: Sequence[str | None]) -> Column:
        predicate = F.lit(False)
        for name, value in reversed(list(zip(self.order_by, sort_key))):
            less_than, less_equal = self._comparisons(name, value)
            predicate = less_than | (less_equal & predicate)
        return predicate

    def _comparisons(self, name: str, value: str | None) -> tuple[Column, Column]:
        """Return ``column < value`` and ``column <= value`` predicates that never evaluate to null."""
        column = F.col(name)
        if value is None:
            return column.isNotNull(), F.lit(True)
        if name == MONTH and PERIOD in self.rows.columns:
            # File skipping works on the stored period column, but not on the derived month.
            column = F.col(PERIOD)
            month = date.fromisoformat(value)
            less_than = column < timestamp_ntz_literal(month)
            less_equal = column < timestamp_ntz_literal(shift_month(month, 1))
        else:
            bound = F.lit(value).cast(self.rows.schema[name].dataType)
            less_than = column < bound
            less_equal = column <= bound
        return column.isNotNull() & less_than, column.isNotNull() & less_equal
