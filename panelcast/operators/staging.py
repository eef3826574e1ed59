"""Checkpoint intermediate results to the shared directory and collect their metrics in the same pass.

Decisions to broadcast a table or process it in a single task are always based on these observed
metrics, never on assumptions about its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from panelcast.functions.sql import alias_expressions, quoted
from panelcast.session import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    get_shared_dir,
)

# The row limit for processing a table in a single task, as a multiple of the hot key threshold.
GROUPS_PER_TASK = 2

_NUMERIC_ARRAY_TYPES = ("array<int>", "array<bigint>", "array<float>", "array<double>")


@dataclass(frozen=True)
class StagedFrame:
    """A checkpointed DataFrame, or a subset of one, with its size statistics.

    Attributes:
        rows: Upper bound on the row count.
        size: Upper bound on the size in a join's hash table, in bytes.
        measures: Additional aggregates observed while checkpointing.
    """

    frame: DataFrame
    rows: int
    size: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return (
            self.rows
            <= GROUPS_PER_TASK * get_hot_key_threshold(self.frame.sparkSession)
            and self.fits_broadcast
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, otherwise a sort-merge join hint."""
        return (
            F.broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )

    def for_grouping(self) -> DataFrame:
        """Coalesce to one partition if the data fits in one task, so aggregations and windows avoid a shuffle."""
        return self.frame.coalesce(1) if self.fits_one_task else self.frame

    def only(self, *columns: str) -> StagedFrame:
        """Select the given columns, reducing the size estimate if they are all fixed-width."""
        frame = self.frame.selectExpr(*map(quoted, columns))
        size = (
            self.size
            if _variable_bytes_exprs(frame)
            else self.rows * _estimate_fixed_bytes(columns)
        )
        return replace(self, frame=frame, size=size)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so it survives executor loss, and truncate its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_measure(
    frame: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and observe the given aggregates (Columns or SQL strings) in the same pass."""
    observation = Observation()
    sql_aggs = {name: sql for name, sql in aggregates.items() if isinstance(sql, str)}
    column_aggs = [
        column.alias(name)
        for name, column in aggregates.items()
        if name not in sql_aggs
    ]
    checkpointed_df = checkpoint(
        frame.observe(observation, *alias_expressions(**sql_aggs), *column_aggs)
    )
    return checkpointed_df, dict(observation.get)


def stage(frame: DataFrame, **aggregates: Column | str) -> StagedFrame:
    """Checkpoint the DataFrame and record its row count, size and the given aggregates."""
    size_sql = f"coalesce(sum({_row_bytes_sql(frame)}), 0)"
    checkpointed_df, measures = checkpoint_and_measure(
        frame, _rows="count(1)", _size=size_sql, **aggregates
    )
    return StagedFrame(
        checkpointed_df, measures.pop("_rows"), measures.pop("_size"), measures
    )


def stage_parts(
    frame: DataFrame, part_col: str, num_parts: int, **aggregates: Column | str
) -> list[StagedFrame]:
    """Stage a union of tables indexed by ``part_col``, and return each table with its own row count and size."""
    predicates = [f"{quoted(part_col)} = {index}" for index in range(num_parts)]
    counts_sql = ", ".join(f"count_if({predicate})" for predicate in predicates)
    sizes_sql = ", ".join(
        f"sum(IF({predicate}, {_row_bytes_sql(frame)}, 0))" for predicate in predicates
    )
    staged = stage(
        frame,
        _part_rows=f"array({counts_sql})",
        _part_sizes=f"array({sizes_sql})",
        **aggregates,
    )
    measures = dict(staged.measures)
    return [
        StagedFrame(
            staged.frame.filter(predicate).drop(part_col),
            row_count,
            size or 0,
            measures,
        )
        for predicate, row_count, size in zip(
            predicates, measures.pop("_part_rows"), measures.pop("_part_sizes")
        )
    ]


def _row_bytes_sql(frame: DataFrame) -> str:
    """Return SQL that estimates a row's size in a join's hash table, in bytes."""
    return " + ".join(
        [f"{_estimate_fixed_bytes(frame.columns)}L", *_variable_bytes_exprs(frame)]
    )


def _estimate_fixed_bytes(columns: Sequence[str]) -> int:
    return 32 + 8 * len(columns)


def _variable_bytes_exprs(frame: DataFrame) -> list[str]:
    exprs = []
    for name, dtype in frame.dtypes:
        if dtype.startswith(("string", "binary")):
            exprs.append(f"coalesce(octet_length({quoted(name)}) + 8, 0)")
        elif dtype in _NUMERIC_ARRAY_TYPES:
            exprs.append(f"coalesce(9L * size({quoted(name)}) + 16, 0)")
        elif dtype.startswith(("array", "map", "struct")):
            exprs.append(f"coalesce(8 * octet_length(string({quoted(name)})), 0)")
    return exprs
