"""Helpers for unpivoting columns to long format and building reports with one row per column.

In long format, one narrow aggregation covers any number of columns with a single scan and shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import alias_expressions, quoted

# Long-format columns: the source column's index in the input column list, and its value.
COLUMN, VALUE = "_column", "_value"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    frame: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``COLUMN``, ``VALUE`` and the ``keep`` columns."""
    casts_sql = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in columns)
    return frame.selectExpr(
        f"posexplode(array({casts_sql})) AS ({COLUMN}, {VALUE})", *map(quoted, keep)
    )


def aggregate_per_value(
    frame: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate the ``keep`` columns per distinct value of each ``COLUMN``, and add an ``is_null`` flag.

    Columns of the same type are unpivoted together, so no value is converted and each column is read once.
    """
    dtypes, results = dict(frame.dtypes), []
    for dtype in dict.fromkeys(dtypes[name] for name in columns):
        same_type_cols = {
            index: name for index, name in enumerate(columns) if dtypes[name] == dtype
        }
        agg_df = (
            unpivot_columns(frame, list(same_type_cols.values()), dtype, keep)
            .groupBy(COLUMN, VALUE)
            .agg(*alias_expressions(**aggregates))
        )
        index_sql = (
            f"array({', '.join(map(str, same_type_cols))})[{COLUMN}] AS {COLUMN}"
        )
        results.append(
            agg_df.selectExpr(index_sql, f"{VALUE} IS NULL AS is_null", *aggregates)
        )
    return union_all(results)


def merge_column_summaries(
    summaries: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate partial summaries keyed by ``COLUMN`` into one row per ``column_name``.

    An all-null placeholder row is added for each column, so columns with no summaries still appear in the output.
    """
    placeholders = summaries.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr(f"int(id) AS {COLUMN}")
    merged_df = (
        summaries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(COLUMN)
        .agg(*alias_expressions(**aggregates))
    )
    return _with_column_names(merged_df, columns)


def aggregate_per_column(
    frame: DataFrame, columns: Sequence[str], **statistics: str
) -> DataFrame:
    """Return one row per ``column_name``. Each statistic is a SQL aggregate with ``{0}`` as the column placeholder."""
    structs = []
    for index, name in enumerate(columns):
        fields = ", ".join(
            f"{sql.format(quoted(name))} AS {statistic}"
            for statistic, sql in statistics.items()
        )
        structs.append(f"struct({index} AS {COLUMN}, {fields})")
    return _with_column_names(
        frame.selectExpr(f"array({', '.join(structs)}) AS rows").selectExpr(
            "inline(rows)"
        ),
        columns,
    )


def _with_column_names(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    return report.select(
        F.get(F.lit(list(columns)), COLUMN).alias("column_name"), "*"
    ).drop(COLUMN)
