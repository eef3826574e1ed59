"""Bootstrap confidence intervals for group means, which handle skewed data better than symmetric intervals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from panelcast.functions.sql import alias_expressions, quoted
from panelcast.operators.joins import join_staged
from panelcast.operators.ordering import with_positions
from panelcast.operators.staging import stage

# Maximum number of rows a task resamples at a time.
CHUNK_ROWS = 10_000


def bootstrap_mean_interval(
    frame: DataFrame,
    by: Sequence[str],
    value: str,
    row_id: str,
    resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return each group's mean and 95% percentile bootstrap interval. Results are reproducible for a given seed.

    Every resample is a full-size draw with replacement from the whole group, however large. Groups are
    split into chunks, and each chunk computes its multinomial draw count and samples its own rows.
    """
    values = frame.dropna(subset=value).select(
        *by, row_id, F.expr(f"double({quoted(value)}) AS _value")
    )
    indexed, _ = with_positions(values, [*by, "_value", row_id], "_position")
    stat_exprs = {
        "amounts": "count(1)",
        "mean_amount": "avg(_value)",
        "_least": "min(_value)",
        "_most": "max(_value)",
    }
    group_stats = stage(
        indexed.groupBy(*by).agg(
            *alias_expressions(**stat_exprs, _first="min(_position)")
        )
    )
    means = _compute_resampled_means(
        join_staged(indexed, group_stats, by), by, resamples, seed
    )

    def bound_sql(quantile: float) -> str:
        return f"least(greatest(percentile_disc({quantile}) WITHIN GROUP (ORDER BY _mean), max(_least)), max(_most))"

    # Each group's statistics are unioned with its resampled means as one extra row.
    aggs = alias_expressions(
        amounts="max(amounts)",
        mean_amount="max(mean_amount)",
        ci_low=bound_sql(0.025),
        ci_high=bound_sql(0.975),
    )
    return (
        means.unionByName(group_stats.frame, allowMissingColumns=True)
        .groupBy(*by)
        .agg(*aggs)
    )


def count_draws_before(
    position: int, rows: int, resamples: int, seeds: Sequence[int]
) -> np.ndarray:
    """Count, for each resample, how many of its ``rows`` uniform draws select a row before ``position``.

    The row range is bisected repeatedly, and each split allocates its draws with a binomial seeded by that
    range. Tasks that query different positions therefore see parts of the same multinomial sample.
    """
    start = 0
    end = rows
    draws_before = np.zeros(resamples, np.int64)
    draws_in_range = np.full(resamples, rows)
    while start < position < end:
        middle = (start + end) // 2
        left_draws = np.random.default_rng([*seeds, start, end]).binomial(
            draws_in_range, (middle - start) / (end - start)
        )
        if position < middle:
            end, draws_in_range = middle, left_draws
        else:
            start = middle
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before if position == start else draws_before + draws_in_range


def _compute_resampled_means(
    values: DataFrame, by: Sequence[str], resamples: int, seed: int
) -> DataFrame:
    """Compute ``_mean`` per group and resample from indexed rows joined to their group statistics."""

    def resample_chunk(chunk: pa.Table) -> pa.Table:
        # Sort so that the draws do not depend on input row order.
        scaled_values = np.sort(chunk["_share"].to_numpy())
        group_hash, start, rows = (
            chunk[name][0].as_py() for name in ("_group", "_start", "amounts")
        )
        seeds = [seed, group_hash % 2**64]
        draws_start, draws_end = (
            count_draws_before(end, rows, resamples, seeds)
            for end in (start, start + len(scaled_values))
        )
        rng = np.random.default_rng([*seeds, start, start])
        sums = [
            scaled_values.take(rng.integers(len(scaled_values), size=draws)).sum()
            for draws in draws_end - draws_start
        ]
        return pa.table({key: chunk[key][:1] for key in by} | {"_sums": [sums]})

    chunk_exprs = alias_expressions(
        _start=f"(_position - _first) DIV {CHUNK_ROWS} * {CHUNK_ROWS}",
        _share="_value / amounts",
    )
    chunks = values.select(
        *by, "amounts", F.xxhash64(*by).alias("_group"), *chunk_exprs
    )
    schema = StructType([values.schema[key] for key in by]).add(
        "_sums", ArrayType(DoubleType())
    )
    sums = chunks.groupBy(*by, "_start").applyInArrow(resample_chunk, schema)
    partial_sums = sums.select(*by, F.posexplode("_sums").alias("_resample", "_share"))
    return partial_sums.groupBy(*by, "_resample").agg(F.sum("_share").alias("_mean"))
