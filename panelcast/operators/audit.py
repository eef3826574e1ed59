"""Model-agnostic evaluation reports on scored data.

Scored data has ``actual`` and ``prediction`` columns, both non-null unless stated otherwise, and a
``month`` column for time-based reports. ``group_cols`` names the columns that identify each audited model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import ACTUAL, MONTH, POSITION, PREDICTION
from panelcast.functions import errors
from panelcast.functions.dates import timestamp_ntz_literal
from panelcast.functions.errors import SEGMENT_QUANTILES, Bands
from panelcast.operators.joins import join_staged
from panelcast.operators.ordering import get_last_rows_per_group
from panelcast.operators.profiling import PERCENTILE_ACCURACY
from panelcast.operators.quantiles import compute_exact_quantiles
from panelcast.operators.staging import stage
from panelcast.session import run_concurrently

# Report defaults: the threshold between small and large contracts, and how many rows and months count as recent.
THRESHOLD = 100_000.0
RECENT_ROWS = 100
RECENT_MONTHS = 5

VOLUME_COLUMNS = SCORED_ROWS, ACTUAL_TOTAL, PREDICTED_TOTAL = (
    "scored_rows",
    "actual_total",
    "predicted_total",
)


def volume_totals() -> list[Column]:
    """Return aggregate expressions for the row count and the actual and predicted volume."""
    return [
        total.alias(name)
        for total, name in zip(
            (F.count("*"), F.sum(ACTUAL), F.sum(PREDICTION)), VOLUME_COLUMNS
        )
    ]


def error_metrics(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics per group, in batch or streaming. Rows with a null actual or prediction count as skipped."""
    masked_df = scored_df.withColumn(
        ACTUAL, F.when(F.col(PREDICTION).isNotNull(), F.col(ACTUAL))
    )
    return masked_df.groupBy(*group_cols).agg(
        F.count(ACTUAL).alias(SCORED_ROWS),
        F.count_if(F.isnull(ACTUAL)).alias("skipped_rows"),
        errors.mae().alias("mae"),
        errors.mse().alias("mse"),
        errors.rmse().alias("rmse"),
        errors.wmape_absolute().alias("wmape"),
        errors.bias().alias("bias"),
        errors.bias_share().alias("bias_share"),
        errors.bias_label().alias("bias_label"),
    )


def with_errors(scored_df: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Add residual, absolute error, percentage error and value band columns."""
    return scored_df.withColumns(
        {
            "residual": errors.residual(),
            "abs_error": errors.absolute_error(),
            "pct_error": errors.percentage_error(),
            "band": bands.label(bands.number(ACTUAL)),
        }
    )


def with_segments(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each group's exact percentiles of actuals, and each row's value segment based on them."""
    return _with_value_segment(
        scored_df,
        group_cols,
        compute_exact_quantiles(scored_df, group_cols, ACTUAL, SEGMENT_QUANTILES),
    )


def segment_metrics(
    segmented_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute volume and error per value segment, and each segment's share of the group's absolute error."""
    per_segment_df = segmented_df.groupBy(*group_cols, "segment").agg(
        *volume_totals(),
        errors.mae().alias("mae"),
        errors.bias().alias("bias"),
        F.sum(errors.absolute_error()).alias("_error"),
    )
    error_share = F.try_divide(
        "_error", F.sum("_error").over(Window.partitionBy(*group_cols))
    )
    return per_segment_df.withColumn("error_share", error_share).drop("_error")


def approximate_segment_limits(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate segment boundaries, and the exact row counts of the resulting outer segments."""
    quantiles = F.percentile_approx(
        ACTUAL, list(SEGMENT_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    limits_df = scored_df.groupBy(*group_cols).agg(
        *(quantiles[index].alias(name) for index, name in enumerate(SEGMENT_QUANTILES))
    )
    segmented_df = _with_value_segment(scored_df, group_cols, limits_df)
    segment = F.col("segment")
    return segmented_df.groupBy(*group_cols).agg(
        F.count("*").alias(SCORED_ROWS),
        F.count_if(segment == errors.INACTIVE).alias("inactive_rows"),
        *(F.max(name).alias(name) for name in SEGMENT_QUANTILES),
        F.count_if(segment == errors.SMALL).alias("small_rows"),
        F.count_if(segment == errors.TOP_DECILE).alias("whale_rows"),
    )


def error_by_band(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bands: Bands = Bands()
) -> DataFrame:
    """Compute errors per value band, and the unweighted mean MAPE across bands."""
    banded_df = scored_df.filter(F.col(ACTUAL) > bands.lower_edges[0]).withColumn(
        "band_order", bands.number(ACTUAL)
    )
    per_band_df = banded_df.groupBy(*group_cols, "band_order").agg(
        F.count("*").alias("contracts"),
        F.avg(errors.percentage_error()).alias("mape"),
        errors.mae().alias("mae"),
    )
    label = bands.label("band_order").alias("band")
    mean_band_mape = (
        F.avg("mape").over(Window.partitionBy(*group_cols)).alias("mean_band_mape")
    )
    return per_band_df.select(
        *group_cols, label, "band_order", "contracts", "mape", "mae", mean_band_mape
    )


def monthly_reconciliation(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare actual and predicted monthly totals, in which row-level errors cancel out, and compute their WMAPE."""
    monthly_df = _with_gap(
        scored_df.dropna(subset=MONTH).groupBy(*group_cols, MONTH).agg(*volume_totals())
    ).drop(SCORED_ROWS)
    window = Window.partitionBy(*group_cols)
    return monthly_df.withColumns(
        {
            "monthly_wmape": F.try_divide(
                F.sum("gap").over(window), F.sum(ACTUAL_TOTAL).over(window)
            ),
            "in_last_five": F.row_number().over(window.orderBy(F.desc(MONTH)))
            <= RECENT_MONTHS,
        }
    )


def hierarchy_reconciliation(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    hierarchy_df: DataFrame,
    join_key: str,
    levels: Mapping[str, str],
) -> DataFrame:
    """Compare actual and predicted volume overall and at each ``org_level``.

    Args:
        hierarchy_df: A lookup table of codes, with one row per ``join_key``. Unmatched keys get null codes.
        levels: Maps each level's name to its code column, from the top level down.
    """
    code_cols = list(levels.values())
    sums = [F.sum(name).alias(name) for name in VOLUME_COLUMNS]
    # Pre-aggregate so that the join sees one row per key and group, however often a key was scored.
    per_key_df = scored_df.groupBy(join_key, *group_cols).agg(*volume_totals())
    leaf_df = (
        per_key_df.join(
            hierarchy_df.select(join_key, *code_cols).hint("merge"), join_key, "left"
        )
        .groupBy(*group_cols, *code_cols)
        .agg(*sums)
    )
    grouping_sets = [
        [*group_cols, *code_cols[:depth]] for depth in range(len(code_cols) + 1)
    ]
    level = F.get(F.lit([*reversed(levels), "all"]), F.bit_count(F.grouping_id()))
    rollup_df = leaf_df.groupingSets(grouping_sets, *group_cols, *code_cols).agg(
        level.alias("org_level"), *sums
    )
    return _with_gap(
        rollup_df.select(*group_cols, "org_level", *code_cols, *VOLUME_COLUMNS)
    )


def threshold_split(scored_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Label each row with its ``side`` of a contract value threshold, dropping rows equal to the threshold."""
    return scored_df.filter(F.col(ACTUAL) != threshold).withColumn(
        "side", errors.threshold_side(threshold)
    )


def compute_log_points(scored_df: DataFrame) -> DataFrame:
    """Filter to rows with a positive actual and prediction, and add the base-10 logarithm of each."""
    positive_df = scored_df.filter((F.col(ACTUAL) > 0) & (F.col(PREDICTION) > 0))
    return positive_df.withColumns(
        {"log_actual": F.log10(ACTUAL), "log_prediction": F.log10(PREDICTION)}
    )


def compute_log_density(
    scored_df: DataFrame, group_cols: Sequence[str] = (), bins_per_decade: int = 10
) -> DataFrame:
    """Build a 2D histogram of ``compute_log_points``, with the count and mean position of each bin's points."""

    def bin_index(column: str) -> Column:
        # A logarithm can round up onto a bin edge, so for those rows compare the raw value with the edge.
        scaled_log = f"log_{column} * {bins_per_decade}"
        is_below_edge = f"{scaled_log} = floor({scaled_log}) AND {column} < power(10, {scaled_log} / {bins_per_decade})"
        return F.expr(
            f"int(floor({scaled_log})) - int({is_below_edge}) AS {column}_cell"
        )

    return (
        compute_log_points(scored_df)
        .groupBy(*group_cols, bin_index(ACTUAL), bin_index(PREDICTION))
        .agg(
            F.count("*").alias("points"),
            *(F.avg(name).alias(name) for name in ("log_actual", "log_prediction")),
        )
    )


def compute_value_ranges(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the range of actuals and predictions, and count negative predictions."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias(SCORED_ROWS),
        F.min(ACTUAL).alias("min_actual"),
        F.max(ACTUAL).alias("max_actual"),
        F.min(PREDICTION).alias("min_prediction"),
        F.max(PREDICTION).alias("max_prediction"),
        F.greatest(F.max(ACTUAL), F.max(PREDICTION)).alias("axis_limit"),
        F.count_if(F.col(PREDICTION) < 0).alias("negative_predictions"),
    )


def get_recent_rows(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    count: int = RECENT_ROWS,
) -> DataFrame:
    """Return each group's last ``count`` dated rows, with their position among all its dated rows.

    ``order_by`` must start with ``month`` or the timestamp it is derived from. Monthly row counts determine each
    group's cutoff month, so earlier months are not sorted, and are not rescanned unless another group needs them.
    """
    monthly_counts_df = (
        scored_df.dropna(subset=MONTH)
        .groupBy(*group_cols, MONTH)
        .agg(F.count("*").alias("_rows"))
    )
    later_row_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(F.desc(MONTH))
    ) - F.col("_rows")
    cutoffs_df = (
        monthly_counts_df.withColumn("_later", later_row_count)
        .groupBy(*group_cols)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min(F.when(F.col("_later") < count, F.col(MONTH))).alias("_from"),
        )
    )
    staged = stage(cutoffs_df, earliest="min(_from)")
    pruned_df = scored_df.filter(
        F.col(order_by[0]) >= timestamp_ntz_literal(staged.measures["earliest"])
    )
    candidates_df = join_staged(pruned_df, staged, group_cols).filter(
        F.col(MONTH) >= F.col("_from")
    )
    recent_df = get_last_rows_per_group(
        candidates_df, group_cols, order_by, count, "_from_end"
    )
    return recent_df.select(
        *scored_df.columns, F.expr(f"_rows - _from_end AS {POSITION}")
    )


def build_audit_reports(
    scored_df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> dict[str, DataFrame]:
    """Build the detailed audit reports, keyed by name.

    The ``rows`` report holds every row with its errors, band, segment and ``side`` of the threshold.
    """
    segmented_df, recent_df = run_concurrently(
        scored_df.sparkSession,
        lambda: with_segments(scored_df, group_cols),
        lambda: get_recent_rows(scored_df, group_cols, order_by),
    )
    return {
        "rows": with_errors(segmented_df).withColumn(
            "side", errors.threshold_side(THRESHOLD)
        ),
        "segments": segment_metrics(segmented_df, group_cols),
        "bands": error_by_band(scored_df, group_cols),
        "months": monthly_reconciliation(scored_df, group_cols),
        "recent_rows": recent_df,
        "extents": compute_value_ranges(scored_df, group_cols),
        "log_density": compute_log_density(scored_df, group_cols),
    }


def _with_value_segment(
    scored_df: DataFrame, group_cols: Sequence[str], limits_df: DataFrame
) -> DataFrame:
    return join_staged(scored_df, stage(limits_df), group_cols).withColumn(
        "segment", errors.value_segment(*SEGMENT_QUANTILES)
    )


def _with_gap(totals_df: DataFrame) -> DataFrame:
    gap = F.abs(F.col(ACTUAL_TOTAL) - F.col(PREDICTED_TOTAL))
    return totals_df.withColumns(
        {"gap": gap, "gap_share": F.try_divide(gap, ACTUAL_TOTAL)}
    )
