"""Recursive multi-step forecasting of monthly totals, feeding each forecast back into the features."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import MONTH, TOTAL
from panelcast.functions.dates import date_literal, month_offset
from panelcast.functions.rolling import LEVEL, RollingFeatures
from panelcast.functions.sql import double, double_array
from panelcast.ml.design import DesignMatrix
from panelcast.ml.linear import LinearModel, Ridge
from panelcast.ml.training import EmptyTrainingSetError, TrainingSet
from panelcast.operators.panel import MonthlySeries
from panelcast.operators.temporal import build_feature_panel


def recursive_forecast(
    series: MonthlySeries, features: RollingFeatures, ridge: Ridge, horizon: int
) -> DataFrame:
    """Return a ``forecast`` per series and ``horizon``, clipped at 0, from one ridge model on lags and rolling means.

    The result is empty if the series are too short for any month to have all features.
    """
    level_features = replace(features, statistics=(LEVEL,))
    inputs = level_features.names("_".join(series.keys))
    last_month = date_literal(series.last)
    recent_df = series.dense().filter(
        F.col(MONTH) > month_offset(last_month, -level_features.reach)
    )
    try:
        with TrainingSet(
            DesignMatrix(
                build_feature_panel(series, level_features).dropna(subset=inputs),
                inputs,
            ),
            TOTAL,
        ) as data:
            model = ridge.fit(data)
    except EmptyTrainingSetError:
        model, recent_df = LinearModel(
            inputs, [0.0] * len(inputs), 0.0
        ), recent_df.filter(F.lit(False))

    # Lags and rolling means are linear in past totals, so the model reduces to one weight per monthly lag.
    weights = np.zeros(level_features.reach)
    windows = [
        (shift, width)
        for shift in level_features.shifts
        for width in (1, *level_features.widths)
    ]
    for (shift, width), coefficient in zip(windows, model.coefficients):
        weights[shift - 1 : shift - 1 + width] += coefficient / width
    terms_sql = f"zip_with({double_array(weights)}, slice(past, 1, {len(weights)}), (weight, total) -> weight * total)"
    next_total_sql = f"greatest(aggregate({terms_sql}, {double(model.intercept)}, (sum, term) -> sum + term), 0D)"
    extended_sql = f"aggregate(sequence(1, {horizon}), totals, (past, step) -> concat(array({next_total_sql}), past))"

    # Each series collects only the few months within the features' lookback window.
    newest_first = F.sort_array(F.collect_list(F.struct(MONTH, TOTAL)), asc=False)[
        TOTAL
    ]
    return (
        recent_df.groupBy(*series.keys)
        .agg(newest_first.alias("totals"))
        .select(
            *series.keys,
            F.expr(
                f"posexplode(reverse(slice({extended_sql}, 1, {horizon}))) AS (step, forecast)"
            ),
        )
        .withColumn("horizon", F.col("step") + 1)
        .select(
            *series.keys,
            "horizon",
            month_offset(last_month, F.col("horizon")).alias(MONTH),
            "forecast",
        )
    )
