"""Seasonal mean baseline that trained models are evaluated against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import MONTH, PREDICTION
from panelcast.operators.joins import join_staged
from panelcast.operators.staging import stage


def seasonal_baseline(
    history_df: DataFrame, df: DataFrame, key: str, value: str
) -> DataFrame:
    """Predict the historical mean per key and calendar month, or else the overall mean. ``basis`` records which."""
    season = F.month(MONTH).alias("_season")
    sums = (
        history_df.dropna(subset=value)
        .groupBy(key, season)
        .agg(F.sum(value).alias("_sum"), F.count("*").alias("_count"))
    )
    seasonal_stats = stage(sums, overall=F.try_divide(F.sum("_sum"), F.sum("_count")))
    mean = F.col("_sum") / F.col("_count")
    return join_staged(df.select("*", season), seasonal_stats, [key, "_season"]).select(
        *df.columns,
        F.coalesce(mean, F.lit(seasonal_stats.measures["overall"])).alias(PREDICTION),
        F.when(mean.isNotNull(), "season").otherwise("overall").alias("basis"),
    )
