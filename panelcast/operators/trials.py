"""Reports on a hyperparameter search log with one row per trial.

Each trial has a ``trial_id``, a ``search_id``, a ``metric`` name (higher is better) and its
``fold_scores``. Any other columns describe the candidate configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import finite
from panelcast.operators.screening import LEAKAGE_R2_THRESHOLD

_SEARCH_KEYS = ("search_id", "metric")


def compute_trial_score() -> Column:
    """Return the mean fold score, or null for a failed trial with missing, incomplete or non-finite scores."""
    return F.expr(
        finite(
            "try_divide(aggregate(fold_scores, 0D, (sum, score) -> sum + score), size(fold_scores))"
        )
    )


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return each search's trial counts and highest-scoring trial, breaking ties by lowest ``trial_id``."""
    config_cols = [
        name
        for name in trials.columns
        if name not in (*_SEARCH_KEYS, "trial_id", "fold_scores")
    ]
    score = F.col("best_score")
    candidate = F.struct(F.col("trial_id").alias("best_trial_id"), score, *config_cols)
    return (
        trials.withColumn("best_score", compute_trial_score())
        .groupBy(*_SEARCH_KEYS)
        .agg(
            F.count("*").alias("trials"),
            F.count_if(score.isNull()).alias("failed_trials"),
            F.min_by(
                candidate, F.when(score.isNotNull(), F.struct(-score, "trial_id"))
            ).alias("winner"),
        )
        .select(*_SEARCH_KEYS, "trials", "failed_trials", "winner.*")
    )


def check_leakage(
    trials: DataFrame, threshold: float = LEAKAGE_R2_THRESHOLD
) -> DataFrame:
    """Report each search's best score, negating ``neg_*`` metrics, and flag any R-squared above ``threshold``."""
    best_score = F.col("best_score")
    is_error_metric = F.col("metric").startswith("neg_")
    searches = (
        trials.groupBy(*_SEARCH_KEYS)
        .agg(F.max(compute_trial_score()).alias("best_score"))
        .filter(best_score.isNotNull())
    )
    return searches.withColumns(
        {
            "score_kind": F.when(is_error_metric, "error").otherwise("fit"),
            "reported_score": F.when(is_error_metric, 0 - best_score).otherwise(
                best_score
            ),
            "alarm": (F.col("metric") == "r2") & (best_score > threshold),
        }
    )
