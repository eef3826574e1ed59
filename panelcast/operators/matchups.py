"""Pairwise model comparison, restricted to the subjects both models have scored so that it is fair.

No self-join is needed. Each task pivots its subjects' errors into a matrix with one row per model
and reduces it to statistics per model pair. Only these partial statistics are then summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import errors
from panelcast.functions.arrays import Batches, map_batches
from panelcast.functions.sql import alias_expressions

_PAIRWISE_STATS_SCHEMA = "model_a string, model_b string, shared long, error_a double, error_b double, wins_a long, wins_b long, draws long"


def compare_models_pairwise(
    predictions: DataFrame, model_col: str, subject_col: str, latest_by: str
) -> DataFrame:
    """Compute the MAE and win counts on shared subjects for every pair of models that has any.

    Only each model's latest prediction is used, so a rescored subject still contributes one error per model.
    """
    latest = predictions.groupBy(subject_col, model_col).agg(
        F.max_by(errors.absolute_error(), latest_by).alias("error")
    )
    model_error = F.struct(F.col(model_col).cast("string").alias("model"), "error")
    errors_by_subject = latest.groupBy(subject_col).agg(
        F.collect_list(model_error).alias("entrants")
    )
    aggs = alias_expressions(
        shared_contracts="sum(shared)",
        mae_a="sum(error_a) / sum(shared)",
        mae_b="sum(error_b) / sum(shared)",
        wins_a="sum(wins_a)",
        wins_b="sum(wins_b)",
        draws="sum(draws)",
    )
    partial_stats = map_batches(
        errors_by_subject.select("entrants"),
        _compute_pairwise_stats,
        _PAIRWISE_STATS_SCHEMA,
    )
    return partial_stats.groupBy("model_a", "model_b").agg(*aggs)


def _compute_pairwise_stats(batches: Batches) -> Batches:
    for batch in batches:
        model_names, error_matrix = _build_error_matrix(batch["entrants"])
        for index, model_name in enumerate(model_names):
            scored_errors = error_matrix[index:, ~np.isnan(error_matrix[index])]
            errors_a = scored_errors[0]
            errors_b = scored_errors[1:]
            is_shared = ~np.isnan(errors_b)
            stats = {
                "model_a": pa.repeat(model_name, len(errors_b)),
                "model_b": model_names[index + 1 :],
                "shared": is_shared.sum(axis=1),
                "error_a": np.where(is_shared, errors_a, 0).sum(axis=1),
                "error_b": np.nansum(errors_b, axis=1),
                "wins_a": (errors_a < errors_b).sum(axis=1),
                "wins_b": (errors_a > errors_b).sum(axis=1),
                "draws": (errors_a == errors_b).sum(axis=1),
            }
            yield pa.record_batch(stats).filter(is_shared.any(axis=1))


def _build_error_matrix(model_errors: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the model names in code point order and a model-by-subject error matrix, with NaN for missing errors."""
    models, abs_errors = model_errors.flatten().flatten()
    encoded = models.dictionary_encode()
    matrix = np.full((len(encoded.dictionary), len(model_errors)), np.nan)
    matrix[
        encoded.indices.to_numpy(), model_errors.value_parent_indices().to_numpy()
    ] = abs_errors.to_numpy()
    order = np.argsort(encoded.dictionary.to_numpy(zero_copy_only=False))
    return encoded.dictionary.take(order), matrix[order]
