"""Model selection by mean absolute error (MAE), using expanding-window cross-validation.

Spark's ``CrossValidator`` cannot be used because it would train on rows later than the validation rows.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import finite
from panelcast.functions.sql import join_quoted_names, quoted
from panelcast.ml.design import DesignMatrix
from panelcast.ml.forecaster import (
    Forecaster,
    build_training_set,
    with_label,
    with_predictions,
)
from panelcast.ml.preparation import Preprocessor
from panelcast.ml.roles import ColumnRoles
from panelcast.ml.training import Candidate, Regressor
from panelcast.operators.ordering import OrderedRows
from panelcast.operators.splits import expanding_folds
from panelcast.operators.staging import checkpoint_and_measure
from panelcast.operators.temporal import FeatureHistory
from panelcast.session import run_concurrently
from panelcast.settings import ForecastSettings
from panelcast.sources.store import VersionedTable
from panelcast.sources.tables import create_local_frame

log = logging.getLogger(__name__)

METRIC = "neg_mean_absolute_error"
# Batch size within a fold: each batch of candidates is fitted concurrently, validated in one pass and recorded together.
MAX_CONCURRENT_CANDIDATES = 3


def parameter_grid(regressor: Regressor, **param_values: Sequence) -> list[Candidate]:
    """Return a candidate for every combination of the given parameter values; the last parameter varies fastest."""
    return [
        Candidate(replace(regressor, **dict(zip(param_values, values))))
        for values in product(*param_values.values())
    ]


@dataclass(frozen=True)
class SearchResult:
    """Each candidate's error per fold (None on overflow), and the best model refitted on the full training set."""

    candidates: Sequence[Candidate]
    fold_errors: Sequence[Sequence[float | None]]
    train_rows: int
    fold_rows: int
    best: int
    winner: Forecaster

    def table(self, spark: SparkSession, **column_types: str) -> DataFrame:
        """Return one row per candidate with its errors.

        ``column_types`` maps attributes of the candidate, its regressor or this result to the SQL types
        of their output columns. The value is null for a regressor that lacks the attribute.
        """
        fold_fields = [f"mae_{fold} double" for fold in range(len(self.fold_errors[0]))]
        schema = [
            "candidate int",
            *map(" ".join, column_types.items()),
            *fold_fields,
            "mean_mae double",
            "is_best boolean",
        ]
        rows = []
        for index, (candidate, errors) in enumerate(
            zip(self.candidates, self.fold_errors)
        ):
            attributes = (
                vars(self)
                | vars(candidate)
                | vars(candidate.regressor)
                | {"regressor": repr(candidate.regressor)}
            )
            rows.append(
                [
                    index,
                    *map(attributes.get, column_types),
                    *errors,
                    _mean_error(errors),
                    index == self.best,
                ]
            )
        return create_local_frame(spark, rows, ", ".join(schema))

    def trials(self, spark: SparkSession) -> DataFrame:
        """Return the results as a trial log for the reports in ``operators.trials``."""
        scores = ", ".join(f"-mae_{fold}" for fold in range(len(self.fold_errors[0])))
        return self.table(spark, regressor="string", log_target="boolean").selectExpr(
            "bigint(candidate) AS trial_id",
            "0L AS search_id",
            f"'{METRIC}' AS metric",
            "regressor",
            "log_target",
            f"array({scores}) AS fold_scores",
        )


class FoldScores:
    """Candidate errors for one fold, persisted incrementally so that a restart skips candidates already scored."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)
        stored_df = self._table.appended()
        self._errors: dict[str, float | None] = (
            {} if stored_df is None else dict(stored_df.collect())
        )

    def __contains__(self, candidate: Candidate) -> bool:
        return repr(candidate) in self._errors

    def __getitem__(self, candidate: Candidate) -> float | None:
        return self._errors[repr(candidate)]

    def record(
        self, candidates: Sequence[Candidate], errors: Sequence[float | None]
    ) -> None:
        new_errors = dict(zip(map(repr, candidates), errors))
        self._table.write(
            create_local_frame(
                self._table.spark, new_errors.items(), "candidate string, mae double"
            ).coalesce(1)
        )
        self._errors.update(new_errors)
        log.info("Recorded in %s: %s", self._table.path, new_errors)


def grid_search(
    df: DataFrame,
    history: FeatureHistory,
    candidates: Sequence[Candidate],
    settings: ForecastSettings,
    progress_dir: str,
) -> SearchResult:
    """Cross-validate every candidate on expanding folds of the training data, and refit the one with the lowest mean error.

    The input is read once, and the required columns are checkpointed for reuse across folds. An interrupted search
    resumes from ``progress_dir``, even partway through a fit. Progress saved for different data or
    settings is ignored.
    """
    if not candidates:
        raise ValueError("A search needs at least one candidate")
    spark, roles = df.sparkSession, settings.roles
    unused_cols = set(roles.excluded) - {*history.keys, *settings.row_order}
    pruned_df = df.drop(*unused_cols)
    df, data_stats = checkpoint_and_measure(
        pruned_df, checksum=f"bit_xor(xxhash64({join_quoted_names(pruned_df.columns)}))"
    )
    ordered, fingerprint = run_concurrently(
        spark,
        lambda: OrderedRows.of(df, settings.row_order),
        lambda: _fingerprint(data_stats, history, settings),
    )
    trees_dir = f"{progress_dir}/trees"
    folds = expanding_folds(ordered.count, settings.folds, settings.gap)
    scores = [
        FoldScores(spark, f"{progress_dir}/{fingerprint}/fold_{index}")
        for index in range(len(folds))
    ]

    def validate_folds() -> None:
        boundaries = sorted({position for fold in folds for position in fold})
        is_before = dict(zip(boundaries, ordered.before(boundaries)))
        tasks = []
        for fold, fold_scores in zip(folds, scores):
            train = df.filter(is_before[fold.train_end])
            validation = df.filter(~is_before[fold.start] & is_before[fold.end])
            tasks.append(
                partial(
                    _evaluate_fold,
                    candidates,
                    train,
                    validation,
                    history,
                    roles,
                    fold_scores,
                    trees_dir,
                )
            )
        run_concurrently(spark, *tasks)

    # The final preprocessor does not depend on which regressor is selected, so fit it concurrently with the folds.
    preprocessor, _ = run_concurrently(
        spark, lambda: Preprocessor.fit(df, history, roles), validate_folds
    )

    fold_errors = [
        [fold_scores[candidate] for fold_scores in scores] for candidate in candidates
    ]
    best_index = _best_candidate_index(fold_errors)
    regressor = candidates[best_index].regressor
    log_target = candidates[best_index].log_target
    preprocessor, train_df = _adapt_to_label(preprocessor, df, roles, log_target)
    with build_training_set(preprocessor, train_df, history, roles, trees_dir) as data:
        best_model = Forecaster(
            preprocessor,
            regressor.fit(data),
            log_target,
            settings.factor,
            settings.target,
        )
    return SearchResult(
        candidates,
        fold_errors,
        ordered.count,
        folds[0].end - folds[0].start,
        best_index,
        best_model,
    )


def _evaluate_fold(
    candidates: Sequence[Candidate],
    train: DataFrame,
    validation: DataFrame,
    history: FeatureHistory,
    roles: ColumnRoles,
    scores: FoldScores,
    trees_dir: str,
) -> None:
    """Record the error of each candidate not yet scored on this fold. Candidates share the fold's preprocessor."""
    spark = train.sparkSession
    pending = [candidate for candidate in candidates if candidate not in scores]
    if not pending:
        return
    base_preprocessor = Preprocessor.fit(train, history, roles)

    def evaluate_candidates(log_target: bool) -> None:
        preprocessor, labelled_df = _adapt_to_label(
            base_preprocessor, train, roles, log_target
        )
        matrix = preprocessor.transform(validation, history)
        matching_candidates = [
            candidate for candidate in pending if candidate.log_target == log_target
        ]
        with build_training_set(
            preprocessor, labelled_df, history, roles, trees_dir
        ) as data:
            for start in range(0, len(matching_candidates), MAX_CONCURRENT_CANDIDATES):
                batch = matching_candidates[start : start + MAX_CONCURRENT_CANDIDATES]
                models = run_concurrently(
                    spark,
                    *(partial(candidate.regressor.fit, data) for candidate in batch),
                )
                forecasters = [
                    Forecaster(preprocessor, model, log_target) for model in models
                ]
                scores.record(
                    batch, _mean_absolute_errors(matrix, roles.label, forecasters)
                )

    log_target_flags = {candidate.log_target for candidate in pending}
    run_concurrently(
        spark,
        *(partial(evaluate_candidates, log_target) for log_target in log_target_flags),
    )


def _adapt_to_label(
    base_preprocessor: Preprocessor, df: DataFrame, roles: ColumnRoles, log_target: bool
) -> tuple[Preprocessor, DataFrame]:
    """Adapt a preprocessor fitted on the raw label, and its training data, to a candidate's label transform."""
    labelled_df = with_label(df, roles, log_target)
    return (
        base_preprocessor.relabelled(labelled_df, roles)
        if log_target
        else base_preprocessor
    ), labelled_df


def _mean_absolute_errors(
    matrix: DesignMatrix, label: str, forecasters: Sequence[Forecaster]
) -> list[float | None]:
    """Compute each forecaster's MAE in a single pass; None if the MAE or any prediction overflows."""
    forecasters_by_name = {
        f"_candidate_{index}": forecaster
        for index, forecaster in enumerate(forecasters)
    }
    error_exprs = (f"abs({quoted(label)} - {name})" for name in forecasters_by_name)
    mae_exprs = (
        f"IF(count({error}) = count(1), {finite(f'avg({error})')}, NULL)"
        for error in error_exprs
    )
    return list(
        with_predictions(matrix, forecasters_by_name).selectExpr(*mae_exprs).first()
    )


def _mean_error(errors: Sequence[float | None]) -> float | None:
    return None if None in errors else fmean(errors)


def _best_candidate_index(fold_errors: Sequence[Sequence[float | None]]) -> int:
    """Return the index of the first candidate with the lowest mean error."""
    valid_results = [
        (mean, index)
        for index, mean in enumerate(map(_mean_error, fold_errors))
        if mean is not None
    ]
    if not valid_results:
        raise ValueError("No candidate has a finite error on every fold")
    return min(valid_results)[1]


def _fingerprint(
    data_stats: Mapping[str, int], history: FeatureHistory, settings: ForecastSettings
) -> str:
    """Return a hash of the training data checksum, features, fold settings and column roles.

    Features are hashed in single precision because the lower bits of their sums can vary between runs.
    """
    hash_inputs = ", ".join(
        [
            *map(quoted, history.keys),
            *(f"float({quoted(name)})" for name in history.features),
        ]
    )
    panel_checksum = history.panel.frame.agg(
        F.expr(f"bit_xor(xxhash64({hash_inputs}))")
    ).first()[0]
    key_parts = (
        data_stats["checksum"],
        panel_checksum,
        settings.row_order,
        settings.folds,
        settings.gap,
    )
    return hashlib.sha256(repr((*key_parts, settings.roles)).encode()).hexdigest()[:16]
