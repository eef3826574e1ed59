"""A forecaster bundles everything needed for scoring: a fitted preprocessor, a model and a calibration factor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import MONTH, PREDICTION, VALUE
from panelcast.functions.numbers import finite
from panelcast.functions.sql import quoted
from panelcast.ml.design import DesignMatrix
from panelcast.ml.preparation import Preprocessor
from panelcast.ml.roles import ColumnRoles
from panelcast.ml.stages import Calibrator
from panelcast.ml.training import Candidate, Model, TrainingSet
from panelcast.operators.temporal import FeatureHistory
from panelcast.sources.tables import create_local_frame

LOG_PREDICTION = "log_prediction"


@dataclass(frozen=True)
class Forecaster:
    """Predicts the ``target`` column. With ``log_target``, the model predicts ln(1 + value) and scoring inverts it."""

    preparation: Preprocessor
    model: Model
    log_target: bool = False
    factor: float = 1.0
    target: str = VALUE

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        history: FeatureHistory,
        roles: ColumnRoles,
        candidate: Candidate,
        progress_dir: str | None = None,
    ) -> Forecaster:
        """Fit the preprocessor and the candidate on training data. Long-running fits resume from ``progress_dir``."""
        df = with_label(df, roles, candidate.log_target)
        preprocessor = Preprocessor.fit(df, history, roles)
        with build_training_set(preprocessor, df, history, roles, progress_dir) as data:
            return cls(
                preprocessor, candidate.regressor.fit(data), candidate.log_target
            )

    def score(
        self,
        df: DataFrame,
        history: FeatureHistory,
        is_training_row: Column | None = None,
    ) -> DataFrame:
        """Add ``prediction`` and ``calibrated`` columns to contracts or proposals.

        Both are null if the row has no date or the prediction overflows.
        """
        matrix = self.preparation.transform(df, history, is_training_row)
        return self.score_prepared(matrix).drop(*matrix.inputs[len(matrix.shared) :])

    def score_prepared(self, matrix: DesignMatrix) -> DataFrame:
        """Like ``score``, but for rows that are already preprocessed."""
        scored = self.model.predict(matrix)
        if self.log_target:
            scored = scored.withColumns(
                {LOG_PREDICTION: F.col(PREDICTION), PREDICTION: F.expm1(PREDICTION)}
            )
        scored = scored.withColumn(
            PREDICTION, F.expr(f"IF({MONTH} IS NULL, NULL, {finite(PREDICTION)})")
        )
        return Calibrator(self.factor).transform(scored)

    def importances(self) -> dict[str, float]:
        """Return each feature's coefficient or split gain, or an empty dict if the model has neither."""
        return dict(zip(self.model.inputs, self.model.importances()))

    def top_features(self, spark: SparkSession, count: int = 10) -> DataFrame:
        """Return the top features by absolute importance. Ties at five significant digits are broken by name."""
        ranked = sorted(
            self.importances().items(),
            key=lambda item: (-float(f"{abs(item[1]):.4e}"), item[0]),
        )
        rows = [
            (rank, name, value, abs(value))
            for rank, (name, value) in enumerate(ranked[:count], start=1)
        ]
        schema = "importance_rank int, feature string, importance double, abs_importance double"
        return create_local_frame(spark, rows, schema)


def with_predictions(
    matrix: DesignMatrix, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Add one prediction column per forecaster, named by its key, in a single pass over the preprocessed rows."""
    for index, forecaster in enumerate(forecasters.values()):
        existing_cols = map(quoted, matrix.rows.columns)
        scored = forecaster.score_prepared(matrix).selectExpr(
            *existing_cols, f"{PREDICTION} AS _prediction_{index}"
        )
        matrix = replace(matrix, rows=scored)
    return matrix.rows.withColumnsRenamed(
        {f"_prediction_{index}": name for index, name in enumerate(forecasters)}
    )


def with_label(df: DataFrame, roles: ColumnRoles, log_target: bool) -> DataFrame:
    """Prepare the label for the model and the target encoder, applying log1p if ``log_target`` is set."""
    return df.withColumn(roles.label, F.log1p(roles.label)) if log_target else df


def build_training_set(
    preprocessor: Preprocessor,
    df: DataFrame,
    history: FeatureHistory,
    roles: ColumnRoles,
    progress_dir: str | None = None,
) -> TrainingSet:
    """Build a regressor's training set from the rows that ``preprocessor`` was fitted on."""
    return TrainingSet(
        preprocessor.transform(df, history, F.lit(True)),
        roles.label,
        roles.row_id,
        progress_dir,
    )
