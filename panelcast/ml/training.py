"""Training set container, and the interfaces for regressors and fitted models."""

from __future__ import annotations

import threading
from abc import abstractmethod
from collections.abc import Callable, Hashable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import DataFrame

from panelcast.columns import ROW_ID
from panelcast.ml.design import DesignMatrix
from panelcast.ml.stages import DataclassTransformer


class EmptyTrainingSetError(ValueError):
    """Raised when fitting a model on an empty training set."""


class TrainingSet(ExitStack):
    """Preprocessed training data with non-null numeric inputs. Use as a context manager to release its caches.

    If ``progress_dir`` is set, long-running fits checkpoint their progress there and resume from it.
    """

    def __init__(
        self,
        matrix: DesignMatrix,
        label: str,
        row_id: str = ROW_ID,
        progress_dir: str | None = None,
    ) -> None:
        super().__init__()
        self.progress_dir = progress_dir
        self.matrix = matrix
        self.inputs = list(matrix.inputs)
        self.label = label
        self.row_id = row_id
        self._derived: dict[tuple, Any] = {}
        self._lock = threading.RLock()

    def derived(self, builder: Callable[..., Any], *args: Hashable) -> Any:
        """Return ``builder(self, *args)``, memoised so that it is computed once for all candidates."""
        with self._lock:
            if (builder, args) not in self._derived:
                self._derived[builder, args] = builder(self, *args)
            return self._derived[builder, args]


@dataclass(eq=False)
class Model(DataclassTransformer):
    """A fitted regressor. As a ``pyspark.ml`` transformer, it scores any DataFrame that has its input columns."""

    inputs: Sequence[str]

    @abstractmethod
    def predict(self, matrix: DesignMatrix) -> DataFrame:
        """Return the matrix's rows with a ``prediction`` column."""

    @abstractmethod
    def importances(self) -> list[float]:
        """Return each input's coefficient or split gain, or an empty list if the model has neither."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict(DesignMatrix(dataset, self.inputs))


class Regressor(Protocol):
    """A model's hyperparameters. Its ``repr`` must include them all, because the search uses it as the key for scores."""

    def fit(self, data: TrainingSet) -> Model:
        """Fit a model on the training set with these hyperparameters."""


@dataclass(frozen=True)
class Candidate:
    """A regressor, and whether to train it on ln(1 + label) to reduce the label's skew."""

    regressor: Regressor
    log_target: bool = False
