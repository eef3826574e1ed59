"""Design matrix of row-level and shared panel features."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import double, double_array, quoted, balanced_sum
from panelcast.operators.joins import join_staged
from panelcast.operators.temporal import CELL, FeatureHistory

VECTOR = "_inputs"


@dataclass(frozen=True)
class DesignMatrix:
    """Model inputs, split into row-level features and features shared by all rows of a panel cell.

    Most features are shared. They are packed or summed once per cell, so each row joins one value
    instead of forty. That keeps Spark's generated per-row code small enough for the JVM to compile.

    Attributes:
        rows: The rows with their row-level features.
        inputs: All feature names in order, shared features first.
        history: The panel, if any features are shared.
        shared: SQL expression for each shared feature, over the panel's columns.
        outside: Default value of each shared feature for rows with no matching panel cell.
    """

    rows: DataFrame
    inputs: Sequence[str]
    history: FeatureHistory | None = None
    shared: Sequence[str] = ()
    outside: Sequence[float] = ()

    def with_columns(self) -> DataFrame:
        """Return the rows with one column per feature."""

        def as_struct(values: Iterable[str]) -> str:
            return f"struct({', '.join(f'{value} AS {quoted(name)}' for name, value in zip(self.inputs, values))})"

        joined = self._with_shared(
            as_struct(self.shared), as_struct(map(double, self.outside))
        )
        return joined.selectExpr(f"* EXCEPT (_shared, {CELL})", "_shared.*")

    def with_vector(self) -> DataFrame:
        """Assemble all features into the array ``VECTOR``. Rows with the same ``CELL`` have the same shared features."""
        joined = self._with_shared(
            f"array({', '.join(self.shared)})", double_array(self.outside)
        )
        return joined.selectExpr(
            "* EXCEPT (_shared)",
            f"concat(_shared, array({', '.join(self._own)})) AS {VECTOR}",
        )

    def with_weighted_sum(self, name: str, weights: Sequence[float]) -> DataFrame:
        """Add the weighted sum of the features as column ``name``."""
        terms = [
            f"{double(weight)} * ({value})"
            for weight, value in zip(weights, [*self.shared, *self._own])
        ]
        default_sum = double(math.fsum(map(mul, weights, self.outside)))
        summed = self._with_shared(balanced_sum(terms[: len(self.shared)]), default_sum)
        return summed.withColumn(
            name, F.expr(f"_shared + {balanced_sum(terms[len(self.shared) :])}")
        ).drop("_shared", CELL)

    @property
    def _own(self) -> list[str]:
        return [f"double({quoted(name)})" for name in self.inputs[len(self.shared) :]]

    def _with_shared(self, cell_expr: str, default: str) -> DataFrame:
        """Add ``CELL`` and a ``_shared`` column computed once per cell, using ``default`` for unmatched rows."""
        if self.history is None:
            return self.rows.selectExpr("*", f"{default} AS _shared", f"-1L AS {CELL}")
        panel = self.history.panel
        keys = self.history.keys
        cells = replace(
            panel,
            frame=panel.frame.selectExpr(
                *map(quoted, keys), CELL, f"{cell_expr} AS _shared"
            ),
        )
        return join_staged(self.rows, cells, keys).selectExpr(
            f"* EXCEPT (_shared, {CELL})",
            f"coalesce(_shared, {default}) AS _shared",
            f"coalesce({CELL}, -1) AS {CELL}",
        )
