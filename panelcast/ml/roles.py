"""Column roles for model training and scoring."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from panelcast.columns import (
    AMOUNT,
    BORROWER,
    BRANCH,
    CENTRAL,
    CONTRACT_COUNT,
    COOPERATIVE,
    MONTH,
    ORIGIN,
    PERIOD,
    ROW_ID,
    AUXILIARY_MEASURES,
    SPLIT,
)

CATEGORICAL = "categorical"


@dataclass(frozen=True)
class ColumnRoles:
    """Assigns roles to columns by name. Any unlisted column is a categorical input.

    Identifiers are excluded because a model would memorise them, and auxiliary measures because they are not known
    before the label (target leakage). Columns added by the library, such as a merged row's origin, are also excluded.
    """

    label: str = AMOUNT
    date: str = PERIOD
    row_id: str = ROW_ID
    codes: tuple[str, ...] = (CENTRAL, BRANCH, COOPERATIVE)
    excluded: tuple[str, ...] = (
        BORROWER,
        *AUXILIARY_MEASURES,
        CONTRACT_COUNT,
        MONTH,
        SPLIT,
        ORIGIN,
    )

    def role_of(self, column: str) -> str:
        """Return the column's role: 'label', 'date', 'code', 'excluded' or 'categorical'."""
        excluded = (self.row_id, *self.excluded)
        columns_by_role = {
            "label": [self.label],
            "date": [self.date],
            "code": self.codes,
            "excluded": excluded,
        }
        return next(
            (role for role, columns in columns_by_role.items() if column in columns),
            CATEGORICAL,
        )

    def categorical(self, columns: Iterable[str]) -> list[str]:
        """Return the categorical columns, i.e. those with no other role."""
        return [name for name in columns if self.role_of(name) == CATEGORICAL]
