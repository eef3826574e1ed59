"""Small input tables that cover edge cases. All names, numbers and malformed dates are synthetic test data."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_DIMENSION_TYPES = dict.fromkeys(
    ["emitente_categoria", "finalidade", "produto"], pa.string()
) | dict.fromkeys(
    ["cod_central", "cod_cooperativa", "cod_agencia", "documento_pessoa"], pa.int64()
)
_MEASURE_TYPES = dict.fromkeys(
    ["soma_total_maximos", "ticket_medio", "valor_juros", "valor_aliq_proagro"],
    pa.float64(),
)
_CONTRACT_FIELD_TYPES = (
    _DIMENSION_TYPES | _MEASURE_TYPES | {"contagem_contratos": pa.int64()}
)
_HYPERPARAMETER_TYPES = {
    "tweedie_variance_power": pa.float64(),
    "n_estimators": pa.int32(),
    "learning_rate": pa.float64(),
    "num_leaves": pa.int32(),
} | dict.fromkeys(["subsample", "colsample_bytree", "alpha"], pa.float64())

TABLE_SCHEMAS = {
    "credit_contracts": {"row_id": pa.int64(), "periodo": _TIMESTAMP_TYPE}
    | _CONTRACT_FIELD_TYPES,
    "contract_feed": {
        "feed_id": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "row_id": pa.int64(),
        "periodo": pa.string(),
    }
    | _CONTRACT_FIELD_TYPES,
    "credit_proposals": {
        "proposal_id": pa.int64(),
        "sent_at": _TIMESTAMP_TYPE,
        "periodo": _TIMESTAMP_TYPE,
    }
    | _DIMENSION_TYPES,
    "scored_contracts": {
        "score_id": pa.int64(),
        "scored_at": _TIMESTAMP_TYPE,
        "modelo": pa.string(),
        "row_id": pa.int64(),
        "periodo": _TIMESTAMP_TYPE,
        "emitente_categoria": pa.string(),
        "valor_real": pa.float64(),
        "valor_previsto": pa.float64(),
    },
    "search_trials": {
        "trial_id": pa.int64(),
        "search_id": pa.int64(),
        "metric": pa.string(),
        "algorithm": pa.string(),
        "log_target": pa.bool_(),
        "params": pa.struct(_HYPERPARAMETER_TYPES),
        "fold_scores": pa.list_(pa.float64()),
    },
}

# The last two values sort differently by code point than by UTF-16 code unit.
CATEGORIES = [
    "soja",
    "Soja",
    "soja ",
    "café",
    "café",
    "",
    "missing",
    "d'água\\",
    "～",
    "\U0001f33d",
]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
INVALID_DATES = [
    None,
    "",
    " ",
    "n/d",
    "2023-02-29",
    "2023-1-05",
    "2023-01",
    "2023-01-05 24:00:00",
    "2023-01-05\n",
]
EDGE_CASE_AMOUNTS = [
    -0.0,
    -250.5,
    1_000.0,
    10_000.0,
    50_000.0,
    100_000.0,
    200_000.0,
    1_000_000.0,
]


def make_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[name]))


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table], files: int = 1) -> str:
    """Append each table to the data directory as new Parquet files."""
    for name, table in tables.items():
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        existing_file_count = len(list(path.iterdir()))
        rows_per_file = math.ceil(table.num_rows / files)
        for file_index in range(files):
            # Spark ignores underscore-prefixed files, so writing then renaming hides partial files from a running stream.
            pq.write_table(
                table.slice(file_index * rows_per_file, rows_per_file),
                path / "_arriving",
            )
            (path / "_arriving").rename(
                path / f"part-{existing_file_count + file_index}.parquet"
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all five input tables, each skewed so that one key holds about a third of the rows."""
    generator = _RowGenerator(seed)
    contracts = generator.contracts(1500)
    rows_by_table = {
        "credit_contracts": contracts,
        "contract_feed": generator.redelivered(
            [generator.message(i, contracts) for i in range(300)]
        ),
        "credit_proposals": generator.redelivered(
            [generator.proposal(i) for i in range(200)]
        ),
        "scored_contracts": [generator.score(i, contracts) for i in range(1200)],
        "search_trials": [generator.trial(i) for i in range(150)],
    }
    return {name: make_table(name, rows) for name, rows in rows_by_table.items()}


class _RowGenerator(random.Random):
    def rarely(self, edge_cases: Sequence, default):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def skewed(self, values: Sequence):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def period(self, first_month: int, last_month: int) -> datetime:
        """Return a random timestamp in the inclusive month range (0 is January 2020), skipping August 2021."""
        year, month = divmod(
            self.choice(
                [
                    offset
                    for offset in range(first_month, last_month + 1)
                    if offset != 19
                ]
            ),
            12,
        )
        return datetime(2020 + year, month + 1, 1) + self.rarely(
            [timedelta(days=27, hours=23)], timedelta()
        )

    def sending_time(self) -> datetime:
        return datetime(2024, 1, self.randint(1, 3), self.choice([0, 23]))

    def description(self) -> dict:
        branch = self.skewed(range(-2, 30))
        dimensions = {
            "emitente_categoria": self.skewed(CATEGORIES),
            "finalidade": self.choice(["custeio", "investimento", "venda"]),
            "produto": self.rarely(
                ["a\tb\nc", "x" * 3000, ""], f"produto {self.randrange(60)}"
            ),
            "cod_central": self.rarely([9], branch % 3),
            "cod_cooperativa": branch % 7,
            "cod_agencia": branch,
            "documento_pessoa": self.skewed(range(120)),
        }
        return {name: self.rarely([None], value) for name, value in dimensions.items()}

    def amount(self, scale: float = 1) -> float:
        return self.rarely(
            EDGE_CASE_AMOUNTS,
            (
                0.0
                if self.random() < 0.25
                else round(self.gammavariate(3, 8000) * scale, 2)
            ),
        )

    def content(self) -> dict:
        dimensions = self.description()
        amount = self.amount(12 if dimensions["finalidade"] == "investimento" else 1)
        measures = dict(
            zip(
                _MEASURE_TYPES,
                [amount, amount, round(amount * self.random() / 9, 2), self.random()],
            )
        )
        measures = {
            name: self.rarely(NON_FINITE_VALUES, value)
            for name, value in measures.items()
        }
        return dimensions | measures | {"contagem_contratos": self.rarely([None], 1)}

    def contracts(self, count: int) -> list[dict]:
        rows = [
            {"periodo": self.rarely([None], self.period(0, 47))} | self.content()
            for _ in range(count)
        ]
        rows[0]["periodo"], rows[1]["periodo"] = datetime(2020, 12, 31), datetime(
            2020, 12, 31, 12
        )
        rows[2] |= {"periodo": datetime(2019, 6, 1), "emitente_categoria": None}
        rows[3].update(
            periodo=datetime(2023, 12, 1),
            emitente_categoria="nova",
            produto="novo",
            cod_agencia=99,
        )
        rows[4:10] = [rows[10]] * 6
        return [
            row | {"row_id": row_id}
            for row, row_id in zip(rows, self.sample(range(-500, 9000), count))
        ]

    def message(self, feed_id: int, contracts: Sequence[Mapping]) -> dict:
        row_id = (
            self.skewed(contracts[:150])["row_id"]
            if self.random() < 0.7
            else 10_000 + self.randrange(60)
        )
        formatted_period = self.period(0, 48).strftime(
            self.choice(["%Y-%m-%d", " %Y-%m-%d ", "%Y-%m-%d %X", "%Y-%m-%dT%X"])
        )
        period = self.rarely(
            INVALID_DATES,
            self.rarely(["2020-12-31", "2020-12-31 00:00:01"], formatted_period),
        )
        header = {
            "feed_id": feed_id,
            "sent_at": self.sending_time(),
            "row_id": self.rarely([None], row_id),
        }
        return header | {"periodo": period} | self.content()

    def proposal(self, proposal_id: int) -> dict:
        period = self.rarely([None, datetime(2010, 1, 1)], self.period(46, 49))
        unseen_categories = self.rarely(
            [
                {
                    "emitente_categoria": "inédita",
                    "produto": "inédito",
                    "cod_agencia": 1234,
                }
            ],
            {},
        )
        return (
            {
                "proposal_id": proposal_id,
                "sent_at": self.sending_time(),
                "periodo": period,
            }
            | self.description()
            | unseen_categories
        )

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + [self.skewed(rows) for _ in range(len(rows) // 2)]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def score(self, index: int, contracts: Sequence[Mapping]) -> dict:
        model = self.skewed(
            ["trees", "Trees", "～", "\U0001f33d", "exact", "idle", "broken"]
        )
        actual = self.amount(4)
        raw_prediction = self.gauss(actual, 30_000)
        model_overrides = {
            "exact": (actual, actual),
            "idle": (0.0, abs(raw_prediction)),
            "broken": (actual, math.nan),
        }
        actual, prediction = model_overrides.get(
            model, (actual, round(raw_prediction, -4 if model == "Trees" else 3))
        )
        return {
            "score_id": 3 * index,
            "scored_at": self.sending_time(),
            "modelo": model,
            "row_id": self.rarely([99_999], self.skewed(contracts[:200])["row_id"]),
            "periodo": self.rarely(
                [None], self.period(14, 21 if model == "Trees" else 25)
            ),
            "emitente_categoria": self.rarely([None], self.skewed(CATEGORIES[:4])),
            "valor_real": self.rarely(NON_FINITE_VALUES, actual),
            "valor_previsto": (
                prediction
                if model == "broken"
                else self.rarely(NON_FINITE_VALUES, prediction)
            ),
        }

    def trial(self, trial_id: int) -> dict:
        search_id = self.skewed(range(20))
        metric = "r2" if search_id % 2 else "neg_mean_absolute_error"
        scores = [
            self.choice([-0.5, 0.25, 0.98, 0.99]) - (metric != "r2")
        ] * self.choice([2, 4])
        invalid_scores = [None, [], [0.5, None], [math.nan, 0.5], [math.inf]]
        return {
            "trial_id": trial_id,
            "search_id": search_id,
            "metric": metric,
            "algorithm": self.choice(["ridge", "boosting", None]),
            "log_target": self.choice([True, False, None]),
            "params": self.choice(
                [
                    None,
                    {"alpha": self.random()},
                    {"n_estimators": 1500, "num_leaves": 31},
                ]
            ),
            "fold_scores": (
                self.choice(invalid_scores)
                if search_id == 5 or self.random() < 0.2
                else scores
            ),
        }
