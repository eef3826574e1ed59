"""DuckDB reference SQL for the ``preparation`` jobs. Queries run against views named after the input tables."""

from collections.abc import Sequence

from panelcast.plans.contracts_sql import MONTHLY_CONTRACTS_SQL
from panelcast.plans.features_sql import CATEGORY_FEATURE_NAMES, MODEL_TABLE_SQL
from panelcast.plans.splitting_sql import DATASET_SPLIT_SQL

_AUXILIARY_MEASURES = ("ticket_medio", "valor_juros", "valor_aliq_proagro")
_TEXT_COLUMNS = ("emitente_categoria", "finalidade", "produto")
_CODE_COLUMNS = ("cod_central", "cod_cooperativa", "cod_agencia")
_FOLD_EXPR = "((row_id % 5 + 5) % 5)::INT"

_FLAGGED_CONTRACTS = f"""
SELECT *, coalesce(month < max(month) OVER () - INTERVAL 3 MONTH, false) AS is_fit FROM ({MONTHLY_CONTRACTS_SQL})
"""


def _fitted_statistic_sql(aggregate: str, column: str) -> str:
    return f"(SELECT {aggregate}({column}::DOUBLE) FROM flagged WHERE is_fit)"


def _impute_sql(column: str) -> str:
    median = _fitted_statistic_sql("median", column)
    return f"CASE WHEN {median} IS NOT NULL THEN coalesce({column}, {median}) END"


def _scale_sql(column: str) -> str:
    minimum, maximum, mean, stddev = (
        f"{aggregate}({column}::DOUBLE) FILTER (is_fit) OVER ()"
        for aggregate in ("min", "max", "avg", "stddev_pop")
    )
    return f"CASE WHEN {minimum} < {maximum} THEN ({column} - {mean}) / {stddev} ELSE {column} - {minimum} END"


def _ordinal_lookup_joins() -> str:
    """Return joins that add an ordinal index ``<column>_place`` to ``flagged`` for each text column."""
    return "".join(f"""
        LEFT JOIN (
            SELECT *, row_number() OVER (ORDER BY {name}_text) - 1 AS {name}_place
            FROM (SELECT DISTINCT coalesce({name}, 'missing') AS {name}_text FROM flagged WHERE is_fit)
        ) ON coalesce({name}, 'missing') = {name}_text
        """ for name in _TEXT_COLUMNS)


def _target_encoding_joins(held_out_fold: str) -> str:
    """Return joins that add the out-of-fold amount count, mean and variance to ``flagged``, overall and per code."""
    out_of_fold = f"(SELECT *, unnest(range(-1, 5)) AS omitted FROM flagged WHERE is_fit) WHERE omitted != {_FOLD_EXPR}"
    moments = "omitted, count(amount) AS n, avg(amount) AS m, var_pop(amount) AS v"
    overall_join = f"LEFT JOIN (SELECT {moments} FROM {out_of_fold} GROUP BY ALL) AS overall ON overall.omitted = {held_out_fold}"
    return overall_join + "".join(f"""
        LEFT JOIN (SELECT {name} AS code, {moments} FROM {out_of_fold} GROUP BY ALL) AS by_{name}
        ON by_{name}.omitted = {held_out_fold} AND by_{name}.code IS NOT DISTINCT FROM {name}
        """ for name in _CODE_COLUMNS)


def _target_encoding_sql(code_columns: Sequence[str], alias_template: str) -> str:
    encodings = []
    for name in code_columns:
        weight = f"(overall.v * by_{name}.n / nullif(overall.v * by_{name}.n + by_{name}.v, 0))"
        encodings.append(
            f"coalesce({weight} * by_{name}.m + (1 - {weight}) * overall.m, overall.m) AS {alias_template.format(name)}"
        )
    return ", ".join(encodings)


MEDIAN_IMPUTE_SQL = f"""
WITH flagged AS ({_FLAGGED_CONTRACTS})
SELECT row_id, is_fit, {", ".join(f"{_impute_sql(name)} AS {name}" for name in _AUXILIARY_MEASURES)} FROM flagged
"""

STANDARD_SCALE_SQL = f"""
SELECT row_id, is_fit, {", ".join(f"{_scale_sql(name)} AS {name}" for name in (*_AUXILIARY_MEASURES, "contagem_contratos"))}
FROM ({_FLAGGED_CONTRACTS})
"""

ORDINAL_ENCODE_SQL = f"""
WITH flagged AS ({_FLAGGED_CONTRACTS})
SELECT row_id, is_fit, {", ".join(f"coalesce({name}_place, -1) AS {name}_code" for name in _TEXT_COLUMNS)}
FROM flagged {_ordinal_lookup_joins()}
"""

TARGET_ENCODE_SQL = f"""
WITH flagged AS ({_FLAGGED_CONTRACTS})
SELECT row_id, {_target_encoding_sql(_CODE_COLUMNS, "{}_encoded")} FROM flagged {_target_encoding_joins("-1")}
"""

TARGET_ENCODE_CROSS_FIT_SQL = f"""
WITH flagged AS ({_FLAGGED_CONTRACTS})
SELECT row_id, {_FOLD_EXPR} AS fold, {_target_encoding_sql(_CODE_COLUMNS, "{}_encoded")}
FROM flagged {_target_encoding_joins(_FOLD_EXPR)}
WHERE is_fit AND amount IS NOT NULL
"""

DESIGN_MATRIX_SQL = f"""
WITH flagged AS MATERIALIZED (
    SELECT *, coalesce(split = 'train' AND amount >= 0, false) AS is_fit
    FROM ({MODEL_TABLE_SQL}) JOIN ({DATASET_SPLIT_SQL}) USING (row_id, month)
),
filled AS (
    SELECT * REPLACE ({", ".join(f"{_impute_sql(name)} AS {name}" for name in CATEGORY_FEATURE_NAMES)}) FROM flagged
)
SELECT row_id, split, amount,
       {", ".join(f"coalesce({_scale_sql(name)}, 0) AS tr_num__{name}" for name in CATEGORY_FEATURE_NAMES)},
       {", ".join(f"coalesce({name}_place, -1)::DOUBLE AS tr_cat__{name}" for name in _TEXT_COLUMNS)},
       {_scale_sql("month(month)")} AS tr_data__mes, {_scale_sql("year(month)")} AS tr_data__ano,
       {_target_encoding_sql(("cod_central", "cod_agencia", "cod_cooperativa"), "tr_cods__{}")}
FROM filled {_ordinal_lookup_joins()} {_target_encoding_joins(f"CASE WHEN is_fit THEN {_FOLD_EXPR} ELSE -1 END")}
"""
