"""DuckDB reference queries for the ``exploration`` jobs, run against views named after the input tables."""

from collections.abc import Sequence

from panelcast.plans.contracts_sql import MODELLED_CONTRACTS_SQL, MONTHLY_CONTRACTS_SQL
from panelcast.plans.features_sql import (
    CATEGORY_FEATURE_NAMES,
    CATEGORY_FEATURE_PANEL_SQL,
    MODEL_TABLE_SQL,
)

_AUXILIARY_MEASURES = ("ticket_medio", "valor_juros", "valor_aliq_proagro")
_MEASURES = ("amount", *_AUXILIARY_MEASURES, *CATEGORY_FEATURE_NAMES)
_CATEGORICAL_COLUMNS = "emitente_categoria finalidade produto cod_central cod_cooperativa cod_agencia documento_pessoa".split()


def _pearson_sql(x_col: str, y_col: str) -> str:
    non_null_filter = f"FILTER ({x_col} IS NOT NULL AND {y_col} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
        for name in (x_col, y_col)
    )
    return f"CASE WHEN {has_variance} THEN corr({x_col}, {y_col}) END"


def _unpivot_sql(columns: Sequence[str]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"SELECT row_id, month, unnest({list(columns)}) AS name, unnest([{values}]) AS x FROM ({MODEL_TABLE_SQL})"


def _correlations_sql(columns: Sequence[str], condition: str = "true") -> str:
    return f"""
    WITH cells AS ({_unpivot_sql(columns)})
    SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS pair_count,
           {_pearson_sql("a.x", "b.x")} AS correlation
    FROM cells AS a JOIN cells AS b USING (row_id)
    WHERE {condition}
    GROUP BY a.name, b.name
    """


MODEL_TABLE_PROFILE_SQL = f"""
WITH gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM ({MODEL_TABLE_SQL}))
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
measures AS (
    SELECT name AS column_name, count(x + amount) AS pair_count, {_pearson_sql("x", "amount")} AS correlation
    FROM ({_unpivot_sql(_MEASURES)}) JOIN ({MODELLED_CONTRACTS_SQL}) USING (row_id)
    GROUP BY name
),
ranked AS (
    SELECT *, (row_number() OVER (ORDER BY round(correlation, 6) DESC NULLS LAST, column_name))::INT AS correlation_rank
    FROM measures
)
SELECT * FROM gaps LEFT JOIN ranked USING (column_name)
"""

LAG_NULLS_BY_MONTH_SQL = f"""
SELECT month, count(*) AS contracts, count(*) - count(valor_total_emitente_categoria_shift_12) AS null_lags
FROM ({MONTHLY_CONTRACTS_SQL}) LEFT JOIN ({CATEGORY_FEATURE_PANEL_SQL}) USING (emitente_categoria, month)
WHERE month IS NOT NULL
GROUP BY month
"""

CORRELATION_PAIRS_SQL = _correlations_sql(_MEASURES, "a.name < b.name")

LEVEL_CORRELATION_MATRIX_SQL = f"""
SELECT *, CASE WHEN column_b = 'amount' THEN (row_number() OVER strongest_first)::INT END AS target_rank
FROM ({_correlations_sql(["amount", *(name for name in _MEASURES if "valor_total_" in name)])})
WINDOW strongest_first AS (PARTITION BY column_b ORDER BY round(correlation, 6) DESC NULLS LAST, column_a)
"""

TOP_CATEGORY_CONTRACTS_SQL = f"""
WITH contracts AS ({MODELLED_CONTRACTS_SQL}),
volumes AS (
    SELECT emitente_categoria, coalesce(sum(amount), 0) AS category_total,
           (row_number() OVER (ORDER BY category_total DESC, emitente_categoria))::INT AS category_rank
    FROM contracts
    WHERE emitente_categoria IS NOT NULL
    GROUP BY emitente_categoria
)
SELECT row_id, emitente_categoria, month, amount, category_rank, category_total
FROM contracts JOIN volumes USING (emitente_categoria)
WHERE category_rank <= 3
"""

SEASONAL_PROFILE_SQL = f"""
SELECT emitente_categoria, month, count(*) AS amounts, avg(amount) AS mean_amount, stddev_samp(amount) AS deviation,
       mean_amount - 1.96 * deviation / sqrt(amounts) AS ci_low,
       mean_amount + 1.96 * deviation / sqrt(amounts) AS ci_high
FROM ({TOP_CATEGORY_CONTRACTS_SQL})
WHERE month IS NOT NULL AND amount IS NOT NULL
GROUP BY emitente_categoria, month
"""

AMOUNT_DISTRIBUTION_SQL = f"""
SELECT emitente_categoria, count(*) AS amounts, avg((amount = 0)::INT) AS zero_share,
       count(*) FILTER (amount < 0) AS negatives, avg(amount) AS mean_amount,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90, max(amount) AS max_amount,
       sum(amount) FILTER (place <= ceil(n / 10)) / nullif(sum(amount), 0) AS top_tenth_share
FROM (
    SELECT *, row_number() OVER (category ORDER BY amount DESC) AS place, count(*) OVER category AS n
    FROM ({MONTHLY_CONTRACTS_SQL})
    WHERE amount IS NOT NULL
    WINDOW category AS (PARTITION BY emitente_categoria)
)
GROUP BY emitente_categoria
"""

_NUMERIC_R2_QUERIES = [
    f"SELECT '{name}', count({name}), {_pearson_sql(name, 'amount')} ** 2 FROM labelled"
    for name in (*_AUXILIARY_MEASURES, "contagem_contratos")
]
_CATEGORICAL_R2_QUERIES = [f"""
    SELECT '{name}', count(*), CASE WHEN min(amount) < max(amount) THEN var_pop(fitted) / var_pop(amount) END
    FROM (SELECT amount, avg(amount) OVER (PARTITION BY {name}) AS fitted FROM labelled)
    """ for name in _CATEGORICAL_COLUMNS]
LEAKAGE_SCREEN_SQL = f"""
WITH labelled AS (SELECT * FROM ({MONTHLY_CONTRACTS_SQL}) WHERE amount IS NOT NULL)
SELECT *, coalesce(r2 > 0.98, false) AS alarm
FROM ({" UNION ALL ".join(_NUMERIC_R2_QUERIES + _CATEGORICAL_R2_QUERIES)}) AS fits(column_name, used_rows, r2)
"""

FEATURE_DRIFT_SQL = f"""
SELECT name AS column_name, count(dev) AS dev_count, count(oot) AS oot_count, avg(dev) AS dev_mean,
       avg(oot) AS oot_mean, stddev_pop(dev) AS dev_deviation,
       CASE WHEN min(dev) < max(dev) THEN (oot_mean - dev_mean) / dev_deviation END AS drift
FROM (
    SELECT name, month >= max(month) OVER () - INTERVAL 3 MONTH AS is_late,
           CASE WHEN NOT is_late THEN x END AS dev, CASE WHEN is_late THEN x END AS oot
    FROM ({_unpivot_sql(["amount", *CATEGORY_FEATURE_NAMES])})
)
GROUP BY name
"""
