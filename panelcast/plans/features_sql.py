"""DuckDB reference SQL for the ``features`` jobs. Queries run against views named after the input tables."""

from panelcast.plans.contracts_sql import MODELLED_CONTRACTS_SQL, MONTHLY_CONTRACTS_SQL

_SEASONAL_FEATURES = {
    "periodo_sin": "round(sin(2 * pi() * month(month) / 12), 14) + 0",
    "periodo_cos": "round(cos(2 * pi() * month(month) / 12), 14) + 0",
}


def _rolling_feature_exprs(
    series_name: str,
    statistics: str,
    shifts: tuple[int, ...] = (1, 12),
    value: str = "total",
) -> dict[str, str]:
    """Return SQL expressions keyed by feature name. The enclosing query must define a ``timeline`` window."""
    features = {}
    row_number = "row_number() OVER timeline"
    for shift in shifts:
        lag = features[f"valor_total_{series_name}_shift_{shift}"] = (
            f"lag({value}, {shift}) OVER timeline"
        )
        for window_size in (3, 6, 12):
            frame = f"OVER (timeline ROWS BETWEEN {shift + window_size - 1} PRECEDING AND {shift} PRECEDING)"
            mean = f"CASE WHEN count({value}) {frame} = {window_size} THEN avg({value}) {frame} END"
            stddev = f"CASE WHEN count({value}) {frame} = {window_size} THEN stddev_samp({value}) {frame} END"
            positive_count = f"(count(CASE WHEN {value} > 0 THEN 1 END) {frame})::INT"
            exprs = {
                "valor_total": mean,
                "volatilidade": stddev,
                "ratio": f"{mean} / nullif({lag} + 0.01, 0)",
                "coef": f"{stddev} / nullif({mean} + 0.01, 0)",
                "frequencia": f"CASE WHEN {row_number} >= {window_size} THEN {positive_count} END",
                "flag": f"CASE WHEN {row_number} >= {shift + window_size} THEN {positive_count} END",
            }
            for name in statistics.split():
                features[
                    f"{name}_{series_name}_shift_{shift}_rolling_{window_size}"
                ] = exprs[name]
    return features


def _select_list_sql(features: dict[str, str]) -> str:
    return ",\n".join(f"{expr} AS {name}" for name, expr in features.items())


def _monthly_totals_sql(keys: str, contracts_sql: str = MONTHLY_CONTRACTS_SQL) -> str:
    return f"""
    SELECT {keys}, month, count(*) AS contracts, coalesce(sum(amount), 0) AS total
    FROM ({contracts_sql})
    WHERE month IS NOT NULL AND {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))}
    GROUP BY ALL
    """


def _dense_panel_sql(
    keys: str, contracts_sql: str = MONTHLY_CONTRACTS_SQL, months_ahead: int = 0
) -> str:
    return f"""
    WITH totals AS ({_monthly_totals_sql(keys, contracts_sql)}),
    series AS (SELECT DISTINCT {keys}, min(month) OVER () AS opening, max(month) OVER () AS closing FROM totals),
    calendar AS (
        SELECT {keys},
               unnest(generate_series(opening, closing + to_months({months_ahead}), INTERVAL 1 MONTH))::DATE AS month
        FROM series
    )
    SELECT {keys}, month, coalesce(total, 0) AS total, contracts IS NULL AS is_filled
    FROM calendar LEFT JOIN totals USING ({keys}, month)
    """


def _feature_panel_sql(
    key: str,
    features: dict[str, str],
    contracts_sql: str = MONTHLY_CONTRACTS_SQL,
    months_ahead: int = 0,
) -> str:
    return f"""
    SELECT {key}, month, total, {_select_list_sql(features)}
    FROM ({_dense_panel_sql(key, contracts_sql, months_ahead)})
    WINDOW timeline AS (PARTITION BY {key} ORDER BY month)
    """


_CATEGORY_FEATURES = _SEASONAL_FEATURES | _rolling_feature_exprs(
    "emitente_categoria", "valor_total volatilidade ratio coef frequencia flag"
)
CATEGORY_FEATURE_NAMES = tuple(_CATEGORY_FEATURES)


def category_panel_sql(
    contracts_sql: str = MONTHLY_CONTRACTS_SQL, months_ahead: int = 0
) -> str:
    """Return SQL that builds the category feature panel from the given contracts query."""
    return _feature_panel_sql(
        "emitente_categoria", _CATEGORY_FEATURES, contracts_sql, months_ahead
    )


CATEGORY_FEATURE_PANEL_SQL = category_panel_sql()

MODEL_TABLE_SQL = f"""
SELECT row_id, month, emitente_categoria, finalidade, produto, cod_central, cod_cooperativa, cod_agencia,
       documento_pessoa, amount, ticket_medio, valor_juros, valor_aliq_proagro, contagem_contratos,
       {", ".join(CATEGORY_FEATURE_NAMES)}
FROM ({MODELLED_CONTRACTS_SQL}) LEFT JOIN ({CATEGORY_FEATURE_PANEL_SQL}) USING (emitente_categoria, month)
"""

MONTHLY_CATEGORY_TOTALS_SQL = _monthly_totals_sql("emitente_categoria")

SERIES_COVERAGE_SQL = f"""
SELECT emitente_categoria, min(month) AS first_month, max(month) AS last_month, max(span)::INT AS calendar_months,
       count(*)::INT AS observed_months, calendar_months - observed_months AS filled_months,
       (count(*) FILTER (total > 0))::INT AS active_months, coalesce(max(pause), 0)::INT AS longest_gap
FROM (
    SELECT *, datediff('month', min(month) OVER (), max(month) OVER ()) + 1 AS span,
           datediff('month', lag(month) OVER (PARTITION BY emitente_categoria ORDER BY month), month) - 1 AS pause
    FROM ({MONTHLY_CATEGORY_TOTALS_SQL})
)
GROUP BY emitente_categoria
"""

DENSE_COOPERATIVE_PANEL_SQL = _dense_panel_sql("cod_cooperativa, emitente_categoria")

BRANCH_ROLLING_FEATURES_SQL = _feature_panel_sql(
    "cod_agencia",
    _rolling_feature_exprs(
        "cod_agencia", "valor_total volatilidade ratio coef", shifts=(1, 3, 6)
    ),
)

BORROWER_ACTIVITY_FEATURES_SQL = f"""
SELECT row_id, documento_pessoa, month, panel.* EXCLUDE (documento_pessoa, month, total)
FROM ({MONTHLY_CONTRACTS_SQL})
LEFT JOIN ({_feature_panel_sql("documento_pessoa", _rolling_feature_exprs("documento_pessoa", "valor_total frequencia flag"))}) AS panel
USING (documento_pessoa, month)
"""

CONTRACT_SEQUENCE_FEATURES_SQL = f"""
WITH contracts AS ({MONTHLY_CONTRACTS_SQL})
SELECT row_id, documento_pessoa, amount,
       {_select_list_sql(_rolling_feature_exprs("documento_pessoa", "valor_total volatilidade frequencia flag", value="amount"))}
FROM contracts
WHERE documento_pessoa IS NOT NULL
WINDOW timeline AS (PARTITION BY documento_pessoa ORDER BY periodo NULLS LAST, row_id)
UNION ALL BY NAME
SELECT row_id, documento_pessoa, amount FROM contracts WHERE documento_pessoa IS NULL
"""

MULTI_SERIES_FEATURES_SQL = f"""
SELECT row_id, month, finalidade, cod_central, purposes.* EXCLUDE (finalidade, month, total),
       centrals.* EXCLUDE (cod_central, month, total), {_select_list_sql(_SEASONAL_FEATURES)}
FROM ({MONTHLY_CONTRACTS_SQL})
LEFT JOIN ({_feature_panel_sql("finalidade", _rolling_feature_exprs("finalidade", "valor_total volatilidade"))}) AS purposes
USING (finalidade, month)
LEFT JOIN ({_feature_panel_sql("cod_central", _rolling_feature_exprs("cod_central", "valor_total volatilidade"))}) AS centrals
USING (cod_central, month)
"""
