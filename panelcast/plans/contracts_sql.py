"""DuckDB reference queries for the ``contracts`` jobs, run against views named after the input tables."""


def finite_or_null(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinity in ``column`` with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


_NUMERIC_COLUMNS = (
    "soma_total_maximos",
    "ticket_medio",
    "valor_juros",
    "valor_aliq_proagro",
)
_FINITE_COLUMNS_SQL = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in _NUMERIC_COLUMNS
)

STORED_CONTRACTS_SQL = f"SELECT * REPLACE ({_FINITE_COLUMNS_SQL}) FROM credit_contracts"

MONTHLY_CONTRACTS_SQL = f"""
SELECT * EXCLUDE (soma_total_maximos), soma_total_maximos AS amount, date_trunc('month', periodo)::DATE AS month
FROM ({STORED_CONTRACTS_SQL})
"""

MODELLED_CONTRACTS_SQL = (
    f"SELECT * FROM ({MONTHLY_CONTRACTS_SQL}) WHERE year(month) IS DISTINCT FROM 2020"
)

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
PARSED_FEED_SQL = f"""
SELECT * EXCLUDE (trimmed) REPLACE ({_FINITE_COLUMNS_SQL}),
       CASE WHEN regexp_full_match(trimmed, '{_ISO_TIMESTAMP_PATTERN}') AND trimmed NOT LIKE '0000%'
            THEN try_cast(trimmed AS TIMESTAMP) END AS parsed_period
FROM (SELECT *, trim(periodo, ' ') AS trimmed FROM contract_feed)
"""

LOAD_CONTRACTS_SQL = f"SELECT *, row_number() OVER (ORDER BY row_id) <= 3 AS in_preview FROM ({STORED_CONTRACTS_SQL})"

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
           coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows, coalesce(max(copies), 0) AS largest_group,
           surplus_rows = 0 AS is_unique
    FROM (SELECT {keys}, count(*) AS copies FROM ({STORED_CONTRACTS_SQL}) GROUP BY ALL)
    """
    for grain, keys in {
        "category_period": "emitente_categoria, periodo",
        "borrower_period": "documento_pessoa, periodo",
        "whole_row": "* EXCLUDE (row_id)",
    }.items()
)

COLUMN_ROLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, distinct_count <= 1 AS is_constant
    FROM ({STORED_CONTRACTS_SQL})
    """
    for role, names in {
        "label": "soma_total_maximos",
        "date": "periodo",
        "code": "cod_central cod_cooperativa cod_agencia",
        "excluded": "row_id documento_pessoa ticket_medio valor_juros valor_aliq_proagro contagem_contratos",
        "categorical": "emitente_categoria finalidade produto",
    }.items()
    for name in names.split()
)

CALENDAR_FEATURES_SQL = """
SELECT row_id, month(periodo)::INT AS mes, year(periodo)::INT AS ano,
       round(sin(2 * pi() * mes / 12), 14) + 0 AS periodo_sin, round(cos(2 * pi() * mes / 12), 14) + 0 AS periodo_cos,
       (periodo - INTERVAL 3 MONTH)::DATE AS offset_date
FROM credit_contracts
"""

SORTED_ROW_POSITIONS_SQL = """
SELECT row_id, emitente_categoria, periodo,
       row_number() OVER (ORDER BY emitente_categoria NULLS LAST, periodo NULLS LAST, row_id) - 1 AS row_position
FROM credit_contracts
"""

_IN_EXCLUDED_PERIOD = "BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-12-31'"

EXCLUDE_PERIOD_SQL = f"""
SELECT feed_id, row_id, periodo, parsed_period
FROM ({PARSED_FEED_SQL})
WHERE (parsed_period {_IN_EXCLUDED_PERIOD}) IS NOT TRUE
"""

EXCLUSION_AUDIT_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (periodo {_IN_EXCLUDED_PERIOD}) AS removed_rows,
       total_rows - removed_rows AS kept_rows, count(*) - count(periodo) AS undated_rows,
       removed_rows / nullif(total_rows, 0) AS removed_share
FROM credit_contracts
"""
