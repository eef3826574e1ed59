"""DuckDB reference query for the baseline job in ``backtests``, run against views named after the input tables."""

from panelcast.plans.contracts_sql import MODELLED_CONTRACTS_SQL

SEASONAL_BASELINE_BACKTEST_SQL = f"""
WITH dated AS (SELECT *, month >= max(month) OVER () - INTERVAL 3 MONTH AS is_late FROM ({MODELLED_CONTRACTS_SQL})),
seasons AS (
    SELECT emitente_categoria AS category, month(month) AS season, avg(amount) AS mean
    FROM dated
    WHERE NOT is_late
    GROUP BY ALL
)
SELECT row_id, month, actual, prediction, 0.79 * prediction AS calibrated, basis
FROM (
    SELECT row_id, month, amount AS actual,
           coalesce(mean, (SELECT avg(amount) FROM dated WHERE NOT is_late)) AS prediction,
           CASE WHEN mean IS NULL THEN 'overall' ELSE 'season' END AS basis
    FROM dated LEFT JOIN seasons ON category IS NOT DISTINCT FROM emitente_categoria AND season = month(month)
    WHERE is_late
)
"""
