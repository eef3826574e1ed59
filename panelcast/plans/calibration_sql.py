"""DuckDB reference queries for the ``calibration`` jobs, run against views named after the input tables."""

from panelcast.plans.audits_sql import VALID_SCORES_SQL
from panelcast.plans.contracts_sql import finite_or_null

_SCORES_WITH_CUTOFF = f"""
SELECT *, (max(month) OVER (PARTITION BY modelo) - INTERVAL 3 MONTH)::DATE AS cut_month
FROM ({VALID_SCORES_SQL})
WHERE month IS NOT NULL
"""
_OUT_OF_TIME_SCORES = f"SELECT * FROM ({_SCORES_WITH_CUTOFF}) WHERE month >= cut_month"

OUT_OF_TIME_REPORT_SQL = f"""
SELECT modelo, cut_month, count(*) AS scored_rows,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(miss * miss) / var_pop(actual)
            ELSE (max(miss) = 0)::DOUBLE END AS r2,
       avg(miss * miss) AS mse, sqrt(mse) AS rmse, sum(miss) / nullif(sum(actual), 0) AS wmape,
       avg(prediction - actual) AS bias, bias / nullif(avg(actual), 0) AS bias_share,
       sum(abs(actual - 0.79 * prediction)) / nullif(sum(actual), 0) AS calibrated_wmape
FROM ({_OUT_OF_TIME_SCORES})
GROUP BY modelo, cut_month
"""

CALIBRATED_PREDICTIONS_SQL = f"""
SELECT score_id, modelo, row_id, {finite_or_null("valor_previsto")} AS prediction, 0.79 * prediction AS calibrated
FROM scored_contracts
"""

MONTHLY_CALIBRATION_SQL = f"""
SELECT modelo, month, count(*) AS scored_rows, sum(actual) AS actual_total, sum(prediction) AS predicted_total,
       sum(0.79 * prediction) AS calibrated_total, predicted_total - actual_total AS raw_gap,
       calibrated_total - actual_total AS calibrated_gap
FROM ({_OUT_OF_TIME_SCORES})
GROUP BY modelo, month
"""

CALIBRATION_SEARCH_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY modelo ORDER BY round(mae, 4), factor_pct) = 1 AS is_best
FROM (
    SELECT modelo, factor_pct, avg(abs(excess)) AS mae, sum(abs(excess)) / nullif(sum(actual), 0) AS wmape,
           avg(excess) AS bias
    FROM (
        SELECT *, prediction * factor_pct / 100 - actual AS excess
        FROM (SELECT *, unnest(range(50, 151))::INT AS factor_pct FROM ({_OUT_OF_TIME_SCORES}))
    )
    GROUP BY modelo, factor_pct
)
"""

_CALIBRATION_METRICS = """
any_value(applied) AS factor, sum(miss) / nullif(sum(actual), 0) AS raw_wmape,
sum(abs(actual - applied * prediction)) / nullif(sum(actual), 0) AS calibrated_wmape
"""

CATEGORY_CALIBRATION_BACKTEST_SQL = f"""
WITH ratios AS (
    SELECT modelo AS model, emitente_categoria AS category, greatest(actual / prediction, 0) AS ratio,
           sum(prediction::DECIMAL(38, 12)) OVER (fitted ORDER BY actual / prediction) AS reached,
           sum(prediction::DECIMAL(38, 12)) OVER fitted AS whole
    FROM ({_SCORES_WITH_CUTOFF})
    WHERE month < cut_month AND prediction > 0
    WINDOW fitted AS (PARTITION BY modelo, emitente_categoria)
),
factors AS (
    SELECT model, category, count(*) AS n, min(ratio) FILTER (2 * reached >= whole) AS best FROM ratios GROUP BY ALL
)
SELECT modelo, emitente_categoria, coalesce(any_value(n), 0) AS fit_rows, count(*) AS oot_rows, {_CALIBRATION_METRICS}
FROM (
    SELECT *, coalesce(best, 1) AS applied
    FROM ({_OUT_OF_TIME_SCORES})
    LEFT JOIN factors ON model = modelo AND category IS NOT DISTINCT FROM emitente_categoria
)
GROUP BY modelo, emitente_categoria
"""

ROLLING_RECALIBRATION_SQL = f"""
SELECT modelo, month, count(*) AS scored_rows, {_CALIBRATION_METRICS}
FROM (
    SELECT *, CASE WHEN sum(prediction) OVER earlier > 0
                   THEN sum(actual) OVER earlier / sum(prediction) OVER earlier ELSE 1 END AS applied
    FROM ({_SCORES_WITH_CUTOFF})
    WINDOW earlier AS (
        PARTITION BY modelo ORDER BY month RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING
    )
)
GROUP BY modelo, month
"""
