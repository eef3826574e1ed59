"""DuckDB reference queries for the ``audits`` jobs, run against views named after the input tables."""

VALID_SCORES_SQL = """
SELECT score_id, modelo, row_id, periodo, date_trunc('month', periodo)::DATE AS month, emitente_categoria,
       valor_real AS actual, valor_previsto AS prediction, abs(valor_real - valor_previsto) AS miss
FROM scored_contracts
WHERE isfinite(valor_real) AND isfinite(valor_previsto)
"""


def metrics_by_sql(keys: str) -> str:
    """Return SQL that computes error metrics grouped by ``keys``."""
    return f"""
    SELECT {keys}, count(*) AS scored_rows, avg(miss) AS mae, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
           sum(miss) / (sum(abs(actual)) + 0.0001) AS wmape, avg(prediction - actual) AS bias,
           bias / nullif(avg(actual), 0) AS bias_share,
           CASE WHEN bias > 0 THEN 'Superestima (Otimista)' ELSE 'Subestima (Pessimista)' END AS bias_label
    FROM ({VALID_SCORES_SQL})
    GROUP BY {keys}
    """


MODEL_METRICS_SQL = f"""
SELECT modelo, coalesce(judged.scored_rows, 0) AS scored_rows, lines - coalesce(judged.scored_rows, 0) AS skipped_rows,
       mae, mse, rmse, wmape, bias, bias_label
FROM (SELECT modelo, count(*) AS lines FROM scored_contracts GROUP BY modelo)
LEFT JOIN ({metrics_by_sql("modelo")}) AS judged USING (modelo)
"""

METRICS_BY_CATEGORY_SQL = (
    f"SELECT * EXCLUDE (mse) FROM ({metrics_by_sql('modelo, emitente_categoria')})"
)

ROW_ERRORS_SQL = f"""
SELECT score_id, modelo, actual, prediction, actual - prediction AS residual, miss AS abs_error,
       100 * miss / nullif(actual, 0) AS pct_error,
       CASE WHEN actual > 1e6 THEN '1M+' WHEN actual > 2e5 THEN '200k-1M' WHEN actual > 5e4 THEN '50k-200k'
            WHEN actual > 1e4 THEN '10k-50k' WHEN actual > 0 THEN '0-10k' END AS band
FROM ({VALID_SCORES_SQL})
"""

ERROR_BY_BAND_SQL = f"""
SELECT modelo, band, list_position(['0-10k', '10k-50k', '50k-200k', '200k-1M', '1M+'], band)::INT AS band_order,
       count(*) AS contracts, avg(pct_error) AS mape, avg(abs_error) AS mae,
       avg(avg(pct_error)) OVER (PARTITION BY modelo) AS mean_band_mape
FROM ({ROW_ERRORS_SQL})
WHERE band IS NOT NULL
GROUP BY modelo, band
"""

# Interpolate manually: between two equal values, quantile_cont can be off by a floating-point rounding error.
_PERCENTILE_TEMPLATE = """
sorted[(n - 1) * {0} // 100 + 1]
+ (sorted[((n - 1) * {0} + 99) // 100 + 1] - sorted[(n - 1) * {0} // 100 + 1]) * ((n - 1) * {0} % 100 / 100)
"""
VALUE_SEGMENTS_SQL = f"""
WITH judged AS ({VALID_SCORES_SQL}),
limits AS (
    SELECT modelo, {_PERCENTILE_TEMPLATE.format(50)} AS p50, {_PERCENTILE_TEMPLATE.format(90)} AS p90
    FROM (SELECT modelo, list(actual ORDER BY actual) AS sorted, count(*) AS n FROM judged GROUP BY modelo)
)
SELECT score_id, modelo, actual, p50, p90,
       CASE WHEN actual <= 0 THEN 'Inativos (Zero)' WHEN actual <= p50 THEN 'Pequenos'
            WHEN actual > p90 THEN 'Baleias (Top 10%)' ELSE 'Médios' END AS segment
FROM judged JOIN limits USING (modelo)
"""

SEGMENT_METRICS_SQL = f"""
SELECT modelo, segment, count(*) AS scored_rows, sum(actual) AS actual_total, sum(prediction) AS predicted_total,
       avg(miss) AS mae, avg(prediction - actual) AS bias,
       sum(miss) / nullif(sum(sum(miss)) OVER (PARTITION BY modelo), 0) AS error_share
FROM ({VALID_SCORES_SQL}) JOIN (SELECT score_id, segment FROM ({VALUE_SEGMENTS_SQL})) USING (score_id)
GROUP BY modelo, segment
"""

MONTHLY_RECONCILIATION_SQL = f"""
SELECT *, gap / nullif(actual_total, 0) AS gap_share,
       sum(gap) OVER model / nullif(sum(actual_total) OVER model, 0) AS monthly_wmape,
       row_number() OVER (model ORDER BY month DESC) <= 5 AS in_last_five
FROM (
    SELECT modelo, month, sum(actual) AS actual_total, sum(prediction) AS predicted_total,
           abs(actual_total - predicted_total) AS gap
    FROM ({VALID_SCORES_SQL})
    WHERE month IS NOT NULL
    GROUP BY modelo, month
)
WINDOW model AS (PARTITION BY modelo)
"""

HIERARCHY_RECONCILIATION_SQL = f"""
SELECT modelo,
       CASE grouping(cod_central, cod_cooperativa, cod_agencia)
            WHEN 0 THEN 'branch' WHEN 1 THEN 'cooperative' WHEN 3 THEN 'central' ELSE 'all' END AS org_level,
       cod_central, cod_cooperativa, cod_agencia, count(*) AS scored_rows, sum(actual) AS actual_total,
       sum(prediction) AS predicted_total, abs(actual_total - predicted_total) AS gap,
       gap / nullif(actual_total, 0) AS gap_share
FROM ({VALID_SCORES_SQL}) LEFT JOIN credit_contracts USING (row_id)
GROUP BY modelo, ROLLUP (cod_central, cod_cooperativa, cod_agencia)
"""

MODEL_HEAD_TO_HEAD_SQL = f"""
WITH latest AS (SELECT modelo, row_id, arg_max(miss, score_id) AS miss FROM ({VALID_SCORES_SQL}) GROUP BY ALL)
SELECT a.modelo AS model_a, b.modelo AS model_b, count(*) AS shared_contracts, avg(a.miss) AS mae_a,
       avg(b.miss) AS mae_b, count(*) FILTER (a.miss < b.miss) AS wins_a, count(*) FILTER (a.miss > b.miss) AS wins_b,
       count(*) FILTER (a.miss = b.miss) AS draws
FROM latest AS a JOIN latest AS b ON a.row_id = b.row_id AND a.modelo < b.modelo
GROUP BY a.modelo, b.modelo
"""

THRESHOLD_SPLIT_SQL = f"""
SELECT score_id, modelo, actual, prediction, CASE WHEN actual < 100000 THEN 'below' ELSE 'above' END AS side
FROM ({VALID_SCORES_SQL})
WHERE actual != 100000
"""

_POSITIVE_SCORES = (
    f"SELECT * FROM ({VALID_SCORES_SQL}) WHERE actual > 0 AND prediction > 0"
)

LOG_SCATTER_POINTS_SQL = f"""
SELECT score_id, modelo, log10(actual) AS log_actual, log10(prediction) AS log_prediction FROM ({_POSITIVE_SCORES})
"""

_GRID_CELL_TEMPLATE = (
    "(round(10 * log10({0})) - ({0} < pow(10, round(10 * log10({0})) / 10))::INT)::INT"
)
LOG_SCATTER_DENSITY_SQL = f"""
SELECT modelo, {_GRID_CELL_TEMPLATE.format("actual")} AS actual_cell, {_GRID_CELL_TEMPLATE.format("prediction")} AS prediction_cell,
       count(*) AS points, avg(log10(actual)) AS log_actual, avg(log10(prediction)) AS log_prediction
FROM ({_POSITIVE_SCORES})
GROUP BY ALL
"""

PREDICTION_EXTENTS_SQL = f"""
SELECT modelo, count(*) AS scored_rows, min(actual) AS min_actual, max(actual) AS max_actual,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       greatest(max_actual, max_prediction) AS axis_limit, count(*) FILTER (prediction < 0) AS negative_predictions
FROM ({VALID_SCORES_SQL})
GROUP BY modelo
"""

LAST_SCORED_ROWS_SQL = f"""
SELECT score_id, modelo, row_number() OVER (PARTITION BY modelo ORDER BY periodo, score_id) - 1 AS row_position,
       periodo, actual, prediction
FROM ({VALID_SCORES_SQL})
WHERE periodo IS NOT NULL
QUALIFY row_position >= count(*) OVER (PARTITION BY modelo) - 100
"""

_SCORED_TRIALS = """
SELECT *, CASE WHEN len([s FOR s IN fold_scores IF isfinite(s)]) = len(fold_scores)
               THEN list_sum(fold_scores) / len(fold_scores) END AS score
FROM search_trials
"""

BEST_MODEL_SUMMARY_SQL = f"""
WITH tried AS ({_SCORED_TRIALS}),
winners AS (
    SELECT search_id, metric, trial_id AS best_trial_id, score AS best_score, algorithm, log_target, params.*
    FROM tried
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, metric ORDER BY score DESC, trial_id) = 1
)
SELECT *
FROM (SELECT search_id, metric, count(*) AS trials, count(*) - count(score) AS failed_trials FROM tried GROUP BY ALL)
LEFT JOIN winners USING (search_id, metric)
"""

LEAKAGE_ALARM_SQL = f"""
SELECT search_id, metric, max(score) AS best_score,
       CASE WHEN starts_with(metric, 'neg_') THEN 'error' ELSE 'fit' END AS score_kind,
       CASE WHEN score_kind = 'error' THEN -best_score ELSE best_score END AS reported_score,
       metric = 'r2' AND best_score > 0.98 AS alarm
FROM ({_SCORED_TRIALS})
WHERE score IS NOT NULL
GROUP BY search_id, metric
"""
