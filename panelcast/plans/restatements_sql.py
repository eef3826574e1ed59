"""DuckDB reference SQL for the restated model audit. Queries run against views named after the input tables."""

from panelcast.plans.contracts_sql import finite_or_null
from panelcast.plans.maintenance_sql import MERGED_CONTRACTS_SQL


def _view_metrics_sql(view: str, *extra_exprs: str) -> str:
    return f"""
    SELECT modelo, {view}_month AS month, count(*) AS {view}_rows, sum({view}) AS {view}_total,
           sum(abs({view} - prediction)) / (sum(abs({view})) + 0.0001) AS {view}_wmape,
           avg(prediction - {view}) AS {view}_bias, {", ".join(extra_exprs)}
    FROM views WHERE {view}_month IS NOT NULL AND {view} IS NOT NULL GROUP BY ALL
    """


_CHANGED_COUNT_EXPR = "count(*) FILTER (logged_month IS DISTINCT FROM restated_month OR logged IS DISTINCT FROM restated) AS n"

RESTATED_MONTHS_SQL = f"""
WITH views AS (
    SELECT modelo, valor_previsto AS prediction,
           date_trunc('month', s.periodo)::DATE AS logged_month, {finite_or_null("valor_real")} AS logged,
           date_trunc('month', c.periodo)::DATE AS restated_month, soma_total_maximos AS restated
    FROM scored_contracts s LEFT JOIN ({MERGED_CONTRACTS_SQL}) c USING (row_id)
    WHERE isfinite(valor_previsto)
)
SELECT * EXCLUDE (n) REPLACE (coalesce(logged_rows, 0) AS logged_rows, coalesce(restated_rows, 0) AS restated_rows),
       coalesce(n, 0) AS changed_rows
FROM ({_view_metrics_sql("logged")}) FULL JOIN ({_view_metrics_sql("restated", _CHANGED_COUNT_EXPR)}) USING (modelo, month)
"""
